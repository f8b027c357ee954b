"""Pages are parsed once across runs, with the results of parsing them all. The pages are made up."""

from __future__ import annotations

import datetime as dt

from rosterflow.operators import quality
from rosterflow.sources import pages, parsed_pages, store

FIELDS = "".join(f'<div id="col_text{i}">{i}</div>' for i in range(6))


def _snapshots(spark, ids):
    at = dt.datetime(2026, 3, 1)
    html = lambda i: f'<div class="table"><div class="datarow" name="P{i}, A">{FIELDS}</div></div>' if i % 5 else "<p>none"
    rows = [(i, i % 3, at + dt.timedelta(hours=i), at, html(i) if i % 7 else None) for i in ids]
    return spark.createDataFrame(
        rows, "snapshot_id long, event_id long, fetched_at timestamp_ntz, loaded_at timestamp_ntz, html string")


def _rows(df):
    return sorted(map(tuple, df.select("snapshot_id", "board_reason", "board", "cut_reason").collect()), key=repr)


def _added(spark, source):
    name = f"{parsed_pages._table(source)}/added"
    return [spark.read.parquet(path).count() for path in store.complete_versions(spark, name)]


def test_only_new_pages_are_parsed(spark, tmp_path, monkeypatch):
    source = str(tmp_path)
    for ids, parsed in [
        ([*range(1, 20), 3, 3], [19]),
        (range(1, 20), [19]),
        ([*range(1, 26), 25], [6, 19]),  # six pages arrived
        (range(10, 26), [6, 19]),  # nine were removed
    ]:
        snapshots = _snapshots(spark, ids)
        found = parsed_pages.parsed_once(snapshots, source)
        assert _rows(found) == _rows(pages.distinct_pages(snapshots))
        assert _added(spark, source) == parsed

    monkeypatch.setattr(parsed_pages, "MOST_ADDITIONS", 2)
    snapshots = _snapshots(spark, range(1, 30))
    found = parsed_pages.parsed_once(snapshots, source)
    assert _rows(found) == _rows(pages.distinct_pages(snapshots))
    assert parsed_pages._stored(snapshots, parsed_pages._table(source))[1] == 0
    assert _rows(parsed_pages.parsed_once(snapshots, source)) == _rows(found)


def test_a_page_parsed_by_two_runs_counts_once(spark, tmp_path):
    snapshots = _snapshots(spark, range(1, 5))
    for _ in range(2):
        path = store.new_path(spark, f"{parsed_pages._table(str(tmp_path))}/added")
        pages.distinct_pages(snapshots, reuse=False).write.parquet(path)
    assert _rows(parsed_pages.parsed_once(snapshots, str(tmp_path))) == _rows(pages.distinct_pages(snapshots))


def test_current_pages_are_stored_without_the_older_ones(spark):
    parsed = pages.distinct_pages(_snapshots(spark, range(1, 40)))
    odd = parsed.where("snapshot_id = 1").selectExpr("99L AS snapshot_id", "CAST(NULL AS long) AS event_id", *parsed.columns[2:])
    parsed = parsed.unionByName(odd)  # a page without an event is nobody's current page
    current = pages.current_pages(parsed, stored=True)
    assert _rows(current) == _rows(pages.current_pages(parsed))
    assert current.count() == 3
    assert "Join" not in current._jdf.queryExecution().optimizedPlan().toString()


def test_history_numbers_pages_without_shuffling_board_rows_to_them(spark, monkeypatch):
    plans = []
    lag = quality.ordinals.group_lag

    def seen(lines, *args):
        plans.append(lines._jdf.queryExecution().optimizedPlan().toString())
        return lag(lines, *args)

    monkeypatch.setattr(quality.ordinals, "group_lag", seen)
    parsed = pages.distinct_pages(_snapshots(spark, [1, 4, 16, 19, 19]))  # all from one event
    aliases = spark.createDataFrame([], "from_key string, to_key string")
    found = quality.player_board_history(parsed, aliases).select("snapshot_id", "seq", "player_key", "prev_place")
    assert sorted(map(tuple, found.collect())) == [(s, n, f"A P{s}", None) for n, s in enumerate([1, 4, 16, 19])]
    assert "Join Inner" in plans[0] and "rightHint=(strategy=broadcast)" in plans[0]
