"""The streaming board and the incremental refresh, fed page snapshots in several landings.

Snapshots land as new files in a folder, in loaded_at order, with one landing delivered twice.
After every run, the streamed result must equal the batch job over all rows landed so far: late
pages with an older fetch time never replace a newer current page, and repeats change nothing.
Each run is a fresh start of the stream from its checkpoint, as after a stop.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from rosterflow import jobs
from rosterflow.sources import store

OTHER_TABLES = ["name_aliases", "workbooks", "sheet_cells", "sheet_tabs"]


def _folder_with(src: str, pages: pa.Table | None) -> str:
    """A fresh folder linking the stored tables, with its own page_snapshots folder."""
    root = tempfile.mkdtemp(prefix="rosterflow-stream-")
    for name in OTHER_TABLES:
        os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    os.mkdir(os.path.join(root, "page_snapshots.parquet"))
    if pages is not None:
        pq.write_table(pages, os.path.join(root, "page_snapshots.parquet", "part-0.parquet"))
    return root


def _landings(src: str) -> list[pa.Table]:
    pages = pq.read_table(os.path.join(src, "page_snapshots.parquet"))
    pages = pages.sort_by([("loaded_at", "ascending"), ("snapshot_id", "ascending")])
    n = pages.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    parts = [pages.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]
    # The middle landing arrives twice, as a retried delivery would.
    return [parts[0], parts[1], parts[1], parts[2]]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _run_landings(spark, folder, stream_job, batch_job):
    stream_root = _folder_with(folder, None)
    landed = []
    for i, part in enumerate(_landings(folder)):
        pq.write_table(part, os.path.join(stream_root, "page_snapshots.parquet", f"land-{i}.parquet"))
        landed.append(part)
        got = _rows(stream_job(spark, stream_root))
        want = _rows(batch_job(spark, _folder_with(folder, pa.concat_tables(landed))))
        assert got == want, f"after landing {i}"
    return landed


def test_live_board_stream_matches_the_batch_board_after_every_landing(spark, folder):
    _run_landings(spark, folder, jobs.live_board_stream, jobs.current_board)


def test_live_refresh_incremental_matches_the_batch_refresh_after_every_landing(spark, folder):
    _run_landings(spark, folder, jobs.live_refresh_incremental, jobs.live_refresh)


def test_a_late_older_page_does_not_replace_the_current_page(spark, folder):
    pages = pq.read_table(os.path.join(folder, "page_snapshots.parquet"))
    pages = pages.filter(pc.is_valid(pages["html"]))
    newest_first = pages.sort_by([("fetched_at", "descending"), ("snapshot_id", "descending")])
    root = _folder_with(folder, None)
    target = os.path.join(root, "page_snapshots.parquet")
    pq.write_table(newest_first.slice(0, pages.num_rows // 2), os.path.join(target, "a.parquet"))
    before = _rows(jobs.live_board_stream(spark, root))
    older = newest_first.slice(pages.num_rows // 2)
    pq.write_table(older, os.path.join(target, "b.parquet"))
    after = _rows(jobs.live_board_stream(spark, root))
    # Events first seen in the older pages gain a board; no event already shown changes.
    events_before = {r[0] for r in before}
    assert [r for r in after if r[0] in events_before] == before


def test_a_rewritten_file_and_an_old_file_are_both_read(spark, data_root):
    pages = pq.read_table(os.path.join(data_root, "sf0.01", "page_snapshots.parquet"))
    pages = pages.sort_by([("loaded_at", "ascending"), ("snapshot_id", "ascending")])
    third = pages.num_rows // 3
    root = _folder_with(os.path.join(data_root, "sf0.01"), pages.slice(0, third))
    jobs.live_board_stream(spark, root)
    target = os.path.join(root, "page_snapshots.parquet")
    pq.write_table(pages.slice(0, 2 * third), os.path.join(target, "part-0.parquet"))
    jobs.live_board_stream(spark, root)
    late = os.path.join(target, "late.parquet")
    pq.write_table(pages.slice(2 * third), late)
    os.utime(late, (1_600_000_000, 1_600_000_000))
    whole = _folder_with(os.path.join(data_root, "sf0.01"), pages)
    assert _rows(jobs.live_board_stream(spark, root)) == _rows(jobs.current_board(spark, whole))


def _silences(pages: list[dict], tournaments: list[dict], hours: int = 12) -> list[tuple]:
    """The silences of every tournament, straight from all pages that have arrived."""
    now, out = max(p["loaded_at"] for p in pages), []
    for t in tournaments:
        begin = dt.datetime.combine(t["start_date"], dt.time())
        end = min(begin + dt.timedelta(days=t["rounds"]), now)
        seen = {p["fetched_at"] for p in pages if p["event_id"] == t["event_id"] and p["html"] is not None}
        moments = sorted({begin, end} | {at for at in seen if begin <= at <= end}) if begin < end else []
        out += [(t["event_id"], a, b) for a, b in zip(moments, moments[1:]) if b - a > dt.timedelta(hours=hours)]
    return sorted(out)


def test_silent_events_while_pages_arrive(spark, folder):
    root = _folder_with(folder, None)
    os.symlink(os.path.join(folder, "tournaments.parquet"), os.path.join(root, "tournaments.parquet"))
    tournaments = pq.read_table(os.path.join(folder, "tournaments.parquet")).to_pylist()
    landed = []
    for i, part in enumerate(_landings(folder)):
        pq.write_table(part, os.path.join(root, "page_snapshots.parquet", f"part-{i}.parquet"))
        landed += part.to_pylist()
        want = _silences(landed, tournaments)
        assert sorted(map(tuple, jobs.silent_events(spark, root).collect())) == want
        assert sorted(map(tuple, store.current_table(spark, "silent_events").collect())) == want
    assert want
    # a file that is replaced by one with fewer pages is read anew
    pq.write_table(_landings(folder)[0].slice(0, 1), os.path.join(root, "page_snapshots.parquet", "part-0.parquet"))
    landed = [p for i, part in enumerate(_landings(folder)) for p in (part.slice(0, 1) if i == 0 else part).to_pylist()]
    assert sorted(map(tuple, jobs.silent_events(spark, root).collect())) == _silences(landed, tournaments)
