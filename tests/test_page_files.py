"""Saved page files read whole give the same boards and cut lines as the stored page table."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from rosterflow.functions import html_extract
from rosterflow.sources import pages


def test_page_files_round_trip(spark, folder):
    stored = pq.read_table(os.path.join(folder, "page_snapshots.parquet")).to_pylist()
    chosen = {}
    for r in stored:
        if r["html"] is not None:
            chosen.setdefault(r["snapshot_id"], r)
    root = tempfile.mkdtemp(prefix="rosterflow-pages-")
    for sid, r in chosen.items():
        target = os.path.join(root, f"event={r['event_id']}")
        os.makedirs(target, exist_ok=True)
        with open(os.path.join(target, f"{sid}.html"), "w", encoding="utf-8", newline="") as f:
            f.write(r["html"])

    read = pages.read_page_files(spark, root)
    assert read.where("event_id IS NULL").count() == 0
    got = pages.parse_pages(read).select("event_id", "board_reason", "board", "cut_reason", "cuts")
    want = pages.parse_pages(spark.createDataFrame(list(chosen.values())))
    want = want.select("event_id", "board_reason", "board", "cut_reason", "cuts")
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    assert read.count() == len(chosen)


def test_pages_are_spread_only_when_stored_in_too_few_splits(spark):
    from rosterflow.sources.pages import _spread_for_parsing

    rows = [(i, 1, None, f"<p>{i}</p>") for i in range(200)]
    schema = "snapshot_id long, event_id long, fetched_at timestamp, html string"
    df = spark.createDataFrame(rows, schema)
    cores = spark.sparkContext.defaultParallelism
    few, spread_few = _spread_for_parsing(df.coalesce(1))
    assert spread_few and few.rdd.getNumPartitions() >= cores
    many, spread_many = _spread_for_parsing(df.repartition(cores * 2))
    assert not spread_many and many.rdd.getNumPartitions() == cores * 2


def test_no_parse_task_gets_very_many_pages(spark, monkeypatch):
    monkeypatch.setattr(pages, "PAGES_PER_TASK", 10)
    cores = spark.sparkContext.defaultParallelism
    ids = spark.range(0, 1000, 1, cores * 2).selectExpr("id AS snapshot_id", "1L AS event_id", "'<p>' AS html")
    dealt, spread = pages._spread_for_parsing(ids)
    assert spread and dealt.rdd.getNumPartitions() == 100


def test_pages_are_parsed_a_few_at_a_time():
    ids = [*range(100), 3, 50]
    batch = pa.record_batch([pa.array(x) for x in (ids, ids, ids, ["<p>"] * len(ids))],
                            ["snapshot_id", "event_id", "fetched_at", "html"])
    parsed = list(html_extract.parse_arrow_batches([batch]))
    assert [i for b in parsed for i in b.column("snapshot_id").to_pylist()] == [*range(100)]
    assert max(b.num_rows for b in parsed) == html_extract.PAGES_AT_ONCE
