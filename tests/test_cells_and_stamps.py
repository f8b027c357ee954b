"""Worked cases: trailing blanks, zone-free stamps, current pages and committed tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterflow.functions.text import timestamp_text
from rosterflow.sources import cells, pages, store

LAYOUT = "tab string, region string, r0 int, c0 int, r1 int, c1 int"


def test_a_row_ends_at_its_last_non_empty_cell(spark):
    stored = spark.createDataFrame(
        [(1, "GOLF", 2, 1, "Ann"), (1, "GOLF", 2, 2, ""), (1, "GOLF", 2, 3, "9"), (1, "GOLF", 2, 5, ""),
         (1, "GOLF", 3, 1, "")],
        "book_id long, tab string, row_no int, col_no int, value string",
    )
    layout = spark.createDataFrame([("GOLF", "standings", 2, 1, None, 5)], LAYOUT)
    got = [tuple(r) for r in cells.range_read(stored, layout, "standings").collect()]
    assert sorted(got) == [(1, "GOLF", 0, ["Ann", "", "9"]), (1, "GOLF", 1, [])]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_stamps_keep_their_time_where_clocks_change(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        skipped = spark.sql("select timestamp_ntz'2026-03-08 02:30:15.25' as t")
        assert skipped.select(timestamp_text(F.col("t"))).first()[0] == "2026-03-08 02:30:15"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_older_pages_are_tried_until_one_is_usable(spark):
    # Pages made up for the test: only those with a board row are usable.
    row = "".join(f'<i id="col_text{i}">{i}</i>' for i in range(6))
    board = f'<div class="table"><div class="datarow" name="Doe, Jo">{row}</div></div>'
    at = dt.datetime(2026, 11, 1, 1, 0)
    rows = [(10 + i, 1, at + dt.timedelta(minutes=i), board if i == 0 else "<p>") for i in range(6)]
    rows += [(20 + i, 2, at + dt.timedelta(minutes=i), None) for i in range(3)] + [(30, 3, at, board), (31, 3, at, board)]
    found = pages.newest_usable_pages(
        spark.createDataFrame(rows, "snapshot_id long, event_id long, fetched_at timestamp_ntz, html string"))
    assert sorted((r.event_id, r.snapshot_id) for r in found.collect()) == [(1, 10), (3, 31)]


def test_a_stopped_run_stays_invisible(spark):
    for n in (1, 2):
        store.write_new_table(spark.range(n), "numbers_for_test")
    stopped = f"{store.output_root(spark)}/numbers_for_test/{store.run_id()}"
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped)
    assert store.current_table(spark, "numbers_for_test").count() == 2
