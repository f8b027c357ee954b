"""Readers for the stored tables, each returning a DataFrame whose rows are whole and distinct.

Every table lives at ``<folder>/<name>.parquet``. Readers drop exact repeats where a table may hold
them (retried loads and writes) so that downstream operators can rely on their keys. Repeats are
whole-row copies; tables without floating-point columns drop them with ``distinct()``, a hash
aggregation combined map-side, so a key with many copies never lands whole on one task and a
filter on any column still reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def page_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Saved fetches of live pages. Copies share a snapshot_id; see ``pages.distinct_pages``."""
    return read_table(spark, folder, "page_snapshots")


def tournaments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tournaments")


def workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbooks")


def sheet_tabs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_tabs")


def sheet_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Current content of every cell, unique on (book_id, tab, row_no, col_no)."""
    return read_table(spark, folder, "sheet_cells")


def name_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "name_aliases")


def sheet_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Named regions per sport tab, one row per (tab, region)."""
    return read_table(spark, folder, "sheet_layouts").distinct()


def contest_details(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contest_details")


def lineup_slots(spark: SparkSession, folder: str, tracked_only: bool = False) -> DataFrame:
    """Contest entry slots, one row per (entry_id, slot).

    Copies are removed on the key rather than with ``distinct()``: grouping on double columns
    would turn -0.0 into 0.0, and values must stay exactly as stored. ``tracked_only`` filters
    before the repeat removal so that the filter reaches the scan.
    """
    slots = read_table(spark, folder, "lineup_slots")
    if tracked_only:
        slots = slots.where(F.col("tracked"))
    return slots.dropDuplicates(["entry_id", "slot"])


def cell_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Queued block writes, one row per (write_id, row_idx)."""
    return read_table(spark, folder, "cell_writes").distinct()
