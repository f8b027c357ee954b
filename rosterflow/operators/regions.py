"""Workbook tabs and their named regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tab_lookup(workbooks: DataFrame, tabs: DataFrame, needle: str) -> DataFrame:
    """Per workbook, the sheet_id of its first tab (by tab_pos) whose title contains ``needle``
    (case-sensitive substring), else NULL."""
    hits = (
        tabs.where(F.col("title").contains(needle))
        .groupBy("book_id")
        .agg(F.min_by("sheet_id", "tab_pos").alias("sheet_id"))
    )
    return workbooks.select("book_id").join(hits, "book_id", "left")


def layout_lookup(tabs: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every tab with the bounds of each of its named regions; a tab without a layout keeps one
    row with NULL region and bounds."""
    regions = layouts.select(F.col("tab").alias("_tab"), "region", "r0", "c0", "r1", "c1")
    joined = tabs.join(regions, F.col("title") == F.col("_tab"), "left")
    return joined.select("sheet_id", "book_id", "title", "region", "r0", "c0", "r1", "c1")


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------

TAB_LOOKUP_SQL = """
SELECT w.book_id, h.sheet_id FROM workbooks w LEFT JOIN (
  SELECT book_id, arg_min(sheet_id, tab_pos) AS sheet_id FROM sheet_tabs
  WHERE contains(title, 'NFL') GROUP BY book_id) h USING (book_id)"""

LAYOUT_LOOKUP_SQL = """
SELECT t.sheet_id, t.book_id, t.title, l.region, l.r0, l.c0, l.r1, l.c1
FROM sheet_tabs t LEFT JOIN (SELECT DISTINCT tab, region, r0, c0, r1, c1 FROM sheet_layouts) l
  ON l.tab = t.title"""
