"""Reading workbook cells: named regions as ragged rows, standings with their header, rosters.

Cells are stored sparse and long: ``(book_id, tab, row_no, col_no, value)``, 1-based, one row per
stored cell. Regions come from the ``sheet_layouts`` dimension: ``(tab, region, r0, c0, r1, c1)``,
inclusive, with a NULL ``r1`` open at the bottom. Every read here is a join of cells with the
(small) region rows followed by grouping bounded by a row's width, never by a whole sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOLF_TAB = "GOLF"
NAME_HEADER = "Name"
ROSTER_COLUMNS = (1, 5)  # golf standings span columns A..E


def in_region(row: Column, col: Column) -> Column:
    """Whether (row, col) lies inside the region columns r0, c0, r1, c1 in scope."""
    return (
        (row >= F.col("r0"))
        & (F.col("r1").isNull() | (row <= F.col("r1")))
        & col.between(F.col("c0"), F.col("c1"))
    )


def region_bounds(layouts: DataFrame, region: str) -> DataFrame:
    return layouts.where(F.col("region") == region).select("tab", "r0", "c0", "r1", "c1")


def cells_in_region(cells: DataFrame, layouts: DataFrame, region: str) -> DataFrame:
    """Cells of every tab that has ``region``, restricted to it, with the bounds attached."""
    joined = cells.join(region_bounds(layouts, region), "tab")
    return joined.where(in_region(F.col("row_no"), F.col("col_no")))


def first_headers(cells: DataFrame, layouts: DataFrame, names: list[str]) -> DataFrame:
    """(book_id, tab) and, named after each of ``names``, the first header column with exactly that text.

    A column is NULL where the tab lacks that header; tabs with none of them give no row.
    """
    headers = cells_in_region(cells.where(F.col("value").isin(names)), layouts, "header")
    first = [F.min(F.when(F.col("value") == name, F.col("col_no"))).alias(name) for name in names]
    return headers.groupBy("book_id", "tab").agg(*first)


def range_read(cells: DataFrame, layouts: DataFrame, region: str) -> DataFrame:
    """Ragged rows of ``region``: columns c0 up to the row's last non-empty cell, '' for gaps.

    Rows without a cell in the region are omitted, and rows of blank cells are empty lists; row_idx
    is row_no - r0.
    """
    inside = cells_in_region(cells, layouts, region)
    rows = inside.groupBy("book_id", "tab", "row_no", "r0", "c0").agg(
        F.map_from_entries(F.collect_list(F.struct("col_no", "value"))).alias("m"),
        F.max(F.when(F.col("value") != "", F.col("col_no"))).alias("last_col"),
    )
    vals = F.transform(
        F.sequence(F.col("c0"), F.col("last_col")),
        lambda c: F.coalesce(F.try_element_at(F.col("m"), c), F.lit("")),
    )
    vals = F.when(F.col("last_col").isNull(), F.array().cast("array<string>")).otherwise(vals)
    return rows.select(
        "book_id",
        "tab",
        (F.col("row_no") - F.col("r0")).cast("int").alias("row_idx"),
        vals.alias("vals"),
    )


def standings_table(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Standings cells with the text of their column's header cell (row 1)."""
    header = cells_in_region(cells, layouts, "header").select(
        "book_id", "tab", "col_no", F.col("value").alias("header")
    )
    body = cells_in_region(cells, layouts, "standings").select(
        "book_id", "tab", "row_no", "col_no", "value"
    )
    return body.join(header, ["book_id", "tab", "col_no"]).select(
        "book_id", "tab", "row_no", "col_no", "header", "value"
    )


def golf_roster_cells(cells: DataFrame) -> DataFrame:
    lo, hi = ROSTER_COLUMNS
    return cells.where((F.col("tab") == GOLF_TAB) & F.col("col_no").between(lo, hi))


def roster_frame(cells: DataFrame) -> DataFrame:
    """(book_id, name_col, last_row) of every workbook with golf cells in columns A..E.

    name_col is the first column whose row-1 cell is exactly 'Name' and last_row the last row at
    or below row 2 with a cell; either is NULL when absent. One scan and one map-side-combined
    aggregation give both.
    """
    golf = golf_roster_cells(cells)
    is_name = (F.col("row_no") == 1) & (F.col("value") == NAME_HEADER)
    return golf.groupBy("book_id").agg(
        F.min(F.when(is_name, F.col("col_no"))).alias("name_col"),
        F.max(F.when(F.col("row_no") >= 2, F.col("row_no"))).alias("last_row"),
    )


def name_columns(cells: DataFrame) -> DataFrame:
    """(book_id, name_col): the first golf column whose row-1 cell is exactly 'Name'."""
    return roster_frame(cells).where(F.col("name_col").isNotNull()).select("book_id", "name_col")


def roster_extent(cells: DataFrame) -> DataFrame:
    """(book_id, last_row): the last golf row at or below row 2 with a cell in columns A..E."""
    return roster_frame(cells).where(F.col("last_row").isNotNull()).select("book_id", "last_row")


def roster_from_sheet(cells: DataFrame) -> DataFrame:
    """Each golf workbook's roster in sheet order: (book_id, row_no, name), duplicates kept.

    Rows run from 2 to the last used row, gaps included; a gap's name is ''.
    """
    frame = roster_frame(cells).where(
        F.col("name_col").isNotNull() & F.col("last_row").isNotNull()
    )
    rows = frame.select(
        "book_id", "name_col", F.explode(F.sequence(F.lit(2), F.col("last_row"))).alias("row_no")
    )
    name_cells = golf_roster_cells(cells).select(
        "book_id", "row_no", F.col("col_no").alias("name_col"), "value"
    )
    named = rows.join(name_cells, ["book_id", "row_no", "name_col"], "left")
    return named.select(
        "book_id", F.col("row_no").cast("int"), F.coalesce("value", F.lit("")).alias("name")
    )


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------


def range_read_sql(region: str) -> str:
    return f"""
WITH reg AS (SELECT DISTINCT tab, r0, c0, r1, c1 FROM sheet_layouts WHERE region = '{region}'),
inside AS (
  SELECT c.book_id, c.tab, c.row_no, c.col_no, c.value, reg.r0, reg.c0
  FROM sheet_cells c JOIN reg ON c.tab = reg.tab
  WHERE c.row_no >= reg.r0 AND (reg.r1 IS NULL OR c.row_no <= reg.r1)
    AND c.col_no BETWEEN reg.c0 AND reg.c1),
byrow AS (
  SELECT book_id, tab, row_no, r0, c0, max(col_no) FILTER (WHERE value <> '') AS last_col,
         list({{'col_no': col_no, 'value': value}}) AS cs
  FROM inside GROUP BY book_id, tab, row_no, r0, c0)
SELECT book_id, tab, CAST(row_no - r0 AS INTEGER) AS row_idx,
       coalesce(list_transform(generate_series(c0, last_col),
                               lambda x: coalesce(list_filter(cs, lambda s: s.col_no = x)[1].value, '')),
                []) AS vals
FROM byrow"""


RANGE_READ_SQL = range_read_sql("standings")
LINEUP_RANGE_READ_SQL = range_read_sql("lineups")

STANDINGS_TABLE_SQL = """
WITH lay AS (SELECT DISTINCT tab, region, r0, c0, r1, c1 FROM sheet_layouts),
hdr AS (SELECT c.book_id, c.tab, c.col_no, c.value AS header FROM sheet_cells c
        JOIN lay ON lay.region = 'header' AND lay.tab = c.tab
        WHERE c.row_no BETWEEN lay.r0 AND lay.r1 AND c.col_no BETWEEN lay.c0 AND lay.c1),
body AS (SELECT c.* FROM sheet_cells c
         JOIN lay ON lay.region = 'standings' AND lay.tab = c.tab
         WHERE c.row_no >= lay.r0 AND (lay.r1 IS NULL OR c.row_no <= lay.r1)
           AND c.col_no BETWEEN lay.c0 AND lay.c1)
SELECT b.book_id, b.tab, b.row_no, b.col_no, h.header, b.value
FROM body b JOIN hdr h ON b.book_id = h.book_id AND b.tab = h.tab AND b.col_no = h.col_no"""

ROSTER_FROM_SHEET_SQL = """
WITH golf AS (SELECT * FROM sheet_cells WHERE tab = 'GOLF' AND col_no BETWEEN 1 AND 5),
namecol AS (SELECT book_id, min(col_no) AS name_col FROM golf
            WHERE row_no = 1 AND value = 'Name' GROUP BY book_id),
extent AS (SELECT book_id, max(row_no) AS last_row FROM golf WHERE row_no >= 2 GROUP BY book_id),
frame AS (SELECT n.book_id, n.name_col, unnest(generate_series(2, e.last_row)) AS row_no
          FROM namecol n JOIN extent e USING (book_id))
SELECT f.book_id, CAST(f.row_no AS INTEGER) AS row_no, coalesce(g.value, '') AS name
FROM frame f LEFT JOIN golf g
  ON g.book_id = f.book_id AND g.row_no = f.row_no AND g.col_no = f.name_col"""
