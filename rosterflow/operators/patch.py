"""Writing to workbook cells: block writes, region clears, and merging patches into the cells table.

Write rules for every element written to a cell: NULL leaves the cell, '' deletes it, any other
text replaces it; cells outside a block are untouched. A patch is a DataFrame of
``(book_id, tab, row_no, col_no, value, ord)`` where ``ord`` is an orderable column (later wins).
``merge_patch`` picks each written cell's latest value from the patch alone (a map-side-combined
aggregation, so many writes to one cell never meet in one task), then replaces those cells in the
stored table with an anti-join that shuffles no stored cells when the patch is small, and otherwise
only those in columns that it writes to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.session import is_small, materialize
from rosterflow.sources.cells import in_region

CELL_KEY = ["book_id", "tab", "row_no", "col_no"]
CELL_COLUMNS = CELL_KEY + ["value"]


def cells_patch(df: DataFrame, ord_col: Column) -> DataFrame:
    """Normalize written cells to the patch shape; NULL values (leave the cell) are dropped."""
    return df.where(F.col("value").isNotNull()).select(
        F.col("book_id").cast("bigint"),
        "tab",
        F.col("row_no").cast("int"),
        F.col("col_no").cast("int"),
        "value",
        ord_col.alias("ord"),
    )


def patch_winners(patch: DataFrame) -> DataFrame:
    """The winning write of every cell a patch touches, one row per cell ('' for a deletion).

    Only the patch is shuffled here; many writes to one cell are combined map-side.
    """
    return patch.groupBy(*CELL_KEY).agg(F.max_by("value", "ord").alias("value"))


def merge_patch(cells: DataFrame, patch: DataFrame) -> DataFrame:
    """The cells table after applying ``patch`` (later ``ord`` wins per cell).

    The winners are computed from the patch alone and stored once. Stored cells the patch
    touches are dropped, and the non-empty winners are added. Untouched cells stay byte for byte.
    """
    winners = materialize(patch_winners(patch))
    kept = _cells_without(cells.select(*CELL_COLUMNS), winners.select(*CELL_KEY))
    return kept.unionByName(winners.where(F.col("value") != ""))


def _cells_without(cells: DataFrame, touched: DataFrame) -> DataFrame:
    """``cells`` without those whose key is in ``touched``, a stored table.

    When ``touched`` measures under the broadcast threshold it is broadcast. A larger one needs a
    sort-merge join, but it only writes to some columns of some tabs, so cells in all other columns
    are kept without being shuffled.
    """
    if is_small(touched):
        return cells.join(F.broadcast(touched), CELL_KEY, "left_anti")
    columns = materialize(touched.select("tab", "col_no").distinct())
    if not is_small(columns):
        return cells.join(touched, CELL_KEY, "left_anti")
    elsewhere = cells.join(F.broadcast(columns), ["tab", "col_no"], "left_anti")
    near = cells.join(F.broadcast(columns), ["tab", "col_no"], "left_semi")
    return elsewhere.unionByName(near.join(touched, CELL_KEY, "left_anti")).select(*cells.columns)


def column_cells(rows: DataFrame, first_col: Column | int, start_row: Column | int) -> DataFrame:
    """Cells of any values written to adjacent columns from a start row down.

    ``rows`` has ``book_id``, ``tab``, ``row_idx`` (0 is the start row) and ``vals``, an array with one
    text for each column from ``first_col``. The corner may be a column of ``rows``.
    """
    col, row = (x if isinstance(x, Column) else F.lit(x) for x in (first_col, start_row))
    cells = rows.select(
        "book_id", "tab", (row + F.col("row_idx")).alias("row_no"), col.alias("_first"),
        F.posexplode("vals").alias("_k", "value"),
    )
    return cells.select("book_id", "tab", "row_no", (F.col("_first") + F.col("_k")).alias("col_no"), "value")


def block_elements(blocks: DataFrame, layouts: DataFrame) -> DataFrame:
    """Block rows placed in their regions and exploded to one row per non-NULL element."""
    placed = blocks.join(layouts, ["tab", "region"])
    elems = placed.select(
        "write_id",
        "written_at",
        "book_id",
        "tab",
        "region",
        "r0",
        "c0",
        "r1",
        "c1",
        "row_idx",
        F.posexplode("vals").alias("j", "value"),
    ).where(F.col("value").isNotNull())
    return elems.withColumn("row_no", F.col("r0") + F.col("row_idx")).withColumn(
        "col_no", F.col("c0") + F.col("j")
    )


def _row_overflows() -> Column:
    """Whether a placed block row has a non-NULL element outside its closed region."""
    row_no = F.col("r0") + F.col("row_idx")
    row_out = F.col("r1").isNotNull() & (row_no > F.col("r1"))
    bad = F.filter(
        "vals",
        lambda x, j: x.isNotNull() & (row_out | (F.col("c0") + j > F.col("c1"))),
    )
    return F.size(bad) > 0


def write_overflow_check(blocks: DataFrame, layouts: DataFrame) -> DataFrame:
    """Rejected writes: 'no_region' when the tab lacks the region, else 'overflow'."""
    placed = blocks.join(layouts, ["tab", "region"], "left")
    per_write = placed.groupBy("write_id", "book_id", "tab", "region").agg(
        F.bool_or(F.col("r0").isNull()).alias("no_region"),
        F.bool_or(F.coalesce(_row_overflows(), F.lit(False))).alias("overflow"),
    )
    reason = F.when(F.col("no_region"), "no_region").when(F.col("overflow"), "overflow")
    return per_write.select(
        "write_id", "book_id", "tab", "region", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def accepted_blocks(blocks: DataFrame, layouts: DataFrame) -> DataFrame:
    rejected = write_overflow_check(blocks, layouts).select("write_id")
    return blocks.join(rejected, "write_id", "left_anti")


def apply_block_writes(cells: DataFrame, blocks: DataFrame, layouts: DataFrame) -> DataFrame:
    """Apply block writes in order of (written_at, write_id), rejecting whole any write that
    names a missing region or spills outside a closed one."""
    elems = block_elements(accepted_blocks(blocks, layouts), layouts)
    patch = cells_patch(elems, F.struct("written_at", "write_id"))
    return merge_patch(cells, patch)


def write_audit(blocks: DataFrame, layouts: DataFrame) -> DataFrame:
    """Cells set or cleared per (book_id, tab, region) by accepted writes, and their count."""
    accepted = accepted_blocks(blocks, layouts)
    per_write = accepted.groupBy("write_id", "book_id", "tab", "region").agg(
        F.sum(F.size(F.filter("vals", lambda x: x.isNotNull()))).alias("cells")
    )
    return per_write.groupBy("book_id", "tab", "region").agg(
        F.count("*").alias("writes"), F.sum("cells").cast("bigint").alias("cells")
    )


def skip_empty_update(blocks: DataFrame) -> DataFrame:
    """Every write with whether it is empty (no non-NULL element in any row)."""
    return blocks.groupBy("write_id", "book_id", "tab", "region").agg(
        F.bool_and(F.size(F.filter("vals", lambda x: x.isNotNull())) == 0).alias("empty")
    )


def range_clear(cells: DataFrame, layouts: DataFrame, region: str) -> DataFrame:
    """Cells without those inside ``region`` of every tab that has it."""
    bounds = layouts.where(F.col("region") == region).select(
        F.col("tab").alias("_tab"), "r0", "c0", "r1", "c1"
    )
    cond = (F.col("tab") == F.col("_tab")) & in_region(F.col("row_no"), F.col("col_no"))
    return cells.join(bounds, cond, "left_anti")


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------
# The views are the stored tables under their own names. Each constant states the same result as
# the operator above it, independently, for comparison in tests.

LAYOUTS_SQL = "SELECT DISTINCT tab, region, r0, c0, r1, c1 FROM sheet_layouts"


def merged_cells_sql(patch_sql: str) -> str:
    """Cells after a patch given as SQL with columns (book_id, tab, row_no, col_no, value, o1, o2);
    the greatest (o1, o2) wins per cell, '' deletes, stored cells are otherwise kept."""
    return f"""
WITH patch AS ({patch_sql}),
win AS (
  SELECT book_id, tab, row_no, col_no, value FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id, tab, row_no, col_no ORDER BY o1 DESC, o2 DESC) AS rn
    FROM patch WHERE value IS NOT NULL) WHERE rn = 1)
SELECT coalesce(w.book_id, c.book_id) AS book_id, coalesce(w.tab, c.tab) AS tab,
       CAST(coalesce(w.row_no, c.row_no) AS INTEGER) AS row_no,
       CAST(coalesce(w.col_no, c.col_no) AS INTEGER) AS col_no,
       CASE WHEN w.book_id IS NOT NULL THEN w.value ELSE c.value END AS value
FROM sheet_cells c FULL OUTER JOIN win w
  ON c.book_id = w.book_id AND c.tab = w.tab AND c.row_no = w.row_no AND c.col_no = w.col_no
WHERE w.book_id IS NULL OR w.value <> ''
"""


def _block_elements_sql(region_filter: str = "TRUE") -> str:
    return f"""
WITH lay AS ({LAYOUTS_SQL}),
w AS (SELECT DISTINCT write_id, row_idx, book_id, tab, region, written_at, vals FROM cell_writes
      WHERE {region_filter}),
placed AS (SELECT w.*, lay.r0, lay.c0, lay.r1, lay.c1 FROM w LEFT JOIN lay USING (tab, region)),
el AS (SELECT *, vals[j] AS value, r0 + row_idx AS row_no, c0 + j - 1 AS col_no
       FROM (SELECT *, unnest(generate_series(1, len(vals))) AS j FROM placed)),
rejected AS (
  SELECT write_id, book_id, tab, region,
         CASE WHEN bool_or(r0 IS NULL) THEN 'no_region' ELSE 'overflow' END AS reason
  FROM (SELECT write_id, book_id, tab, region, r0, FALSE AS bad FROM placed
        UNION ALL
        SELECT write_id, book_id, tab, region, r0,
               value IS NOT NULL AND (col_no > c1 OR (r1 IS NOT NULL AND row_no > r1)) AS bad
        FROM el WHERE r0 IS NOT NULL)
  GROUP BY write_id, book_id, tab, region
  HAVING bool_or(r0 IS NULL) OR bool_or(bad))
"""


def block_write_sql(region_filter: str = "TRUE") -> str:
    """Cells after applying the accepted block writes of cell_writes."""
    patch_sql = f"""{_block_elements_sql(region_filter)}
SELECT book_id, tab, row_no, col_no, value, written_at AS o1, write_id AS o2 FROM el
WHERE value IS NOT NULL AND write_id NOT IN (SELECT write_id FROM rejected)"""
    return merged_cells_sql(patch_sql)


CELL_WRITE_APPLY_SQL = block_write_sql()
WRITE_PLAYERS_SQL = block_write_sql("region = 'standings'")
NON_CASHING_WRITE_SQL = block_write_sql("region = 'non_cashing'")
TRAIN_WRITE_SQL = block_write_sql("region = 'train'")

WRITE_OVERFLOW_CHECK_SQL = f"""{_block_elements_sql()}
SELECT write_id, book_id, tab, region, reason FROM rejected"""

WRITE_AUDIT_SQL = f"""{_block_elements_sql()}
SELECT book_id, tab, region, count(DISTINCT write_id) AS writes,
       CAST(sum(len(list_filter(vals, lambda x: x IS NOT NULL))) AS BIGINT) AS cells
FROM (SELECT DISTINCT write_id, row_idx, book_id, tab, region, vals FROM cell_writes)
WHERE write_id NOT IN (SELECT write_id FROM rejected)
GROUP BY book_id, tab, region"""

SKIP_EMPTY_UPDATE_SQL = """
SELECT write_id, book_id, tab, region,
       bool_and(len(list_filter(vals, lambda x: x IS NOT NULL)) = 0) AS empty
FROM (SELECT DISTINCT write_id, row_idx, book_id, tab, region, vals FROM cell_writes)
GROUP BY write_id, book_id, tab, region"""


def range_clear_sql(region: str) -> str:
    return f"""
WITH reg AS (SELECT DISTINCT tab, r0, c0, r1, c1 FROM sheet_layouts WHERE region = '{region}')
SELECT * FROM sheet_cells c
WHERE NOT EXISTS (SELECT 1 FROM reg WHERE reg.tab = c.tab AND c.row_no >= reg.r0
                  AND (reg.r1 IS NULL OR c.row_no <= reg.r1) AND c.col_no BETWEEN reg.c0 AND reg.c1)"""


RANGE_CLEAR_SQL = range_clear_sql("standings")
CLEAR_STANDINGS_SQL = range_clear_sql("standings")
CLEAR_LINEUPS_SQL = range_clear_sql("lineups")
