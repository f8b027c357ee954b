"""Live refresh of golf workbooks from their tournaments' current pages.

For every workbook that passes validation, roster row r gets the four live stats at (r, F..I) and
the current cut line goes to L4:N (value in L, percent in N, M untouched). The stat and cut
patches never overlap, so the merge is one union-and-aggregate over the cells table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators import patch as P
from rosterflow.operators import roster as R
from rosterflow.session import broadcast_if_small, materialize
from rosterflow.sources import cells as cellsrc
from rosterflow.sources import pages

LIVE_STATS_COL = 6  # F
CUTLINE_ROW, CUTLINE_VALUE_COL, CUTLINE_PERCENT_COL = 4, 12, 14  # L4 and N4


class RefreshInputs:
    """The shared pieces of a refresh: parsed pages, current pages, board and roster matches.

    ``current`` holds the current pages of ``parsed`` where they are stored apart from the others.
    """

    def __init__(self, parsed, aliases, workbooks, cells, tabs=None, current=None):
        self.parsed = parsed
        self.current = parsed if current is None else current
        self.page_keys = pages.current_page_keys(self.current)
        self.board = R.current_board(self.current, aliases)
        self.cells = cells
        self.workbooks = workbooks
        self.tabs = tabs
        self.standings = R.roster_standings(cells, workbooks, self.board, self.page_keys)

    @cached_property
    def rejected_books(self) -> DataFrame:
        """Workbooks that fail validation, with the reason; computed once per refresh."""
        return materialize(
            R.workbook_validation(self.workbooks, self.tabs, self.cells, self.page_keys)
        )

    def valid_books(self) -> DataFrame:
        rejected = self.rejected_books.select("book_id")
        return self.workbooks.select("book_id", "event_id").join(rejected, "book_id", "left_anti")


def stat_cells(standings: DataFrame, first_col: int = LIVE_STATS_COL, width: int = 4) -> DataFrame:
    """Roster stats as GOLF cells: element k of a row's stats at (row_no, first_col + k)."""
    vals = F.slice(F.array(*R.STATS4), 1, width)
    return standings.select(
        "book_id",
        F.lit("GOLF").alias("tab"),
        "row_no",
        F.posexplode(vals).alias("k", "value"),
    ).select("book_id", "tab", "row_no", (F.lit(first_col) + F.col("k")).alias("col_no"), "value")


def cut_cells(cuts: DataFrame, books: DataFrame) -> DataFrame:
    """Current cut rows of each workbook's event as GOLF cells in L and N from row 4."""
    rows = cuts.join(books.select("book_id", "event_id"), "event_id")
    row_no = F.lit(CUTLINE_ROW) + F.col("cut_pos")
    pairs = F.array(
        F.struct(F.lit(CUTLINE_VALUE_COL).alias("col_no"), F.col("cut_value").alias("value")),
        F.struct(F.lit(CUTLINE_PERCENT_COL).alias("col_no"), F.col("cut_percent").alias("value")),
    )
    return rows.select(
        "book_id", F.lit("GOLF").alias("tab"), row_no.alias("row_no"), F.explode(pairs).alias("c")
    ).select("book_id", "tab", "row_no", "c.col_no", "c.value")


def live_refresh_patch(inputs: RefreshInputs) -> DataFrame:
    books = inputs.valid_books()
    standings = inputs.standings.join(books.select("book_id"), "book_id", "left_semi")
    cuts = pages.cutline_rows(pages.current_pages(inputs.current))
    written = stat_cells(standings).unionByName(cut_cells(cuts, books))
    return P.cells_patch(written, F.lit(0))


def live_refresh(inputs: RefreshInputs) -> DataFrame:
    """The whole cells table after the live refresh of every valid golf workbook."""
    return P.merge_patch(inputs.cells, live_refresh_patch(inputs))


def write_columns(inputs: RefreshInputs, first_col: int = LIVE_STATS_COL, width: int = 4):
    """Write ``width`` stat columns from ``first_col`` for every enriched roster row."""
    return P.merge_patch(
        inputs.cells, P.cells_patch(stat_cells(inputs.standings, first_col, width), F.lit(0))
    )


def refresh_diff(inputs: RefreshInputs) -> DataFrame:
    """Cells that a live refresh changes, with old and new value (NULL when absent or deleted).

    Only cells that the refresh writes can differ, so its writes are joined with the stored cells.
    """
    new = P.patch_winners(live_refresh_patch(inputs)).withColumnRenamed("value", "new_value")
    old = inputs.cells.select(*P.CELL_KEY, F.col("value").alias("old_value"))
    both = new.join(old, P.CELL_KEY, "left").select(
        *P.CELL_KEY, "old_value", F.when(F.col("new_value") != "", F.col("new_value")).alias("new_value")
    )
    return both.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def staged(patch_df: DataFrame, stage: int) -> DataFrame:
    """Rank a patch behind later stages: a later stage wins on a shared cell."""
    return patch_df.withColumn("ord", F.struct(F.lit(stage).alias("stage"), F.col("ord").alias("o")))


def full_refresh_patch(inputs: RefreshInputs, contest_patch: DataFrame, lineup_patch: DataFrame):
    """Live stats and cut lines, then contest headers, then lineup reports, as one patch."""
    stats = live_refresh_patch(inputs).withColumn("ord", F.lit(0).cast("long"))
    heads = contest_patch.withColumn("ord", F.lit(0).cast("long"))
    cards = lineup_patch.withColumn("ord", F.lit(0).cast("long"))
    return staged(stats, 1).unionByName(staged(heads, 2)).unionByName(staged(cards, 3))


#: The regions that each stage of a full refresh writes to; those of one stage don't overlap.
STAGE_REGIONS = {1: ["live_stats", "cutline"], 2: ["contest", "min_cash", "last_updated"], 3: ["lineups"]}


def patch_audit(patch_df: DataFrame, layouts: DataFrame) -> DataFrame:
    """Written cells per (book_id, tab, region), each counted for the region of its last write.

    Cells outside the regions of their stage count under region NULL.
    """
    winners = patch_df.groupBy(*P.CELL_KEY).agg(F.max("ord.stage").alias("stage"))
    stage_of = F.create_map(*[F.lit(x) for n, names in STAGE_REGIONS.items() for r in names for x in (r, n)])
    bounds = layouts.select(F.col("tab").alias("_tab"), "region", "r0", "c0", "r1", "c1").distinct()
    inside = (
        (F.col("tab") == F.col("_tab"))
        & (stage_of[F.col("region")] == F.col("stage"))
        & cellsrc.in_region(F.col("row_no"), F.col("col_no"))
    )
    tagged = winners.join(bounds, inside, "left")
    return tagged.groupBy("book_id", "tab", "region").agg(F.count("*").alias("cells"))


def stale_cells(inputs: RefreshInputs, layouts: DataFrame) -> DataFrame:
    """Cells of refreshed golf workbooks that a refresh leaves in place although they no longer
    belong to the current data: live stats (F:I) below the last roster row, and cut-line values
    and percents (L and N) below the current page's cut rows (all of them when the page has no
    usable cut line). Clearing these before writing keeps a shorter block from leaving stale rows.
    Cells of the lineup region, which the cut-line columns run into, are lineup cards and never stale.
    """
    books = inputs.valid_books()
    cut_rows = pages.current_pages(inputs.current).select(
        "event_id",
        F.when(F.col("cut_reason").isNull(), F.size("cuts")).otherwise(F.lit(0)).alias("n_cuts"),
    )
    frames = (
        books.join(cellsrc.roster_extent(inputs.cells), "book_id")
        .join(cut_rows, "event_id", "left")
        .select("book_id", "last_row", F.coalesce("n_cuts", F.lit(0)).alias("n_cuts"))
    )
    stat_cols = list(range(LIVE_STATS_COL, LIVE_STATS_COL + 4))
    cut_cols = [CUTLINE_VALUE_COL, CUTLINE_PERCENT_COL]
    golf = inputs.cells.where(
        (F.col("tab") == cellsrc.GOLF_TAB) & F.col("col_no").isin(*stat_cols, *cut_cols)
    )
    lineups = cellsrc.region_bounds(layouts, "lineups").distinct()
    cards = (golf["tab"] == lineups["tab"]) & cellsrc.in_region(F.col("row_no"), F.col("col_no"))
    placed = golf.join(broadcast_if_small(lineups), cards, "left_anti").join(frames, "book_id")
    region = (
        F.when(F.col("col_no").isin(*stat_cols) & (F.col("row_no") > F.col("last_row")), "live_stats")
        .when(
            F.col("col_no").isin(*cut_cols) & (F.col("row_no") >= CUTLINE_ROW + F.col("n_cuts")),
            "cutline",
        )
    )
    return placed.select(*P.CELL_KEY, region.alias("region"), "value").where(
        F.col("region").isNotNull()
    )
