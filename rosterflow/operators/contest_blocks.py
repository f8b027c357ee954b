"""Blocks of a workbook tab that follow from its contest's entries.

Standings, ownership, shared lineups and the players outside the money are each worked out from the
contest's entry slots (one row per entry and slot) and take the place of whatever their part of
the tab held before. A contest is a workbook tab, and its largest groups are combined before they
are shuffled: counts per player or lineup, then the few best of each tab.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions import names
from rosterflow.functions.text import cell_number, share_text, value_text
from rosterflow.operators.contests import latest_contests
from rosterflow.operators.ordinals import group_row_numbers
from rosterflow.operators.patch import CELL_COLUMNS, column_cells
from rosterflow.session import broadcast_if_small, materialize
from rosterflow.sources.cells import GOLF_TAB, NAME_HEADER, first_headers, in_region, region_bounds

CONTEST = ["book_id", "tab"]
BOUNDS = ["r0", "c0", "r1", "c1"]
#: Rows of the train block (shared lineups) and of the non-cashing block.
TRAINS, NON_CASHING = 8, 14
#: The ownership column: J on the golf tab, whose column I holds live stats, else I.
OWNERSHIP_COL, GOLF_OWNERSHIP_COL = 9, 10


def replace_frames(cells: DataFrame, frames: DataFrame, written: DataFrame) -> DataFrame:
    """The cells table with the content of each tab's frame replaced by ``written``.

    ``frames`` has one rectangle per tab (``book_id``, ``tab``, ``r0``, ``c0``, ``r1``, ``c1``; a NULL
    ``r1`` is open at the bottom) and ``written`` cells inside them. NULL and '' write no cell.
    """
    bounds = materialize(frames.select(F.col("book_id").alias("_book"), F.col("tab").alias("_tab"), *BOUNDS))
    inside = (
        (F.col("book_id") == F.col("_book"))
        & (F.col("tab") == F.col("_tab"))
        & in_region(F.col("row_no"), F.col("col_no"))
    )
    kept = cells.select(*CELL_COLUMNS).join(broadcast_if_small(bounds), inside, "left_anti")
    new = written.where("value != ''").select(
        "book_id", "tab", F.col("row_no").cast("int"), F.col("col_no").cast("int"), "value"
    )
    return kept.unionByName(new)


def contest_frames(slots: DataFrame, layouts: DataFrame, region: str) -> DataFrame:
    """The bounds of ``region`` on every tab that has it and a contest with entries."""
    return slots.select(*CONTEST).distinct().join(region_bounds(layouts, region), "tab").select(*CONTEST, *BOUNDS)


class TrainBlocks:
    """The lineups that most entries of each contest share, one per row of the tab's train region.

    A lineup is an entry's players in code-point order, whatever their slots. A row holds the number
    of entries, their best rank and the players. Ties go to the better rank, then the lower entry.
    """

    def __init__(self, slots: DataFrame, layouts: DataFrame):
        entries = slots.groupBy(*CONTEST, "entry_id").agg(
            F.min("entry_rank").alias("rank"), F.sort_array(F.collect_list("player")).alias("players")
        )
        shared = entries.groupBy(*CONTEST, "players").agg(
            F.count("*").alias("n"), F.min("rank").alias("rank"), F.min("entry_id").alias("first_entry")
        )
        best = Window.partitionBy(*CONTEST).orderBy(F.desc("n"), "rank", "first_entry")
        top = shared.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= TRAINS)
        vals = F.concat(F.array(F.col("n").cast("string"), F.col("rank").cast("string")), F.col("players"))
        placed = top.join(region_bounds(layouts, "train"), "tab")
        self.rows = materialize(
            placed.select(*CONTEST, *BOUNDS, (F.col("nth") - 1).alias("row_idx"), vals.alias("vals"))
        )

    def quarantine(self) -> DataFrame:
        """Tabs with a lineup too long for the region."""
        wide = self.rows.where(F.size("vals") > F.col("c1") - F.col("c0") + 1)
        return wide.select(*CONTEST).distinct().withColumn("reason", F.lit("overflow"))

    def write(self, cells: DataFrame) -> DataFrame:
        """The cells table with the train region of every other tab rebuilt."""
        rows = self.rows.join(self.quarantine(), CONTEST, "left_anti")
        written = column_cells(rows, F.col("c0"), F.col("r0"))
        return replace_frames(cells, rows.select(*CONTEST, *BOUNDS).distinct(), written)


def non_cashing_write(cells: DataFrame, slots: DataFrame, contests: DataFrame, layouts: DataFrame) -> DataFrame:
    """Write the players that most entries outside the money hold, with their share of those entries.

    Contests without a known number of paid positions, or without entries below it, are left as they are.
    """
    paid = latest_contests(contests).where("positions_paid IS NOT NULL").select(*CONTEST, "positions_paid")
    holders = slots.select(*CONTEST, "entry_id", "entry_rank", "player").distinct()
    losing = holders.join(paid, CONTEST).where("entry_rank > positions_paid")
    totals = losing.groupBy(*CONTEST).agg(F.count_distinct("entry_id").alias("total"))
    counts = losing.groupBy(*CONTEST, "player").agg(F.count("*").alias("n"))
    best = Window.partitionBy(*CONTEST).orderBy(F.desc("n"), "player")
    top = counts.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= NON_CASHING)
    rows = materialize(
        top.join(totals, CONTEST)
        .join(region_bounds(layouts, "non_cashing"), "tab")
        .select(*CONTEST, *BOUNDS, (F.col("nth") - 1).alias("row_idx"),
                F.array("player", share_text(F.col("n"), F.col("total"))).alias("vals"))
    )
    written = column_cells(rows, F.col("c0"), F.col("r0"))
    return replace_frames(cells, rows.select(*CONTEST, *BOUNDS).distinct(), written)


def ownership_write(cells: DataFrame, slots: DataFrame, layouts: DataFrame) -> DataFrame:
    """Write the share of entries that hold each listed player into the tab's ownership column.

    Names are the cells below the tab's first header 'Name'. Names and players match whatever their
    case and hyphens. Below row 1 the column holds nothing else afterwards.
    """
    holders = slots.select(*CONTEST, "entry_id", names.roster_key(F.col("player")).alias("key")).distinct()
    held = holders.groupBy(*CONTEST, "key").agg(F.count("*").alias("n"))
    totals = slots.select(*CONTEST, "entry_id").distinct().groupBy(*CONTEST).agg(F.count("*").alias("total"))
    heads = first_headers(cells, layouts, [NAME_HEADER]).where(F.col(NAME_HEADER).isNotNull())
    column = F.when(F.col("tab") == GOLF_TAB, GOLF_OWNERSHIP_COL).otherwise(OWNERSHIP_COL)
    tabs = materialize(heads.join(totals, CONTEST).withColumn("column", column))
    listed = cells.where("row_no > 1 AND value != ''").join(
        broadcast_if_small(tabs.withColumnRenamed(NAME_HEADER, "col_no")), [*CONTEST, "col_no"]
    )
    rows = listed.withColumn("key", names.roster_key(F.col("value"))).join(held, [*CONTEST, "key"], "left")
    share = share_text(F.coalesce("n", F.lit(0)), F.col("total"))
    rows = rows.select(*CONTEST, "column", F.col("row_no").alias("row_idx"), F.array(share).alias("vals"))
    frames = tabs.select(*CONTEST, F.lit(2).alias("r0"), F.col("column").alias("c0"),
                         F.lit(None).cast("int").alias("r1"), F.col("column").alias("c1"))
    return replace_frames(cells, frames, column_cells(rows, F.col("column"), 0))


def standings_write(cells: DataFrame, slots: DataFrame, layouts: DataFrame) -> DataFrame:
    """Rebuild each contest tab's standings: one row per player, in code-point order from the top.

    Name, salary, points and ownership go under the tab's own headers; a value without a header is
    left out. Where a player's slots differ, the lowest entry's lowest slot counts. Tabs without a
    header 'Name' are left as they are.
    """
    under = {NAME_HEADER: "player", "Salary": "salary", "Pts": "fpts", "Own": "ownership"}
    heads = first_headers(cells, layouts, list(under)).where(F.col(NAME_HEADER).isNotNull())
    frames = materialize(contest_frames(slots, layouts, "standings").join(heads, CONTEST))
    values = [value_text(F.col(c), slots.schema[c].dataType).alias(h) for h, c in under.items()]
    players = slots.groupBy(*CONTEST, "player").agg(
        F.min_by(F.struct(*values), F.struct("entry_id", "slot")).alias("v")
    )
    numbered = group_row_numbers(players, CONTEST, ["player"], "row_idx")
    placed = F.array(*[F.struct(F.col(h).alias("col_no"), F.col(f"v.{h}").alias("value")) for h in under])
    written = numbered.join(frames, CONTEST).select(
        *CONTEST, (F.col("r0") + F.col("row_idx")).alias("row_no"), F.explode(placed).alias("c")
    )
    written = written.where("c.col_no IS NOT NULL").select(*CONTEST, "row_no", "c.col_no", "c.value")
    return replace_frames(cells, frames, written)


def entrant_record(slots: DataFrame, contests: DataFrame) -> DataFrame:
    """Each entrant's contests, entries and cashes, names taken without outer white space and case.

    An entry is judged where its contest's number of paid positions is known, and cashes if ranked
    within it. ``cash_rate`` is NULL without a judged entry. Repeated slots change nothing.
    """
    entries = slots.groupBy(*CONTEST, "entry_id").agg(
        F.min_by(F.struct("entrant", "entry_rank", "tracked"), "slot").alias("e")
    ).select(*CONTEST, F.lower(names.strip_ws(F.col("e.entrant"))).alias("entrant_key"), "e.entry_rank", "e.tracked")
    paid = latest_contests(contests).select(*CONTEST, "positions_paid")
    cashed = F.col("entry_rank") <= F.col("positions_paid")
    per_contest = entries.join(paid, CONTEST, "left").groupBy("entrant_key", *CONTEST).agg(
        F.count("*").alias("entries"), F.count("positions_paid").alias("judged"),
        F.count(F.when(cashed, 1)).alias("cashes"), F.bool_or("tracked").alias("tracked"),
    )
    return per_contest.groupBy("entrant_key").agg(
        F.count("*").alias("contests"), F.sum("entries").alias("entries"), F.sum("judged").alias("judged"),
        F.sum("cashes").alias("cashes"), F.try_divide(F.sum("cashes"), F.sum("judged")).alias("cash_rate"),
        F.bool_or("tracked").alias("tracked"),
    )


def with_live_line(slots: DataFrame, workbooks: DataFrame, board: DataFrame, page_keys: DataFrame) -> DataFrame:
    """Golf slots with their player's line on the current board of the workbook's tournament.

    Adds ``has_page`` (whether there is a current page), ``matched`` and the board's ``place``,
    ``total_score`` and ``perc_make_cut``. Other tabs' slots have no page.
    """
    books = workbooks.join(page_keys.select("event_id"), "event_id", "left_semi").select(
        "book_id", F.lit(GOLF_TAB).alias("tab"), "event_id", F.lit(True).alias("has_page")
    )
    lines = board.select("event_id", "player_key", "place", "total_score", "perc_make_cut",
                         F.lit(True).alias("matched"))
    keyed = slots.join(books, CONTEST, "left").withColumn("player_key", names.roster_key(F.col("player")))
    return keyed.join(lines, ["event_id", "player_key"], "left").drop("event_id", "player_key")


def cut_outlook(golf_slots: DataFrame) -> DataFrame:
    """How many players of each golf entry can be expected to make the cut.

    Takes slots from ``with_live_line``. Chances add up over the players found on the board. A
    chance that isn't written as a percentage counts as none.
    """
    percent = F.when(F.col("perc_make_cut").endswith("%"), cell_number(F.col("perc_make_cut")))
    return golf_slots.where("has_page").groupBy("book_id", "entry_id").agg(
        F.count("*").alias("players"), F.count("matched").alias("found"),
        F.sum(F.coalesce(percent, F.lit(0.0))).alias("expected_through"),
    )
