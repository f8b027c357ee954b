"""Current boards and roster matching.

A workbook tracks one tournament (``workbooks.event_id``). Its golf roster is matched exactly on
keys against the event's current board: the deduplicated rows of its latest usable page. Every
join here is on (event_id, player_key) or book_id; the board side is small per event and the
planner broadcasts it when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions import names
from rosterflow.operators import keys
from rosterflow.sources import cells as cellsrc
from rosterflow.sources import pages

MISS = ["???", "", "", ""]
STATS4 = ["place", "total_score", "thru_hole", "today_score"]


def current_board(parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each event's current leaderboard, one row per (event_id, player_key)."""
    rows = pages.leaderboard_rows(pages.current_pages(parsed))
    return keys.board_dedup(rows, aliases).select(
        "event_id", "snapshot_id", "player_key", "row_pos", *keys.STAT_COLUMNS
    )


def cutline_current(parsed: DataFrame) -> DataFrame:
    """Cut-line candidates of each event's current page (none if that cut block is rejected)."""
    return pages.cutline_rows(pages.current_pages(parsed)).select(
        "event_id", "snapshot_id", "cut_pos", "cut_value", "cut_percent"
    )


def roster_keys(cells: DataFrame) -> DataFrame:
    """Golf rosters with their matching key: (book_id, row_no, name, player_key)."""
    roster = cellsrc.roster_from_sheet(cells)
    return roster.withColumn("player_key", names.roster_key(F.col("name")))


def rosters_with_page(cells: DataFrame, workbooks: DataFrame, page_keys: DataFrame) -> DataFrame:
    """Roster rows of workbooks whose event has a current page, with the event attached."""
    books = workbooks.where(F.col("event_id").isNotNull()).select("book_id", "event_id")
    with_page = books.join(page_keys.select("event_id"), "event_id", "left_semi")
    return roster_keys(cells).join(with_page, "book_id")


def roster_standings(
    cells: DataFrame, workbooks: DataFrame, board: DataFrame, page_keys: DataFrame
) -> DataFrame:
    """Every roster row with its current board line, or the miss marker when unmatched."""
    roster = rosters_with_page(cells, workbooks, page_keys)
    hits = board.select("event_id", "player_key", *STATS4, F.lit(True).alias("matched"))
    joined = roster.join(hits, ["event_id", "player_key"], "left")
    matched = F.coalesce(F.col("matched"), F.lit(False))
    stats = [
        F.when(matched, F.col(c)).otherwise(F.lit(m)).alias(c) for c, m in zip(STATS4, MISS)
    ]
    return joined.select(
        "book_id", "row_no", "name", "player_key", matched.alias("matched"), *stats, "event_id"
    )


def roster_enrich(standings: DataFrame) -> DataFrame:
    """(book_id, row_no, vals): the four live stats to write for each roster row."""
    return standings.select("book_id", "row_no", F.array(*STATS4).alias("vals"))


def roster_unmatched(standings: DataFrame) -> DataFrame:
    return standings.where(~F.col("matched")).select("book_id", "row_no", "player_key")


def roster_match_rate(standings: DataFrame) -> DataFrame:
    agg = standings.groupBy("book_id").agg(
        F.count("*").alias("roster_rows"),
        F.sum(F.col("matched").cast("bigint")).alias("matched"),
    )
    return agg.select(
        "book_id",
        "roster_rows",
        "matched",
        (F.col("roster_rows") - F.col("matched")).alias("missed"),
        (F.col("matched") / F.col("roster_rows")).cast("double").alias("match_rate"),
    )


def empty_roster_check(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Workbooks whose GOLF tab has a Name header but no roster rows."""
    frame = cellsrc.roster_frame(cells)
    empty = frame.where(F.col("name_col").isNotNull() & F.col("last_row").isNull()).select("book_id")
    return workbooks.select("book_id").join(empty, "book_id", "left_semi")


def workbook_validation(
    workbooks: DataFrame, tabs: DataFrame, cells: DataFrame, page_keys: DataFrame
) -> DataFrame:
    """Workbooks whose golf roster cannot be refreshed, with the first failing reason."""
    golf_tab = (
        tabs.where(F.col("title") == cellsrc.GOLF_TAB)
        .select("book_id")
        .distinct()
        .withColumn("has_tab", F.lit(True))
    )
    frame = cellsrc.roster_frame(cells).select(
        "book_id",
        F.col("name_col").isNotNull().alias("has_header"),
        F.col("last_row").isNotNull().alias("has_rows"),
    )
    paged = page_keys.select("event_id", F.lit(True).alias("has_page"))
    w = (
        workbooks.select("book_id", "event_id")
        .join(golf_tab, "book_id", "left")
        .join(frame, "book_id", "left")
        .join(paged, "event_id", "left")
    )
    reason = (
        F.when(F.col("event_id").isNull(), "no_event")
        .when(F.col("has_tab").isNull(), "no_golf_tab")
        .when(~F.coalesce(F.col("has_header"), F.lit(False)), "no_name_header")
        .when(~F.coalesce(F.col("has_rows"), F.lit(False)), "empty_roster")
        .when(F.col("has_page").isNull(), "no_page")
    )
    return w.select("book_id", reason.alias("reason")).where(F.col("reason").isNotNull())


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------

# DuckDB upper-cases 'ß' to 'ẞ' where Spark (like Python) gives 'SS'; the replace aligns them.
ROSTER_KEY_SQL = f"""
WITH roster AS ({cellsrc.ROSTER_FROM_SHEET_SQL})
SELECT book_id, row_no, name, replace(replace(upper(name), 'ẞ', 'SS'), '-', '') AS player_key
FROM roster"""

EMPTY_ROSTER_CHECK_SQL = """
WITH golf AS (SELECT * FROM sheet_cells WHERE tab = 'GOLF' AND col_no BETWEEN 1 AND 5)
SELECT book_id FROM workbooks w
WHERE EXISTS (SELECT 1 FROM golf g WHERE g.book_id = w.book_id AND g.row_no = 1 AND g.value = 'Name')
  AND NOT EXISTS (SELECT 1 FROM golf g WHERE g.book_id = w.book_id AND g.row_no >= 2)"""
