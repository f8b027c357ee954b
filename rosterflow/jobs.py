"""Runnable jobs: each takes a session and the folder holding the tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads only what it needs from
``<folder>/<table>.parquet`` and composes the operators of the package; nothing is collected to
the driver. Jobs that must persist a result (new cells tables, the page archive) write it under
the session's output folder (see ``rosterflow.sources.store``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions import text
from rosterflow.operators import (contest_blocks, contests, form, history, keys, lineups, patch, quality, regions,
                                  roster, shared_players)
from rosterflow.plans import refresh
from rosterflow.session import materialize
from rosterflow.sources import cells as cellsrc
from rosterflow.sources import pages, parsed_pages, store, tables
from rosterflow.streaming import boards as board_stream
from rosterflow.streaming import silences


def _parsed(spark: SparkSession, folder: str, reuse: bool = True) -> DataFrame:
    return pages.distinct_pages(tables.page_snapshots(spark, folder), reuse=reuse)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's current page, parsed; older pages are read only where newer ones are unusable."""
    return pages.newest_usable_pages(tables.page_snapshots(spark, folder))


def _current_inputs(spark: SparkSession, folder: str) -> refresh.RefreshInputs:
    return _refresh_inputs(spark, folder, _current(spark, folder))


def _refresh_inputs(spark: SparkSession, folder: str, parsed: DataFrame | None = None) -> refresh.RefreshInputs:
    """What a refresh reads. Without ``parsed``, pages that an earlier refresh parsed aren't parsed again."""
    current = None
    if parsed is None:
        parsed = parsed_pages.parsed_once(tables.page_snapshots(spark, folder), folder)
        current = pages.current_pages(parsed, stored=True)
    return refresh.RefreshInputs(
        parsed,
        tables.name_aliases(spark, folder),
        tables.workbooks(spark, folder),
        tables.sheet_cells(spark, folder),
        tables.sheet_tabs(spark, folder),
        current,
    )


# ---- pages and boards --------------------------------------------------------------------------


def snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Archive each event's latest fetched page in place of the previous copy, and return it.

    ``store.current_table(spark, "page_archive")`` reads the archive.

    Failed fetches (NULL html) are never archived; they are written to the snapshot quarantine.
    """
    snapshots = tables.page_snapshots(spark, folder)
    store.write_new_table(pages.null_html_quarantine(snapshots), "snapshot_quarantine")
    return store.write_new_table(pages.latest_snapshots(snapshots), "page_archive")


def page_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved page an extractor rejects, per extractor ('leaderboard', 'cutline'), with the
    reason, so one bad page never stops a job.
    """
    return pages.page_quarantine(_parsed(spark, folder, reuse=False))


def leaderboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard rows of every usable saved page in page order: the name attribute and the six
    field texts as written.
    """
    rows = pages.leaderboard_rows(_parsed(spark, folder, reuse=False))
    return rows.drop("fetched_at")


def cutline_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Cut-line candidates of every page with a usable cut block, in page order: cut score and
    probability text.
    """
    return pages.cutline_rows(_parsed(spark, folder, reuse=False))


def cutline_block(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's cut rows as three-cell block rows [value, NULL, percent]; the NULL leaves the
    middle cell untouched when written.
    """
    cuts = pages.cutline_rows(_parsed(spark, folder, reuse=False))
    vals = F.array(F.col("cut_value"), F.lit(None).cast("string"), F.col("cut_percent"))
    return cuts.select("snapshot_id", "cut_pos", vals.alias("vals"))


def _name_steps(spark: SparkSession, folder: str) -> DataFrame:
    rows = pages.leaderboard_rows(_parsed(spark, folder, reuse=False))
    return keys.with_name_steps(rows)


def name_flip(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped 'Last, First' names as 'FIRST LAST', each part stripped of white space and upper-
    cased.
    """
    return _name_steps(spark, folder).select("snapshot_id", "row_pos", "raw_name", "flipped")


def name_strip_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Flipped names without one-word parenthesised course tags and the spaces around them."""
    return _name_steps(spark, folder).select("snapshot_id", "row_pos", "flipped", "stripped")


def name_strip_hyphen(spark: SparkSession, folder: str) -> DataFrame:
    """Tag-stripped names with ASCII hyphens deleted."""
    return _name_steps(spark, folder).select("snapshot_id", "row_pos", "stripped", "dehyphenated")


def alias_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Dehyphenated keys replaced by their alias where the alias table has one, applied once."""
    steps = _name_steps(spark, folder)
    out = keys.resolve_aliases(steps, tables.name_aliases(spark, folder), "dehyphenated", "resolved")
    return out.select("snapshot_id", "row_pos", "dehyphenated", "resolved")


def player_key(spark: SparkSession, folder: str) -> DataFrame:
    """The matching key of every scraped leaderboard name: flip, strip course tags, drop hyphens,
    alias once.
    """
    rows = pages.leaderboard_rows(_parsed(spark, folder, reuse=False))
    out = keys.keyed_rows(rows, tables.name_aliases(spark, folder))
    return out.select("snapshot_id", "row_pos", "raw_name", "player_key")


def board_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One leaderboard row per player key per page; the later row on the page wins."""
    rows = pages.leaderboard_rows(_parsed(spark, folder, reuse=False))
    return keys.board_dedup(rows, tables.name_aliases(spark, folder))


def current_board(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's current leaderboard: the deduplicated, keyed rows of its latest usable page."""
    return roster.current_board(_current(spark, folder), tables.name_aliases(spark, folder))


def cutline_current(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's cut-line candidates from the page that supplies its current board."""
    return roster.cutline_current(_current(spark, folder))


def timestamp_format(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot's fetch time as 'yyyy-MM-dd HH:mm:ss' text, fractions dropped, no zone
    conversion.
    """
    snaps = tables.page_snapshots(spark, folder).select("snapshot_id", "fetched_at")
    distinct = snaps.dropDuplicates(["snapshot_id"])
    return distinct.select("snapshot_id", "fetched_at", text.timestamp_text("fetched_at").alias("text"))


# ---- rosters ------------------------------------------------------------------------------------


def roster_from_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Each golf workbook's roster: the cells under the first 'Name' header of tab GOLF, in sheet
    row order, gaps as ''.
    """
    return cellsrc.roster_from_sheet(tables.sheet_cells(spark, folder))


def roster_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each roster name with its matching key: upper-cased, ASCII hyphens deleted, nothing else."""
    return roster.roster_keys(tables.sheet_cells(spark, folder))


def roster_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Where each rostered golfer stands on the tournament's current board, or the miss marker when
    unmatched.
    """
    return _current_inputs(spark, folder).standings.drop("event_id")


def roster_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """The four live stats (place, total, thru, today) to write for each roster row, or ['???', '',
    '', ''].
    """
    return roster.roster_enrich(_current_inputs(spark, folder).standings)


def roster_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows whose key has no player on their tournament's current board."""
    return roster.roster_unmatched(_current_inputs(spark, folder).standings)


def roster_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per golf workbook: roster rows, how many matched the current board, how many missed, and the
    rate.
    """
    return roster.roster_match_rate(_current_inputs(spark, folder).standings)


def empty_roster_check(spark: SparkSession, folder: str) -> DataFrame:
    """Golf workbooks with a 'Name' header but no roster rows, rejected before any write."""
    return roster.empty_roster_check(
        tables.sheet_cells(spark, folder), tables.workbooks(spark, folder)
    )


def workbook_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks whose golf roster cannot be read or refreshed, with the first failing reason."""
    page_keys = pages.current_page_keys(_current(spark, folder))
    return roster.workbook_validation(
        tables.workbooks(spark, folder),
        tables.sheet_tabs(spark, folder),
        tables.sheet_cells(spark, folder),
        page_keys,
    )


# ---- live refresh -------------------------------------------------------------------------------


def live_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh live stats and cut lines of every valid golf workbook into a new cells table.

    Written next to the new cells: the rejected pages and workbooks with their reasons, and the
    roster rows no board row matched.
    """
    return _stored_refresh(_refresh_inputs(spark, folder))


def _stored_refresh(inputs: refresh.RefreshInputs) -> DataFrame:
    inputs.standings = materialize(inputs.standings)  # read by the miss report and the refresh
    store.write_new_table(pages.page_quarantine(inputs.parsed), "page_quarantine")
    store.write_new_table(inputs.rejected_books, "workbook_quarantine")
    store.write_new_table(roster.roster_unmatched(inputs.standings), "roster_unmatched")
    return store.write_new_table(refresh.live_refresh(inputs), "cells")


def save_pages(spark: SparkSession, folder: str) -> str:
    """Save each event's latest fetched page as a file of its own; the new folder that holds them.

    It takes the place of the previous copy: ``store.newest_version(spark, "page_files")`` names it.
    """
    path = store.new_path(spark, "page_files")
    pages.save_page_files(pages.latest_snapshots(tables.page_snapshots(spark, folder)), path)
    return path


def saved_page_refresh(spark: SparkSession, folder: str, saved: DataFrame, strict: bool = False) -> DataFrame:
    """``live_refresh`` with the pages of ``saved`` (see ``pages.read_saved_pages``), one for each event.

    No older page stands in for a bad one. With ``strict``, a rejected leaderboard or an empty
    roster raises ValueError before anything is written.
    """
    inputs = _refresh_inputs(spark, folder, pages.distinct_pages(saved))
    if strict:
        bad = inputs.parsed.where("board_reason IS NOT NULL").select("event_id", "board_reason").first()
        if bad:
            raise ValueError(f"leaderboard of event {bad.event_id} is rejected: {bad.board_reason}")
        empty = inputs.rejected_books.where("reason = 'empty_roster'").first()
        if empty:
            raise ValueError(f"workbook {empty.book_id} has an empty roster")
    return _stored_refresh(inputs)


def refresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of the live refresh: every cell it would change, with its old and new value."""
    inputs = _current_inputs(spark, folder)
    return refresh.refresh_diff(inputs)


def write_column(spark: SparkSession, folder: str) -> DataFrame:
    """The cells table after writing each roster row's place into column F of tab GOLF."""
    return refresh.write_columns(_current_inputs(spark, folder), refresh.LIVE_STATS_COL, 1)


def write_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The cells table after writing each roster row's four live stats into columns F to I of tab
    GOLF.
    """
    return refresh.write_columns(_current_inputs(spark, folder), refresh.LIVE_STATS_COL, 4)


# ---- cells: reads, clears and block writes -----------------------------------------------------


def range_read(spark: SparkSession, folder: str, region: str = "standings") -> DataFrame:
    """A named region (default: standings) of every tab that has it, as ragged rows of text with ''
    for gaps.
    """
    return cellsrc.range_read(
        tables.sheet_cells(spark, folder), tables.sheet_layouts(spark, folder), region
    )


def lineup_range_read(spark: SparkSession, folder: str) -> DataFrame:
    """The lineup region of every sport tab as ragged rows of text."""
    return range_read(spark, folder, "lineups")


def standings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each tab's standings cells with the text of their column's row-1 header."""
    return cellsrc.standings_table(
        tables.sheet_cells(spark, folder), tables.sheet_layouts(spark, folder)
    )


def range_clear(spark: SparkSession, folder: str, region: str = "standings") -> DataFrame:
    """The cells table without the cells inside a named region (default: standings) of every tab
    that has it.
    """
    return patch.range_clear(
        tables.sheet_cells(spark, folder), tables.sheet_layouts(spark, folder), region
    )


def clear_standings(spark: SparkSession, folder: str) -> DataFrame:
    """The cells table with every sport tab's standings cleared below the header row."""
    return range_clear(spark, folder, "standings")


def clear_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """The cells table with every sport tab's lineup region cleared."""
    return range_clear(spark, folder, "lineups")


def _block_writes(spark: SparkSession, folder: str, region: str | None = None) -> DataFrame:
    blocks = tables.cell_writes(spark, folder)
    if region is not None:
        blocks = blocks.where(F.col("region") == region)
    return patch.apply_block_writes(
        tables.sheet_cells(spark, folder), blocks, tables.sheet_layouts(spark, folder)
    )


def range_write(spark: SparkSession, folder: str) -> DataFrame:
    """The cells table after applying every accepted block write, in write order."""
    return _block_writes(spark, folder)


def cell_write_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the whole write queue and store the result as a new cells table.

    Writes that name a region their tab lacks or spill outside a closed region are rejected
    whole and written, with the reason, to the write quarantine.
    """
    rejected = patch.write_overflow_check(
        tables.cell_writes(spark, folder), tables.sheet_layouts(spark, folder)
    )
    store.write_new_table(rejected, "write_quarantine")
    return store.write_new_table(_block_writes(spark, folder), "cells")


def cell_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every text each cell has held, since when and through which queued write, to see what overwrote what."""
    return history.cell_history(tables.sheet_cells(spark, folder), tables.cell_writes(spark, folder),
                                tables.sheet_layouts(spark, folder))


def write_players(spark: SparkSession, folder: str) -> DataFrame:
    """The cells table after applying the standings block writes from A2 down, without clearing
    first.
    """
    return _block_writes(spark, folder, "standings")


def non_cashing_write(spark: SparkSession, folder: str) -> DataFrame:
    """The cells table after applying the non-cashing block writes (X3:Y16)."""
    return _block_writes(spark, folder, "non_cashing")


def train_write(spark: SparkSession, folder: str) -> DataFrame:
    """The cells table after applying the train block writes (AA3:AM10)."""
    return _block_writes(spark, folder, "train")


def write_overflow_check(spark: SparkSession, folder: str) -> DataFrame:
    """Block writes rejected whole: the tab lacks the region, or a value would land outside a closed
    region.
    """
    return patch.write_overflow_check(
        tables.cell_writes(spark, folder), tables.sheet_layouts(spark, folder)
    )


def write_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook tab and region: accepted writes and the cells they set or clear."""
    return patch.write_audit(tables.cell_writes(spark, folder), tables.sheet_layouts(spark, folder))


def skip_empty_update(spark: SparkSession, folder: str) -> DataFrame:
    """Every block write with whether it is empty (no value to write), so empty updates are skipped.
    """
    return patch.skip_empty_update(tables.cell_writes(spark, folder))


def cell_typing(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell with the numeric value of number-like or percent text next to the text as written.
    """
    c = tables.sheet_cells(spark, folder)
    return c.select(*patch.CELL_COLUMNS, text.cell_number(F.col("value")).alias("number"))



# ---- lineup reports -----------------------------------------------------------------------------


def entrant_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each tab's tracked entrants ordered by lower-cased name, then entry order: their report
    positions.
    """
    entries = lineups.tracked_entries(tables.lineup_slots(spark, folder, tracked_only=True))
    return lineups.entrant_order(entries).select(
        "book_id", "tab", "entry_id", "entry_seq", "entrant", "sort_pos"
    )


def lineup_card_golf(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-column golf cards (title, header, players, footer) of tracked entries on tabs
    containing GOLF.
    """
    return lineups.lineup_cards(tables.lineup_slots(spark, folder, tracked_only=True), golf=True)


def lineup_card_generic(spark: SparkSession, folder: str) -> DataFrame:
    """Six-column position-led cards of tracked entries on every other tab."""
    return lineups.lineup_cards(tables.lineup_slots(spark, folder, tracked_only=True), golf=False)


def lineup_tile(spark: SparkSession, folder: str) -> DataFrame:
    """Each tab's cards placed five high in bands inside its lineup region, one row per written
    cell.
    """
    return lineups.lineup_tile(
        tables.lineup_slots(spark, folder, tracked_only=True), tables.sheet_layouts(spark, folder)
    )


def lineup_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Tabs whose tracked lineups cannot be laid out (unknown sport, card outside the region), with
    the reason.
    """
    return lineups.lineup_quarantine(
        tables.lineup_slots(spark, folder, tracked_only=True), tables.sheet_layouts(spark, folder)
    )


def _lineup_report(spark: SparkSession, folder: str) -> DataFrame:
    return lineups.lineup_report(
        tables.sheet_cells(spark, folder),
        tables.lineup_slots(spark, folder, tracked_only=True),
        tables.sheet_layouts(spark, folder),
    )


def lineup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write every tab's tracked lineups into a new cells table.

    Tabs whose lineups cannot be laid out (unknown sport, a card outside the region) are left
    unchanged and written, with the reason, to the lineup quarantine.
    """
    return _stored_lineups(spark, folder, tables.lineup_slots(spark, folder, tracked_only=True))


def _stored_lineups(spark: SparkSession, folder: str, slots: DataFrame) -> DataFrame:
    laid_out = lineups.LineupLayout(slots, tables.sheet_layouts(spark, folder))
    store.write_new_table(laid_out.quarantine(), "lineup_quarantine")
    merged = patch.merge_patch(tables.sheet_cells(spark, folder), laid_out.report_patch())
    return store.write_new_table(merged, "cells")


def write_lineup_range(spark: SparkSession, folder: str) -> DataFrame:
    """The cells table after writing every tab's tiled lineup block into its lineup region."""
    return _lineup_report(spark, folder)


def player_exposure(spark: SparkSession, folder: str) -> DataFrame:
    # Exposure counts distinct (entry, player) pairs, so copies need no separate removal and
    # only four columns are read.
    """Share of each contest tab's entries that roster each player."""
    return lineups.player_exposure(tables.read_table(spark, folder, "lineup_slots"))


def entrant_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Every contest entry of each tab with its rank, points and gap to the tab's leader."""
    # Entries are deduplicated on entry_id over eight light columns, so the slot-level copy
    # removal of the whole table is not needed.
    return lineups.entrant_standings(tables.read_table(spark, folder, "lineup_slots"))


def entrant_record(spark: SparkSession, folder: str) -> DataFrame:
    """Each entrant's record over all contests: entries, cashes and whether any entry is tracked."""
    return contest_blocks.entrant_record(
        tables.read_table(spark, folder, "lineup_slots"), tables.contest_details(spark, folder)
    )


def lineup_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every contest entry, how many others hold the same lineup or one with one or two players swapped."""
    return shared_players.lineup_near_copies(tables.lineup_slots(spark, folder))


def player_stacks(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of players that at least 5 % of a contest's entries hold together, and how far from chance that is."""
    return shared_players.player_stacks(tables.lineup_slots(spark, folder))


def _with_live_line(spark: SparkSession, folder: str, slots: DataFrame) -> DataFrame:
    parsed = _current(spark, folder)
    board = roster.current_board(parsed, tables.name_aliases(spark, folder))
    keys_ = pages.current_page_keys(parsed)
    return contest_blocks.with_live_line(slots, tables.workbooks(spark, folder), board, keys_)


def lineup_cut_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """How many players of each golf entry can be expected to make the cut, from the current boards."""
    golf = tables.lineup_slots(spark, folder).where(F.col("tab") == cellsrc.GOLF_TAB)
    return contest_blocks.cut_outlook(_with_live_line(spark, folder, golf))


def live_lineup_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """``lineup_report`` with each golfer's current place and score on the golf cards."""
    slots = _with_live_line(spark, folder, tables.lineup_slots(spark, folder, tracked_only=True))
    shown = F.when(F.col("matched"), F.col("place")).when(F.col("has_page"), roster.MISS[0])
    score = F.when(F.col("matched"), F.col("total_score")).when(F.col("has_page"), "")
    slots = slots.withColumn("live_pos", shown).withColumn("live_score", score)
    return _stored_lineups(spark, folder, slots)


def lineup_train_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lineups that most entries of each contest share into the tab's train block.

    Tabs with a lineup too long for the block stay unchanged and go to the train quarantine.
    """
    trains = contest_blocks.TrainBlocks(tables.lineup_slots(spark, folder), tables.sheet_layouts(spark, folder))
    store.write_new_table(trains.quarantine(), "train_quarantine")
    return store.write_new_table(trains.write(tables.sheet_cells(spark, folder)), "cells")


def non_cashing_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the players that entries outside the money hold most into each tab's non-cashing block."""
    written = contest_blocks.non_cashing_write(
        tables.sheet_cells(spark, folder), tables.read_table(spark, folder, "lineup_slots"),
        tables.contest_details(spark, folder), tables.sheet_layouts(spark, folder),
    )
    return store.write_new_table(written, "cells")


def ownership_column_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write each listed player's ownership in the contest next to the names of every sport tab."""
    written = contest_blocks.ownership_write(
        tables.sheet_cells(spark, folder), tables.read_table(spark, folder, "lineup_slots"),
        tables.sheet_layouts(spark, folder),
    )
    return store.write_new_table(written, "cells")


def standings_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every contest tab's standings from its entries, under the tab's own headers."""
    written = contest_blocks.standings_write(
        tables.sheet_cells(spark, folder), tables.read_table(spark, folder, "lineup_slots"),
        tables.sheet_layouts(spark, folder),
    )
    return store.write_new_table(written, "cells")


# ---- contest headers ----------------------------------------------------------------------------


def contest_header_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The cells table after writing each tab's latest contest header: positions paid, name, minimum
    cash, stamp.
    """
    return contests.contest_header_refresh(
        tables.sheet_cells(spark, folder),
        tables.contest_details(spark, folder),
        tables.sheet_layouts(spark, folder),
    )


def stamp_last_updated(spark: SparkSession, folder: str) -> DataFrame:
    """The cells table after stamping L1:N1 of each contest tab with 'Last Updated', '' and the
    update time.
    """
    return contests.stamp_last_updated(
        tables.sheet_cells(spark, folder), tables.contest_details(spark, folder)
    )


def contest_details_write(spark: SparkSession, folder: str) -> DataFrame:
    """The cells table after writing positions paid to X1 and the contest name to Y1 of each contest
    tab.
    """
    return contests.contest_details_write(
        tables.sheet_cells(spark, folder), tables.contest_details(spark, folder)
    )


def min_cash_write(spark: SparkSession, folder: str) -> DataFrame:
    """The cells table after writing each contest's minimum cash, two decimals, to W1."""
    return contests.min_cash_write(
        tables.sheet_cells(spark, folder), tables.contest_details(spark, folder)
    )


# ---- one pass over everything -------------------------------------------------------------------


def full_workbook_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Live stats, cut lines, contest headers and lineup reports merged into the cells once.

    Side tables written next to the new cells: page, workbook and lineup quarantines and the
    count of written cells per workbook tab and region.
    """
    inputs = _refresh_inputs(spark, folder)
    layouts = tables.sheet_layouts(spark, folder)
    slots = tables.lineup_slots(spark, folder, tracked_only=True)
    heads = contests.header_patch(tables.contest_details(spark, folder), layouts)
    laid_out = lineups.LineupLayout(slots, layouts)
    full = refresh.full_refresh_patch(inputs, heads, laid_out.report_patch())
    store.write_new_table(pages.page_quarantine(inputs.parsed), "page_quarantine")
    store.write_new_table(inputs.rejected_books, "workbook_quarantine")
    store.write_new_table(laid_out.quarantine(), "lineup_quarantine")
    written = store.write_new_table(full, "refresh_patch")
    store.write_new_table(refresh.patch_audit(written, layouts), "refresh_audit")
    return store.write_new_table(patch.merge_patch(inputs.cells, written), "cells")


# ---- data quality -------------------------------------------------------------------------------


def board_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Each tournament's current board size before and after deduplication against its entered
    field.
    """
    parsed = _current(spark, folder)
    board = roster.current_board(parsed, tables.name_aliases(spark, folder))
    return quality.board_completeness(tables.tournaments(spark, folder), parsed, board)


def player_board_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's line across all of an event's usable snapshots in fetch order, with the
    previous place.
    """
    return quality.player_board_history(_parsed(spark, folder), tables.name_aliases(spark, folder))


def unmatched_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For each unmatched roster key, the closest current-board keys of its event within edit
    distance 3.
    """
    inputs = _current_inputs(spark, folder)
    unmatched = inputs.standings.where(~F.col("matched")).select(
        "book_id", "row_no", "player_key", "event_id"
    )
    return quality.unmatched_name_suggestions(unmatched, inputs.board)


def roster_name_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Correct roster names that are a letter off a player of the current board, into a new cells table.

    The names that stay unmatched are written next to it.
    """
    inputs = _current_inputs(spark, folder)
    repair = form.RosterNameRepair(inputs.cells, materialize(inputs.standings), materialize(inputs.board))
    store.write_new_table(repair.unmatched(), "roster_unmatched")
    return store.write_new_table(repair.new_cells(), "cells")


def player_season_record(spark: SparkSession, folder: str) -> DataFrame:
    """Each golfer's record over all tournaments, to judge their form when choosing players for a lineup."""
    board = roster.current_board(_current(spark, folder), tables.name_aliases(spark, folder))
    return form.player_season_record(board, tables.tournaments(spark, folder))


def cut_chance_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """The live model's chances of making the cut against what happened, in bands of ten percentage points."""
    return form.cut_chance_calibration(_parsed(spark, folder), tables.name_aliases(spark, folder))


def workbook_event_match(spark: SparkSession, folder: str) -> DataFrame:
    """The tournament whose players fit each golf workbook's roster best, to link workbooks and catch wrong links."""
    return form.workbook_event_match(tables.sheet_cells(spark, folder), tables.workbooks(spark, folder),
                                     _parsed(spark, folder), tables.name_aliases(spark, folder))


def alias_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each alias followed to the end of its chain, flagging chains longer than one step and cycles.
    """
    return quality.alias_chain_audit(tables.name_aliases(spark, folder))


def unmatched_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct unmatched roster keys per tour and overall (tour NULL)."""
    inputs = _current_inputs(spark, folder)
    return quality.unmatched_keys_approx(
        roster.roster_unmatched(inputs.standings),
        inputs.workbooks,
        tables.tournaments(spark, folder),
    )


def cutline_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each event's cut-line candidates and their chances move from snapshot to snapshot."""
    return quality.cutline_history(_parsed(spark, folder))


def stale_live_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cells a live refresh leaves stale: stats below the roster, cut rows below the cut line."""
    return refresh.stale_cells(_current_inputs(spark, folder), tables.sheet_layouts(spark, folder))


# ---- streaming ----------------------------------------------------------------------------------


def live_board_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the page stream over snapshots not yet seen, then return every event's current board."""
    source = f"{folder.rstrip('/')}/page_snapshots.parquet"
    root = board_stream.run_page_stream(spark, source, "live_board")
    current = board_stream.current_parsed_pages(spark, root)
    return roster.current_board(current, tables.name_aliases(spark, folder))


def silent_events(spark: SparkSession, folder: str) -> DataFrame:
    """When a running tournament's live page stopped coming for more than 12 hours, from the stream of saved pages."""
    return silences.watch_pages(spark, f"{folder.rstrip('/')}/page_snapshots.parquet", tables.tournaments(spark, folder))


def live_refresh_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """One incremental run: take the snapshots loaded since the last run into the current pages,
    then commit the refreshed cells as the current ``cells`` table."""
    source = f"{folder.rstrip('/')}/page_snapshots.parquet"
    root = board_stream.run_page_stream(spark, source, "live_refresh")
    inputs = refresh.RefreshInputs(
        board_stream.current_parsed_pages(spark, root),
        tables.name_aliases(spark, folder),
        tables.workbooks(spark, folder),
        tables.sheet_cells(spark, folder),
        tables.sheet_tabs(spark, folder),
    )
    return store.write_new_table(refresh.live_refresh(inputs), "cells")


# ---- tabs and regions ---------------------------------------------------------------------------


def tab_lookup(spark: SparkSession, folder: str, needle: str = "NFL") -> DataFrame:
    """In every workbook, the id of the first tab whose title contains the needle (default 'NFL'),
    else NULL.
    """
    return regions.tab_lookup(tables.workbooks(spark, folder), tables.sheet_tabs(spark, folder), needle)


def layout_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every workbook tab with the bounds of each of its named regions."""
    return regions.layout_lookup(tables.sheet_tabs(spark, folder), tables.sheet_layouts(spark, folder))
