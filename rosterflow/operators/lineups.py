"""Lineup reports: cards for tracked entries, tiled five high in bands across a tab's lineup region.

An entry's card has n + 3 rows for n slots: a title row, a header, one row per player by slot and a
footer. Golf tabs (title containing ``GOLF``) use a seven-column card led by the player name; every
other sport a six-column card led by the position. Entrants are ordered per tab by lower-cased name,
ties by entry order. Card i of a tab goes to band i div 5, slot i mod 5; bands are spaced by the
largest lineup of the tab, so uneven lineups never collide.

Everything is built from rows with windows bounded by one entry or one tab's tracked entries, and
written with the same patch merge as every other cells write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.text import value_text
from rosterflow.operators import patch as P
from rosterflow.operators.ordinals import group_row_numbers
from rosterflow.operators.patch import merged_cells_sql
from rosterflow.session import materialize

CARDS_PER_BAND = 5
GOLF_MARK = "GOLF"
GOLF_HEADER = ["Name", "Salary", "Pts", "Value", "Own", "Pos", "Score"]
GENERIC_HEADER = ["Pos", "Name", "Salary", "Pts", "Value", "Own"]

ENTRY_KEY = ["entry_id", "book_id", "tab", "entry_seq", "entrant", "entry_rank", "entry_pts"]


def _text(df: DataFrame, name: str):
    return value_text(F.col(name), df.schema[name].dataType)


def _null():
    return F.lit(None).cast("string")


def tracked_slots(slots: DataFrame) -> DataFrame:
    """Slots of tracked entries, computed once for the several branches of a report."""
    return materialize(slots.where(F.col("tracked")))


def tracked_entries(slots: DataFrame) -> DataFrame:
    """One row per tracked entry with its slot count n.

    An entry's pmr is repeated on each of its slots and may be missing on some of them; the
    entry keeps the value its slots carry.
    """
    tracked = slots.where(F.col("tracked"))
    return tracked.groupBy(*ENTRY_KEY).agg(F.count("*").alias("n"), F.max("pmr").alias("pmr"))


def entrant_order(entries: DataFrame) -> DataFrame:
    """sort_pos of each tracked entry within its tab: lower-cased name, then entry_seq.

    Numbered over range pieces (see ``operators.ordinals``), so a tab with very many tracked
    entries is spread over several tasks.
    """
    keyed = entries.withColumn("_lname", F.lower("entrant"))
    numbered = group_row_numbers(
        keyed, ["book_id", "tab"], ["_lname", "entry_seq", "entry_id"], "sort_pos"
    )
    return numbered.withColumn("sort_pos", F.col("sort_pos").cast("int")).drop("_lname")


def _is_golf():
    return F.col("tab").contains(GOLF_MARK)


def lineup_cards(slots: DataFrame, golf: bool | None = None) -> DataFrame:
    """Card rows (book_id, tab, entry_id, card_row, vals) of tracked entries.

    ``golf`` True keeps golf tabs, False the others, None builds both kinds. Slots with the columns
    ``live_pos`` and ``live_score`` fill the last two columns of golf cards.
    """
    tracked = slots.where(F.col("tracked"))
    entries = tracked_entries(tracked)
    if golf is not None:
        keep = _is_golf() if golf else ~_is_golf()
        entries = entries.where(keep)
        tracked = tracked.where(keep)
    pmr, rank, pts = _text(entries, "pmr"), _text(entries, "entry_rank"), _text(entries, "entry_pts")
    null = _null()
    title = F.when(
        _is_golf(), F.array(F.col("entrant"), null, F.lit("PMR"), pmr, null, null, null)
    ).otherwise(F.array(F.col("entrant"), null, F.lit("PMR"), pmr, null, null))
    header = F.when(_is_golf(), F.array(*map(F.lit, GOLF_HEADER))).otherwise(
        F.array(*map(F.lit, GENERIC_HEADER))
    )
    footer = F.when(_is_golf(), F.array(F.lit("rank"), rank, pts, null, null, null, null)).otherwise(
        F.array(F.lit("rank"), rank, null, pts, null, null)
    )
    fixed = entries.select(
        "book_id",
        "tab",
        "entry_id",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("card_row"), title.alias("vals")),
                F.struct(F.lit(1).alias("card_row"), header.alias("vals")),
                F.struct((F.col("n") + 2).cast("int").alias("card_row"), footer.alias("vals")),
            )
        ).alias("r"),
    ).select("book_id", "tab", "entry_id", "r.card_row", "r.vals")

    by_slot = Window.partitionBy("entry_id").orderBy("slot")
    salary, fpts = _text(tracked, "salary"), _text(tracked, "fpts")
    value, own = _text(tracked, "player_value"), _text(tracked, "ownership")
    live = [F.col(c) if c in tracked.columns else null for c in ("live_pos", "live_score")]
    player_vals = F.when(
        _is_golf(), F.array(F.col("player"), salary, fpts, value, own, *live)
    ).otherwise(F.array(F.col("pos"), F.col("player"), salary, fpts, value, own))
    players = tracked.select(
        "book_id",
        "tab",
        "entry_id",
        (F.row_number().over(by_slot) + 1).cast("int").alias("card_row"),
        player_vals.alias("vals"),
    )
    return fixed.unionByName(players)


def _tab_frames(entries: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per tab with tracked entries: lineup region corner and bounds, card width, band height."""
    per_tab = entries.groupBy("book_id", "tab").agg(F.max("n").alias("n_max"))
    regions = layouts.where(F.col("region") == "lineups").select("tab", "r0", "c0", "r1", "c1")
    width = F.when(_is_golf(), F.lit(7)).otherwise(F.lit(6))
    return per_tab.join(regions, "tab", "left").withColumn("w", width)


def _tile_with_bounds(tracked: DataFrame, layouts: DataFrame) -> DataFrame:
    """Tile cells of every tab with a lineup region, with the region's r1 and c1 attached."""
    entries = entrant_order(tracked_entries(tracked))
    frames = _tab_frames(entries, layouts).where(F.col("r0").isNotNull())
    cards = lineup_cards(tracked)
    placed = (
        cards.join(entries.select("entry_id", "sort_pos"), "entry_id")
        .join(frames, ["book_id", "tab"])
        .withColumn("band", F.floor(F.col("sort_pos") / CARDS_PER_BAND))
        .withColumn("slot_in_band", F.col("sort_pos") % CARDS_PER_BAND)
        .withColumn(
            "row_no",
            F.col("r0") + F.col("slot_in_band") * (F.col("n_max") + 4) + F.col("card_row"),
        )
        .withColumn("left", F.col("c0") + F.col("band") * (F.col("w") + 1))
    )
    elems = placed.select(
        "book_id", "tab", "row_no", "left", "r1", "c1", F.posexplode("vals").alias("c", "value")
    )
    card_cells = elems.where(F.col("value").isNotNull()).select(
        "book_id", "tab", "row_no", (F.col("left") + F.col("c")).alias("col_no"), "value", "r1", "c1"
    )
    spacers = placed.where(F.col("band") >= 1).select(
        "book_id",
        "tab",
        "row_no",
        (F.col("left") - 1).alias("col_no"),
        F.lit("").alias("value"),
        "r1",
        "c1",
    )
    return card_cells.unionByName(spacers).select(
        "book_id",
        "tab",
        F.col("row_no").cast("int"),
        F.col("col_no").cast("int"),
        "value",
        ((F.col("row_no") > F.col("r1")) | (F.col("col_no") > F.col("c1"))).alias("outside"),
    )


def lineup_tile(slots: DataFrame, layouts: DataFrame) -> DataFrame:
    """Tiled cells (book_id, tab, row_no, col_no, value) of every tab with a lineup region."""
    return _tile_with_bounds(tracked_slots(slots), layouts).drop("outside")


class LineupLayout:
    """The tracked lineups of every tab laid out once: tile cells with their bounds check, and
    the per-tab frames. The quarantine and the report patch are both read from it."""

    def __init__(self, slots: DataFrame, layouts: DataFrame):
        tracked = tracked_slots(slots)
        self.frames = _tab_frames(tracked_entries(tracked), layouts)
        self.tile = materialize(_tile_with_bounds(tracked, layouts))

    def quarantine(self) -> DataFrame:
        """Tabs whose tracked lineups cannot be laid out: unknown sport, or a card outside the
        region."""
        unknown = self.frames.where(F.col("r0").isNull()).select(
            "book_id", "tab", F.lit("unknown_sport").alias("reason")
        )
        outside = (
            self.tile.where(F.col("outside"))
            .select("book_id", "tab")
            .distinct()
            .withColumn("reason", F.lit("overflow"))
        )
        return unknown.unionByName(outside)

    def report_patch(self) -> DataFrame:
        """Tile cells of every tab none of whose cells falls outside its region, as a patch.

        Tabs without a lineup region have no tile and write nothing.
        """
        bad = self.tile.where(F.col("outside")).select("book_id", "tab").distinct()
        fits = self.tile.join(bad, ["book_id", "tab"], "left_anti")
        return P.cells_patch(fits, F.lit(0))


def lineup_quarantine(slots: DataFrame, layouts: DataFrame) -> DataFrame:
    return LineupLayout(slots, layouts).quarantine()


def lineup_report_patch(slots: DataFrame, layouts: DataFrame) -> DataFrame:
    return LineupLayout(slots, layouts).report_patch()


def lineup_report(cells: DataFrame, slots: DataFrame, layouts: DataFrame) -> DataFrame:
    return P.merge_patch(cells, lineup_report_patch(slots, layouts))


def player_exposure(slots: DataFrame) -> DataFrame:
    """Share of each tab's entries that roster each player (exact text match)."""
    pairs = slots.select("book_id", "tab", "player", "entry_id").distinct()
    per_player = pairs.groupBy("book_id", "tab", "player").agg(F.count("*").alias("entries"))
    per_tab = (
        slots.select("book_id", "tab", "entry_id")
        .distinct()
        .groupBy("book_id", "tab")
        .agg(F.count("*").alias("tab_entries"))
    )
    out = per_player.join(per_tab, ["book_id", "tab"])
    return out.withColumn("exposure", (F.col("entries") / F.col("tab_entries")).cast("double"))


def entrant_standings(slots: DataFrame) -> DataFrame:
    """Every contest entry of each tab with its rank, points and gap to the tab's leader.

    One row per entry (its slots collapse to one); leader_pts is the tab's highest entry_pts and
    gap = leader_pts - entry_pts. The leader comes from a map-side-combined maximum, so a large
    contest never meets in one task.
    """
    entries = slots.select(
        "book_id", "tab", "entry_id", "entry_seq", "entrant", "tracked", "entry_rank", "entry_pts"
    ).dropDuplicates(["entry_id"])
    leaders = entries.groupBy("book_id", "tab").agg(F.max("entry_pts").alias("leader_pts"))
    return entries.join(leaders, ["book_id", "tab"]).withColumn(
        "gap", F.col("leader_pts") - F.col("entry_pts")
    )


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------

_TRACKED_SQL = """
t AS (SELECT DISTINCT * FROM lineup_slots WHERE tracked),
e AS (SELECT entry_id, book_id, tab, entry_seq, entrant, entry_rank, entry_pts,
             max(pmr) AS pmr, count(*) AS n FROM t
      GROUP BY entry_id, book_id, tab, entry_seq, entrant, entry_rank, entry_pts),
o AS (SELECT *, CAST(row_number() OVER (PARTITION BY book_id, tab
                   ORDER BY lower(entrant), entry_seq, entry_id) - 1 AS INTEGER) AS sort_pos FROM e)"""

ENTRANT_ORDER_SQL = f"""WITH {_TRACKED_SQL}
SELECT book_id, tab, entry_id, entry_seq, entrant, sort_pos FROM o"""

_CARDS_SQL = """
cards AS (
  SELECT book_id, tab, entry_id, 0 AS card_row,
         CASE WHEN contains(tab, 'GOLF')
              THEN [entrant, NULL, 'PMR', CAST(pmr AS VARCHAR), NULL, NULL, NULL]
              ELSE [entrant, NULL, 'PMR', CAST(pmr AS VARCHAR), NULL, NULL] END AS vals FROM e
  UNION ALL
  SELECT book_id, tab, entry_id, 1,
         CASE WHEN contains(tab, 'GOLF') THEN ['Name', 'Salary', 'Pts', 'Value', 'Own', 'Pos', 'Score']
              ELSE ['Pos', 'Name', 'Salary', 'Pts', 'Value', 'Own'] END FROM e
  UNION ALL
  SELECT book_id, tab, entry_id, CAST(n + 2 AS INTEGER),
         CASE WHEN contains(tab, 'GOLF')
              THEN ['rank', CAST(entry_rank AS VARCHAR), CAST(entry_pts AS VARCHAR), NULL, NULL, NULL, NULL]
              ELSE ['rank', CAST(entry_rank AS VARCHAR), NULL, CAST(entry_pts AS VARCHAR), NULL, NULL] END
  FROM e
  UNION ALL
  SELECT book_id, tab, entry_id,
         CAST(1 + row_number() OVER (PARTITION BY entry_id ORDER BY slot) AS INTEGER),
         CASE WHEN contains(tab, 'GOLF')
              THEN [player, CAST(salary AS VARCHAR), CAST(fpts AS VARCHAR),
                    CAST(player_value AS VARCHAR), ownership, NULL, NULL]
              ELSE [pos, player, CAST(salary AS VARCHAR), CAST(fpts AS VARCHAR),
                    CAST(player_value AS VARCHAR), ownership] END
  FROM t)"""

LINEUP_CARD_GOLF_SQL = f"""WITH {_TRACKED_SQL}, {_CARDS_SQL}
SELECT book_id, tab, entry_id, card_row, vals FROM cards WHERE contains(tab, 'GOLF')"""

LINEUP_CARD_GENERIC_SQL = f"""WITH {_TRACKED_SQL}, {_CARDS_SQL}
SELECT book_id, tab, entry_id, card_row, vals FROM cards WHERE NOT contains(tab, 'GOLF')"""

_TILE_SQL = f"""{_TRACKED_SQL}, {_CARDS_SQL},
frames AS (
  SELECT f.book_id, f.tab, f.n_max, l.r0, l.c0, l.r1, l.c1,
         CASE WHEN contains(f.tab, 'GOLF') THEN 7 ELSE 6 END AS w
  FROM (SELECT book_id, tab, max(n) AS n_max FROM e GROUP BY book_id, tab) f
  LEFT JOIN (SELECT DISTINCT tab, r0, c0, r1, c1 FROM sheet_layouts WHERE region = 'lineups') l
    ON f.tab = l.tab),
placed AS (
  SELECT c.book_id, c.tab, c.vals, o.sort_pos,
         fr.r0 + (o.sort_pos % 5) * (fr.n_max + 4) + c.card_row AS row_no,
         fr.c0 + (o.sort_pos // 5) * (fr.w + 1) AS left_col
  FROM cards c JOIN o USING (entry_id) JOIN frames fr ON fr.book_id = c.book_id AND fr.tab = c.tab
  WHERE fr.r0 IS NOT NULL),
tile AS (
  SELECT book_id, tab, CAST(row_no AS INTEGER) AS row_no, CAST(left_col + k - 1 AS INTEGER) AS col_no,
         vals[k] AS value
  FROM (SELECT *, unnest(generate_series(1, len(vals))) AS k FROM placed)
  WHERE vals[k] IS NOT NULL
  UNION ALL
  SELECT book_id, tab, CAST(row_no AS INTEGER), CAST(left_col - 1 AS INTEGER), '' FROM placed
  WHERE sort_pos >= 5),
quarantine AS (
  SELECT book_id, tab, 'unknown_sport' AS reason FROM frames WHERE r0 IS NULL
  UNION ALL
  SELECT DISTINCT t.book_id, t.tab, 'overflow' FROM tile t
  JOIN frames f ON f.book_id = t.book_id AND f.tab = t.tab
  WHERE t.row_no > f.r1 OR t.col_no > f.c1)"""

LINEUP_TILE_SQL = f"WITH {_TILE_SQL} SELECT * FROM tile"
LINEUP_QUARANTINE_SQL = f"WITH {_TILE_SQL} SELECT * FROM quarantine"

LINEUP_REPORT_SQL = merged_cells_sql(
    f"""WITH {_TILE_SQL}
SELECT book_id, tab, row_no, col_no, value, 0 AS o1, 0 AS o2 FROM tile
WHERE (book_id, tab) NOT IN (SELECT (book_id, tab) FROM quarantine)"""
)
WRITE_LINEUP_RANGE_SQL = LINEUP_REPORT_SQL

ENTRANT_STANDINGS_SQL = """
WITH e AS (SELECT DISTINCT book_id, tab, entry_id, entry_seq, entrant, tracked, entry_rank, entry_pts
           FROM lineup_slots),
l AS (SELECT book_id, tab, max(entry_pts) AS leader_pts FROM e GROUP BY book_id, tab)
SELECT e.*, l.leader_pts, l.leader_pts - e.entry_pts AS gap FROM e JOIN l USING (book_id, tab)"""

PLAYER_EXPOSURE_SQL = """
WITH s AS (SELECT DISTINCT * FROM lineup_slots),
pe AS (SELECT book_id, tab, player, count(DISTINCT entry_id) AS entries FROM s GROUP BY ALL),
te AS (SELECT book_id, tab, count(DISTINCT entry_id) AS tab_entries FROM s GROUP BY ALL)
SELECT pe.book_id, pe.tab, pe.player, pe.entries, te.tab_entries,
       CAST(pe.entries AS DOUBLE) / te.tab_entries AS exposure
FROM pe JOIN te USING (book_id, tab)"""
