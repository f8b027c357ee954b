"""Data-quality reports over boards, rosters and aliases.

* board completeness: current board size against the entered field;
* board history: each player's line across an event's snapshots, with the previous place;
* name suggestions: closest current-board keys (edit distance at most 3) for unmatched rosters;
* alias chains: where single-step aliasing differs from following the chain, and cycles;
* approximate distinct unmatched keys per tour.

The name suggestions never compare all pairs of an event. A board key cut into four parts keeps
one part intact in any key within edit distance 3, shifted by at most 3 positions, so an
equi-join on (event, board length, part number, part text) finds every candidate exactly; board
keys shorter than four characters join on shared deletion variants instead. The true distance is
computed on the candidates only, once per distinct (event, key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.names import fold_ws
from rosterflow.functions.text import cell_number
from rosterflow.operators import keys, ordinals
from rosterflow.session import broadcast_if_small, materialize
from rosterflow.sources import pages

MAX_SUGGESTION_DISTANCE = 3


def board_completeness(
    tournaments: DataFrame, parsed: DataFrame, board: DataFrame
) -> DataFrame:
    current = pages.current_pages(parsed)
    rows = current.select(
        "event_id", F.size("board").cast("bigint").alias("board_rows"), F.lit(True).alias("has_page")
    )
    players = board.groupBy("event_id").agg(F.count("*").alias("board_players"))
    out = tournaments.select("event_id", "field_size").join(rows, "event_id", "left").join(
        players, "event_id", "left"
    )
    return out.select(
        "event_id",
        "field_size",
        F.coalesce("has_page", F.lit(False)).alias("has_page"),
        F.coalesce("board_rows", F.lit(0)).cast("bigint").alias("board_rows"),
        F.coalesce("board_players", F.lit(0)).cast("bigint").alias("board_players"),
    )


def player_board_history(parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Deduplicated board rows of every usable snapshot with the event sequence number and the
    player's place in the nearest earlier snapshot that lists them.

    One event may hold most of the pages, so neither the snapshot numbering nor the previous
    place uses a window over a whole event or a whole (event, player) history; both are computed
    over range pieces (see ``operators.ordinals``).
    """
    rows = keys.board_dedup(pages.leaderboard_rows(parsed), aliases)
    snaps = parsed.where(F.col("board_reason").isNull()).select("event_id", "snapshot_id", "fetched_at")
    seqs = ordinals.group_row_numbers(snaps, ["event_id"], ["fetched_at", "snapshot_id"], "seq")
    # one row for each page: sent to the board rows where it fits, so that these aren't shuffled to meet it
    seqs = broadcast_if_small(materialize(seqs.withColumn("seq", F.col("seq").cast("int"))))
    hist = rows.join(seqs, ["event_id", "snapshot_id"])
    lines = hist.select(
        "event_id", "snapshot_id", "seq", "fetched_at", "player_key", "place", "total_score"
    )
    return ordinals.group_lag(lines, ["event_id", "player_key"], ["seq"], "place", "prev_place")


def cutline_history(parsed: DataFrame) -> DataFrame:
    """Every usable cut line of every snapshot, in the event's fetch order.

    seq numbers the event's snapshots with a usable cut line by fetched_at, then snapshot_id.
    percent is the cut percent as a number ('45.0%' gives 0.45, 'CUT' or '<1%' give NULL);
    is_top marks the candidates with the highest percent of their snapshot; prev_percent is the
    percent of the same cut value on the nearest earlier row of the event (by seq, then cut_pos).
    Numbering and the previous value run over range pieces, so one event with most of the pages
    never fills a task.
    """
    cuts = pages.cutline_rows(parsed).withColumn("percent", cell_number(F.col("cut_percent")))
    snaps = parsed.where(F.col("cut_reason").isNull()).select("event_id", "snapshot_id", "fetched_at")
    seqs = ordinals.group_row_numbers(snaps, ["event_id"], ["fetched_at", "snapshot_id"], "seq")
    page_top = cuts.groupBy("snapshot_id").agg(F.max("percent").alias("_top"))
    hist = (
        cuts.join(seqs.withColumn("seq", F.col("seq").cast("int")), ["event_id", "snapshot_id"])
        .join(page_top, "snapshot_id")
        .select(
            "event_id", "snapshot_id", "seq", "fetched_at", "cut_pos", "cut_value", "cut_percent",
            "percent", F.coalesce(F.col("percent") == F.col("_top"), F.lit(False)).alias("is_top"),
        )
    )
    return ordinals.group_lag(hist, ["event_id", "cut_value"], ["seq", "cut_pos"], "percent", "prev_percent")


def _delete_one(arr: Column) -> Column:
    """All strings obtained from the strings in ``arr`` by deleting one character, plus arr."""
    dels = F.flatten(
        F.transform(
            arr,
            lambda s: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
                lambda i: F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1)),
            ),
        )
    )
    return F.array_distinct(F.concat(arr, dels))


def deletion_neighbourhood(s: Column, depth: int = MAX_SUGGESTION_DISTANCE) -> Column:
    arr = F.array(s)
    for _ in range(depth):
        arr = _delete_one(arr)
    return arr


SEGMENTS = MAX_SUGGESTION_DISTANCE + 1


def _segment(length: Column, i: Column):
    """Start (0-based) and length of segment ``i`` when a string of ``length`` is cut into
    SEGMENTS contiguous parts, the longer parts last."""
    q, r = F.floor(length / SEGMENTS).cast("int"), (length % SEGMENTS).cast("int")
    longer = i >= F.lit(SEGMENTS) - r
    start = i * q + F.greatest(F.lit(0), i - (F.lit(SEGMENTS) - r))
    return start, q + F.when(longer, 1).otherwise(0)


def _segment_candidates(probes: DataFrame, board: DataFrame) -> DataFrame:
    """Candidate pairs for board keys of SEGMENTS characters or more.

    Cut a board key into SEGMENTS parts: a key within distance 3 keeps one part intact, at a
    position shifted by at most 3. Each board key gives SEGMENTS rows; each probe key gives, per
    possible board length, the substrings at those shifted positions.
    """
    k = MAX_SUGGESTION_DISTANCE
    parts = board.where(F.length("snorm") >= SEGMENTS).select(
        "event_id", "suggestion", "snorm", F.length("snorm").alias("blen"),
        F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("seg"),
    )
    b_start, b_len = _segment(F.col("blen"), F.col("seg"))
    parts = parts.select(
        "event_id", "suggestion", "snorm", "blen", "seg",
        F.substring("snorm", b_start + 1, b_len).alias("piece"),
    )
    la = F.length("norm")
    looks = probes.select(
        "event_id", "norm",
        F.explode(F.sequence(F.greatest(F.lit(SEGMENTS), la - k), la + k)).alias("blen"),
    ).where(F.col("blen") >= SEGMENTS)
    looks = looks.select(
        "event_id", "norm", "blen",
        F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("seg"),
    )
    p_start, p_len = _segment(F.col("blen"), F.col("seg"))
    looks = looks.select(
        "event_id", "norm", "blen", "seg", p_len.alias("plen"),
        F.explode(F.sequence(p_start - k, p_start + k)).alias("pos"),
    ).where((F.col("pos") >= 0) & (F.col("pos") + F.col("plen") <= F.length("norm")))
    looks = looks.select(
        "event_id", "norm", "blen", "seg",
        F.substring("norm", F.col("pos") + 1, F.col("plen")).alias("piece"),
    )
    return looks.hint("merge").join(parts, ["event_id", "blen", "seg", "piece"]).select(
        "event_id", "norm", "suggestion", "snorm"
    )


def _short_candidates(probes: DataFrame, board: DataFrame) -> DataFrame:
    """Candidate pairs for board keys shorter than SEGMENTS characters: both sides share a
    variant made by deleting at most 3 characters; such short keys have few variants, and only
    probe keys of at most SEGMENTS - 1 + 3 characters can be within reach."""
    k = MAX_SUGGESTION_DISTANCE
    short = board.where(F.length("snorm") < SEGMENTS).select(
        "event_id", "suggestion", "snorm",
        F.explode(deletion_neighbourhood(F.col("snorm"))).alias("variant"),
    )
    near = probes.where(F.length("norm") <= SEGMENTS - 1 + k).select(
        "event_id", "norm", F.explode(deletion_neighbourhood(F.col("norm"))).alias("variant")
    )
    return near.hint("merge").join(short, ["event_id", "variant"]).select("event_id", "norm", "suggestion", "snorm")


def name_suggestions(probes: DataFrame, board: DataFrame) -> DataFrame:
    """Closest board keys (distance at most 3, ties kept) for each distinct (event_id, norm).

    probes: (event_id, norm); board: (event_id, suggestion, snorm). Exact: every pair within
    distance 3 is a candidate of one of the two joins, and the distance is then computed. Both
    joins sort and merge: each key gives up to some hundred rows, so a side that the planner takes
    for small may be far too large to broadcast.
    """
    cand = _segment_candidates(probes, board).unionByName(_short_candidates(probes, board)).distinct()
    scored = cand.withColumn(
        "distance", F.levenshtein("norm", "snorm", MAX_SUGGESTION_DISTANCE)
    ).where((F.col("distance") >= 0) & (F.col("distance") <= MAX_SUGGESTION_DISTANCE))
    best = scored.withColumn("_best", F.min("distance").over(Window.partitionBy("event_id", "norm")))
    return best.where(F.col("distance") == F.col("_best")).select(
        "event_id", "norm", "suggestion", F.col("distance").cast("int")
    )


def unmatched_name_suggestions(unmatched: DataFrame, board: DataFrame) -> DataFrame:
    """unmatched: (book_id, row_no, player_key, event_id); board: current board rows.

    Suggestions are found once per distinct (event, folded key), however many workbooks share
    the miss, and then joined back to the roster rows.
    """
    rows = unmatched.select(
        "book_id", "row_no", "player_key", "event_id", fold_ws(F.col("player_key")).alias("norm")
    )
    probes = rows.select("event_id", "norm").distinct()
    keys_ = board.select(
        "event_id", F.col("player_key").alias("suggestion"), fold_ws(F.col("player_key")).alias("snorm")
    ).distinct()
    found = name_suggestions(probes, keys_)
    return rows.join(found, ["event_id", "norm"]).select(
        "book_id", "row_no", "player_key", "suggestion", "distance"
    )


def alias_chain_audit(aliases: DataFrame) -> DataFrame:
    """Follow each alias chain to its end, one hop per round, with cycle detection.

    Each round is one join of the still-moving chains with the alias table; the loop ends when no
    chain moves, which takes as many rounds as the longest chain (bounded by the table size).
    """
    edges = aliases.select(F.col("from_key").alias("_k"), F.col("to_key").alias("_next"))
    state = aliases.select(
        "from_key",
        "to_key",
        F.col("to_key").alias("cur"),
        F.array("from_key").alias("path"),
        F.lit(1).alias("hops"),
        F.lit(False).alias("cyclic"),
        F.lit(True).alias("moving"),
    )
    done = None
    while True:
        step = state.join(edges, F.col("cur") == F.col("_k"), "left")
        repeat = F.array_contains("path", F.col("cur"))
        step = step.select(
            "from_key",
            "to_key",
            F.when(repeat, F.col("cur")).when(F.col("_next").isNotNull(), F.col("_next")).otherwise(F.col("cur")).alias("cur"),
            F.when(repeat | F.col("_next").isNull(), F.col("path"))
            .otherwise(F.concat("path", F.array("cur")))
            .alias("path"),
            F.when(repeat | F.col("_next").isNull(), F.col("hops")).otherwise(F.col("hops") + 1).alias("hops"),
            repeat.alias("cyclic"),
            (~repeat & F.col("_next").isNotNull()).alias("moving"),
        )
        step = materialize(step)
        finished = step.where(~F.col("moving"))
        done = finished if done is None else done.unionByName(finished)
        state = step.where(F.col("moving"))
        if state.isEmpty():
            break
    return done.select(
        "from_key",
        "to_key",
        F.when(F.col("cyclic"), F.lit(None).cast("string")).otherwise(F.col("cur")).alias("final_key"),
        F.when(F.col("cyclic"), F.size(F.array_distinct("path"))).otherwise(F.col("hops")).cast("int").alias("hops"),
        F.col("cyclic"),
        (F.col("cyclic") | (F.col("hops") > 1)).alias("chained"),
    )


def unmatched_keys_approx(unmatched: DataFrame, workbooks: DataFrame, tournaments: DataFrame):
    """HyperLogLog distinct count of unmatched roster keys per tour and overall (tour NULL)."""
    tours = tournaments.select("event_id", "tour")
    keyed = unmatched.join(workbooks.select("book_id", "event_id"), "book_id").join(tours, "event_id")
    per = (
        keyed.rollup("tour")
        .agg(F.approx_count_distinct("player_key", 0.01).alias("approx_distinct"))
        .withColumnRenamed("tour", "_tour")
    )
    null_tour = tournaments.sparkSession.range(1).select(F.lit(None).cast("string").alias("tour"))
    all_tours = tours.select("tour").distinct().unionByName(null_tour)
    out = all_tours.join(per, F.col("tour").eqNullSafe(F.col("_tour")), "left")
    return out.select(
        "tour", F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct")
    )


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------

ALIAS_CHAIN_AUDIT_SQL = """
WITH RECURSIVE walk(from_key, to_key, cur, path, hops, cyclic, moving) AS (
  SELECT from_key, to_key, to_key, [from_key], 1, FALSE, TRUE FROM name_aliases
  UNION ALL
  SELECT w.from_key, w.to_key,
         CASE WHEN list_contains(w.path, w.cur) THEN w.cur ELSE coalesce(a.to_key, w.cur) END,
         CASE WHEN list_contains(w.path, w.cur) OR a.to_key IS NULL THEN w.path
              ELSE list_append(w.path, w.cur) END,
         CASE WHEN list_contains(w.path, w.cur) OR a.to_key IS NULL THEN w.hops ELSE w.hops + 1 END,
         list_contains(w.path, w.cur),
         NOT list_contains(w.path, w.cur) AND a.to_key IS NOT NULL
  FROM walk w LEFT JOIN name_aliases a ON a.from_key = w.cur
  WHERE w.moving)
SELECT from_key, to_key,
       CASE WHEN cyclic THEN NULL ELSE cur END AS final_key,
       CAST(CASE WHEN cyclic THEN len(list_distinct(path)) ELSE hops END AS INTEGER) AS hops,
       cyclic, cyclic OR hops > 1 AS chained
FROM walk WHERE NOT moving"""
