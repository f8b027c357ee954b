"""Scraped leaderboard rows to keyed, deduplicated boards.

The key chain is: flip ``Last, First``, strip one-word course tags, delete hyphens, then replace
the key by its alias once (no chaining). Two names that resolve to one key collapse to the later
row of the page.

The deduplication window is partitioned by (snapshot_id, player_key): each window holds the
rows of one key on one page, so no group outgrows a page, and the planner's group limit keeps
only the top row per group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions import names

STAT_COLUMNS = ["place", "total_score", "thru_hole", "today_score", "perc_make_cut"]


def with_name_steps(rows: DataFrame) -> DataFrame:
    """Add flipped, stripped and dehyphenated next to raw_name."""
    return (
        rows.withColumn("flipped", names.name_flip(F.col("raw_name")))
        .withColumn("stripped", names.strip_course_tag(F.col("flipped")))
        .withColumn("dehyphenated", names.strip_hyphen(F.col("stripped")))
    )


def resolve_aliases(df: DataFrame, aliases: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out`` = the alias of ``key`` if the alias table has one, else ``key``; applied once.

    The alias table is a small dimension: the planner broadcasts it when its measured size is
    under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    a = aliases.select(F.col("from_key").alias("_from"), F.col("to_key").alias("_to"))
    joined = df.join(a, F.col(key) == F.col("_from"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_to"), F.col(key))).drop("_from", "_to")


def keyed_rows(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Leaderboard rows with player_key, keeping the intermediate name steps."""
    return resolve_aliases(with_name_steps(rows), aliases, "dehyphenated", "player_key")


def dedup_board(keyed: DataFrame) -> DataFrame:
    """One row per (snapshot_id, player_key): the one with the greatest row_pos."""
    w = Window.partitionBy("snapshot_id", "player_key").orderBy(F.col("row_pos").desc())
    return keyed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def board_dedup(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    return dedup_board(keyed_rows(rows, aliases)).select(
        "snapshot_id", "event_id", "player_key", "row_pos", *STAT_COLUMNS
    )
