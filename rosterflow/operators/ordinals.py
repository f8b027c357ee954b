"""Row numbers and previous values within groups that may be very large.

A window partitioned by a group key sends the whole group to one task. Where one key may hold a
large share of the rows (a tournament with most of the saved pages), the rows are instead
range-partitioned on (group, order). A large group then spreads over consecutive pieces, each
bounded by the partition size. The work is done within each piece and carried across piece
boundaries with a small table holding one row per (piece, group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.session import materialize

PIECE = "_piece"


def _partition_count(df: DataFrame) -> int:
    spark = df.sparkSession
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism


def range_pieces(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``df`` range-partitioned on keys then order, with each row's piece number, stored once.

    The rows are stored so that the piece numbers stay the same for every later read (a
    recomputed range partitioning could sample different boundaries). Pieces of one group are
    consecutive and ordered: every row of an earlier piece sorts before every row of a later one.
    """
    ranged = df.repartitionByRange(_partition_count(df), *keys, *order)
    return materialize(ranged.withColumn(PIECE, F.spark_partition_id()))


def _join_pieces(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on the piece and the group keys, a NULL key matching a NULL key."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in [PIECE, *keys]]
    extra = [F.col(f"_r_{c}").alias(c) for c in right.columns if c not in (PIECE, *keys)]
    return left.join(r, cond).select(*left.columns, *extra)


def group_row_numbers(df: DataFrame, keys: list[str], order: list[str], out: str) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group by ``order``.

    ``order`` must be unique within a group. The same as ``row_number() - 1`` over a window
    partitioned by ``keys``, without a whole group in one task.
    """
    pieces = range_pieces(df, keys, order)
    local = Window.partitionBy(PIECE, *keys).orderBy(*order)
    numbered = pieces.withColumn("_local", F.row_number().over(local) - 1)
    sizes = pieces.groupBy(PIECE, *keys).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(PIECE, *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return _join_pieces(numbered, offsets, keys).select(
        *df.columns, (F.col("_off") + F.col("_local")).alias(out)
    )


def in_pieces(pieces: DataFrame, keys: list[str], order: list[str], value: str, out: str, following: bool = False) -> DataFrame:
    """Add ``out``: ``value`` of the previous (or ``following``) row of the same group by ``order``.

    ``pieces`` comes from ``range_pieces`` for these keys and this order; some of its rows may have been left
    out since. The first row of each piece takes the last value of the group's previous piece, and
    the other way round. Only the first and the last group of a piece can go on in another, so little but
    these values is sent around for that. The piece numbers stay.
    """
    shift, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    local = Window.partitionBy(PIECE, *keys).orderBy(*order)
    shifted = pieces.withColumn(out, shift(value).over(local)).withColumn(
        "_edge", shift(F.lit(1)).over(local).isNull()
    )
    group = F.struct(*keys)
    ends = pieces.groupBy(PIECE).agg(F.min(group).alias("_low"), F.max(group).alias("_high"))
    outer = pieces.join(F.broadcast(ends), PIECE).where(group.eqNullSafe(F.col("_low")) | group.eqNullSafe(F.col("_high")))
    edges = outer.groupBy(PIECE, *keys).agg(edge(F.col(value), F.struct(*order)).alias("_value"))
    by_piece = Window.partitionBy(*keys).orderBy(PIECE)
    carries = edges.select(*(F.col(c).alias(f"_r_{c}") for c in [PIECE, *keys]), shift("_value").over(by_piece).alias("_carry"))
    same = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in [PIECE, *keys]]
    return shifted.join(F.broadcast(carries), same, "left").select(
        *pieces.columns, F.when(F.col("_edge"), F.col("_carry")).otherwise(F.col(out)).alias(out)
    )


def group_lag(df: DataFrame, keys: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same group by ``order``, NULL for the first.

    The same as ``lag(value)`` over a window partitioned by ``keys``, without a whole group in one task.
    """
    return in_pieces(range_pieces(df, keys, order), keys, order, value, out).drop(PIECE)
