"""Row numbers and previous values within groups, one group holding most of the rows."""

from __future__ import annotations

import random

from pyspark.sql import types as T

from rosterflow.operators.ordinals import group_lag, group_row_numbers, in_pieces, range_pieces

SCHEMA = T.StructType(
    [
        T.StructField("g", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("v", T.StringType()),
    ]
)


def _rows():
    rng = random.Random(7)
    # Group "hot" holds most rows; a NULL group key, a NULL value and one-row groups are included.
    rows = [("hot", t, f"h{t % 13}") for t in rng.sample(range(100_000), 3000)]
    rows += [(f"g{i}", t, None if t == 3 else f"v{t}") for i in range(40) for t in range(i % 5 + 1)]
    rows += [(None, 5, "n5"), (None, 2, "n2")]
    return rows


def _by_group(rows):
    groups = {}
    for g, t, v in rows:
        groups.setdefault(g, []).append((t, v))
    return {g: sorted(items) for g, items in groups.items()}


def test_group_row_numbers_match_sorted_positions(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.g, r.t): r.seq for r in group_row_numbers(df, ["g"], ["t"], "seq").collect()}
    want = {(g, t): i for g, items in _by_group(rows).items() for i, (t, _) in enumerate(items)}
    assert got == want


def test_group_lag_matches_previous_value(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.g, r.t): r.prev for r in group_lag(df, ["g"], ["t"], "v", "prev").collect()}
    want = {}
    for g, items in _by_group(rows).items():
        for i, (t, _) in enumerate(items):
            want[(g, t)] = items[i - 1][1] if i else None
    assert got == want


def test_following_value_among_the_rows_left_of_pieces(spark):
    rows = _rows()
    pieces = range_pieces(spark.createDataFrame(rows, SCHEMA), ["g"], ["t"]).where("t % 3 != 1")
    got = {(r.g, r.t): r.next for r in in_pieces(pieces, ["g"], ["t"], "v", "next", following=True).collect()}
    want = {}
    for g, items in _by_group(row for row in rows if row[1] % 3 != 1).items():
        for (t, _), following in zip(items, [*items[1:], (None, None)]):
            want[(g, t)] = following[1]
    assert got == want
