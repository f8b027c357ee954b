"""Name suggestions against brute-force edit distance over built keys, short and long."""

from __future__ import annotations

import random

from rosterflow.operators import quality
from rosterflow.operators.quality import name_suggestions

import brute_force as bf

ALPHABET = "ABCDEÉß -'"


def _mutate(rng, s, edits):
    s = list(s)
    for _ in range(edits):
        op = rng.choice("ids") if s else "i"
        i = rng.randrange(len(s) + (op == "i")) if s or op == "i" else 0
        if op == "i":
            s.insert(i, rng.choice(ALPHABET))
        elif op == "d":
            del s[i]
        else:
            s[i] = rng.choice(ALPHABET)
    return "".join(s)


def _keys():
    rng = random.Random(11)
    board, probes = set(), set()
    for event in (1, 2, 3):
        keys = {"".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 14))) for _ in range(40)}
        board |= {(event, k) for k in keys}
        for k in list(keys)[:25]:
            probes.add((event, _mutate(rng, k, rng.randint(0, 5))))
    probes |= {(1, ""), (2, "AB"), (3, "ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 4)}
    board |= {(1, "A"), (2, ""), (2, "ABCD")}
    return sorted(probes), sorted(board)


def test_suggestions_equal_brute_force(spark):
    probes, board = _keys()
    got = name_suggestions(
        spark.createDataFrame(probes, "event_id long, norm string"),
        spark.createDataFrame(
            [(e, k, k) for e, k in board], "event_id long, suggestion string, snorm string"
        ),
    )
    got = sorted(tuple(r) for r in got.collect())
    want = []
    for event, norm in probes:
        scored = [(bf.edit_distance(norm, k), k) for e, k in board if e == event]
        scored = [(d, k) for d, k in scored if d <= 3]
        if scored:
            best = min(d for d, _ in scored)
            want += [(event, norm, k, d) for d, k in scored if d == best]
    assert got == sorted(want)
    assert len(want) > 50


def test_candidates_are_never_broadcast(spark):
    keys = spark.range(9).selectExpr("id AS event_id", "repeat('AB', int(id)) AS suggestion", "repeat('AB', int(id)) AS snorm")
    probes = keys.selectExpr("event_id", "snorm AS norm")
    for candidates in (quality._segment_candidates, quality._short_candidates):
        plan = candidates(probes, keys)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
