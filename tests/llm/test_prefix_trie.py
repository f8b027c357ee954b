"""The conversation trie against one built from plain tuples. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from rosterflow.llm import prefix_trie as trie


def nodes(conversations: dict[int, tuple]) -> set[tuple]:
    """What ``prefix_trie`` should return, by listing every prefix of every conversation."""
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[conversations[conv][:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, out = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path])
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode())
    for path, inside in members.items():
        ends = ",".join(str(c) for c in inside if len(conversations[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        out.add((inside[0], len(path), parent, len(inside), len(children[path]), leaves[path], saved[path],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _conversations() -> dict[int, tuple]:
    rng = random.Random(4)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hello", "été", "what is it?", "x" * 3000]))
    found = {i: tuple(say() for _ in range(rng.randrange(7))) for i in range(-50, 400, 3)}
    common = tuple(say() for _ in range(4))
    found |= {i: common for i in range(1000, 1400)}  # copies that fill several ranges
    found |= {i: common[:2] for i in range(1400, 1500)}
    found |= {2000: (("user", "again"),) * 500, 2001: (("user", "again"),) * 499}
    return found


@pytest.mark.parametrize("ids_together", [7, 100_000])
def test_every_node(spark, monkeypatch, ids_together):
    monkeypatch.setattr(trie, "IDS_TOGETHER", ids_together)
    monkeypatch.setattr(trie, "RANGE_TURNS", 100)
    conversations = _conversations()
    rows = [(c, None if i == 0 else i, role or None, text or None, "x")
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "in no conversation", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string")
    every = spark.createDataFrame([(c, "x") for c in conversations] * 2, "conv_id long, depth string")
    found = [tuple(r) for r in trie.prefix_trie(turns.repartition(4), every).collect()]
    assert len(found) == len(set(found))
    assert set(found) == nodes(conversations)


def test_repeated_turns_all_count(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "b"), (2, 0, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert {tuple(r) for r in trie.prefix_trie(turns).collect()} == nodes(
        {1: (("user", "b"), ("user", "b")), 2: (("user", "b"),)})
    assert trie.prefix_trie(turns.limit(0)).collect() == []
