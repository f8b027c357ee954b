"""The trie of all turn sequences that conversations begin with, and what sharing them would save.

Conversations are sorted by their turns and dealt out in ranges. A node that begins no splitter between two
ranges lies in one range whole, so its task finishes it. The others, the skeleton, are sent to all tasks as a
small trie, and each task adds its share of them.
"""

from __future__ import annotations

import hashlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.session import materialize, release

#: Bytes of a turn in a conversation's path: half a SHA-256 of role and text, then the text's length.
ENTRY = 20
#: Turns that one range holds on average, at most.
RANGE_TURNS = 1_000_000
#: Conversations drawn for each range to place the splitters. They only decide where ranges part.
DRAWN = 8
#: Conversations whose ids are sent on together when those that end at a node lie in several ranges.
IDS_TOGETHER = 100_000

NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
FOUND = f"{NODE}, skeleton int, parent_skeleton int, part long, ids string"


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, all of a conversation's turns in order as entries of fixed length."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    entry = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", entry.alias("entry")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("at")), lambda t: t["entry"]), "")
    return rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.unhex(joined).alias("path"))


def _splitters(stored: DataFrame) -> list[tuple[bytes, int]]:
    """Where ranges begin, so that each has about the same number of turns."""
    size = F.length("path") / ENTRY + 1
    total = stored.agg(F.count("*").alias("rows"), F.sum(size).alias("turns")).first()
    ranges = max(int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 int((total["turns"] or 0) // RANGE_TURNS) + 1)
    every = max(1, total["rows"] // (DRAWN * ranges))
    drawn = stored.where(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0).select("path", "conv_id").collect()
    drawn = sorted((bytes(r.path), r.conv_id) for r in drawn)
    step = sum(len(path) // ENTRY + 1 for path, _ in drawn) / ranges
    found, held = [], 0.0
    for at in drawn:
        if held >= step:
            found.append(at)
            held -= step
        held += len(at[0]) // ENTRY + 1
    return found


def _trie(splitters: list[tuple[bytes, int]]) -> dict[tuple[int, bytes], int]:
    """All nodes on the splitters' paths but the root, which is 0: (parent, entry) to number, parents first."""
    trie: dict[tuple[int, bytes], int] = {}
    for path, _ in splitters:
        node = 0
        for at in range(0, len(path), ENTRY):
            node = trie.setdefault((node, path[at : at + ENTRY]), len(trie) + 1)
    return trie


class _Range:
    """The nodes of one range, built from its conversations in order of path and id.

    ``skeleton`` is a node's number in the splitters' trie, or -1. Sums of a skeleton node leave out what
    skeleton nodes add themselves, which is known once all ranges are in.
    """

    def __init__(self, number: int, trie: dict[tuple[int, bytes], int]):
        self.number, self.trie = number, trie
        names = ("conv", "depth", "parent", "size", "n", "children", "leaves", "saved", "skeleton")
        self.columns = {name: array("q") for name in names}
        self.ends: list[str | None] = []
        self.pieces: list[tuple[int, int, str]] = []
        self.path, self.stack = b"", []
        self.ending: list[int] = []
        self.hash = hashlib.sha256()
        self.sent = 0
        self._open(-1, 0, 0)

    def _open(self, parent: int, size: int, skeleton: int) -> None:
        new = dict(conv=(1 << 63) - 1, depth=len(self.stack), parent=parent, size=size, n=0, children=0, leaves=0,
                   saved=0, skeleton=skeleton)
        for name, value in new.items():
            self.columns[name].append(value)
        self.stack.append(len(self.ends))
        self.ends.append(None)

    def add(self, path: bytes, conv: int) -> None:
        if path != self.path:
            self._end()
            shared = 0
            while path[shared : shared + ENTRY] == self.path[shared : shared + ENTRY] != b"":
                shared += ENTRY
            self._close(shared // ENTRY)
            for at in range(shared, len(path), ENTRY):
                parent, entry = self.stack[-1], path[at : at + ENTRY]
                skeleton = self.trie.get((self.columns["skeleton"][parent], entry), -1)
                self._open(parent, int.from_bytes(entry[16:]), skeleton)
            self.path = path
        self.ending.append(conv)
        if len(self.ending) >= IDS_TOGETHER:
            self._send()

    def _send(self) -> None:
        """Take the ids gathered so far into the last path's node."""
        node, c = self.stack[-1], self.columns
        c["n"][node] += len(self.ending)
        c["conv"][node] = min(c["conv"][node], self.ending[0])
        ids = ",".join(map(str, self.ending))
        if c["skeleton"][node] >= 0:
            self.pieces.append((c["skeleton"][node], self.number << 32 | self.sent, ids))
        else:
            self.hash.update(("," * (self.sent > 0) + ids).encode())
        self.sent += 1
        self.ending = []

    def _end(self) -> None:
        """No more conversations end at the last path's node."""
        if self.ending:
            self._send()
        if self.sent:
            self.ends[self.stack[-1]] = self.hash.hexdigest()
            self.hash, self.sent = hashlib.sha256(), 0

    def _close(self, depth: int) -> None:
        """Finish the open nodes below ``depth`` and add them to their parents."""
        c = self.columns
        while len(self.stack) > depth + 1:
            node = self.stack.pop()
            parent = self.stack[-1]
            if c["skeleton"][node] < 0:
                c["leaves"][node] = c["leaves"][node] or 1
                c["saved"][node] += (c["n"][node] - 1) * c["size"][node]
                c["children"][parent] += 1
            for name in ("n", "leaves", "saved"):
                c[name][parent] += c[name][node]
            c["conv"][parent] = min(c["conv"][parent], c["conv"][node])

    def finish(self) -> Iterator[pa.RecordBatch]:
        self._end()
        self._close(0)
        c = {name: pa.array(np.frombuffer(values, np.int64)) for name, values in self.columns.items()}
        own = pc.greater_equal(c["skeleton"], 0)
        parent = pc.if_else(pc.less(c["parent"], 0), None, c["parent"])
        above = c["skeleton"].take(parent)
        unsure = pc.greater_equal(above, 0)
        none = pa.scalar(None, pa.int64())
        nothing = hashlib.sha256().hexdigest()
        columns = [
            c["conv"], c["depth"].cast(pa.int32()), pc.if_else(unsure, none, c["conv"].take(parent)), c["n"],
            c["children"], c["leaves"], c["saved"], pc.fill_null(pa.array(self.ends, pa.string()), nothing),
            pc.if_else(own, c["skeleton"], none).cast(pa.int32()),
            pc.if_else(unsure, above, none).cast(pa.int32()),
            pa.nulls(len(own), pa.int64()), pa.nulls(len(own), pa.string()),
        ]
        names = [field.split()[0] for field in FOUND.split(", ")]
        yield from pa.Table.from_arrays(columns, names).to_batches(max_chunksize=50_000)
        for skeleton, part, ids in self.pieces:
            values = [None] * 8 + [skeleton, None, part, ids]
            yield pa.record_batch([pa.array([v], column.type) for v, column in zip(values, columns)], names)


def _nodes_by_range(stored: DataFrame, splitters: list[tuple[bytes, int]],
                    trie: dict[tuple[int, bytes], int]) -> DataFrame:
    sent = stored.sparkSession.sparkContext.broadcast((splitters, trie))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = sent.value[0]
        for batch in batches:
            ranges = [bisect_right(starts, at) for at in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.record_batch([pa.array(ranges, pa.int32()), *batch.columns], ["range", "path", "conv_id"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            for number, path, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or number != current.number:
                    if current is not None:
                        yield from current.finish()
                    current = _Range(number, sent.value[1])
                current.add(path, conv)
        if current is not None:
            yield from current.finish()

    dealt = stored.select("path", "conv_id").mapInArrow(place, "range int, path binary, conv_id long")
    return dealt.repartition("range").sortWithinPartitions("range", "path", "conv_id").mapInArrow(build, FOUND)


def _ends_of_skeleton(pieces: DataFrame) -> dict[int, str]:
    """SHA-256 of the ids that end at each skeleton node, from runs of ids in order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total = None, None
        for batch in batches:
            for skeleton, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if skeleton != node:
                    if node is not None:
                        yield pa.record_batch([pa.array([node], pa.int32()), pa.array([total.hexdigest()])], ["node", "ends"])
                    node, total = skeleton, hashlib.sha256(ids.encode())
                else:
                    total.update(f",{ids}".encode())
        if node is not None:
            yield pa.record_batch([pa.array([node], pa.int32()), pa.array([total.hexdigest()])], ["node", "ends"])

    dealt = pieces.select("skeleton", "part", "ids").repartition("skeleton").sortWithinPartitions("skeleton", "part")
    return {r.node: r.ends for r in dealt.mapInArrow(digest, "node int, ends string").collect()}


def _skeleton_nodes(found: DataFrame, trie: dict[tuple[int, bytes], int]) -> dict[int, tuple]:
    """The finished rows of the skeleton, by number: at most as many as the splitters have turns."""
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shares = found.where("skeleton is not null and part is null").groupBy("skeleton").agg(F.min("conv_id"), *sums)
    total = {node: values for node, *values in shares.collect()}
    ends = _ends_of_skeleton(found.where("part is not null"))
    above = {node: (parent, int.from_bytes(entry[16:])) for (parent, entry), node in trie.items()}
    depth = {0: 0}
    for node, (parent, _) in above.items():
        depth[node] = depth[parent] + 1
        total[parent][2] += 1
    leaves, saved = dict.fromkeys(total, 0), dict.fromkeys(total, 0)
    for node in sorted(total, reverse=True):  # children first
        parent, size = above.get(node, (None, 0))
        leaves[node] += total[node][2] == 0
        saved[node] += (total[node][1] - 1) * size
        if parent is not None:
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    nothing = hashlib.sha256().hexdigest()
    return {
        node: (conv, depth[node], total[above[node][0]][0] if node else None, n, children, below + leaves[node],
               spared + saved[node], ends.get(node, nothing))
        for node, (conv, n, children, below, spared) in total.items()
    }


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of turns that a conversation begins with, the empty one included.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; null roles and texts are empty,
    and a null ``turn`` comes first. Turns of a conversation that share a number, repeated rows too, all count,
    ordered by a hash of their content. ``conversations`` may name further ``conv_id``, which have no turns.
    Rows with a null ``conv_id`` belong to no conversation. Without conversations there are no nodes. A
    conversation is handled as a row of 20 bytes for each turn, however long its texts.

    A node is the first ``depth`` turns of ``conv_id``, the smallest conversation that begins so. It comes with
    ``parent_conv_id`` (its parent's ``conv_id``), ``n_convs`` that begin so, ``n_children``, ``n_leaves`` below
    it or itself, ``saved_tokens`` (bytes of text not stored again if each node of its subtree were kept
    once), and ``ends_sha256`` over the ids, joined by commas, of the conversations that end there.
    """
    spark = turns.sparkSession
    stored = materialize(paths(turns, conversations))
    splitters = _splitters(stored)
    trie = _trie(splitters)
    found = materialize(_nodes_by_range(stored, splitters, trie))
    release(stored)

    skeleton = _skeleton_nodes(found, trie)
    parents = spark.createDataFrame([(node, row[0]) for node, row in skeleton.items()], "parent_skeleton int, above long")
    local = found.where("skeleton is null").join(F.broadcast(parents), "parent_skeleton", "left")
    names = [field.split()[0] for field in NODE.split(", ")]
    return local.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(names).union(
        spark.createDataFrame(list(skeleton.values()), NODE))
