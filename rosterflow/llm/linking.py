"""Groups of similar rows: candidates that share a key, links confirmed within them, components.

No step emits all pairs of a group. Rows with a common key are chained, each group is searched
from one row to the next, and only links that join something new are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.textscan import text_bytes
from rosterflow.session import materialize, release

#: Units of work (words or bytes) that one task compares with each other.
BLOCK = 2_000_000
#: Keys that a task brings together before it sends them on.
HELD = 1_500_000
#: Ranges of keys for each shuffle partition.
RANGES = 16

Linker = Callable[[int, np.ndarray], np.ndarray]


def _chains(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by key: the distinct links between neighbours, and which rows are a key's first."""
    same = keys[1:] == keys[:-1]
    a, b = ids[:-1][same], ids[1:][same]
    a, b = np.minimum(a, b), np.maximum(a, b)
    order = np.lexsort((b, a))
    links = np.column_stack((a[order], b[order]))
    fresh = np.concatenate((np.ones(len(links[:1]), bool), (links[1:] != links[:-1]).any(1)))
    return links[fresh & (links[:, 0] != links[:, 1])], np.concatenate(([True], ~same))


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds the bytes of ``values`` from end ``i - 1`` to end ``i``."""
    offsets = np.concatenate(([0], ends)) * (values.nbytes // max(len(values), 1))
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)),
                                                          pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.Array) -> np.ndarray:
    """The numbers that all rows of a binary column hold."""
    return text_bytes(column)[0].view(np.int64)


def key_links(rows: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all rows of ``id`` and ``keys`` which share a key.

    ``keys`` is a list of longs, or their bytes. Each task first chains its own rows, and sends on one
    of them for each key, so a key that very many rows share moves one row from each task. Keys move by
    ranges, as one value for all that a task has of a range.
    """
    ranges = RANGES * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sent() -> pa.RecordBatch:
            keys, ids = (np.concatenate([h[i] for h in held]) for i in (0, 1))
            order = np.argsort(keys)
            keys, ids = keys[order], ids[order]
            links, first = _chains(keys, ids)
            keys, ids = keys[first], ids[first]
            ends = np.append(np.searchsorted(keys, starts), len(keys))
            filled = np.flatnonzero(np.diff(ends, prepend=0))
            ends = ends[filled]
            known = np.arange(1, len(ends) + 1) * len(links) // len(ends)
            return pa.record_batch([pa.array(filled), _packed(keys, ends), _packed(ids, ends), _packed(links, known)],
                                   ["range", "keys", "ids", "links"])

        for batch in batches:
            lists = batch.column(1)
            if pa.types.is_binary(lists.type):
                keys, number = _unpacked(lists), pc.binary_length(lists).to_numpy(False) // 8
            else:
                keys, number = lists.flatten().to_numpy(False), lists.value_lengths().to_numpy(False)
            if not len(keys):
                continue
            held.append((keys.view(np.uint64), np.repeat(batch.column(0).to_numpy(False), number)))
            size += len(keys)
            if size >= HELD:
                yield sent()
                held, size = [], 0
        if held:
            yield sent()

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []

        def found() -> np.ndarray:
            keys, ids = (np.concatenate([_unpacked(h.column(i)) for h in held]) for i in (1, 2))
            order = np.argsort(keys)
            return _chains(keys[order], ids[order])[0]

        for batch in batches:
            links = [_unpacked(batch.column(3)).reshape(-1, 2)]
            number = batch.column(0).to_numpy(False)
            cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
            for start, end in zip(cuts, cuts[1:]):
                if start < end:
                    if held and number[start] != current:
                        links.append(found())
                        held = []
                    current = number[start]
                    held.append(batch.slice(start, end - start))
            yield _link_batch(np.concatenate(links))
        if held:
            yield _link_batch(found())

    sent = rows.select("id", "keys").mapInArrow(gather, "range long, keys binary, ids binary, links binary")
    return sent.repartition("range").sortWithinPartitions("range").mapInArrow(chain, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every row that ``links`` (``a``, ``b``) names.

    Each round points every row at the least row next to it and merges the two, by id in one round
    and by a hash of it in the next. Stars need a round or two; hashing lets any other shape, long
    paths too, shrink by a constant share. Links and rows stay distributed.
    """
    edges = materialize(links.where("a != b").distinct())
    steps = []
    number = 0
    while True:
        both = edges.union(edges.select("b", "a"))
        rank = (lambda c: c) if number % 2 == 0 else (lambda c: F.xxhash64(c, F.lit(number)))
        near = both.groupBy("a").agg(F.min(F.struct(rank(F.col("b")).alias("rank"), F.col("b").alias("id"))).alias("n"))
        own = F.struct(rank(F.col("a")).alias("rank"), F.col("a").alias("id"))
        step = materialize(near.select(F.col("a").alias("id"), F.least("n", own)["id"].alias("to")))
        steps.append(step)
        merged = (
            edges.join(step.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
            .where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        )
        merged = materialize(merged)
        release(edges)
        edges = merged
        number += 1
        if edges.isEmpty():
            break
    found = steps[0]
    for step in steps[1:]:
        nxt = step.select(F.col("id").alias("to"), F.col("to").alias("further"))
        found = found.join(nxt, "to", "left").select("id", F.coalesce("further", "to").alias("to"))
    found = materialize(found)
    release(edges, *steps)
    least = found.groupBy("to").agg(F.min("id").alias("component"))
    return found.join(least, "to").select("id", "component")


#: Bits of the filter that picks rows before a shuffle. It is sent to all tasks: at most a million rows of two numbers.
FILTER_BITS = 1 << 26


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``id`` isn't one of ``ids``, and without moving any.

    Each id sets one bit of a fixed number, so a join with ``ids`` has to follow.
    """
    at = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(at, 6).cast("int").alias("_word"), F.pmod(at, F.lit(64)).cast("int").alias("_bit")
    words = ids.select(word, bit).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    found = rows.select("*", word, bit).join(F.broadcast(words), "_word").where(F.expr("shiftright(_bits, _bit) & 1 = 1"))
    return found.select(rows.columns)


def in_blocks(members: DataFrame) -> DataFrame:
    """Deal the rows of each ``component`` out to tasks that together compare all its pairs.

    ``members`` has ``id``, ``component`` and ``size``, the work of comparing a row. A component of
    up to ``BLOCK`` is one ``cell``. A larger one is cut into blocks, with a cell for each two.
    """
    total = members.groupBy("component").agg(F.sum("size").alias("_total"))
    blocks = F.greatest(F.lit(1), F.ceil(2 * F.col("_total") / BLOCK)).cast("int")
    blocks = F.when(F.col("_total") <= BLOCK, 1).otherwise(blocks)
    block = F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    dealt = members.join(total, "component").withColumn("_blocks", blocks).withColumn("_block", block)
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    dealt = dealt.where("_blocks = 1 or _other != _block")
    cell = F.xxhash64("component", F.least("_block", "_other"), F.greatest("_block", "_other"))
    return dealt.select("id", "component", cell.alias("cell"))


def search(ids: np.ndarray, linked: Linker) -> list[tuple[int, int]]:
    """Links that connect exactly the rows that a chain of true links connects.

    Starting from the first row left, each row found is compared with all rows not yet found.
    ``linked(row, others)`` tells which of ``others`` link with ``row``.
    """
    links, left = [], np.argsort(ids, kind="stable")
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            hit = linked(queue.pop(), left)
            if hit.any():
                queue.extend(left[hit].tolist())
                links += [(int(ids[root]), int(ids[x])) for x in left[hit]]
                left = left[~hit]
    return links


def confirmed_links(rows: DataFrame, prepare: Callable[[pa.RecordBatch], list],
                    linker: Callable[[list], Linker], later: Callable[[list], list] = lambda links: []) -> DataFrame:
    """Search each ``cell`` of ``rows`` (``cell``, ``id``, further columns) for true links.

    ``prepare`` turns a batch into what is kept for each row, and ``linker`` makes the comparison
    for the kept rows of one cell. ``later`` gives the links of pairs that the comparison put off,
    knowing those found.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, kept = None, [], []

        def found() -> list[tuple[int, int]]:
            return search(np.array(ids), linker(kept)) if len(ids) > 1 else []

        for whole in batches:
            links: list[tuple[int, int]] = []
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                for c, i, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), prepare(batch)):
                    if c != cell:
                        links += found()
                        cell, ids, kept = c, [], []
                    ids.append(i)
                    kept.append(x)
            yield _link_batch(links + later(links))
        links = found()
        yield _link_batch(links + later(links))

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(scan, "a long, b long")


def _link_batch(links: list[tuple[int, int]] | np.ndarray) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def set_linker(percent: int) -> Callable[[list[np.ndarray]], Linker]:
    """Links sorted sets that share at least ``percent`` percent of their union."""

    def linker(sets: list[np.ndarray]) -> Linker:
        """Exact Jaccard similarity of one set with others, by marking its members."""
        sizes = np.array([len(s) for s in sets])
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        members = np.unique(np.concatenate(sets), return_inverse=True)[1]
        mark = np.zeros(members.max() + 1, np.int64)

        def linked(row: int, others: np.ndarray) -> np.ndarray:
            near = (100 * sizes[others] >= percent * sizes[row]) & (100 * sizes[row] >= percent * sizes[others])
            if not near.any():
                return near
            close = others[near]
            mark[members[offsets[row] : offsets[row + 1]]] = 1
            ends = np.cumsum(sizes[close])
            at = np.arange(ends[-1]) + np.repeat(offsets[close] - ends + sizes[close], sizes[close])
            common = np.add.reduceat(mark[members[at]], ends - sizes[close])
            mark[members[offsets[row] : offsets[row + 1]]] = 0
            near[near] = 100 * common >= percent * (sizes[close] + sizes[row] - common)
            return near

        return linked

    return linker
