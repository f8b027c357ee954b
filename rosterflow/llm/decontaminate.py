"""Find benchmark items inside documents by size-partitioned MinHash containment search."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.textscan import NOT_WORD, Words, distinct_in_rows, mix, row_slices, shingles

#: Bytes of item texts searched for in one pass over the documents; more items take more passes.
ITEM_BYTES = 32 << 20
#: Slots of the table that tells most shingles apart from the items' minima.
SLOTS = 1 << 22


class ItemIndex:
    """Bottom-k MinHash sketches of items, each size partition with its own k.

    A document that holds at least ``percent`` percent of an item's ``n`` shingles lacks at most
    ``n - ceil(n * percent / 100)``. One more than the largest such number in the item's size
    partition are kept as its sketch, so the document always holds a shingle of the sketch.
    """

    def __init__(self, texts: pa.Array, size: int, percent: int):
        words = Words(texts, NOT_WORD)
        values, offsets = distinct_in_rows(*shingles(words, size))
        self.sets = np.split(values, offsets[1:-1])
        self.short = sorted({int(n) for n in np.diff(words.rows) if 0 < n < size})
        keys, owners = [], []
        for item, own in enumerate(self.sets):
            if len(own):
                largest = (1 << len(own).bit_length()) - 1
                kept = largest - -(-largest * percent // 100) + 1
                keys.append(own[np.argsort(mix(own))[:kept]])
                owners.append(np.full(len(keys[-1]), item))
        self.keys = np.concatenate(keys or [np.zeros(0, np.uint64)])
        self.owners = np.concatenate(owners or [np.zeros(0, np.int64)])
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.owners = self.keys[order], self.owners[order]
        self.seen = np.zeros(SLOTS, bool)
        self.seen[self.keys & np.uint64(SLOTS - 1)] = True

    def candidates(self, values: np.ndarray) -> np.ndarray:
        """Pairs of a position in ``values`` and an item whose sketch has the shingle there."""
        at = np.flatnonzero(self.seen[values & np.uint64(SLOTS - 1)])
        first = np.searchsorted(self.keys, values[at], "left")
        number = np.searchsorted(self.keys, values[at], "right") - first
        item = np.arange(number.sum()) + np.repeat(first - np.cumsum(number) + number, number)
        return np.column_stack((np.repeat(at, number), self.owners[item]))


def contained_items(docs: DataFrame, items: DataFrame, shingle: int = 5, percent: int = 80,
                    text: str = "text", key: str = "doc_id", item_text: str = "text",
                    item_key: str = "item_id") -> DataFrame:
    """Every document and item where the document holds most of the item's word shingles.

    Words are runs of letters and digits, lower-cased; other ASCII characters part them. Returns a
    row for each pair with at least ``percent`` percent of the item's distinct ``shingle``-word runs
    in the document: ``key``, ``item_key``, ``item_shingles`` and ``containment`` (0 to 1). An item
    with fewer words is one run of them. Null texts and those without words match nothing; repeated
    rows of either table repeat their pairs.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    wanted = items.select(F.col(item_key).alias("item"), F.col(item_text).cast("string").alias("text"))
    wanted = wanted.where("text is not null")
    total = wanted.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    passes = -(-total // ITEM_BYTES) or 1
    part = F.pmod(F.xxhash64("text"), F.lit(passes))
    kind, item_kind = (f.schema[c].dataType.simpleString() for f, c in ((rows, "key"), (wanted, "item")))
    schema = f"key {kind}, item {item_kind}, item_shingles long, containment double"

    def search(block: DataFrame) -> DataFrame:
        table = block.toArrow().combine_chunks()
        texts = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
        sent = docs.sparkSession.sparkContext.broadcast(
            (ItemIndex(texts, shingle, percent), table["item"]))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, names = sent.value
            for batch in row_slices(batches):
                words = Words(batch.column(1), NOT_WORD)
                sets = [shingles(words, n) for n in [*index.short, shingle]]
                pairs = []
                for values, offsets in sets:
                    found = index.candidates(values)
                    row = np.searchsorted(offsets, found[:, 0], "right") - 1
                    pairs.append(np.column_stack((row, found[:, 1])))
                at, which, sizes, shares = [], [], [], []
                last, held = -1, None
                for row, item in np.unique(np.concatenate(pairs), axis=0).tolist():
                    if row != last:
                        held = np.concatenate([v[o[row] : o[row + 1]] for v, o in sets])
                        last = row
                    own = index.sets[item]
                    common = int(np.isin(own, held).sum())
                    if 100 * common >= percent * len(own):
                        at.append(row)
                        which.append(item)
                        sizes.append(len(own))
                        shares.append(common / len(own))
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(at, pa.int64())),
                     names.take(pa.array(which, pa.int64())).combine_chunks(),
                     pa.array(sizes, pa.int64()), pa.array(shares, pa.float64())],
                    ["key", "item", "item_shingles", "containment"],
                )

        return rows.mapInArrow(scan, schema)

    found = reduce(DataFrame.union, [search(wanted.where(part == n)) for n in range(passes)])
    return found.withColumnsRenamed({"key": key, "item": item_key})
