"""Pack tokenised documents into training sequences by hierarchical best fit.

Every partition packs its pieces by best fit, largest first. Sequences that are nearly full are
final. The others become items themselves: their partitions are merged a few at a time and packed
again, until one small partition is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.textscan import row_slices
from rosterflow.llm.tokens import piece_table
from rosterflow.session import materialize

#: A sequence with at most this share left over is final before the last round.
SLACK = 1 / 256
#: Partitions merged into one between rounds.
FAN_IN = 8


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document's ids, ended by ``end_id``, cut into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` have several pieces, and only the last may be shorter.
    A null or empty text is the end id alone. ``ids_crc32`` is the checksum of the piece's ids as
    little-endian unsigned 32-bit numbers.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    table = piece_table(docs, tokenizer_path, [], ids=True)
    end = np.array([end_id], "<u4").tobytes()
    kind = rows.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table()
        for batch in row_slices(batches):
            texts = [(x or b"").split() for x in pc.cast(batch.column(1), pa.binary()).to_pylist()]
            at, out = [], []
            for i, words in enumerate(texts):
                ids = b"".join([*map(known.__getitem__, words), end])
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    at.append(i)
                    out.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(x, pa.int64()) for x in zip(*out)]
            columns[0] = columns[0].cast(pa.int32())
            yield pa.record_batch(
                [batch.column(0).take(pa.array(at)), *columns],
                ["key", "piece", "start", "length", "ids_crc32"],
            )

    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(cut, schema).withColumnRenamed("key", key)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit, largest first: each item's bin and offset there, and the bins' fill.

    Open bins are kept by free space. The bits of one integer tell which free spaces occur, so the
    tightest bin is found in the same time however many are open.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    fill: list[int] = []
    occurring = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = occurring >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[free].pop()
            if not open_bins[free]:
                occurring ^= 1 << free
        else:
            free, chosen = capacity, len(fill)
            fill.append(0)
        bins[i], offsets[i] = chosen, fill[chosen]
        fill[chosen] += length
        left = free - length
        if left:
            if not open_bins[left]:
                occurring |= 1 << left
            open_bins[left].append(chosen)
    return bins, offsets, np.array(fill, np.int64)


def _round(items: DataFrame, capacity: int, number: int) -> DataFrame:
    """Pack each partition's items (``item``, ``length``); bins get ids that no other round uses."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows = pa.Table.from_batches(batches, pa.schema([("item", pa.int64()), ("length", pa.int64())]))
        if not rows.num_rows:
            return
        bins, offsets, fill = best_fit(rows["length"].to_numpy(), capacity)
        first = (number << 56) + (TaskContext.get().partitionId() << 32)
        table = pa.table([rows["item"], pa.array(bins + first), pa.array(offsets), pa.array(fill[bins])],
                         ["item", "bin", "place", "fill"])
        yield from table.to_batches(max_chunksize=50_000)

    return items.mapInArrow(pack, "item long, bin long, place long, fill long")


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign every piece (``length`` at most ``capacity``) a ``sequence_id`` and an ``offset``.

    All columns and rows of ``pieces`` stay. The sequences have no gaps and overlap nowhere. A
    round's items lie in ever fewer partitions, and only underfull sequences go on, at most a few
    for each partition, so the last round is small at any size of the input.
    """
    pieces = materialize(pieces.withColumn("_item", F.monotonically_increasing_id()))
    items = pieces.select(F.col("_item").alias("item"), "length")
    parts = max(1, items.rdd.getNumPartitions())
    placed = None
    number = 0
    while True:
        number += 1
        packed = materialize(_round(items, capacity, number))
        if placed is None:
            placed = packed.select("item", "bin", F.col("place").alias("at"), "fill")
        else:
            moved = packed.select(F.col("item").alias("bin"), F.col("bin").alias("outer"), "place",
                                  F.col("fill").alias("outer_fill"))
            placed = placed.join(moved, "bin", "left").select(
                "item", F.coalesce("outer", "bin").alias("bin"),
                (F.col("at") + F.coalesce("place", F.lit(0))).alias("at"),
                F.coalesce("outer_fill", "fill").alias("fill"),
            )
        if parts == 1:
            break
        parts = -(-parts // FAN_IN)
        open_bins = packed.where(F.col("fill") < capacity * (1 - SLACK))
        items = open_bins.where("place = 0").select(F.col("bin").alias("item"), F.col("fill").alias("length"))
        items = items.coalesce(parts)
    placed = placed.select(F.col("item").alias("_item"), F.col("bin").alias("sequence_id"),
                           F.col("at").alias("offset"))
    return pieces.join(placed, "_item").drop("_item")
