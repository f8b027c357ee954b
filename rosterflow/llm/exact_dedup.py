"""Exact deduplication of texts of any length by composable polynomial fingerprints."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.textscan import IS_SPACE, powers, row_slices, span_hashes, text_bytes
from rosterflow.session import materialize

#: Bytes of normalised text in a chunk.
CHUNK = 1 << 16
_BASE = int(powers(2)[1])
_MASK = (1 << 64) - 1


def combine(left: int, left_length: int, right: int) -> int:
    """The fingerprint of two texts joined, from theirs and the length of the first."""
    return (left + right * pow(_BASE, left_length, 1 << 64)) & _MASK


def squeeze_spaces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``[\\x20\\x09-\\x0D]`` within a text as one space, with the new offsets."""
    space = IS_SPACE[data]
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[offsets[:-1][np.diff(offsets) > 0]] = True
    kept = np.concatenate(([0], np.cumsum(keep)))
    return np.where(space, np.uint8(32), data)[keep], kept[offsets]


def fingerprint_chunks(data: np.ndarray, chunk: int = CHUNK) -> tuple[int, bytes]:
    """A text's fingerprint, combined from its chunks', and the chunks' SHA-256 digests in order."""
    starts = np.arange(0, len(data), chunk)
    ends = np.minimum(starts + chunk, len(data))
    whole = 0
    for start, part in zip(starts.tolist(), span_hashes(data, starts, ends).tolist()):
        whole = combine(whole, start, part)
    return whole, b"".join(hashlib.sha256(data[s:e]).digest() for s, e in zip(starts, ends))


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``fingerprint``, ``n_bytes``, ``chunks`` and ``text_sha256`` of every text.

    All describe the text with each run of white space as one space; null counts as empty.
    ``chunks`` holds a digest for every 64 KiB.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            data, at = squeeze_spaces(*text_bytes(batch.column(1)))
            lengths = np.diff(at)
            prints, chunks, digests = np.zeros(len(lengths), np.uint64), [], []
            short = (lengths > 0) & (lengths <= CHUNK)
            prints[short] = span_hashes(data, at[:-1][short], at[1:][short])
            for i, (start, end) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                whole = hashlib.sha256(data[start:end])
                digests.append(whole.hexdigest())
                if end - start > CHUNK:
                    prints[i], own = fingerprint_chunks(data[start:end])
                    chunks.append(own)
                else:
                    chunks.append(whole.digest())
            yield pa.record_batch(
                [batch.column(0), pa.array(prints.view(np.int64)), pa.array(lengths),
                 pa.array(chunks, pa.binary()), pa.array(digests)],
                ["key", "fingerprint", "n_bytes", "chunks", "text_sha256"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, fingerprint long, n_bytes long, chunks binary, text_sha256 string"
    return rows.mapInArrow(scan, schema).withColumnRenamed("key", key)


def exact_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each input row: which row of its equal texts stays.

    Columns: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. Texts are equal if
    they are identical once each run of white space is one space; null equals empty. The smallest
    key stays, null keys last; of rows that share it, one stays. Texts are grouped by fingerprint
    and length, and compared chunk by chunk through the chunks' SHA-256 digests, so texts whose
    fingerprints collide stay apart. Counting combines within tasks, so a text with very many
    copies moves one row from each task.
    """
    prints = materialize(
        fingerprints(docs, text, key).withColumn("_row", F.monotonically_increasing_id())
    )
    same = ["fingerprint", "n_bytes", "chunks"]
    first = F.min(F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("id"), "_row"))
    groups = prints.groupBy(*same).agg(first.alias("first"), F.count("*").alias("group_size"))
    return prints.join(groups, same).select(
        key, F.col("first.id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("first._row")).alias("kept"), "text_sha256",
    )
