"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.linking import components, confirmed_links, in_blocks, key_links, likely_among, set_linker
from rosterflow.llm.textscan import Words, distinct_in_rows, list_column, mix, row_slices, row_sums, shingles
from rosterflow.session import materialize, release

#: A signature has ``CHUNKS`` chunks of ``WIDTH`` minima of ``BITS`` bits. One minimum of a chunk may
#: differ, so signatures that differ in fewer than ``2 * CHUNKS`` minima always share a key. Sets at
#: a similarity of 0.8 miss all keys with a chance of three in a million, closer ones more rarely.
CHUNKS, WIDTH, BITS = 12, 6, 12
_FACTORS = np.random.default_rng(7).integers(0, 1 << 32, (2, CHUNKS * WIDTH), dtype=np.uint32) | np.uint32(1)


def signatures(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The low bits of each non-empty row's minima under ``CHUNKS * WIDTH`` hash functions."""
    filled = np.flatnonzero(np.diff(offsets))
    out = np.zeros((CHUNKS * WIDTH, len(offsets) - 1), np.uint64)
    high = (values >> np.uint64(32)).astype(np.uint32)
    if len(filled):
        for k in range(len(out)):
            out[k, filled] = np.minimum.reduceat(high * _FACTORS[0, k] + _FACTORS[1, k], offsets[filled])
    return out & np.uint64((1 << BITS) - 1)


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """For each row the keys of every chunk with each of its minima left out in turn."""
    keys = []
    for chunk in range(CHUNKS):
        own = signature[chunk * WIDTH : (chunk + 1) * WIDTH]
        for without in range(WIDTH):
            key = np.full(own.shape[1], chunk * WIDTH + without, np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            rest = np.zeros(own.shape[1], np.uint64)
            for k in range(WIDTH):
                if k != without:
                    rest = (rest << np.uint64(BITS)) | own[k]
            keys.append(mix(rest ^ mix(key)))
    return np.column_stack(keys)


def _shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    return distinct_in_rows(*shingles(Words(column), size))


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``n_shingles``, ``content`` (two fingerprints of the set) and ``keys`` of each text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            values, offsets = _shingle_sets(batch.column(1), size)
            number = np.diff(offsets)
            keys = chunk_keys(signatures(values, offsets))[number > 0]
            ends = np.concatenate(([0], np.cumsum(np.where(number > 0, keys.shape[1], 0))))
            sums = [row_sums(v, offsets).view(np.int64) for v in (values, mix(values ^ np.uint64(0x5851F42D4C957F2D)))]
            yield pa.record_batch(
                [batch.column(0), pa.array(number), *map(pa.array, sums),
                 list_column(pa.array(keys.ravel().view(np.int64)), ends)],
                ["id", "n_shingles", "content", "content2", "keys"],
            )

    schema = "id long, n_shingles long, content long, content2 long, keys array<long>"
    return docs.mapInArrow(scan, schema)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """Groups of documents joined by chains of similar word-shingle sets.

    Two texts link if their sets of ``shingle``-word runs share at least ``percent`` percent of their
    union. A shorter text is one run; texts without words link with nothing. Returns for each row
    ``key`` (an integer), ``n_shingles``, ``component_id`` (the smallest key in its group) and
    ``kept`` (whether that is its own). Rows that share a key count as one document's texts. A row
    with a null key is its own group and kept, with a null ``component_id``.

    Equal sets are brought together by fingerprint. The others become candidates through the keys of
    their signatures, and every link is confirmed on the full sets.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sets = materialize(shingle_sets(rows, shingle))
    same = ["content", "content2", "n_shingles"]
    usable = sets.where("n_shingles > 0 and id is not null")
    unique = materialize(usable.groupBy(*same).agg(F.min("id").alias("rep"), F.count("*").alias("n")))

    # One task's rows hold few copies of a set, and copies only repeat links, so no join is needed.
    near = components(key_links(usable))
    members = near.join(usable.select("id", "content", "n_shingles"), "id").join(
        unique.select("rep", "content"), "content").where("id = rep")
    members = materialize(members.select("id", "component", "content", F.col("n_shingles").alias("size")).distinct())
    alone = members.groupBy("component").agg(F.count("*").alias("n")).where("n > 1").select("component")
    grouped = members.join(alone, "component", "left_semi")
    texts = in_blocks(grouped).join(likely_among(rows, grouped), "id").select("cell", "id", "text")

    def prepare(batch: pa.RecordBatch) -> list[np.ndarray]:
        values, offsets = _shingle_sets(batch.column(2), shingle)
        return np.split(values, offsets[1:-1])

    links = confirmed_links(texts, prepare, set_linker(percent))
    copies = usable.join(unique.where("n > 1").drop("n"), same).where("id != rep").select(
        F.col("rep").alias("a"), F.col("id").alias("b"))
    groups = components(links.union(copies))
    release(members, unique)
    component = F.coalesce("component", "id")
    return sets.drop("keys", "content", "content2").join(groups, "id", "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"),
        (component.isNull() | (component == F.col("id"))).alias("kept"),
    )
