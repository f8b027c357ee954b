"""Words, fingerprints and sums over whole Arrow batches of texts, without a loop over rows.

Texts are handled as UTF-8 bytes. A word is a run of bytes outside ``\\x20 \\x09-\\x0D``, with
A-Z lower-cased. Words are known by 64-bit fingerprints: a polynomial over randomly weighted
bytes, modulo 2**64, then mixed. At a billion distinct words a handful of them share a
fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time. It bounds the scratch arrays, which take about 60 bytes for each.
SEGMENT = 1 << 20
#: The same for words, which are hashed fastest in the processor's cache.
WORD_SEGMENT = 1 << 14

_WEIGHTS = np.random.default_rng(20240601).integers(0, 1 << 64, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_WEIGHTS = _WEIGHTS[_LOWER]
_BASE = 0x9E3779B97F4A7C15 | 1
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: White space and all other ASCII bytes that are neither letters nor digits.
NOT_WORD = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_powers: dict[int, np.ndarray] = {}


def powers(length: int, base: int = _BASE) -> np.ndarray:
    """``base ** 0, 1, ... length - 1`` modulo 2**64; the longest array so far is kept."""
    have = _powers.get(base)
    if have is None or len(have) < length:
        size = max(length, SEGMENT + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = _powers[base] = np.multiply.accumulate(have)
    return have[:length]


INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if not len(column) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def row_slices(batches: Iterator[pa.RecordBatch], limit: int = 4 << 20, column: str = "text"
               ) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` text bytes; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def _edges(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end; a row's end always ends a word."""
    inside = ~breaks[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    first[cut] = inside[cut]
    last[cut - 1] = inside[cut - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class Words:
    """The words of a batch of texts.

    ``ids``: a fingerprint for each word; ``starts``, ``ends``: its bytes; ``rows``: word offsets
    of the texts, so text ``i`` has ``ids[rows[i]:rows[i + 1]]``. ``breaks`` tells the bytes that
    part words.
    """

    def __init__(self, column: pa.Array, breaks: np.ndarray = IS_SPACE):
        self.data, self.offsets = text_bytes(column)
        if not len(self.data):
            self.starts = self.ends = np.zeros(0, np.int64)
            self.ids = np.zeros(0, np.uint64)
            self.rows = np.zeros(len(self.offsets), np.int64)
            return
        self.starts, self.ends = _edges(self.data, self.offsets, breaks)
        self.rows = np.searchsorted(self.starts, self.offsets)
        self.ids = mix(span_hashes(self.data, self.starts, self.ends, _LOWER_WEIGHTS))

    def of_row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                weights: np.ndarray = _WEIGHTS) -> np.ndarray:
    """Polynomial hashes of disjoint byte spans given in order, a segment of spans at a time."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + WORD_SEGMENT, "right")))
        high = int(ends[j - 1])
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(weights[data[low:high]] * powers(high - low), out=total[1:])
        begin = starts[i:j] - low
        out[i:j] = (total[ends[i:j] - low] - total[begin]) * powers(high - low, INVERSE)[begin]
        i = j
    return out


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words and the texts' offsets among them.

    A text with fewer words has its whole sequence as one; one without words has none. Repeats
    within a text stay.
    """
    counts = np.diff(words.rows)
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(number)))
    if not offsets[-1]:
        return np.zeros(0, np.uint64), offsets
    at = np.arange(offsets[-1]) + np.repeat(words.rows[:-1] - offsets[:-1], number)
    padded = np.concatenate((words.ids, np.zeros(size, np.uint64)))
    factors = powers(size + 1)[1:]
    short = np.repeat(np.where(counts < size, counts, size), number)
    is_short = short < size
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        part = padded[at + k] * factors[k]
        part[is_short & (short <= k)] = 0
        out += part
    return mix(out + short.astype(np.uint64)), offsets


def distinct_in_rows(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values sorted and without repeats, with the new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[offsets[:-1][np.diff(offsets) > 0]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))
    return values[fresh], kept[offsets]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row's values; an empty row has 0."""
    out = np.zeros(len(offsets) - 1, values.dtype)
    filled = np.diff(offsets) > 0
    if filled.any():
        out[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return out


def list_column(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """A list column whose row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)
