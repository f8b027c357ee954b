"""Elias-Fano code for ascending numbers, with a select directory.

``n`` numbers below ``u`` take about ``n * (2 + log2(u / n))`` bits. The low bits of each number lie
side by side. The high parts are a bit vector in which the ``i``-th set bit stands at the number's high
part plus ``i``, so finding that bit gives the number back. A 32-bit count for every 512 bits leads there
without reading the rest.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

#: Bits of the high part that one entry of the directory covers.
SPAN = 512
#: Numbers decoded at a time, each with ``SPAN`` bytes of scratch space.
AT_ONCE = 8192


@dataclass(frozen=True)
class EliasFano:
    """``values[i]`` of an ascending list, for any ``i``, without decoding the others."""

    count: int
    width: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode ascending unsigned 64-bit numbers; repeats are fine."""
        values = np.asarray(values, np.uint64)
        count = len(values)
        width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        at = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        size = -(-(int(at[-1]) + 1 if count else 0) // SPAN) * SPAN
        marks = np.zeros(size, np.uint8)
        marks[at] = 1
        ones = marks.reshape(-1, SPAN).sum(1, dtype=np.int64)
        return cls(count, width, low, np.packbits(marks, bitorder="little"),
                   (np.cumsum(ones) - ones).astype(np.uint32))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The numbers at ``ranks`` (from 0, below ``count``)."""
        ranks = np.asarray(ranks, np.int64)
        if len(ranks) > AT_ONCE:
            parts = [self.select(ranks[i : i + AT_ONCE]) for i in range(0, len(ranks), AT_ONCE)]
            return np.concatenate(parts)
        span = np.searchsorted(self.ones_before, ranks, "right") - 1
        bits = np.unpackbits(self.high.reshape(-1, SPAN // 8)[span], axis=1, bitorder="little")
        wanted = ranks - self.ones_before[span] + 1
        inside = (np.cumsum(bits, axis=1, dtype=np.int16) < wanted[:, None]).sum(1)
        found = (span * SPAN + inside - ranks).astype(np.uint64) << np.uint64(self.width)
        at = ranks[:, None] * self.width + np.arange(self.width)
        low = (self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1
        return found | (low.astype(np.uint64) << np.arange(self.width, dtype=np.uint64)).sum(1, dtype=np.uint64)

    def to_bytes(self) -> bytes:
        """Little-endian: the count, the low width, the directory's size, then directory, high and low parts."""
        head = struct.pack("<QII", self.count, self.width, len(self.ones_before))
        return head + self.ones_before.astype("<u4").tobytes() + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, width, spans = struct.unpack_from("<QII", data)
        high = 16 + 4 * spans
        low = high + spans * SPAN // 8
        return cls(count, width, np.frombuffer(data, np.uint8, offset=low),
                   np.frombuffer(data, np.uint8, low - high, high), np.frombuffer(data, "<u4", spans, 16))
