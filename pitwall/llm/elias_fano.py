"""Elias-Fano encoding of ascending integers.

The low bits of every value are packed one after the other. The rest is unary:
value ``i`` sets bit ``(value >> low_bits) + i`` of a bit vector. That takes
about ``2 + log2(largest / count)`` bits a value. The position of every
``SAMPLE``-th set bit is stored too, so one value is found by reading a few
bytes after the nearest sample.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 256


class EliasFano:
    """Ascending non-negative integers, read one by one or all at once."""

    def __init__(self, count: int, low_bits: int, high: np.ndarray, low: np.ndarray,
                 samples: np.ndarray):
        self.count, self.low_bits = count, low_bits
        self.high, self.low, self.samples = high, low, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        largest = int(values[-1]) if n else 0
        low_bits = max(0, (largest // n).bit_length() - 1) if n else 0
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        places = np.arange(low_bits, dtype=np.uint64)
        low = (values[:, None] >> places & np.uint64(1)).astype(np.uint8)
        return cls(n, low_bits, np.packbits(bits, bitorder="little"),
                   np.packbits(low.ravel(), bitorder="little"), ones[::SAMPLE].astype("<u4"))

    def select(self, i: int) -> int:
        """The value at index ``i``."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at = int(self.samples[i // SAMPLE])
        missing = i % SAMPLE  # set bits after the sampled one
        byte = at // 8
        first = int(self.high[byte]) & 0xFF << at % 8
        while missing >= first.bit_count():
            missing -= first.bit_count()
            byte += 1
            first = int(self.high[byte])
        for _ in range(missing):
            first &= first - 1
        one = byte * 8 + (first & -first).bit_length() - 1
        start = i * self.low_bits
        end = start + self.low_bits
        word = int.from_bytes(self.low[start // 8:(end + 7) // 8].tobytes(), "little")
        low = word >> start % 8 & (1 << self.low_bits) - 1
        return one - i << self.low_bits | low

    def all(self) -> np.ndarray:
        """Every value in order."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        low = np.unpackbits(self.low, bitorder="little", count=self.count * self.low_bits)
        places = np.int64(1) << np.arange(self.low_bits, dtype=np.int64)
        return (ones - np.arange(self.count) << self.low_bits) + low.reshape(
            self.count, self.low_bits) @ places

    def parts(self) -> dict[str, int]:
        """The sizes that ``from_bytes`` needs."""
        return {"count": self.count, "low_bits": self.low_bits,
                "high": len(self.high), "low": len(self.low), "samples": len(self.samples)}

    def to_bytes(self) -> bytes:
        return self.high.tobytes() + self.low.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: memoryview, parts: dict[str, int]) -> EliasFano:
        high, low = parts["high"], parts["low"]
        return cls(parts["count"], parts["low_bits"], np.frombuffer(data[:high], np.uint8),
                   np.frombuffer(data[high:high + low], np.uint8),
                   np.frombuffer(data[high + low:high + low + 4 * parts["samples"]], "<u4"))
