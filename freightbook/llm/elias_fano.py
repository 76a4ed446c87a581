"""Elias-Fano encoding of a non-decreasing sequence, with a select index for random access.

n values below u take about 2 + log2(u / n) bits each. The low bits of each value are bit-packed
unchanged. The high bits h of the value at index i are stored by setting bit h + i of a bit vector.
Decoding the i-th value requires the position of the i-th set bit, which is found by scanning from
an index that samples every 256th position.
"""

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_INTERVAL = 256
# Header fields: value count, low bits per value, and size of the bit vector in bytes.
_HEADER = struct.Struct("<IBI")


@dataclass(frozen=True)
class EliasFano:
    """An encoded non-decreasing sequence of fewer than 2**30 unsigned 64-bit values."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must ascend.")
        count = len(values)
        low_width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        low = np.empty((count, low_width), np.uint8)
        for bit in range(low_width):
            low[:, bit] = values >> bit & 1
        positions = (values >> low_width).astype(np.int64) + np.arange(count)
        high = np.zeros(positions[-1] + 1 if count else 0, bool)
        high[positions] = True
        samples = positions[::SAMPLE_INTERVAL].astype("<u4")
        return cls(count, low_width, np.packbits(low), np.packbits(high), samples)

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, low_width, high_bytes = _HEADER.unpack_from(data)
        low_bytes = (count * low_width + 7) // 8
        body = np.frombuffer(data, np.uint8)[_HEADER.size :]
        low, high, samples = np.split(body, [low_bytes, low_bytes + high_bytes])
        return cls(count, low_width, low, high, samples.view("<u4"))

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_width, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``[start, stop)`` without decoding the rest."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start} to {stop} is not within {self.count} values.")
        if start == stop:
            return np.empty(0, np.uint64)
        start_sample, offset = divmod(start, SAMPLE_INTERVAL)
        end_sample = -(-stop // SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.high)
        )
        positions = (
            start_bit
            + np.flatnonzero(_unpack_bit_range(self.high, start_bit, end_bit))[offset:][
                : stop - start
            ]
        )
        values = (positions - np.arange(start, stop)).astype(
            np.uint64
        ) << self.low_width
        low = _unpack_bit_range(self.low, start * self.low_width, stop * self.low_width)
        for bit in range(self.low_width):
            values |= low[bit :: self.low_width].astype(np.uint64) << bit
        return values


def _unpack_bit_range(packed: np.ndarray, start_bit: int, end_bit: int) -> np.ndarray:
    return np.unpackbits(packed[start_bit // 8 : (end_bit + 7) // 8])[start_bit % 8 :][
        : end_bit - start_bit
    ]
