"""Elias-Fano coding: rising integers in little more than the least space, each readable on its own."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Numbers between two kept positions of the high part.
SAMPLE = 256


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpacked(data: np.ndarray, first: int, last: int) -> np.ndarray:
    """The bits from ``first`` up to ``last``."""
    start = first // 8
    return np.unpackbits(data[start : -(-last // 8)], bitorder="little")[first - 8 * start : last - 8 * start]


class EliasFano(NamedTuple):
    """A sequence of 64-bit integers that never fall.

    Each number is its distance to the first one. The ``low_bits`` lowest bits
    of the distances are stored as they are. The rest is stored in unary: the
    i-th number sets the bit at its high part plus i. Together that takes
    about ``2 + log2(range / size)`` bits a number. ``samples`` holds the place
    of every ``SAMPLE``-th set bit, from where a number is found by counting.
    """

    size: int
    first: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        numbers = np.asarray(numbers, np.int64)
        if not len(numbers):
            return cls(0, 0, 0, *(np.empty(0, np.uint8),) * 2, np.empty(0, np.uint32))
        distances = numbers.view(np.uint64) - numbers[:1].view(np.uint64)
        low_bits = max(0, (int(distances[-1]) // len(numbers)).bit_length() - 1)
        low = (distances[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        places = (distances >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(numbers))
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        return cls(len(numbers), int(numbers[0]), low_bits, _packed(low.astype(np.uint8).ravel()), _packed(high), places[::SAMPLE].astype(np.uint32))

    def range(self, start: int, stop: int) -> np.ndarray:
        """The numbers from index ``start`` up to ``stop``."""
        if not 0 <= start <= stop <= self.size:
            raise IndexError(f"{start} to {stop} of {self.size}")
        if start == stop:
            return np.empty(0, np.int64)
        known = int(self.samples[start // SAMPLE])
        after = (stop - 1) // SAMPLE + 1
        end = int(self.samples[after]) if after < len(self.samples) else 8 * len(self.high)
        places = known + np.flatnonzero(_unpacked(self.high, known, end))[start % SAMPLE :][: stop - start]
        distances = (places - np.arange(start, stop)).astype(np.uint64) << np.uint64(self.low_bits)
        low = _unpacked(self.low, start * self.low_bits, stop * self.low_bits).reshape(stop - start, self.low_bits)
        distances += (low.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (distances + np.array([self.first], np.int64).view(np.uint64)).view(np.int64)

    def select(self, index: int) -> int:
        """The number at ``index``."""
        return int(self.range(index, index + 1)[0])

    def arrays(self) -> list[np.ndarray]:
        return [self.low, self.high, self.samples.view(np.uint8)]

    @classmethod
    def read(cls, size: int, first: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray) -> EliasFano:
        """The sequence again from its numbers and the bytes of ``arrays()``."""
        return cls(size, first, low_bits, low, high, np.frombuffer(samples.tobytes(), np.uint32))
