"""Hashing the words of texts in Arrow batches, with numpy.

A word is a run of bytes other than space and U+0009 to U+000D, with A-Z
lowered. UTF-8 never uses those bytes inside a longer character, so words are
cut without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, so that a very long text needs no more memory.
BLOCK = 1 << 18

_rng = np.random.default_rng(20240229)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(BLOCK, base, np.uint64)], dtype=np.uint64)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The same 64-bit hashes with all bits depending on all others."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * _MIX
    return hashes ^ (hashes >> np.uint64(32))


def _block_hashes(data: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _POWERS[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _INVERSE[starts])


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word in the UTF-8 bytes of one text, in order.

    A word longer than a block is hashed by its blocks.
    """
    parts, at = [], 0
    while len(data) - at > BLOCK:
        spaces = np.flatnonzero(~_IS_WORD[data[at : at + BLOCK]])
        cut = at + (int(spaces[-1]) + 1 if len(spaces) else BLOCK)
        parts.append(_block_hashes(data[at:cut]))
        at = cut
    parts.append(_block_hashes(data[at:]))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def utf8(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text, without a copy; null counts as empty."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    chars = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    valid = texts.is_valid().to_numpy(zero_copy_only=False)
    for start, end, there in zip(bounds[:-1].tolist(), bounds[1:].tolist(), valid.tolist()):
        yield chars[start:end] if there else chars[:0]


def run_hashes(words: np.ndarray, picked: list[int]) -> np.ndarray:
    """A hash of the words at the ``picked`` offsets from every place where all of them exist."""
    n = len(words) - picked[-1]
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, offset in enumerate(picked):
        total += words[offset : offset + n] * _POWERS[k + 1]
    return mixed(total)


def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One Arrow list per numpy array."""
    bounds = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=bounds[1:])
    flat = np.concatenate(arrays) if arrays else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat, kind))
