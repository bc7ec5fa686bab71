"""Vectorised words and word hashes of Arrow string columns.

A word is a maximal run of bytes other than space and 0x09-0x0D. Words hash to
64 bits with a polynomial over random byte values, so one cumulative sum gives
the hash of every word; the same trick over word hashes gives the hash of any
run of words in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C13
_SLICE_BYTES = 1 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
_FOLDED = _CODES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=2)
def _powers_of(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2^64, and of its inverse."""
    size = max(_SLICE_BYTES * 2, 1 << max(n, 1).bit_length())
    return _powers_of(_BASE, size)[:n], _powers_of(pow(_BASE, -1, 2**64), size)[:n]


def forget_powers() -> None:
    """Drop the tables of powers, of 16 MB or more each; the next call of :func:`powers` makes them again."""
    _powers_of.cache_clear()


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of ``values`` weighted by the powers of the base."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def run_hashes(prefix: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` values that begin at the indexes ``first``."""
    return mix((prefix[first + length] - prefix[first]) * powers(len(prefix))[1][first] + np.uint64(length))


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each text begins; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = _SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``most`` bytes together, or of one longer text."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield at, min(to, n)
        at = min(to, n)


def spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; no word reaches across two texts."""
    inside = separators[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def word_hashes(texts: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first word (one more entry than texts).

    ``fold_case`` treats A-Z as a-z.
    """
    data, offsets = utf8(texts)
    codes = _FOLDED if fold_case else _CODES
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    done = 0
    for a, b in slices(offsets):
        part, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        begins, ends = spans(part, at)
        prefix = prefix_sums(codes[part])
        hashes.append(mix((prefix[ends] - prefix[begins]) * powers(len(part) + 1)[1][begins]))
        counts.append(np.searchsorted(begins, at[1:]) + done)
        done += len(begins)
    return np.concatenate(hashes), np.concatenate(counts)
