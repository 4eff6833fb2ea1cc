"""Whole texts as flat byte arrays: words, word hashes and word shingles in NumPy.

Texts arrive in Arrow batches. They are handled in chunks of a few megabytes
so that memory stays bounded whatever a batch holds; a single text is never
split. Every text is followed by one space, so no word crosses two texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
#: Texts of a batch that are copied at once.
CHUNK_TEXTS = 1000
SHINGLE_WORDS = 5

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER] | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


@dataclass(frozen=True)
class Chunk:
    """Consecutive texts ``first .. first + len(offsets) - 2`` of a batch, a space after each."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES, at_once: int = CHUNK_TEXTS) -> Iterator[Chunk]:
    """The texts of a column (null counts as empty) in chunks of about ``limit`` bytes and ``at_once`` texts at most."""
    for begin in range(0, len(texts), at_once):
        yield from _chunks(texts.slice(begin, at_once), begin, limit)


def _chunks(texts: pa.Array, begin: int, limit: int) -> Iterator[Chunk]:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Chunk(begin + first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if len(have) <= 4 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches the high bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


def rolling_sums(data: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """Prefix sums from which the hash of any byte range follows (see :func:`range_hash`)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of bytes ``starts .. ends``, the same wherever the bytes stand."""
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(sums))[starts])


def run_hashes(data: np.ndarray, size: int, values: np.ndarray) -> np.ndarray:
    """Hash of the ``size`` bytes from every position on."""
    sums = rolling_sums(data, values)
    return mix((sums[size:] - sums[:-size]) * _power(_BASE_INVERSE, len(sums) - size))


def words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and where each text's words begin in those lists."""
    inside = IS_WORD[chunk.data].view(np.int8)
    step = np.diff(inside, prepend=np.int8(0))
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    return starts, ends, np.searchsorted(starts, chunk.offsets)


def word_hashes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, and where each text's words begin."""
    starts, ends, first = words(chunk)
    return range_hash(rolling_sums(chunk.data), starts, ends), first


def shingles(hashes: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, in text order, and where each text's runs begin.

    A text with fewer words has one run, the whole sequence; one without words has none.
    """
    n = np.diff(first)
    end = np.repeat(first[1:], n)
    at = np.arange(len(hashes))
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        total *= _WORD_STEP
        total += np.where(at + k < end, padded[k : k + len(hashes)], np.uint64(k + 1))
    whole = (at + size <= end) | ((at == np.repeat(first[:-1], n)) & np.repeat(n < size, n))
    counts = np.where(n < size, np.minimum(n, 1), n - size + 1)
    return mix(total[whole]), np.concatenate([[0], np.cumsum(counts)])


def distinct_sets(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and where each text's begin."""
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    sizes = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else hashes[:0]), np.concatenate([[0], np.cumsum(sizes)])


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``offsets``; empty ranges give zero."""
    total = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    full = np.diff(offsets) > 0
    if full.any():
        total[full] = np.add.reduceat(values, offsets[:-1][full], axis=0)
    return total
