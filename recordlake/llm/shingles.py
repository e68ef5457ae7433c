"""Word shingles of whole texts as sorted 64-bit hash sets, computed on Arrow buffers.

Words are runs of bytes other than the six ASCII white-space bytes, with A-Z
lower-cased. A text of at least ``width`` words has one shingle per window of
``width`` words; a shorter one has a single shingle, its whole word sequence;
a null text or one without words has none. Everything is vectorised over the
bytes of a batch, so no Python object exists per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; temporaries take about 60 bytes per text byte, in every Python worker.
BLOCK_BYTES = 1 << 19

_RANDOM = np.random.Generator(np.random.PCG64(20240229))


def _odd(n: int) -> np.ndarray:
    return _RANDOM.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE_VALUE = _odd(256)
_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_PLACE = _odd(64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into row ranges of about ``limit`` bytes.

    Yields (first row, end row, bytes, row offsets into the bytes). A text
    longer than the limit comes whole, in a range of its own. Nulls are empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the number of words per row."""
    solid = ~_IS_SPACE[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    edge = offsets[1:-1]
    edge = edge[edge < len(data)]
    starts[edge] = solid[edge]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    edge = edge[edge > 0] - 1
    ends[edge] = solid[edge]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    # Polynomial prefix sums: a word's sum, divided by the power at its start, is free of its place.
    sums = np.cumsum(_BYTE_VALUE[data] * _powers(_STEP, len(data)), dtype=np.uint64)
    total = sums[last] if len(last) else np.zeros(0, np.uint64)
    before = np.where(first > 0, sums[first - 1], np.uint64(0)) if len(first) else total
    hashes = mix((total - before) * _powers(_STEP_INVERSE, len(data))[first])
    return hashes, np.diff(np.searchsorted(first, offsets))


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each row, ascending, as (first row, end row, hashes, offsets)."""
    for first, end, data, offsets in text_blocks(texts):
        words, counts = word_hashes(data, offsets)
        word_at = np.concatenate([[0], np.cumsum(counts)])
        n_shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        at = np.concatenate([[0], np.cumsum(n_shingles)])
        start = np.arange(at[-1]) + np.repeat(word_at[:-1] - at[:-1], n_shingles)
        length = np.repeat(np.minimum(counts, width), n_shingles)
        hashes = length.astype(np.uint64)
        for k in range(width):
            place = np.minimum(start + k, len(words) - 1)
            hashes += np.where(k < length, words[place] * _PLACE[k], np.uint64(0)) if len(words) else np.uint64(0)
        hashes = mix(hashes)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a > 1:
                hashes[a:b].sort()
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = hashes[1:] != hashes[:-1]
        fresh[at[:-1][n_shingles > 0]] = True
        kept = np.concatenate([[0], np.cumsum(fresh)])
        yield first, end, hashes[fresh], kept[at]
