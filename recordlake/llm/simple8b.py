"""Simple-8b coding of integer sequences into 64-bit words, vectorised in both directions.

A word holds a selector in its top four bits and, in the other sixty, as many
equally wide values as the selector says. Selector 0 is an escape: the next
word is one raw 64-bit value. Values are coded in blocks that start on a word
of their own, so blocks can be decoded side by side or alone.
"""

from __future__ import annotations

import numpy as np

# Values per word for selectors 1 to 14; each value has 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BLOCK = 256


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs (at least 1), as uint8."""
    out = np.ones(len(values), np.uint8)
    for bits in sorted({60 // c for c in COUNTS}):
        out[values >> np.uint64(bits) != 0] = bits + 1
    return out


def encode(ids: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """(words, first word of each block) of unsigned integers."""
    values = np.ascontiguousarray(ids, np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    widest = _widths(values)
    # At each place, the selector with most values that fit; later (larger) counts overwrite earlier ones.
    selector = np.zeros(n, np.uint8)
    room = np.minimum(block - np.arange(n) % block, n - np.arange(n))
    top = widest.copy()
    for count in range(1, COUNTS[0] + 1):
        if count > 1:
            if count > n:
                break
            top = np.maximum(top[: n - count + 1], widest[count - 1 :])
        if count in COUNTS:
            fits = (top <= 60 // count) & (room[: n - count + 1] >= count)
            selector[: n - count + 1][fits] = COUNTS.index(count) + 1
    taken = np.array((1, *COUNTS))[selector]
    # Walk all blocks at once, a word each per step, to mark where words start.
    starts = np.zeros(n, bool)
    at = np.arange(0, n, block)
    end = np.minimum(at + block, n)
    while len(at):
        starts[at] = True
        at = at + taken[at]
        live = at < end
        at, end = at[live], end[live]
    at = np.flatnonzero(starts)
    kind = selector[at]
    place = np.cumsum(1 + (kind == 0)) - 1 - (kind == 0)
    words = np.zeros(len(at) + int((kind == 0).sum()), np.uint64)
    words[place[kind == 0] + 1] = values[at[kind == 0]]
    for s in np.unique(kind[kind > 0]).tolist():
        count, own = COUNTS[s - 1], kind == s
        word = np.full(int(own.sum()), s << 60, np.uint64)
        for k in range(count):
            word |= values[at[own] + k] << np.uint64(k * (60 // count))
        words[place[own]] = word
    return words, place[np.searchsorted(at, np.arange(0, n, block))].astype(np.uint32)


def _is_raw(words: np.ndarray, block_at: np.ndarray) -> np.ndarray:
    """Which words are raw values: those after an escape that is not itself a raw value."""
    escape = (words >> np.uint64(60)) == 0
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(escape).tolist():
        if not raw[at]:
            raw[at + 1] = True
    return raw


def decode(words: np.ndarray, block_at: np.ndarray) -> np.ndarray:
    """The values of ``encode``'s words, or of any run of whole blocks."""
    raw = _is_raw(words, block_at)
    heads = np.flatnonzero(~raw)
    kind = (words[heads] >> np.uint64(60)).astype(np.int64)
    counts = np.array((1, *COUNTS))[kind]
    to = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    out[to[kind == 0]] = words[heads[kind == 0] + 1]
    for s in np.unique(kind[kind > 0]).tolist():
        count, own = COUNTS[s - 1], kind == s
        word, mask = words[heads[own]], np.uint64((1 << (60 // count)) - 1)
        for k in range(count):
            out[to[own] + k] = word >> np.uint64(k * (60 // count)) & mask
    return out
