"""Simple-8b: integers packed into 64-bit words.

The top four bits of a word are its selector, which says how many values the other 60 bits
hold and how wide each is. A value of over 60 bits takes a word of its own with the escape
selector and is kept in full in a list at the end. Values are packed in blocks that begin
with a new word; the blocks' word offsets let all blocks be packed and read side by side.

A packed array is: the magic bytes ``S8B1``, the numbers of values, blocks, words and escapes,
the blocks' word offsets (all unsigned 32-bit), the words and the escaped values (64-bit);
little-endian throughout.
"""

from __future__ import annotations

import numpy as np

MAGIC = b"S8B1"
BLOCK = 512
#: Values in a word and bits of each, by selector; the last selector is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0])
ESCAPE = len(COUNTS) - 1


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs the most values from there to the block's end."""
    n = len(values)
    position = np.arange(n, dtype=np.int32)
    block_end = np.minimum((position // BLOCK + 1) * BLOCK, n).astype(np.int32)
    # The exponent is the number of bits; rounding can only raise it, for values of over 53 bits.
    narrowest = np.searchsorted(BITS[:ESCAPE], np.arange(66)).astype(np.int8)[np.frexp(values.astype(np.float64))[1]]
    chosen = np.full(n, ESCAPE, np.int8)
    for selector in range(int(narrowest.max()), int(narrowest.min()) - 1, -1):
        if selector == ESCAPE:
            continue
        too_wide = np.where(narrowest > selector, position, np.int32(n))
        first_too_wide = np.minimum.accumulate(too_wide[::-1])[::-1]
        fits = first_too_wide >= np.minimum(position + COUNTS[selector], block_end)
        chosen[fits] = selector
    return chosen


def pack(values: np.ndarray) -> bytes:
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    starts, offsets = np.empty(0, np.int64), np.empty(0, np.uint32)
    if n:
        chosen = _selectors(values)
        at = np.arange(0, n, BLOCK)
        ends = np.minimum(at + BLOCK, n)
        steps = []
        while len(at):  # one word of every block at a time
            steps.append(at)
            at = at + COUNTS[chosen[at]]
            at, ends = at[at < ends], ends[at < ends]
        starts = np.sort(np.concatenate(steps))
        offsets = np.searchsorted(starts, np.arange(0, n, BLOCK)).astype(np.uint32)
    words = np.empty(len(starts), np.uint64)
    padded = np.concatenate([values, np.zeros(COUNTS.max(), np.uint64)])
    block_end = (starts // BLOCK + 1) * BLOCK
    selectors = chosen[starts] if n else np.empty(0, np.int8)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        word = np.full(len(rows), int(selector) << 60, np.uint64)
        for k in range(COUNTS[selector] if selector != ESCAPE else 0):
            here = starts[rows] + k
            word |= np.where(here < block_end[rows], padded[here], 0).astype(np.uint64) << np.uint64(k * BITS[selector])
        words[rows] = word
    escapes = values[starts[selectors == ESCAPE]]
    header = np.array([n, len(offsets), len(words), len(escapes)], "<u4")
    return b"".join([MAGIC, header.tobytes(), offsets.astype("<u4").tobytes(), words.astype("<u8").tobytes(), escapes.astype("<u8").tobytes()])


def unpack(data: bytes) -> np.ndarray:
    if data[:4] != MAGIC:
        raise ValueError("not a packed array")
    n, n_blocks, n_words, n_escapes = (int(x) for x in np.frombuffer(data, "<u4", 4, 4))
    offsets = np.frombuffer(data, "<u4", n_blocks, 20).astype(np.int64)
    words = np.frombuffer(data, "<u8", n_words, 20 + 4 * n_blocks)
    escapes = np.frombuffer(data, "<u8", n_escapes, 20 + 4 * n_blocks + 8 * n_words)
    out = np.zeros(n, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[selectors]) - COUNTS[selectors]
    block = np.repeat(np.arange(n_blocks), np.diff(offsets, append=n_words))
    starts = block * BLOCK + before - before[offsets][block] if n else before
    ends = np.minimum((block + 1) * BLOCK, n)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            out[starts[rows]] = escapes
            continue
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for k in range(COUNTS[selector]):
            here = starts[rows] + k
            inside = here < ends[rows]
            out[here[inside]] = (words[rows[inside]] >> np.uint64(k * BITS[selector])) & mask
    return out
