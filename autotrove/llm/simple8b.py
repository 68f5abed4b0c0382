"""Simple-8b: several small integers in each 64-bit word, encoded and decoded with array operations.

The top four bits of a word select how many values it holds and how many bits
each has.  A value of more than 60 bits follows an escape word as it is.
Values are coded in blocks, and a word never crosses a block's end, so a block
can be decoded alone when the word at which it begins is known.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256

# Values in a word and bits of each value, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15

_SELECTOR_SHIFT = np.uint64(60)
_LIMITS = (np.uint64(1) << BITS.astype(np.uint64)) - np.uint64(1)
# The first selector whose word fits into so many remaining values.
_FIRST_FITTING = np.array([0] + [int(np.argmax(COUNTS <= left)) for left in range(1, BLOCK + 1)], np.uint8)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, index of the word at which each block begins)"""
    values = values.astype(np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # For each value the first selector whose bits suffice, then for each position the first that suits all of its word.
    need = np.searchsorted(_LIMITS, values).astype(np.uint8)
    most = np.concatenate([need, np.zeros(COUNTS[0], np.uint8)])
    longest = most[:n].copy()
    choice = np.full(n, len(COUNTS) - 1, np.uint8)
    width = 1
    for selector in range(len(COUNTS) - 2, -1, -1):
        while width < COUNTS[selector]:
            np.maximum(longest, most[width:width + n], out=longest)
            width += 1
        choice[longest <= selector] = selector
    left = np.minimum(n - np.arange(n), BLOCK - np.arange(n) % BLOCK)
    choice = np.maximum(choice, _FIRST_FITTING[left])
    # Step through all blocks at once, from word to word.
    begins = np.zeros(n, bool)
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    while len(at):
        begins[at] = True
        at = at + COUNTS[choice[at]]
        going = at < ends
        at, ends = at[going], ends[going]
    starts = np.flatnonzero(begins)
    chosen = choice[starts]
    escaped = need[starts] == len(COUNTS)
    place = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(escaped)[:-1]])
    words = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    for selector in np.unique(chosen):
        of = np.flatnonzero((chosen == selector) & ~escaped)
        word = np.full(len(of), np.uint64(selector) << _SELECTOR_SHIFT)
        for j in range(COUNTS[selector]):
            word |= values[starts[of] + j] << np.uint64(j * BITS[selector])
        words[place[of]] = word
    words[place[escaped]] = np.uint64(ESCAPE) << _SELECTOR_SHIFT
    words[place[escaped] + 1] = values[starts[escaped]]
    return words, place[np.searchsorted(starts, np.arange(0, n, BLOCK))]


def decode(words: np.ndarray) -> np.ndarray:
    """All values of whole blocks."""
    selectors = (words >> _SELECTOR_SHIFT).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selectors == ESCAPE):
        if not raw[i]:
            raw[i + 1] = True
    counts = np.where(raw, 1, np.append(COUNTS, [0, 0])[selectors])
    counts[(selectors == ESCAPE) & ~raw] = 0
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    starts = ends - counts
    for selector in range(len(COUNTS)):
        of = np.flatnonzero((selectors == selector) & ~raw)
        for j in range(COUNTS[selector] if len(of) else 0):
            out[starts[of] + j] = (words[of] >> np.uint64(j * BITS[selector])) & _LIMITS[selector]
    out[starts[raw]] = words[raw]
    return out
