"""Suffix arrays and common prefixes of byte strings, in whole-array steps."""

from __future__ import annotations

import numpy as np

# A sort key holds a place, a group and the group that follows in 64 bits.
_PLACE_BITS = 21
LARGEST = (1 << _PLACE_BITS) - 2


def _sorted_by(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, sorted keys) of keys that leave the lowest _PLACE_BITS free; sorting numbers is faster than ordering them."""
    packed = np.sort((keys << _PLACE_BITS) | np.arange(len(keys)))
    return packed & ((1 << _PLACE_BITS) - 1), packed >> _PLACE_BITS


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The start of every suffix of ``data``, at most LARGEST bytes, in the order of the suffixes.

    Larsson and Sadakane's refinement: suffixes are grouped by their first four
    bytes; then each group that still has several members is sorted by the groups
    of the suffixes that begin where the known prefix ends, which doubles the
    prefix.  Suffixes that stand alone are not touched again.
    """
    n = len(data)
    if n > LARGEST:
        raise ValueError(f"a suffix array takes at most {LARGEST} bytes, not {n}")
    known = 4
    padded = np.append(data.astype(np.int64) + 1, np.zeros(known, np.int64))  # 0 stands for the end
    start = np.zeros(n, np.int64)
    for i in range(known):
        start = (start << 9) | padded[i:i + n]
    order, start = _sorted_by(start)
    new = np.ones(n, bool)
    new[1:] = start[1:] != start[:-1]
    # A suffix's rank is the place of its group's first member, plus one.
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    unsettled = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(unsettled):
        members = order[unsettled]
        by, ranks = _sorted_by((rank[members] << _PLACE_BITS) | rank[np.minimum(members + known, n)])
        members = members[by]
        order[unsettled] = members
        new = np.ones(len(members), bool)
        new[1:] = ranks[1:] != ranks[:-1]
        rank[members] = np.maximum.accumulate(np.where(new, unsettled, 0)) + 1
        unsettled = unsettled[~(new & np.append(new[1:], True))]
        known *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in the suffix array, the length of the prefix shared with the suffix before it; 0 for the first.

    After Kasai: the suffix one byte further on shares at least one byte less.
    Where the bytes before both suffixes agree, it shares exactly one less, so
    only the other suffixes are compared, eight bytes at a time.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (data[:-1] == data[np.maximum(before[1:], 1) - 1])
    words = np.append(data, np.zeros(16, np.uint8)).astype(np.uint64)
    for step in (1, 2, 4):
        words = (words[:-step] << np.uint64(8 * step)) | words[step:]
    shared = np.zeros(n, np.int64)
    active = np.flatnonzero(~follows & (before >= 0))
    while len(active):
        a, b = active + shared[active], before[active] + shared[active]
        differ = words[a] ^ words[b]
        equal = np.where(differ == 0, 8, 0)
        for step in (4, 2, 1):  # of the leading bytes, how many are equal
            zero = (differ >> np.uint64(64 - 8 * step) == 0) & (equal < 8)
            equal += np.where(zero, step, 0)
            differ = np.where(zero, differ << np.uint64(8 * step), differ)
        left = n - np.maximum(a, b)
        shared[active] += np.minimum(equal, left)
        active = active[(equal == 8) & (left > 8)]
    at = np.arange(n)
    head = np.maximum.accumulate(np.where(follows, 0, at))
    return (shared[head] - (at - head))[order]
