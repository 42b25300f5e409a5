"""Suffix arrays and longest common prefixes in numpy."""

from __future__ import annotations

import numpy as np


def packed(text: np.ndarray, bits: int) -> np.ndarray:
    """The seven units from every position as one number, first unit highest, zero past the end."""
    one = np.zeros(len(text) + 7, dtype=np.uint64)
    one[:len(text)] = text
    two = (one[:-1] << np.uint64(bits)) | one[1:]
    four = (two[:-2] << np.uint64(2 * bits)) | two[2:]
    n = len(text)
    return (four[:n] << np.uint64(3 * bits)) | (two[4:n + 4] << np.uint64(bits)) | one[6:n + 6]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Larsson and Sadakane's refinement: sort by seven bytes, then sort each group
    of still equal suffixes by the rank of what follows, doubling the depth.
    Suffixes that stand alone are left out of later sorts."""
    n = len(text)
    key = packed(text.astype(np.uint16) + 1, 9)     # a zero byte sorts after the end
    order = np.argsort(key).astype(np.int64)
    key = key[order]
    slot = np.arange(n)
    head = np.concatenate(([True], key[1:] != key[:-1]))
    rank = np.zeros(n + 1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, slot, 0)) + 1
    depth = 7
    while True:
        alone = head & np.append(head[1:], True)
        slot = slot[~alone]
        if not len(slot):
            return order
        at = order[slot]
        key = (rank[at] << 32) | rank[np.minimum(at + depth, n)]
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[slot] = at
        head = np.concatenate(([True], key[1:] != key[:-1]))
        rank[at] = slot[np.maximum.accumulate(np.where(head, np.arange(len(slot)), 0))] + 1
        depth *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix each suffix in ``order`` shares with the one before it.

    Kasai's observation, read over whole arrays: where a suffix and its
    predecessor are preceded by the same byte, the shared prefix is one shorter
    than at the position before. Only the other positions compare text."""
    n = len(text)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    own = np.ones(n, dtype=bool)
    p = before[1:]
    own[1:] = (p <= 0) | (text[:-1] != text[np.maximum(p, 1) - 1])
    start = np.flatnonzero(own)
    length = np.zeros(len(start), dtype=np.int64)
    words = np.append(packed(text, 8), np.uint64(0))
    left = np.flatnonzero(before[start] >= 0)
    while len(left):
        a, b = start[left] + length[left], before[start[left]] + length[left]
        differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        same = (differ == 0) & (np.maximum(a, b) + 7 <= n)
        done = ~same
        equal = sum((differ[done] < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(7))
        length[left[done]] += np.minimum(equal, n - np.maximum(a, b)[done])
        left = left[same]
        length[left] += 7
    last = np.maximum.accumulate(np.where(own, np.arange(n), 0))
    full = np.zeros(n, dtype=np.int64)
    full[start] = length
    return np.maximum(full[last] - (np.arange(n) - last), 0)[order]
