"""Exact Jaccard self-join of a bounded block of sets with a signature tree.

A set's signature is a bitmap with one bit per hashed member. A tree node holds
the OR of its sets' bitmaps and the range of their sizes. The join walks pairs
of nodes from the root and drops a pair as soon as no two sets below it can be
similar enough; what is left at the leaves is compared member by member.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

FANOUT = 8
PAIRS_AT_ONCE = 1 << 14


class UnionFind:
    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        self.parent[self.root(i)] = self.root(j)


class SignatureTree:
    """Levels from the leaves (one set each) up to a single root.

    ``surplus`` bounds how many members of one set can share bits with others:
    a set of n members with b bits set has n - b. Two sets have at most as many
    members in common as bits in common plus the smaller surplus.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        size = np.array([len(s) for s in sets], dtype=np.int64)
        words = max(8, 1 << int(4 * np.median(size) / 64).bit_length())
        bits = np.zeros((len(sets), words), dtype=np.uint64)
        for row, s in zip(bits, sets):
            at = s & np.uint64(words * 64 - 1)
            np.bitwise_or.at(row, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
        surplus = size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, size, size, surplus)]
        while len(self.levels[-1][1]) > 1:
            bits, low, high, surplus = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at, axis=0), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(surplus, at)))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether some set under node ``a`` can be similar enough to one under ``b``."""
        bits, low, high, surplus = self.levels[level]
        largest = np.maximum(low[a], low[b])  # the larger set of a pair has at least so many members
        fits = np.flatnonzero((100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a]))
        common = np.bitwise_count(bits[a[fits]] & bits[b[fits]]).sum(axis=1, dtype=np.int64) + np.minimum(surplus[a[fits]], surplus[b[fits]])
        out = np.zeros(len(a), dtype=bool)
        out[fits] = 100 * common >= percent * largest[fits]
        return out

    def candidates(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of leaves, each once, whose bounds allow the wanted similarity."""
        todo = [(len(self.levels) - 1, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
        step = np.arange(FANOUT)
        while todo:
            level, a, b = todo.pop()
            if len(a) > PAIRS_AT_ONCE:
                todo.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
                a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
            keep = self._possible(level, a, b, percent)
            a, b = a[keep], b[keep]
            if level == 0:
                apart = a != b
                if apart.any():
                    yield a[apart], b[apart]
            elif len(a):
                n = len(self.levels[level - 1][1])
                x = (a[:, None, None] * FANOUT + step[:, None] + 0 * step).ravel()
                y = (b[:, None, None] * FANOUT + step + 0 * step[:, None]).ravel()
                real = (x < n) & (y < n) & (x <= y)
                todo.append((level - 1, x[real], y[real]))


def common_members(a: np.ndarray, b: np.ndarray) -> int:
    """Number of members in both of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum()) if len(b) else 0


def spanning_links(sets: Sequence[np.ndarray], percent: int, known: Sequence[int] | None = None) -> Iterator[tuple[int, int]]:
    """Links that connect exactly the sets connected by pairs of enough similarity.

    A pair links when 100 * intersection >= percent * union. Pairs already
    connected through others are skipped, so at most ``len(sets) - 1`` links
    come out, however many pairs are similar. Sets with equal numbers in
    ``known`` count as connected from the start.
    """
    groups = UnionFind(len(sets))
    first: dict[int, int] = {}
    for i, group in enumerate(known if known is not None else ()):
        groups.join(i, first.setdefault(group, i))
    for left, right in SignatureTree(sets).candidates(percent) if len(sets) > 1 else ():
        root = np.array([groups.root(i) for i in range(len(sets))])
        apart = root[left] != root[right]
        for i, j in zip(left[apart].tolist(), right[apart].tolist()):
            if groups.root(i) != groups.root(j):
                common = common_members(sets[i], sets[j])
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    groups.join(i, j)
                    yield i, j
