"""Signature trees: find the linked sets among those that one task holds.

A node covers a run of sets. It keeps their size range, the OR of their token bitmaps
and the AND (tokens' bits that every set has). Two nodes are traversed together only
while some pair below them could still overlap enough: a bit that all sets of one node
have and no set of the other has stands for at least one token that they don't share.
"""

from __future__ import annotations

import numpy as np

WORDS = 16                 # 64-bit words of a bitmap
FANOUT = 8
LEADERS = 16
_PAIRS = 1 << 20           # node pairs expanded at a time


def _bitmaps(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    bit = flat >> np.uint64(64 - 10)                    # 2**10 = 64 * WORDS bits
    out = np.zeros((len(starts), WORDS), np.uint64)
    row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(flat))))
    np.bitwise_or.at(out, (row, (bit >> np.uint64(6)).astype(np.int64)),
                     np.uint64(1) << (bit & np.uint64(63)))
    return out


class _Level:
    def __init__(self, low, high, some, every):
        self.low, self.high, self.some, self.every = low, high, some, every

    def parent(self) -> _Level:
        at = np.arange(0, len(self.low), FANOUT)
        return _Level(np.minimum.reduceat(self.low, at), np.maximum.reduceat(self.high, at),
                      np.bitwise_or.reduceat(self.some, at), np.bitwise_and.reduceat(self.every, at))

    def may_link(self, p: np.ndarray, q: np.ndarray, percent: int) -> np.ndarray:
        """Whether any set below p could reach the threshold with any below q."""
        own = self.high[p] - np.bitwise_count(self.every[p] & ~self.some[q]).sum(1, dtype=np.int64)
        other = self.high[q] - np.bitwise_count(self.every[q] & ~self.some[p]).sum(1, dtype=np.int64)
        most = np.minimum(own, other)
        # 100 * common >= percent * (a + b - common), with the smallest a and b.
        return (100 + percent) * most >= percent * (self.low[p] + self.low[q])


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (positions in ``sets``) that connect all sets which links connect; two sets
    link when 100 * common >= percent * union. Sets are sorted distinct 64-bit hashes,
    none of them empty."""
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), int(sets[i][0])))
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    flat = np.concatenate([sets[i] for i in order])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    tokens = np.unique(flat, return_inverse=True)[1]
    marked = np.zeros(int(tokens.max()) + 1, np.int64)
    group = np.arange(len(sets))
    links: list[tuple[int, int]] = []

    def compare(x: int, others: np.ndarray) -> None:
        """Link x with those of the others that reach the threshold, one for each group."""
        own = tokens[starts[x]:starts[x] + sizes[x]]
        marked[own] = 1
        lengths = sizes[others]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(starts[others] - (ends - lengths), lengths)
        common = np.add.reduceat(marked[tokens[at]], ends - lengths)
        marked[own] = 0
        near = others[100 * common >= percent * (sizes[x] + lengths - common)]
        groups, first = np.unique(group[near], return_index=True)
        new = groups != group[x]
        links.extend((order[x], order[int(y)]) for y in near[first[new]])
        if new.any():
            group[np.isin(group, groups)] = group[x]

    # Most sets of a group of copies are near any one of them: link these first, so that
    # the traversal only meets pairs that are still apart.
    for _ in range(LEADERS):
        counts = np.bincount(group, minlength=len(sets))
        alone = np.flatnonzero(counts[group] == 1)
        if len(alone) < 2 or len(sets) <= FANOUT:
            break
        x = int(alone[len(alone) // 2])
        compare(x, np.delete(np.arange(len(sets)), x))

    levels = [_Level(sizes, sizes, bits := _bitmaps(flat, starts), bits)]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].parent())
    # Depth first in blocks of node pairs, so that what waits stays small.
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        depth, p, q = waiting.pop()
        ok = levels[depth].may_link(p, q, percent)
        p, q = p[ok], q[ok]
        if depth == 0:
            apart = (p < q) & (group[p] != group[q])
            p, q = p[apart], q[apart]
            by = np.argsort(p, kind="stable")
            xs, at = np.unique(p[by], return_index=True)
            for x, others in zip(xs.tolist(), np.split(q[by], at[1:])):
                others = others[group[others] != group[x]]
                if len(others):
                    compare(x, others)
            continue
        n, child = len(levels[depth - 1].low), np.arange(FANOUT)
        step = max(1, _PAIRS // FANOUT ** 2 // 16)
        for k in range(0, len(p), step):
            a = (p[k:k + step, None, None] * FANOUT + child[None, :, None] + 0 * child[None, None, :]).ravel()
            b = (q[k:k + step, None, None] * FANOUT + child[None, None, :] + 0 * child[None, :, None]).ravel()
            inside = (a < n) & (b < n) & (a <= b)
            waiting.append((depth - 1, a[inside], b[inside]))
    return links
