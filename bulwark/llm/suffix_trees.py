"""Longest common extensions of the suffixes of a sequence, by its suffix tree."""

from __future__ import annotations

import numpy as np


def _grow(letters: list[int], width: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's suffix tree of ``letters``, whose last letter occurs nowhere else.

    Node 0 is the root.  An edge is keyed by its node times ``width`` plus its
    first letter; a node's edge spans ``letters[begin:end]``.
    """
    total = len(letters)
    edges: dict[int, int] = {}
    begin, end, link = [0], [0], [0]
    node = edge = length = waiting = 0
    for i, letter in enumerate(letters):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + letters[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(begin)
                begin.append(i)
                end.append(total)
                link.append(0)
                fork = node
            else:
                size = end[child] - begin[child]
                if length >= size:
                    edge += size
                    length -= size
                    node = child
                    continue
                at = begin[child] + length
                if letters[at] == letter:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                fork = len(begin)
                edges[key] = fork
                edges[fork * width + letter] = fork + 1
                edges[fork * width + letters[at]] = child
                begin += (begin[child], i)
                end += (at, total)
                link += (0, 0)
                begin[child] = at
            if unlinked:
                link[unlinked] = fork
            unlinked = fork if child is not None else 0
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return edges, begin, end


class SuffixTree:
    """Ranks and common prefixes of all suffixes of a sequence of positive integers.

    ``rank`` orders the suffixes, ``rank_down`` orders them with the largest
    letter first; in both a suffix comes before those that it begins.  The
    Euler tour is kept as the depth of the lowest node between neighbouring
    leaves, so a range minimum over it is the lowest common ancestor.
    """

    def __init__(self, sequence: np.ndarray):
        letters = [*sequence.tolist(), 0]
        width = max(letters) + 1
        edges, begin, end = _grow(letters, width)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        first = np.searchsorted(keys[order] // width, np.arange(len(begin) + 1)).tolist()
        child = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        has_end = (keys[order] % width == 0).tolist()
        size = (np.array(end) - np.array(begin)).tolist()
        self.rank, between = _tour(first, child, has_end, size, len(letters), False)
        self.rank_down, _ = _tour(first, child, has_end, size, len(letters), True)
        self.least = [np.array(between, np.int32)]
        step = 1
        while 2 * step <= len(between):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters the suffixes at ``a`` and at ``b`` (all different) share, in constant time each."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        shared = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            shared[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return shared


def _tour(first: list[int], child: list[int], has_end: list[bool], size: list[int], total: int,
          down: bool) -> tuple[np.ndarray, list[int]]:
    """Walk the tree; return the rank of every suffix and the lowest depth before each leaf."""
    rank, between = [0] * total, []
    stack = [(0, 0, 0)]
    low = 0
    while stack:
        node, depth, above = stack.pop()
        if above >= 0:
            low = above
        s, e = first[node], first[node + 1]
        if s == e:
            rank[total - depth] = len(between)
            between.append(low)
            continue
        below = child[s:e]
        if down:
            below = [*below[:1], *below[:0:-1]] if has_end[s] else below[::-1]
        stack += [(c, depth + size[c], depth) for c in below[:0:-1]]
        stack.append((below[0], depth + size[below[0]], -1))
    return np.array(rank), between
