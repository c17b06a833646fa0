"""Suffix trees of symbol sequences, and the longest common extensions they answer."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """The string above each node is ``symbols[starts[node]:ends[node]]``; node 0 is the root."""

    starts: np.ndarray
    ends: np.ndarray
    parents: np.ndarray
    first: np.ndarray  # first symbol of the string above the node


def suffix_tree(symbols: list[int]) -> Tree:
    """Ukkonen's construction.  The last symbol, 0, must occur nowhere else; the others are positive."""
    n, width = len(symbols), max(symbols, default=0) + 1
    starts, ends, link = [0], [0], [0]
    child: dict[int, int] = {}  # node * width + first symbol
    node = edge = length = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + symbols[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(starts)
                starts.append(i)
                ends.append(n)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                begin = starts[below]
                size = ends[below] - begin
                if length >= size:
                    node, edge, length = below, edge + size, length - size
                    continue
                if symbols[begin + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                middle = len(starts)
                starts += (begin, i)
                ends += (begin + length, n)
                link += (0, 0)
                child[key] = middle
                child[middle * width + symbol] = middle + 1
                starts[below] = begin + length
                child[middle * width + symbols[begin + length]] = below
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    keys = np.fromiter(child.keys(), np.int64, len(child))
    nodes = np.fromiter(child.values(), np.int64, len(child))
    parents, first = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    parents[nodes], first[nodes] = keys // width, keys % width
    return Tree(np.array(starts), np.array(ends), parents, first)


def tour(tree: Tree, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The Euler tour from leaf to leaf: where each leaf's suffix begins, and the depth of the lowest node passed before it.

    Children are visited by their first symbol, or in reverse with the final
    symbol still first.
    """
    n = int(tree.ends.max())
    rank = np.where(tree.first > 0, -tree.first, -n - int(tree.first.max()) - 1) if reverse else tree.first
    order = np.lexsort((-rank, tree.parents))[::1]  # last child first, as a stack hands them out
    order = order[order > 0]
    bounds = np.searchsorted(tree.parents[order], np.arange(len(tree.starts) + 1)).tolist()
    kids, sizes = order.tolist(), (tree.ends - tree.starts).tolist()
    depths = [0] * len(sizes)
    parents = tree.parents.tolist()
    suffixes, lows = [], []
    low, stack = 0, [0]
    while stack:
        node = stack.pop()
        above = depths[parents[node]]
        if above < low:
            low = above
        depth = depths[node] = above + sizes[node]
        begin, end = bounds[node], bounds[node + 1]
        if begin < end:
            stack += kids[begin:end]
        elif node:
            suffixes.append(n - depth)
            lows.append(low)
            low = n
    return np.array(suffixes, np.int64), np.array(lows, np.int64)


class Extensions:
    """How far the sequence reads the same from two places on, in constant time for each pair.

    The lowest common ancestor of two leaves is the lowest node that the Euler
    tour passes between them; its depth is looked up in a table of minima over
    stretches of 1, 2, 4, ... leaves.
    """

    def __init__(self, suffixes: np.ndarray, lows: np.ndarray):
        self.ranks = np.empty(len(suffixes), np.int64)
        self.ranks[suffixes] = np.arange(len(suffixes))
        self.minima = [lows.astype(np.int32)]
        span = 1
        while 2 * span <= len(lows):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-span], last[span:]))
            span *= 2

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of the suffixes from ``a`` and from ``b`` on, which must differ."""
        a, b = self.ranks[a], self.ranks[b]
        begin, end = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((end - begin).astype(np.float64))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.minima[k][begin[at]], self.minima[k][end[at] - (1 << int(k))])
        return out
