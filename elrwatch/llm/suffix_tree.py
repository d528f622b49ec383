"""Suffix trees of short sequences of symbols, and common prefixes of any two suffixes in constant time."""

from __future__ import annotations

import numpy as np

BLOCK = 16


class RangeMinimum:
    """Smallest value between two places of an array, in constant time and linear memory.

    Blocks keep the smallest value up to and from each place; a table over the blocks covers those in
    between. A range inside one block is looked through.
    """

    def __init__(self, values: np.ndarray):
        highest = np.iinfo(values.dtype).max
        blocks = np.pad(values, (0, -len(values) % BLOCK), constant_values=highest).reshape(-1, BLOCK)
        self.values = blocks.ravel()
        self.before = np.minimum.accumulate(blocks, axis=1).ravel()
        self.after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        self.levels = [blocks.min(axis=1)]
        while (step := 1 << len(self.levels) - 1) < len(blocks) - step + 1:
            last = self.levels[-1]
            joined = np.full(len(blocks), highest, values.dtype)
            joined[: len(last) - step] = np.minimum(last[:-step], last[step:])
            self.levels.append(joined)
        self.table = np.array(self.levels)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Smallest values from ``left`` to ``right``, both included and in order."""
        first, last = left // BLOCK, right // BLOCK
        found = np.minimum(self.after[left], self.before[right])
        between = np.flatnonzero(last - first > 1)
        if len(between):
            a, b = first[between] + 1, last[between]
            level = np.frexp((b - a).astype(float))[1] - 1
            inner = np.minimum(self.table[level, a], self.table[level, b - (1 << level)])
            found[between] = np.minimum(found[between], inner)
        same = np.flatnonzero(first == last)
        if len(same):
            places = np.minimum(left[same, None] + np.arange(BLOCK), right[same, None])
            found[same] = self.values[places].min(axis=1)
        return found


class SuffixTree:
    """The suffix tree of ``text`` (numbers from 1 on), built by Ukkonen's algorithm.

    The text is closed with a 0, which makes every suffix end in a leaf of its own. Leaves appear in
    order of the suffixes they stand for.
    """

    def __init__(self, text: list[int]):
        self.size = len(text)
        text = [*text, 0]
        self.width = max(text) + 1
        self.start, self.stop, self.edges = [0], [0], {}
        self.leaves: list[int] = []
        self._build(text)
        depth, tour, place = self._tour()
        self.depths = RangeMinimum(np.array(tour, np.int64))
        self.place = np.array(place, np.int64)[self.leaves]

    def _node(self, start: int, stop: int) -> int:
        self.start.append(start)
        self.stop.append(stop)
        return len(self.start) - 1

    def _build(self, text: list[int]) -> None:
        start, stop, edges, width, end = self.start, self.stop, self.edges, self.width, len(text)
        link = {}
        node = first = matched = waiting = 0
        for here, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not matched:
                    first = here
                key = node * width + text[first]
                child = edges.get(key)
                if child is None:
                    edges[key] = leaf = self._node(here, end)
                    self.leaves.append(leaf)
                    branch = node
                else:
                    span = stop[child] - start[child]
                    if matched >= span:
                        first, matched, node = first + span, matched - span, child
                        continue
                    if text[start[child] + matched] == symbol:
                        matched += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    # The edge is cut where the new suffix leaves it.
                    branch = edges[key] = self._node(start[child], start[child] + matched)
                    edges[branch * width + symbol] = leaf = self._node(here, end)
                    self.leaves.append(leaf)
                    start[child] += matched
                    edges[branch * width + text[start[child]]] = child
                if unlinked:
                    link[unlinked] = branch
                unlinked = branch
                waiting -= 1
                if node:
                    node = link.get(node, 0)
                elif matched:
                    matched -= 1
                    first = here - waiting + 1

    def _children(self, reverse: bool = False) -> dict[int, list[int]]:
        """Children of each inner node by first symbol, ascending, or descending after the closing 0."""
        keys = np.fromiter(self.edges, np.int64, len(self.edges))
        nodes = np.fromiter(self.edges.values(), np.int64, len(self.edges))
        parent, symbol = keys // self.width, keys % self.width
        if reverse:
            symbol = np.where(symbol > 0, self.width - symbol, 0)
        order = np.lexsort((symbol, parent))
        parent, nodes = parent[order], nodes[order].tolist()
        cuts = [*np.flatnonzero(np.diff(parent, prepend=-1)).tolist(), len(nodes)]
        return {p: nodes[a:b] for p, a, b in zip(parent[cuts[:-1]].tolist(), cuts, cuts[1:])}

    def _tour(self) -> tuple[list[int], list[int], list[int]]:
        """Depth in symbols of each node and of each stop of the Euler tour, and each node's first stop."""
        self.children = self._children()
        start, stop = self.start, self.stop
        depth, place = [0] * len(start), [0] * len(start)
        tour, stack = [], [0]
        while stack:
            node = stack.pop()
            if node < 0:
                tour.append(depth[~node])
                continue
            own = depth[node]
            place[node] = len(tour)
            tour.append(own)
            for child in self.children.get(node, ()):
                depth[child] = own + stop[child] - start[child]
                stack += (~node, child)
        return depth, tour, place

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``one`` and ``other`` (different places) share."""
        a, b = self.place[one], self.place[other]
        return self.depths(np.minimum(a, b), np.maximum(a, b))

    def ranks(self, reverse: bool = False) -> list[int]:
        """Place of each suffix in dictionary order; with ``reverse``, larger symbols come first. A
        suffix always follows those that begin it."""
        children = self._children(reverse) if reverse else self.children
        number = dict(zip(self.leaves, range(len(self.leaves))))
        ranks, rank, stack = [0] * len(self.leaves), 0, [0]
        while stack:
            node = stack.pop()
            if node in number:
                ranks[number[node]] = rank
                rank += 1
            else:
                stack += reversed(children[node])
        return ranks
