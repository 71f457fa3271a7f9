"""A ternary search tree of integer sequences (Bentley and Sedgewick, 1997), stored in flat lists.

Each tree node corresponds to one node of the sequences' prefix trie. Its ``equal`` link points to
its children, which form a binary search tree through their ``lower`` and ``higher`` links. Node 0
is the root (the empty sequence). Nothing links to the root, so 0 also serves as the null link.
"""

from collections.abc import Sequence

ROOT = 0


class TernaryTree:
    """A tree built from sorted, distinct ``sequences``; ``ends`` holds each one's terminal node.

    Sequences are inserted median first, so a lookup follows no more ``lower`` and ``higher`` links
    than a binary search would take steps. All operations are iterative, so long sequences cannot
    hit the recursion limit.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.symbol = [-1]
        self.lower = [0]
        self.equal = [0]
        self.higher = [0]
        self.parent = [ROOT]
        self.depth = [0]
        self.inserted_by = [0]
        self.ends = [ROOT] * len(sequences)
        stack = [(0, len(sequences))]
        while stack:
            start, end = stack.pop()
            if start < end:
                median = (start + end) // 2
                self.ends[median] = self._insert(sequences[median], median)
                stack += [(start, median), (median + 1, end)]

    def _insert(self, sequence: Sequence[int], sequence_idx: int) -> int:
        symbols, parent = self.symbol, ROOT
        for depth, symbol in enumerate(sequence):
            links, prev_node = self.equal, parent
            while (node := links[prev_node]) and symbols[node] != symbol:
                links = self.lower if symbol < symbols[node] else self.higher
                prev_node = node
            if not node:
                links[prev_node] = len(symbols)
                return self._add_chain(parent, sequence[depth:], sequence_idx)
            parent = node
        return parent

    def _add_chain(self, parent: int, suffix: Sequence[int], sequence_idx: int) -> int:
        first = len(self.symbol)
        last = len(self.symbol) + len(suffix) - 1
        self.symbol += suffix
        self.lower += [0] * len(suffix)
        self.higher += [0] * len(suffix)
        self.equal += [*range(first + 1, last + 1), 0]
        self.parent += [parent, *range(first, last)]
        self.depth += range(
            self.depth[parent] + 1, self.depth[parent] + 1 + len(suffix)
        )
        self.inserted_by += [sequence_idx] * len(suffix)
        return last

    def bottom_up(self) -> list[int]:
        """Return all non-root nodes, ordered so that each follows its descendants in the trie."""
        visited, stack = [], [self.equal[ROOT]]
        while stack:
            if node := stack.pop():
                visited.append(node)
                stack += (self.lower[node], self.higher[node], self.equal[node])
        return visited[::-1]

    def path_to(self, node: int) -> list[int]:
        """Return a node followed by its ancestors in the trie, up to and including the root."""
        path = [node]
        while path[-1] != ROOT:
            path.append(self.parent[path[-1]])
        return path
