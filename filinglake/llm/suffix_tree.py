"""Constant-time longest common extension (LCE) queries using a suffix tree and its Euler tour.

The longest common prefix (LCP) length of two suffixes is the string depth of their leaves' lowest common ancestor. That
ancestor is the shallowest node the Euler tour visits between the two leaves, and a sparse table answers this range
minimum query with two lookups (Bender and Farach-Colton, 2000).
"""

from collections.abc import Sequence

import numpy as np

# Sentinel appended to every text so that each suffix ends at its own leaf. It sorts before all other symbols.
_END = -1


class SuffixIndex:
    """Suffix index over non-negative symbols. ``ranks`` holds each suffix's sort rank, with the empty suffix first."""

    def __init__(self, symbols: Sequence[int]):
        suffix_array, lcp_array = _euler_tour(*_build_suffix_tree([*symbols, _END]))
        self.ranks = np.argsort(suffix_array)
        self._minima = np.zeros((len(lcp_array).bit_length(), len(lcp_array)), np.int32)
        self._minima[0] = lcp_array
        for level in range(1, len(self._minima)):
            half = 1 << level - 1
            prev_minima = self._minima[level - 1]
            np.minimum(
                prev_minima[:-half], prev_minima[half:], out=self._minima[level, :-half]
            )

    def common(self, starts: np.ndarray, other_starts: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes. The two suffixes in a pair must be different."""
        ranks = self.ranks[starts], self.ranks[other_starts]
        lo = np.minimum(*ranks) + 1
        hi = np.maximum(*ranks) + 1
        level = np.frexp(hi - lo)[1] - 1
        return np.minimum(
            self._minima[level, lo], self._minima[level, hi - (1 << level)]
        ).astype(np.int64)


def _build_suffix_tree(text: list[int]) -> tuple[list[dict[int, int]], list[int]]:
    """Build a suffix tree online (Ukkonen, 1995) and return each internal node's children and string depth.

    Children are keyed by first symbol. Node 0 is the root, and the leaf for suffix s is encoded as ``~s``. A node's
    path is a prefix of the suffix recorded in ``path_starts``, so edges need no labels. ``suffix_start`` points to the
    longest suffix that has no leaf yet, and ``active_node`` lies on its path.
    """
    children = [{}]
    depths = [0]
    path_starts = [0]
    suffix_links = [0]
    active_node = suffix_start = 0
    for end, symbol in enumerate(text):
        unlinked_node = 0
        while suffix_start <= end:
            match_length = end - suffix_start
            depth = depths[active_node]
            edge_symbol = text[suffix_start + depth]
            leaf_parent = active_node
            child = children[active_node].get(edge_symbol)
            if child is not None:
                if child > 0 and depths[child] <= match_length:
                    active_node = child
                    continue
                next_symbol = text[
                    (path_starts[child] if child > 0 else ~child) + match_length
                ]
                if next_symbol == symbol:
                    if unlinked_node:
                        suffix_links[unlinked_node] = active_node
                    break
                leaf_parent = children[active_node][edge_symbol] = len(children)
                children.append({next_symbol: child})
                depths.append(match_length)
                path_starts.append(suffix_start)
                suffix_links.append(0)
            children[leaf_parent][symbol] = ~suffix_start
            if unlinked_node:
                suffix_links[unlinked_node] = leaf_parent
            unlinked_node = leaf_parent if leaf_parent != active_node else 0
            active_node = suffix_links[active_node]
            suffix_start = suffix_start + 1
    return children, depths


def _euler_tour(
    children: list[dict[int, int]], depths: list[int]
) -> tuple[list[int], list[int]]:
    """Traverse the tree depth-first in symbol order and return the suffix array and the LCP array."""
    suffix_array, lcp_array, lcp = [], [], 0
    stack = [(0, 0)]
    while stack:
        node, parent_depth = stack.pop()
        lcp = parent_depth if lcp is None else lcp
        if node < 0:
            suffix_array.append(~node)
            lcp_array.append(lcp)
            lcp = None
        else:
            node_children, depth = children[node], depths[node]
            stack += [
                (node_children[symbol], depth)
                for symbol in sorted(node_children, reverse=True)
            ]
    return suffix_array, lcp_array
