"""Constant-time longest common extension (LCE) queries using a suffix tree.

The tree is built online (Ukkonen, "On-line construction of suffix trees", 1995). The LCE of two
suffixes is the string depth of their lowest common ancestor, which is the shallowest node between
their leaves on an Euler tour (Bender and Farach-Colton, "The LCA problem revisited", 2000).
"""

from __future__ import annotations

import numpy as np

_BLOCK_BITS = 5
_BLOCK_SIZE = 1 << _BLOCK_BITS


class SuffixTree:
    """Suffix tree over ``symbols``: integers below ``len(symbols)``, ending in a unique sentinel.

    ``visits`` holds each suffix's position in the Euler tour, which follows lexicographic order.
    """

    def __init__(self, symbols: list[int]) -> None:
        parents, starts, depths = (np.array(column) for column in _build_tree(symbols))
        size = len(symbols)
        tour = _euler_tour(
            parents, np.array(symbols)[starts + depths[parents]], root=size
        )
        tour_positions = np.empty_like(tour)
        tour_positions[tour] = np.arange(len(tour))
        self.visits = tour_positions[:size]
        self._depths = RangeMinimumQuery(
            np.concatenate([depths, depths[parents]], dtype=np.int32)[tour]
        )

    def common_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common extension for each pair of distinct positions."""
        left = self.visits[left]
        right = self.visits[right]
        return self._depths.lowest(np.minimum(left, right), np.maximum(left, right))


class RangeMinimumQuery:
    """Answers range minimum queries with at most four table lookups.

    One sparse table covers the two ends of a range and another covers the full blocks between them,
    which uses a fraction of the memory of a single table.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._ends = _build_sparse_table(values, _BLOCK_BITS + 1)
        block_minima = self._ends[-1, ::_BLOCK_SIZE]
        self._blocks = _build_sparse_table(block_minima, len(block_minima).bit_length())

    def lowest(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range. Ranges must not be empty."""
        minima = _query_sparse_table(self._ends, starts, ends)
        long_ranges = np.flatnonzero(ends - starts > 2 * _BLOCK_SIZE)
        interior_minima = _query_sparse_table(
            self._blocks,
            -(-starts[long_ranges] // _BLOCK_SIZE),
            ends[long_ranges] // _BLOCK_SIZE,
        )
        minima[long_ranges] = np.minimum(minima[long_ranges], interior_minima)
        return minima


def _build_tree(text: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Return each node's parent, the start of its path label in the text, and its string depth.

    Node ``i`` is the leaf for suffix ``i``. Leaves are followed by the root, then internal nodes.
    """
    root = len(text)
    parents = [root] * (root + 1)
    suffix_links = [root] * (root + 1)
    starts = [*range(root), 0]
    depths = [*range(root, -1, -1)]
    children = [None] * root + [{}]
    # The active point: the longest suffix without a leaf, and the last node on its path.
    suffix, node = 0, root
    for end, symbol in enumerate(text):
        # The internal node that still needs a suffix link. Leaf 0 means none; its link is never read.
        pending_node = 0
        while suffix <= end:
            match_length = end - suffix
            edges = children[node]
            depth = depths[node]
            if match_length == depth:
                suffix_links[pending_node], pending_node = node, 0
                if symbol in edges:
                    break
                edges[symbol], parents[suffix] = suffix, node
            else:
                edge_symbol = text[suffix + depth]
                child = edges[edge_symbol]
                if depths[child] <= match_length:
                    node = child
                    continue
                expected = text[starts[child] + match_length]
                if expected == symbol:
                    break
                split_node = len(parents)
                parents.append(node)
                suffix_links.append(root)
                starts.append(suffix)
                depths.append(match_length)
                children.append({expected: child, symbol: suffix})
                edges[edge_symbol] = parents[child] = parents[suffix] = suffix_links[
                    pending_node
                ] = split_node
                pending_node = split_node
            suffix, node = suffix + 1, suffix_links[node]
    return parents, starts, depths


def _euler_tour(
    parents: np.ndarray, first_symbols: np.ndarray, root: int
) -> np.ndarray:
    """Return the steps of an Euler tour that visits each node's children in sorted order.

    Step ``v`` descends to node ``v``, and step ``len(parents) + v`` returns to its parent.
    """
    num_nodes = len(parents)
    sort_keys = parents * num_nodes + first_symbols
    sort_keys[root] = -1
    nodes = np.argsort(sort_keys)[1:]
    node_parents = parents[nodes]
    is_last_child = np.append(node_parents[1:] != node_parents[:-1], True)
    is_first_child = np.roll(is_last_child, 1)

    successors = np.tile(np.arange(num_nodes, 2 * num_nodes), 2)
    successors[node_parents[is_first_child]] = nodes[is_first_child]
    successors[num_nodes + nodes] = np.where(
        is_last_child, num_nodes + node_parents, np.roll(nodes, -1)
    )
    tour = np.array([root])
    while len(tour) < 2 * num_nodes:
        tour = np.concatenate([tour, successors[tour]])
        successors = successors[successors]
    return tour[: 2 * num_nodes]


def _build_sparse_table(values: np.ndarray, num_levels: int) -> np.ndarray:
    """Build a table whose row ``k`` holds the minimum of the ``2**k`` values from each index."""
    table = np.tile(values, (num_levels, 1))
    for level in range(1, num_levels):
        half_span = 1 << (level - 1)
        previous_row = table[level - 1]
        np.minimum(
            previous_row[:-half_span],
            previous_row[half_span:],
            out=table[level, :-half_span],
        )
    return table


def _query_sparse_table(
    table: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum over the longest precomputed spans at both ends of each range."""
    levels = np.minimum(np.frexp(ends - starts)[1], len(table)) - 1
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])
