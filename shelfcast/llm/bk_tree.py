"""BK-trees (Burkhard and Keller 1973) over 64-bit fingerprints, vectorized across many trees.

A node's children are keyed by their Hamming distance to it, and a child's entire subtree is at
that same distance from the node. Each tree is stored as an array of fingerprints, root first, and
an array of parent indices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfcast.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)

_DISTANCES = 65
_MAX_FRONTIER_SIZE = 2**18


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits in each pair of fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one tree per segment, inserting in order, and return root-relative parent indices."""
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    while len(pending):
        parent_idx = parents[pending]
        edges = parent_idx * _DISTANCES + hamming_distance(
            fingerprints[pending], fingerprints[parent_idx]
        )
        order = np.argsort(edges, kind="stable")
        pending = pending[order]
        # The first node for each unused edge becomes the child; the rest descend into its subtree.
        run_starts, counts = find_equal_runs(edges[order])
        children = np.repeat(pending[run_starts], counts)
        is_pending = pending != children
        pending = pending[is_pending]
        parents[pending] = children[is_pending]
    return parents - roots


class BKForest:
    """A search index over the trees produced by `build_trees`."""

    def __init__(
        self, fingerprints: np.ndarray, parents: np.ndarray, sizes: np.ndarray
    ):
        self._fingerprints = fingerprints
        self._roots = lengths_to_offsets(sizes)[:-1]
        parents = parents + np.repeat(self._roots, sizes)
        children = np.flatnonzero(parents != np.arange(len(parents)))
        parents = parents[children]
        edges = parents * _DISTANCES + hamming_distance(
            fingerprints[children], fingerprints[parents]
        )
        order = np.argsort(edges)
        self._edges = edges[order]
        self._children = children[order]

    def within(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's tree for nodes within Hamming distance `radius`.

        Yields (query indices, node indices) in batches of bounded size. From a node at distance d,
        only edges from d - radius to d + radius can lead to a match.
        """
        frontiers = [(np.arange(len(queries)), self._roots[tree_ids])]
        while frontiers:
            query_idx, nodes = frontiers.pop()
            distances = hamming_distance(queries[query_idx], self._fingerprints[nodes])
            yield query_idx[distances <= radius], nodes[distances <= radius]
            min_edges = nodes * _DISTANCES + np.maximum(distances - radius, 0)
            max_edges = nodes * _DISTANCES + np.minimum(
                distances + radius, _DISTANCES - 1
            )
            low = np.searchsorted(self._edges, min_edges)
            counts = np.searchsorted(self._edges, max_edges, "right") - low
            for chunk in slice_by_size(counts, _MAX_FRONTIER_SIZE):
                children = self._children[concat_ranges(low[chunk], counts[chunk])]
                if len(children):
                    frontiers.append(
                        (np.repeat(query_idx[chunk], counts[chunk]), children)
                    )
