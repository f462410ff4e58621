"""Distributed connected components, computed without collecting edges to the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfcast.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"


class UnionFind:
    """Disjoint sets over the nodes of a single task. `nodes` may contain duplicates."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._numbers = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `nodes[left]` and `nodes[right]`, element-wise."""
        left = self._numbers[left]
        right = self._numbers[right]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return a spanning forest with an edge from each non-root node to its set's minimum."""
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        roots = self._roots[non_roots]
        return pa.record_batch(
            {"node": self._nodes[non_roots], "root": self._nodes[roots]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` point from a `node` to a smaller `root`. In each iteration, every node takes its
    smallest neighbour as parent and edge endpoints are replaced by their parents (Liu and Tarjan
    2019), until every component is a star. The edge count never grows, and path lengths halve.
    Both sides of the joins are materialized, so adaptive query execution (AQE) can split the
    skewed partition of a very large component's root.
    """
    while True:
        edges = materialize(
            edges.distinct().mapInArrow(_find_local_components, EDGE_SCHEMA)
        )
        endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (end, above)")
        # In a star, a node with an outgoing edge has no other edges.
        parents = materialize(
            endpoints.groupBy("end")
            .agg(F.min("above").alias("parent"), (count("*") > 1).alias("unsettled"))
            .filter("parent IS NOT NULL")
        )
        if parents.filter("unsettled").isEmpty():
            return edges
        edges = _relabel_edges(edges, parents)


def _relabel_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for key in ("node", "root"):
        edges = edges.join(
            parents.selectExpr(f"end AS {key}", f"parent AS above_{key}"), key, "left"
        )
    relabeled = edges.selectExpr(
        "if(root = above_node, node, above_node) AS one",
        "coalesce(above_root, root) AS other",
    )
    return relabeled.filter("one != other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        union_find = UnionFind(
            np.append(batch["node"].to_numpy(), batch["root"].to_numpy())
        )
        union_find.unite(np.arange(len(batch)), len(batch) + np.arange(len(batch)))
        yield union_find.links()
