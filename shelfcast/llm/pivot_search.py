"""Exact top-k inner product search with pivot-table pruning (Micó, Oncina and Vidal 1994).

For any pivot p, the triangle inequality gives |q - x| >= ||q - p| - |x - p||. The largest such
bound gives an upper bound on the inner product, because 2 q.x = |q|^2 + |x|^2 - |q - x|^2.
Candidates are scored in descending order of upper bound, stopping once every remaining bound is
below the k-th best score.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task searches one
candidate block for one query block. Nothing is broadcast or collected to the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from shelfcast.operators.ranking import get_top_n_per_group

PIVOTS = 32
CANDIDATE_BLOCK_ROWS = 8192
QUERY_BLOCK_ROWS = 1024

_INITIAL_BATCH_SIZE = 128
# Upper bounds are computed in float32 and padded by this fraction, far above the rounding error.
_BOUND_TOLERANCE = 1e-4
_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any is null or non-finite."""
    values = embedding.cast("array<double>")
    all_finite = forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(all_finite, transform(values, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = PIVOTS,
    candidate_block_rows: int = CANDIDATE_BLOCK_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`, and inner products must fit in 64 bits. A
    query never matches its own id, and ties are broken by the smaller `vec_id`.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are
    zero-padded. Duplicate candidates are ranked separately, and queries with the same id share one
    ranking. The result is empty if either input is empty, and other columns are ignored.
    """
    queries, query_blocks = _assign_blocks(queries, query_block_rows, "query_block")
    candidates, candidate_blocks = _assign_blocks(
        candidates, candidate_block_rows, "candidate_block"
    )

    def replicate_and_group(df: DataFrame, block_col: str, blocks: int):
        replicated_df = df.withColumn(
            block_col, explode(sequence(lit(0), lit(blocks - 1)))
        )
        group_keys = ("query_block", "candidate_block")
        # Block pairs are small but compute-heavy, so AQE must not coalesce the partitions by size.
        return replicated_df.repartition(num_partitions, *group_keys).groupBy(
            *group_keys
        )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table, k, pivots)

    shuffle_partitions = int(
        queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(2 * query_blocks * candidate_blocks, 4 * shuffle_partitions)
    matches = (
        replicate_and_group(queries, "candidate_block", candidate_blocks)
        .cogroup(replicate_and_group(candidates, "query_block", query_blocks))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    top_k_df = get_top_n_per_group(matches, "query_id", "score DESC, vec_id", k)
    return top_k_df.select("query_id", col("place").alias("rank"), "vec_id", "score")


class PivotTable:
    """Index of integer vectors and their distances to pivots chosen by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int):
        self._ids, self._vectors = ids, vectors
        self._floats = vectors.astype(np.float32)
        points = vectors.astype(np.float64)
        sq_norms = np.einsum("ij,ij->i", points, points)
        self._squares = sq_norms.astype(np.float32)
        self._largest_square = sq_norms.max()
        pivot_indices = []
        distances = []
        min_distances = np.sqrt(sq_norms) * 2
        for _ in range(min(pivots, len(ids))):
            pivot_indices.append(min_distances.argmax())
            distances.append(_lengths(points - points[pivot_indices[-1]]))
            min_distances = np.minimum(min_distances, distances[-1])
        self._pivots = points[pivot_indices]
        self._distances = np.array(distances, np.float32)
        self._gaps = np.empty_like(self._distances)
        self.scored = 0

    def best(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` vectors, excluding those with the query's id."""
        query_sq_norm = float(np.square(query, dtype=np.float64).sum())
        upper_bounds = self._caps(query, query_sq_norm)
        pending = np.argsort(-upper_bounds)
        pending = pending[self._ids[pending] != query_id]
        ids = scores = np.zeros(0, np.int64)
        threshold = np.iinfo(np.int64).min
        batch_size = max(k, _INITIAL_BATCH_SIZE)
        while len(pending) and upper_bounds[pending[0]] >= threshold:
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            batch = batch[upper_bounds[batch] >= threshold]
            batch_scores = self._scores(batch, query, query_sq_norm)
            ids = np.append(ids, self._ids[batch[batch_scores >= threshold]])
            scores = np.append(scores, batch_scores[batch_scores >= threshold])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            threshold = scores[-1] if len(top_k) == k else threshold
        return ids, scores

    def _caps(self, query: np.ndarray, query_sq_norm: float) -> np.ndarray:
        pivot_distances = _lengths(self._pivots - query).astype(np.float32)
        np.subtract(self._distances, pivot_distances[:, None], out=self._gaps)
        min_dist = np.abs(self._gaps, out=self._gaps).max(axis=0)
        tolerance = _BOUND_TOLERANCE * (query_sq_norm + self._largest_square)
        return (self._squares - min_dist * min_dist) / 2 + np.float32(
            query_sq_norm / 2 + tolerance
        )

    def _scores(
        self, indices: np.ndarray, query: np.ndarray, query_sq_norm: float
    ) -> np.ndarray:
        self.scored += len(indices)
        max_abs_score = math.sqrt(query_sq_norm * self._largest_square)
        if (
            max_abs_score < 2**24
        ):  # Every partial sum is exactly representable in float32.
            return (
                self._floats.take(indices, axis=0) @ query.astype(np.float32)
            ).astype(np.int64)
        if max_abs_score >= 2**63:
            raise OverflowError("the vectors are too long for 64-bit inner products")
        return self._vectors.take(indices, axis=0) @ query


def _assign_blocks(
    df: DataFrame, block_rows: int, block_col: str
) -> tuple[DataFrame, int]:
    """Return the valid rows with a block id in `block_col`, and the number of blocks.

    The hash includes the vector and partition id as well as `vec_id`, so duplicate ids do not
    cause skew.
    """
    num_blocks = max(1, math.ceil(df.count() / block_rows))
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    block_id = pmod(xxhash64("vec_id", "vector", spark_partition_id()), num_blocks)
    return valid_df.withColumn(block_col, block_id.cast("int")), num_blocks


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, pivots: int
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _MATCH_SCHEMA.empty_table()
    combined = pa.concat_arrays(
        [*queries["vector"].chunks, *candidates["vector"].chunks]
    )
    dims = combined.value_lengths().to_numpy()
    vectors = np.zeros((len(combined), dims.max()), np.int64)
    vectors[np.arange(dims.max()) < dims[:, None]] = combined.flatten().to_numpy()

    pivot_table = PivotTable(
        candidates["vec_id"].to_numpy(), vectors[len(queries) :], pivots
    )
    query_ids = queries["vec_id"].to_numpy()
    ids, scores = zip(
        *(pivot_table.best(*query, k) for query in zip(query_ids, vectors))
    )
    query_col = np.repeat(query_ids, [len(match_ids) for match_ids in ids])
    return pa.table(
        [query_col, np.concatenate(ids), np.concatenate(scores)], schema=_MATCH_SCHEMA
    )


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
