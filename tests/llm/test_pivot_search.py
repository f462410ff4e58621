"""Test that search with pivot pruning returns the same top-k results as brute force."""

import math

import numpy as np
from pyspark.sql.functions import col

from shelfcast.llm import jobs
from shelfcast.llm.pivot_search import (
    PivotTable,
    _assign_blocks,
    quantize,
    top_inner_products,
)
from shelfcast.session import create_small_dataframe
from tests.llm.corpus import read_rows, add_conflicting_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        others = (row for row in candidates if row[0] != query_id)
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in others
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def test_report_matches_brute_force(spark, medium_dir):
    embeddings = read_rows(medium_dir, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(64 * x) for x in embedding])
        for vec_id, embedding in embeddings
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 20 == 0], rows, 20)
    assert_same_rows(jobs.exact_top_k(spark, medium_dir).collect(), expected)


def test_bounds_prune_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-60, 60, (40, 16))
    vectors = np.repeat(centroids, 100, axis=0) + rng.integers(-3, 4, (4000, 16))
    table = PivotTable(np.arange(4000), vectors, pivots=32)
    for query in vectors[::200]:
        ids, _ = table.best(-1, query, 10)
        assert list(ids) == list(np.argsort(-(vectors @ query), kind="stable")[:10])
    assert table.scored < 20 * 4000 / 5


def test_ties_and_edge_case_vectors_across_blocks(spark):
    rows = list(enumerate(np.random.default_rng(0).integers(-1, 2, (700, 3)).tolist()))
    rows += [
        (-1, []),
        (-2, [5]),
        (-3, [2**30 + 1, 1, 0, 7]),
        (-4, [2**30, -1]),
        (-4, [2**30, -1]),
    ]
    invalid_rows = [(900, None), (901, [1, None, 1]), (None, [9, 9, 9])]
    queries = rows[:12] + rows[700:704]
    input_dfs = [
        add_conflicting_columns(
            create_small_dataframe(spark, valid_rows + invalid_rows, VECTORS_SCHEMA)
        )
        for valid_rows in (queries, rows)
    ]
    top_k_df = top_inner_products(
        *input_dfs, 30, candidate_block_rows=300, query_block_rows=8
    )
    assert_same_rows(top_k_df.collect(), brute_force_top_k(queries, rows, 30))


def test_skewed_id_does_not_create_oversized_blocks(spark):
    vectors = np.random.default_rng(1).integers(-50, 50, (1500, 4)).tolist()
    rows = [(n if n % 3 else -1, vector) for n, vector in enumerate(vectors)]
    queries, candidates = (
        create_small_dataframe(spark, data, VECTORS_SCHEMA) for data in (rows[:3], rows)
    )
    blocked_df, _ = _assign_blocks(candidates, 100, "block")
    assert (
        max(count for _, count in blocked_df.groupBy("block").count().collect()) < 150
    )
    top_k_df = top_inner_products(queries, candidates, 10, candidate_block_rows=100)
    assert_same_rows(top_k_df.collect(), brute_force_top_k(rows[:3], rows, 10))


def test_fewer_than_k_candidates_and_empty_tables(spark):
    pair_df, empty_df = (
        create_small_dataframe(spark, rows, VECTORS_SCHEMA)
        for rows in ([(1, [2]), (2, [-3])], [])
    )
    assert_same_rows(
        top_inner_products(pair_df, pair_df, 5).collect(),
        [(1, 1, 2, -6), (2, 1, 1, -6)],
    )
    assert top_inner_products(pair_df, empty_df, 5).collect() == []
    assert top_inner_products(empty_df, pair_df, 5).collect() == []


def test_only_finite_vectors_are_quantized(spark):
    embeddings = [[-0.01, 0.5], [], None, [None], [math.nan], [1.0, -math.inf]]
    df = create_small_dataframe(spark, zip(embeddings), "embedding array<float>")
    quantized = [row[0] for row in df.select(quantize(col("embedding"), 64)).collect()]
    assert quantized == [[-1, 32], [], None, None, None, None]
