"""Test SimHash fingerprints and near-duplicate groups against brute-force implementations."""

import random
import re

import numpy as np
import pytest
import xxhash

from shelfcast.llm import jobs
from shelfcast.llm.bk_tree import BKForest, build_trees, hamming_distance
from shelfcast.llm.components import EDGE_SCHEMA, connected_components
from shelfcast.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
    shard_masks,
)
from shelfcast.session import create_small_dataframe
from tests.llm.corpus import make_documents, make_edge_case_rows, read_rows
from tests.support import assert_same_rows, settings


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    bit_counts = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(labels, fingerprints):
    adjacency = [
        np.flatnonzero(hamming_distance(fingerprints, fingerprint) <= 3)
        for fingerprint in fingerprints
    ]
    while not np.array_equal(
        min_labels := np.array([labels[neighbors].min() for neighbors in adjacency]),
        labels,
    ):
        labels = min_labels
    return labels.tolist()


def reference_duplicate_groups(rows):
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    ids = [doc_id for doc_id, _ in rows]
    labels = np.array([2**62 if doc_id is None else doc_id for doc_id in ids])
    component_ids = reference_connected_components(labels, fingerprints)
    return list(zip(ids, fingerprints.tolist(), component_ids))


def make_clustered_fingerprints(count, seed=0):
    rng = random.Random(seed)
    centroids = [rng.getrandbits(64) for _ in range(3)]
    bit_flips = (rng.sample(range(64), rng.randint(0, 4)) for _ in range(count))
    fingerprints = [
        rng.choice(centroids) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_forest_finds_all_neighbors_within_radius(radius):
    fingerprints = make_clustered_fingerprints(300)
    tree_sizes = np.array([1, 99, len(fingerprints) - 100])
    tree_ids = np.repeat(range(3), tree_sizes)
    matches = BKForest(
        fingerprints, build_trees(fingerprints, tree_sizes), tree_sizes
    ).within(fingerprints, tree_ids, radius)
    is_neighbor = (hamming_distance(fingerprints[:, None], fingerprints) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    assert sorted(pair for pairs in matches for pair in zip(*pairs)) == list(
        zip(*is_neighbor.nonzero())
    )


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_fingerprints_at_hamming_distance_three_share_a_shard(fingerprints, tables):
    masks = shard_masks(fingerprints, 3)
    rng = random.Random(0)
    assert len(masks) == tables
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_splitting_shards_preserves_connected_components(spark, broadcast_limit):
    fingerprints = make_clustered_fingerprints(700)
    df = create_small_dataframe(spark, zip(fingerprints.tolist()), "fingerprint long")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        roots = dict(
            connected_components(find_hamming_edges(df, 3, tree_size=16)).collect()
        )
    expected = reference_connected_components(fingerprints, fingerprints)
    assert [roots.get(node, node) for node in fingerprints.tolist()] == expected


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(500, leaf) for leaf in range(100, 200)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        roots = connected_components(
            create_small_dataframe(spark, edges, EDGE_SCHEMA)
        ).collect()
    nodes = [*range(1, 60), *range(101, 200), 500]
    assert_same_rows(roots, [(node, 0 if node < 60 else 100) for node in nodes])


def test_report_matches_brute_force(spark, large_dir):
    groups = reference_duplicate_groups(
        read_rows(large_dir, "documents", "doc_id", "text")
    )
    assert len({fingerprint for _, fingerprint, _ in groups}) > len(
        {component_id for *_, component_id in groups}
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_same_rows(jobs.simhash_near_dedup(spark, large_dir).collect(), expected)


def test_edge_case_rows(spark):
    docs = make_documents(spark, make_edge_case_rows())
    groups = near_duplicate_groups(docs).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert_same_rows(actual, reference_duplicate_groups(make_edge_case_rows()))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1000,
        *range(1003, 1010),
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
