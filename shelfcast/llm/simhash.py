"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and BK-trees.

Fingerprints are deduplicated before comparison, then sharded so that any two within the Hamming
radius share a shard. Each shard is searched with a BK-tree. A shard too large for one tree is
split into parts, whose trees are broadcast to the shard's other parts. Tasks emit only enough
edges to preserve connectivity, never all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    xxhash64,
)

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_size,
)
from shelfcast.llm.bk_tree import BKForest, build_trees
from shelfcast.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from shelfcast.llm.tables import has_duplicate_ids, text_digest, exclude_docs
from shelfcast.llm.texts import make_text_udf, utf8_bytes
from shelfcast.operators.joins import LookupTable, salted_join
from shelfcast.sources.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 3
TREE_SIZE = 4096

_HASH_SEED = 42
# Shard masks use enough bits to keep the expected shard size for random fingerprints within this.
_MAX_EXPECTED_SHARD_SIZE = 256
_SEARCH_BATCH_SIZE = 2**16


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of `text`: the bits set in over half its XXH64 shingle hashes.

    Text is ASCII-lowercased and split into words on ASCII whitespace. Text with fewer than
    `shingle_words` words forms a single shingle, and null or blank text has fingerprint 0.
    """

    def hash_text(text: bytes) -> int:
        words = text.lower().split()
        shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        majority = bits.sum(axis=0, dtype=np.int32) > len(bits) // 2
        return int.from_bytes(np.packbits(majority).tobytes(), signed=True)

    def hash_block(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_text, texts.to_pylist()), pa.int64())

    return make_text_udf(hash_block, "long")(utf8_bytes())


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return `doc_id`, text `digest`, `fingerprint` and `component_id` for each row of `docs`.

    Documents are connected if their fingerprints differ in at most `radius` bits. `component_id`
    is the smallest `doc_id` in the connected component.

    Null and blank texts form one group, and long texts are not truncated. Duplicate rows are
    preserved. Rows with a null `doc_id` are matched normally; a group containing only such rows has
    a null `component_id`. Empty input returns an empty result, and other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id",
            text_digest().alias("digest"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(find_hamming_edges(distinct, radius))
    members = materialize(
        distinct.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
    )
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labeled = salted_join(members, component_ids, ["root"], spread_by="fingerprint")
    component_lookup = labeled.select("fingerprint", "component_id")
    return salted_join(
        fingerprints, component_lookup, ["fingerprint"], spread_by="doc_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each group, preserving all its columns.

    Rows with the same id and text are deduplicated.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    canonical = exclude_docs(
        docs, groups.filter("NOT (doc_id <=> component_id)"), text_digest()
    )
    return (
        canonical.dropDuplicates(["doc_id", "text"])
        if has_duplicate_ids(docs)
        else canonical
    )


def find_hamming_edges(
    distinct: DataFrame, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges with the same connected components as all `fingerprint` pairs within `radius`."""
    masks = enumerate(shard_masks(distinct.count(), radius))
    shard_keys = [
        xxhash64(lit(n), col("fingerprint").bitwiseAND(mask)) for n, mask in masks
    ]
    entries = distinct.select("fingerprint", explode(array(*shard_keys)).alias("shard"))
    part_counts = entries.groupBy("shard").agg(
        ceil(count("*") / tree_size).alias("parts")
    )
    split_shards = LookupTable(part_counts.filter("parts > 1"), ["shard"])
    trees = materialize(
        split_shards.join(entries, spread_by="fingerprint")
        .withColumn("part", expr("pmod(xxhash64(fingerprint), parts)"))
        .groupBy("shard", "part")
        .agg(sort_array(collect_list("fingerprint")).alias("nodes"))
        .filter("part IS NOT NULL OR size(nodes) > 1")
        .withColumn("parents", arrow_udf(_build_parent_arrays, "array<int>")("nodes"))
    )
    searches = trees.selectExpr("nodes", "parents", "nodes AS probes")
    if not split_shards.table.isEmpty():
        searches = searches.unionByName(
            _join_earlier_trees(trees.filter("part IS NOT NULL"))
        )
    return searches.mapInArrow(
        lambda batches: _search_trees(batches, radius), EDGE_SCHEMA
    )


def shard_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match under at least one.

    The bits are split into blocks, at most `radius` of which can differ. Each mask omits a
    different combination of `radius` blocks (Manku, Jain and Das Sarma 2007). More blocks give
    smaller shards.
    """
    if not 0 <= radius < 16:
        raise ValueError("the radius must be between 0 and 15 bits")
    num_blocks = radius + 1
    while num_fingerprints > _MAX_EXPECTED_SHARD_SIZE * 2 ** (
        64 * (num_blocks - radius) // num_blocks
    ):
        num_blocks += 1
    blocks = [
        (1 << 64 * (n + 1) // num_blocks) - (1 << 64 * n // num_blocks)
        for n in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _join_earlier_trees(trees: DataFrame) -> DataFrame:
    """Join each part of a split shard to the trees of that shard's earlier parts.

    Uses a broadcast join if the trees' measured size is small enough, and a shuffle join otherwise.
    """
    probes = trees.filter("part > 0").selectExpr(
        "shard",
        "part AS visitor",
        "nodes AS probes",
        "explode(sequence(0L, part - 1)) AS part",
    )
    repartitioned = probes.repartition("shard", "visitor", "part")
    joined = LookupTable(trees, ["shard", "part"]).join(
        repartitioned, "inner", "visitor", count_in=probes
    )
    return joined.select("nodes", "parents", "probes")


def _build_parent_arrays(nodes: pa.Array) -> pa.Array:
    fingerprints, sizes = _flatten_lists(nodes)
    parents = build_trees(fingerprints, sizes).astype(np.int32)
    return pa.ListArray.from_arrays(lengths_to_offsets(sizes), parents)


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(
            _flatten_lists(batch["probes"])[1], _SEARCH_BATCH_SIZE
        ):
            (nodes, sizes), (parents, _), (probes, counts) = map(
                _flatten_lists, batch[rows].columns
            )
            forest = BKForest(nodes, parents, sizes)
            union_find = UnionFind(np.append(nodes, probes))
            for probe, node in forest.within(
                probes, lengths_to_parent_indices(counts), radius
            ):
                union_find.unite(node, len(nodes) + probe)
            yield union_find.links()


def _flatten_lists(values: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return values.flatten().to_numpy(), values.value_lengths().to_numpy()
