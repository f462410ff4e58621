"""Test that sharding outputs every row exactly once, in a seeded, uniformly shuffled order."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from shelfcast.llm import jobs
from shelfcast.llm.sharding import (
    BUCKETS_PER_FILE,
    fisher_yates,
    record_size,
    jump_consistent_hash,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    assert_preserves_other_columns,
    make_documents,
    make_edge_case_rows,
    read_rows,
)
from tests.support import assert_same_rows, get_physical_plan


def assert_contiguous_positions(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_fisher_yates_matches_reference_implementation(spark):
    swap_indices_col = expr(
        "transform(sequence(0, 49), step -> pmod(xxhash64(id, step), step + 1))"
    )
    for shuffled, swap_indices in (
        spark.range(5).select(fisher_yates(lit(50), "id"), swap_indices_col).collect()
    ):
        expected = list(range(50))
        for i, j in enumerate(swap_indices):
            expected[i], expected[j] = expected[j], expected[i]
        assert shuffled == expected


def test_permutations_are_uniformly_distributed(spark):
    permutation_counts = (
        spark.range(24_000).groupBy(fisher_yates(lit(4), "id")).count().collect()
    )
    assert len(permutation_counts) == 24
    assert all(880 < count < 1120 for _, count in permutation_counts)


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    assignments = (
        spark.range(41_000)
        .select(*(jump_consistent_hash(col("id"), n) for n in (40, 41)))
        .collect()
    )
    assert all(after in (before, 40) for before, after in assignments)
    shard_sizes = Counter(after for _, after in assignments)
    assert set(shard_sizes) == set(range(41)) and all(
        880 < size < 1120 for size in shard_sizes.values()
    )


def test_report_lists_every_document_once(spark, medium_dir):
    report = jobs.shuffled_shards(spark, medium_dir).collect()
    rows = read_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for doc_id, text in rows
    ]
    assert_same_rows((row[:4] for row in report), expected)
    assert all(row.shard < 40 and row.grown_shard in (row.shard, 40) for row in report)
    assert_contiguous_positions(report)


def test_edge_case_sharding_is_independent_of_input_partitioning(spark):
    rows = make_edge_case_rows() + [(n, "one of many copies") for n in range(600)]
    docs = make_documents(spark, rows)

    def shard_and_collect(df, seed):
        shuffled_df = shuffle_into_shards(df, 3, seed, bucket_bytes=2000)
        assert_preserves_other_columns(shuffled_df, "shard", "part", "slot")
        assert "Python" not in get_physical_plan(shuffled_df)
        return shuffled_df.select("doc_id", "text", "shard", "slot").collect()

    baseline = shard_and_collect(docs, seed=0)
    assert_same_rows((row[:2] for row in baseline), rows)
    assert_contiguous_positions(baseline)
    assert_same_rows(shard_and_collect(docs.repartition(7, "text"), seed=0), baseline)
    assert len(set(shard_and_collect(docs, seed=1)) & set(baseline)) < 10


@pytest.mark.parametrize("hot_id", [7, None])
def test_skewed_id_does_not_create_oversized_parts(spark, hot_id):
    rows = [(n, "some text") for n in range(100, 4100)] + [(hot_id, "some text")] * 2000
    docs = make_documents(spark, rows, clashing=False)
    bucket_bytes = 500

    def shard_and_collect(df):
        shuffled_df = shuffle_into_shards(df, 8, bucket_bytes=bucket_bytes)
        return shuffled_df.withColumn("size", record_size()).collect()

    sharded_rows = shard_and_collect(docs)
    part_sizes = Counter()
    for row in sharded_rows:
        part_sizes[row.shard, row.part] += row.size
    assert max(part_sizes.values()) < 1.3 * BUCKETS_PER_FILE * bucket_bytes
    assert_same_rows((row[:2] for row in sharded_rows), rows)
    assert_contiguous_positions(sharded_rows)
    assert_same_rows(shard_and_collect(docs.repartition(5)), sharded_rows)


def test_files_are_written_in_slot_order(spark, tmp_path):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'text' AS text")
    write_shards(docs, str(tmp_path / "out"), shards=2)
    for shard_dir in tmp_path.glob("out/shard=*"):
        files = sorted(shard_dir.glob("part=*/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) == 2 and slots == list(range(len(slots)))


def test_empty_table(spark, tmp_path):
    assert (
        write_shards(
            make_documents(spark, []), str(tmp_path / "out"), shards=4
        ).collect()
        == []
    )
