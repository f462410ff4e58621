"""Split a corpus into shuffled shards using a two-pass external shuffle in pure Spark SQL.

The first pass partitions records by seeded id hashes into shards, and within each shard into
buckets that fit in memory. The second collects each bucket, applies a Fisher-Yates shuffle and
writes it. Uniformly assigned, uniformly shuffled buckets give a uniformly shuffled shard. Only ids
are hashed, so duplicate texts and documents from the same source do not cause skew. Rows with
duplicate or null ids are numbered first so that they also spread across their shard's buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.tables import has_duplicate_ids
from shelfcast.llm.texts import utf8_bytes
from shelfcast.sources.scratch import materialize_as_parquet

BUCKET_BYTES = 4 * 2**20
# Spark arrays are immutable, so each swap copies a bucket's row indices. Small buckets limit the cost.
BUCKET_ROWS = 512
BUCKETS_PER_FILE = 16

_RECORD_OVERHEAD = 16
# A key jumps about ln(shards) times; the probability of exceeding this limit is below 1e-12.
_MAX_JUMPS = 64


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its text plus a fixed header."""
    return octet_length(utf8_bytes()).cast("long") + _RECORD_OVERHEAD


def jump_consistent_hash(key: Column, shards: int, seed: int = 0) -> Column:
    """Assign a key to a shard using jump consistent hashing (Lamping and Veach 2014).

    When a shard is added, each key either keeps its assignment or moves to the new shard.
    """

    def jump(shard: Column, step: Column) -> Column:
        random_value = (
            shiftrightunsigned(xxhash64(lit(seed), lit("shard"), key, step), 33) + 1
        )
        target = floor((shard + 1) * float(2**31) / random_value)
        return (
            when(shard < 0, shard).when(target < shards, target).otherwise(-1 - shard)
        )

    # Once a key's shard is final, it is encoded as -1 - shard for the remaining steps.
    steps = sequence(lit(1), lit(min(shards, _MAX_JUMPS)))
    initial = lit(0).cast("long")
    return aggregate(steps, initial, jump, lambda acc: greatest(acc, -1 - acc)).cast(
        "int"
    )


def fisher_yates(count: Column, seed: Column) -> Column:
    """Return a seeded random permutation of 0 to `count - 1`. `count` must be positive.

    Step i appends i and swaps it with the element at a uniformly random index from 0 to i.
    """

    def swap(permutation: Column, index: Column) -> Column:
        last = size(permutation)
        before = F.slice(permutation, 1, index)
        after = F.slice(permutation, index + 2, last)
        return concat(before, array(last), after, F.slice(permutation, index + 1, 1))

    steps = sequence(lit(0), count - 1)
    swap_indices = transform(
        steps, lambda step: pmod(xxhash64(seed, step), step + 1).cast("int")
    )
    return aggregate(swap_indices, array().cast("array<int>"), swap)


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add `shard`, `part` and `slot` (the row's contiguous, zero-based position in its shard).

    A part is a range of consecutive slots within a single partition. The shard depends only on
    `doc_id`, `shards` and `seed`. Results are independent of input order and partitioning.

    Null, empty and very long texts get no special handling, and a null `doc_id` is a regular key.
    All rows that share an id are spread within a single shard. Empty input returns an empty
    result, and existing `shard`, `part` and `slot` columns are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    docs = docs.drop("shard", "part", "slot")
    bucketed = _scatter(docs, shards, seed, bucket_bytes)
    grouped = (
        bucketed.repartition("shard", "part")
        .groupBy("shard", "part", "bucket")
        .agg(collect_list("record").alias("records"))
        .join(_bucket_offsets(bucketed).hint("shuffle_hash"), ["shard", "part"])
    )
    shuffled = grouped.select(
        "*", inline(_shuffle_bucket(xxhash64(lit(seed), "shard", "bucket")))
    )
    with_slots = shuffled.selectExpr(
        "records[arrival] AS record",
        "shard",
        "part",
        "first_slots[bucket] + place AS slot",
    )
    return with_slots.select("record.*", "shard", "part", "slot")


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0) -> DataFrame:
    """Write the output of `shuffle_into_shards` to a new directory at `path` and read it back.

    Each `shard=S/part=P` partition contains one Parquet file, sorted by slot.
    """
    shuffled = shuffle_into_shards(docs, shards, seed)
    sorted_docs = shuffled.sortWithinPartitions("shard", "part", "slot")
    sorted_docs.write.partitionBy("shard", "part").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def _scatter(docs: DataFrame, shards: int, seed: int, bucket_bytes: int) -> DataFrame:
    """Wrap each row in a `record` struct and assign its `shard`, `part` and `bucket`.

    All shards use the same bucket count, sized for the largest shard.
    """
    key = col("doc_id").cast("string")
    records = docs.select(
        coalesce(jump_consistent_hash(key, shards, seed), lit(0)).alias("shard"),
        xxhash64(lit(seed), lit("bucket"), key).alias("draw"),
        record_size().alias("size"),
        struct("*").alias("record"),
    )
    if has_duplicate_ids(docs):
        records = _with_unique_draws(records)
    buckets_needed = greatest(
        F.count("*") / BUCKET_ROWS, F.sum("size") / bucket_bytes
    ).alias("needed")
    max_buckets = (
        records.groupBy("shard").agg(buckets_needed).agg(F.max("needed")).first()[0]
    )
    bucket = pmod("draw", math.ceil(max_buckets or 1))
    part = floor(bucket / BUCKETS_PER_FILE).cast("int")
    return records.select("shard", part.alias("part"), bucket.alias("bucket"), "record")


def _with_unique_draws(records: DataFrame) -> DataFrame:
    """Salt `draw` with the record's text and its row number among rows with the same id and text.

    Duplicates are numbered per input partition and offset by the counts in earlier partitions, so
    no window partition holds them all. Records are materialized first to keep the numbering stable
    across task retries.
    """
    numbering_cols = {
        "draw": xxhash64("draw", utf8_bytes("record.text")),
        "piece": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    staged = materialize_as_parquet(records.withColumns(numbering_cols), "copies")
    running_count = F.sum("count").over(Window.partitionBy("draw").orderBy("piece"))
    end_offsets = (
        staged.groupBy("draw", "piece")
        .count()
        .select("draw", "piece", running_count.alias("end"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("draw", "piece").orderBy("serial")
    )
    salted_hash = xxhash64("draw", col("end") - row_number)
    return (
        staged.join(end_offsets, ["draw", "piece"])
        .withColumn("draw", salted_hash)
        .select(*records.columns)
    )


def _bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Return a map from bucket to starting slot for each part. Only the ids are read."""
    counts = bucketed.groupBy("shard", "part", "bucket").count()
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket"))
    start = struct("bucket", running_count - col("count"))
    by_part = counts.withColumn("start", start).groupBy("shard", "part")
    return by_part.agg(map_from_entries(collect_list("start")).alias("first_slots"))


def _shuffle_bucket(seed: Column) -> Column:
    """Pair each record's index in its bucket (`arrival`) with its shuffled position (`place`).

    Records are first sorted by id and text hash so that task retries are deterministic.
    """

    def sort_key(record: Column, index: Column) -> Column:
        return struct(
            record["doc_id"], xxhash64(record["text"]), index.alias("arrival")
        )

    sorted_indices = sort_array(transform("records", sort_key))["arrival"]
    permutation = fisher_yates(size("records"), seed)
    return arrays_zip(sorted_indices.alias("arrival"), permutation.alias("place"))
