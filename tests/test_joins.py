"""Tests for joins and ranking on skewed data, where a third of the rows share one key."""

import pandas as pd
import pytest

from shelfcast.operators.joins import BROADCAST_THRESHOLD_KEY, LookupTable, salted_join
from shelfcast.operators.ranking import compute_average_ranks, get_top_n_per_group
from tests.support import assert_same_rows, get_physical_plan, settings

NUM_ROWS = 12_000
FIXED_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def rows(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "string(id) AS sku_id", key_expr
    )


@pytest.fixture
def lookup(spark):
    keys = ["hot", None, *map(str, range(0, 600, 2))]
    return spark.createDataFrame(
        [(key, f"{key}!") for key in keys], "key string, value string"
    )


def max_partition_share(df):
    partition_ids = (
        df.selectExpr("spark_partition_id() AS task", "value")
        .toArrow()["task"]
        .to_pandas()
    )
    return partition_ids.value_counts().max() / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, without_broadcasts, how):
    salted_df = salted_join(rows, lookup, ["key"], how)
    unsalted_df = rows.join(lookup, "key", how).select(salted_df.columns)
    assert_same_rows(salted_df.collect(), unsalted_df.collect())


def test_salting_spreads_hot_and_null_keys_over_partitions(
    spark, rows, lookup, without_broadcasts
):
    with settings(spark, FIXED_SHUFFLE_CONF):
        assert max_partition_share(rows.join(lookup, "key", "left")) > 1 / 3
        assert max_partition_share(salted_join(rows, lookup, ["key"])) < 1 / 6


def test_salting_spreads_duplicate_rows_over_partitions(
    spark, lookup, without_broadcasts
):
    duplicates_df = spark.range(NUM_ROWS, numPartitions=32).selectExpr(
        "if(id < 0, 'other', 'same') AS sku_id", "if(id < 0, 'other', 'hot') AS key"
    )
    with settings(spark, FIXED_SHUFFLE_CONF):
        assert max_partition_share(salted_join(duplicates_df, lookup, ["key"])) <= 1 / 4


def test_lookup_is_broadcast_only_below_threshold(spark, rows, lookup):
    small_lookup = LookupTable(lookup, ["key"])
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "10000"}):
        large_lookup = LookupTable(lookup, ["key"])
    assert small_lookup.is_small and "_salt" not in get_physical_plan(
        small_lookup.join(rows)
    )
    assert not large_lookup.is_small and "_salt" in get_physical_plan(
        large_lookup.join(rows)
    )
    assert_same_rows(
        small_lookup.join(rows).collect(), large_lookup.join(rows).collect()
    )


def test_lookup_size_is_measured_in_bytes_not_rows(spark):
    large_row_df = spark.range(1).selectExpr(
        "string(id) AS key", "repeat('x', 20000) AS value"
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "10000"}):
        assert not LookupTable(large_row_df, ["key"]).is_small


def test_average_ranks_match_pandas(spark):
    extremes = [-(2**62), 2**62, 2**62 + 2**20]
    values = [n**3 % 1009 - 300 for n in range(2000)] + [0] * 1000 + extremes
    pdf = pd.DataFrame({"key": ["a", "a", "b"] * 1001, "value": values})
    ranks_df = compute_average_ranks(
        spark.createDataFrame(pdf), ["key"], "value", "rank"
    )
    pdf["rank"] = pdf.groupby("key").value.rank()
    pdf["rows"] = pdf.groupby(["key", "value"]).value.transform("size")
    assert_same_rows(ranks_df.collect(), pdf.drop_duplicates().itertuples(index=False))


def test_top_n_applies_group_limit_before_shuffle(rows):
    top_df = get_top_n_per_group(rows, "key", "sku_id DESC", 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    hot_key_rows = top_df.where("key = 'hot'").select("place", "sku_id").collect()
    assert dict(hot_key_rows) == {1: "9999", 2: "9996"}
    with pytest.raises(ValueError, match="allows 1000 places"):
        get_top_n_per_group(rows, "key", "sku_id", 5000)
