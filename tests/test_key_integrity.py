"""Tests that the key integrity report counts duplicates exactly with low per-task memory."""

import re

import pytest

from shelfcast.plans.quality import key_integrity_report
from shelfcast.plans.quality_sql import KEY_INTEGRITY_REPORT
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    product_row,
    sale_row,
    settings,
    stages_run,
    traffic_row,
    write_input_tables,
)

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def distinct_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("distinct"),
        goods_sale=[sale_row("hot", n % 20, units=n) for n in range(NUM_ROWS)],
        goods_daily=[traffic_row(n, f"g{n}", 0) for n in range(NUM_ROWS)],
    )


def test_fact_scans_use_no_execution_memory(spark, distinct_dir):
    with stages_run(spark) as stages:
        key_integrity_report(spark, distinct_dir).collect()
    scan_stages = [stage for stage in stages if stage.inputRecords() == NUM_ROWS]
    assert [stage.peakExecutionMemory() for stage in scan_stages] == [0, 0]


def test_shuffle_partitions_scale_with_input_splits(spark, distinct_dir):
    def get_partition_counts(split_bytes):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            plan = get_physical_plan(key_integrity_report(spark, distinct_dir))
        return [
            int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
        ]

    large_split_counts = get_partition_counts("1m")
    small_split_counts = get_partition_counts("4k")
    assert len(large_split_counts) == 2 and min(small_split_counts) > max(
        large_split_counts
    )


def test_counts_null_and_duplicate_keys(spark, tmp_path):
    keys = [
        ("g", 0),
        ("g", 0),
        ("g", None),
        ("g", None),
        (None, 0),
        (None, 0),
        ("", ""),
        ("", ""),
    ]
    data_dir = write_input_tables(
        tmp_path,
        ["a", "a", "b", None],
        goods_sale=[
            sale_row("a", 0),
            sale_row("a", 0, paid=None),
            sale_row(None, None),
            sale_row("", ""),
        ]
        * 3,
        goods_daily=[
            traffic_row(n, goods_id, week_or_date)
            for n, (goods_id, week_or_date) in enumerate(keys)
        ],
        sku_map=[("a", "g"), ("c", None)],
        goods_info=[product_row("g")],
    )
    assert_matches_sql(
        key_integrity_report(spark, data_dir), KEY_INTEGRITY_REPORT, data_dir
    )
