"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shelfcast.operators.deliveries import validate_headers, parse_delivery_records
from shelfcast.plans import features, history, quality, reports, rules
from shelfcast.sources.inputs import read_table
from shelfcast.sources.schemas import SALE_FILES
from tests.support import get_physical_plan

JOBS = [
    features.model_features,
    features.sales_shares,
    features.category_rank,
    features.group_totals,
    features.rolling_training_set,
    rules.rule_backtest,
    rules.cold_start_levels,
    rules.forecast_rollup,
    quality.key_integrity_report,
    quality.target_coverage,
    reports.category_funnel,
    reports.launch_curve,
    reports.top_skus_per_category,
    reports.approx_price_quantiles,
]


def get_sales_scan_columns(plan):
    """Return the columns read by each scan of the sales table."""
    scans = re.findall(r"FileScan parquet \[(.*?)\].*?Location:.*?goods_sale", plan)
    return [re.findall(r"(\w+)#", scan) for scan in scans]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_scans_sales_once_without_python_udfs_or_cartesian_joins(
    spark, small_dir, without_broadcasts, monkeypatch, job
):
    plans = []
    original_checkpoint = DataFrame.checkpoint

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", record_plan)
    plans.append(get_physical_plan(job(spark, small_dir)))
    plan = "\n".join(plans)
    assert len(get_sales_scan_columns(plan)) == 1
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_sales_pivot_reads_three_columns_and_shuffles_once(spark, small_dir):
    plan = get_physical_plan(history.sales_pivot(spark, small_dir))
    assert get_sales_scan_columns(plan) == [["data_date", "sku_id", "goods_num"]]
    assert plan.count("Exchange") == 1


def test_frames_and_windows_add_no_shuffle(spark, small_dir, without_broadcasts):
    plan = get_physical_plan(features.cumulative_sales(spark, small_dir))
    assert re.findall(r"Exchange (\w+\(\w+)", plan) == ["hashpartitioning(sku_id"] * 2


def test_wide_rows_are_filtered_to_targets_before_shuffle(
    spark, small_dir, without_broadcasts
):
    lines = get_physical_plan(history.sku_panel(spark, small_dir)).splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]

    def get_subplan(index):
        end = next(
            n for n in range(index + 1, len(lines)) if depths[n] <= depths[index]
        )
        return "\n".join(lines[index + 1 : end])

    shuffle_inputs = [
        get_subplan(i) for i, line in enumerate(lines) if "Exchange hash" in line
    ]
    traffic_joins = [
        plan for plan in shuffle_inputs if "goods_daily" in plan and "Join" in plan
    ]
    assert traffic_joins and all("forecast_targets" in plan for plan in traffic_joins)


def test_delivery_files_are_scanned_once(spark, small_dir):
    records_df = parse_delivery_records(
        validate_headers(read_table(spark, small_dir, SALE_FILES))
    )
    assert get_physical_plan(records_df).count("FileScan") == 1
