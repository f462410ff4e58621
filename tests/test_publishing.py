"""Tests that each run publishes a complete forecast to a fixed path for downstream consumers."""

import itertools
from dataclasses import replace
from datetime import timedelta
from unittest import mock

import pandas as pd
import pytest

from shelfcast import DEFAULT_CONFIG
from shelfcast.plans import rules, rules_sql
from shelfcast.sources.files import HadoopPath
from shelfcast.sources.store import MAX_RETAINED_VERSIONS
from tests.support import (
    ANCHOR_DATE,
    SimulatedCrash,
    assert_matches_sql,
    sale_row,
    write_input_tables,
)


def read_published_forecast(output_dir):
    pdf = pd.concat(pd.read_csv(file, dtype=str) for file in output_dir.rglob("*.csv"))
    return sorted(zip(pdf.sku_id, map(float, pdf.week1), strict=True))


def publish_forecast(spark, tmp_path, skus, units, files=4):
    sales = [sale_row(sku, week, units) for sku in skus for week in range(15)]
    data_dir = write_input_tables(tmp_path / "in", skus, goods_sale=sales)
    config = replace(DEFAULT_CONFIG, forecast_files=files)
    rules.rule_forecast(spark, data_dir, tmp_path / "out", config)


def test_publish_overwrites_previous_forecast_and_preserves_unrelated_files(
    spark, tmp_path
):
    publish_forecast(spark, tmp_path, "abcdefgh", units=1)
    unrelated_file = tmp_path / "out" / "forecast" / "readme.txt"
    unrelated_file.write_text("someone else's")
    publish_forecast(spark, tmp_path, "az", units=2, files=1)
    assert read_published_forecast(tmp_path / "out") == [("a", 2), ("z", 2)]
    assert unrelated_file.read_text() == "someone else's"


def test_interrupted_publish_keeps_one_row_per_sku_and_recovers_on_rerun(
    spark, tmp_path
):
    publish_forecast(spark, tmp_path, "abcdefgh", units=1)
    original_publish_as = HadoopPath.publish_as
    call_counter = itertools.count()

    def crash_on_third_call(part_file, target):
        if next(call_counter) == 2:
            raise SimulatedCrash
        original_publish_as(part_file, target)

    with mock.patch.object(
        HadoopPath, "publish_as", crash_on_third_call
    ), pytest.raises(SimulatedCrash):
        publish_forecast(spark, tmp_path, "abcdefgh", units=2)
    assert [sku for sku, _ in read_published_forecast(tmp_path / "out")] == list(
        "abcdefgh"
    )
    publish_forecast(spark, tmp_path, "abcdefgh", units=2)
    assert read_published_forecast(tmp_path / "out") == [(sku, 2) for sku in "abcdefgh"]


def test_weekly_runs_use_point_in_time_data_and_expire_old_versions(
    spark, small_dir, tmp_path
):
    forecasts_df = rules.weekly_forecast_runs(
        spark, small_dir, tmp_path / "staging", tmp_path / "out"
    )
    assert_matches_sql(forecasts_df, rules_sql.WEEKLY_FORECASTS, small_dir)
    anchors = {row.anchor for row in forecasts_df.collect()}
    assert anchors == {ANCHOR_DATE - timedelta(weeks=n) for n in range(6)}
    assert len(read_published_forecast(tmp_path / "out")) == forecasts_df.count() / 6
    assert len(list(tmp_path.glob("staging/sales/data-*"))) == MAX_RETAINED_VERSIONS
