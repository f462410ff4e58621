"""Tests that staging accounts for every row and replaces tables atomically."""

from dataclasses import replace
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfcast import DEFAULT_CONFIG
from shelfcast.errors import StoreError
from shelfcast.operators.staging import STAGED, read_quarantine
from shelfcast.plans import staging
from shelfcast.plans.staging import SALES_FACT, TRAFFIC_FACT, StagedShopDataset
from tests.support import assert_same_rows, sale_row, traffic_row, write_input_tables

UNDATED_SALES = [
    sale_row("a", None),
    sale_row("a", "20180230", paid="n/a"),
    sale_row(None, " 20180105"),
]
TABLES = {
    "targets": ["a", "b"],
    "sku_map": [("a", "g"), ("b", "g"), ("c", "h")],
    "goods_sale": [
        sale_row("a", 0),
        sale_row("a", 0),
        sale_row(None, -1),
        *UNDATED_SALES,
    ],
    "goods_daily": [
        traffic_row(1, "g", 0),
        traffic_row(2, "g", ""),
        traffic_row(3, "h", 0),
        traffic_row(4, "h", ""),
    ],
}


def make_staged_shop(spark, tmp_path, config=DEFAULT_CONFIG):
    return StagedShopDataset.at(spark, tmp_path / "in", tmp_path / "staging", config)


def test_rows_with_invalid_dates_are_quarantined_unchanged(spark, tmp_path):
    write_input_tables(tmp_path / "in", **TABLES)
    shop = make_staged_shop(spark, tmp_path).stage(SALES_FACT, TRAFFIC_FACT)
    assert (shop.sales.count(), shop.traffic.count()) == (3, 1)
    assert_same_rows(read_quarantine(shop.store(SALES_FACT)).collect(), UNDATED_SALES)
    assert_same_rows(
        read_quarantine(shop.store(TRAFFIC_FACT)).collect(), [traffic_row(2, "g", "")]
    )


def test_rerun_replaces_staged_and_quarantined_rows(spark, tmp_path):
    staging.preprocess_facts(
        spark, write_input_tables(tmp_path / "in", **TABLES), tmp_path / "staging"
    )
    data_dir = write_input_tables(
        tmp_path / "in", goods_sale=[sale_row("z", 2, units=7)]
    )
    summary_df = staging.preprocess_facts(spark, data_dir, tmp_path / "staging")
    assert summary_df.collect() == [
        ("sales", 2, 1, date(2018, 3, 2), date(2018, 3, 2), 7)
    ]
    assert (
        read_quarantine(make_staged_shop(spark, tmp_path).store(SALES_FACT)).count()
        == 0
    )


def test_strict_mode_failure_preserves_previous_table(spark, tmp_path):
    data_dir = write_input_tables(tmp_path / "in", goods_sale=[sale_row("a", 0)])
    staging.preprocess_facts(spark, data_dir, tmp_path / "staging", strict=True)
    write_input_tables(tmp_path / "in", **TABLES)
    with pytest.raises((PySparkException, Py4JJavaError), match="malformed data_date"):
        staging.preprocess_facts(spark, data_dir, tmp_path / "staging", strict=True)
    assert make_staged_shop(spark, tmp_path).sales.count() == 1


def test_resume_reuses_table_only_for_same_inputs_and_anchor(spark, tmp_path):
    def resume_staging(config=DEFAULT_CONFIG):
        shop = make_staged_shop(spark, tmp_path, config).stage(SALES_FACT, resume=True)
        return shop.store(SALES_FACT).paths(STAGED)

    write_input_tables(tmp_path / "in", **TABLES)
    initial_paths = resume_staging()
    assert resume_staging() == initial_paths
    write_input_tables(tmp_path / "in", goods_sale=[sale_row("z", 2)])
    restaged_paths = resume_staging()
    assert restaged_paths != initial_paths

    previous_week_config = replace(DEFAULT_CONFIG, anchor=date(2018, 3, 9))
    with pytest.raises(StoreError, match="for the anchor 2018-03-09"):
        make_staged_shop(spark, tmp_path, previous_week_config).sales.count()
    assert resume_staging(previous_week_config) != restaged_paths
