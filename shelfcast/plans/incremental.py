"""Incremental jobs that update stored weekly sales without a full rebuild."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.dates import loaded_by
from shelfcast.operators.cleaning import filter_valid_dates
from shelfcast.operators.loads import (
    HISTORY,
    WEEKLY_SALES,
    advance_history,
    merge_sales_batches,
    read_history,
)
from shelfcast.plans.shop import ShopDataset
from shelfcast.sources.store import TableStore


def weekly_sales_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    initial_load_before: date = date(2018, 3, 3),
) -> DataFrame:
    """Upsert weekly batches, including late-arriving rows, into the weekly sales table.

    Batch 0 is the initial load, and each later batch covers the next seven days of load time. The
    export must have a `loaded_at` column and must not contain partial batches.
    """
    sales = filter_valid_dates(
        ShopDataset(spark, data_dir, config).timed_sales, config.anchor
    )
    store = TableStore(spark, output_dir)
    merge_sales_batches(store, sales, initial_load_before)
    return store.read(WEEKLY_SALES)


def advance_sales_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Advance the stored sales history to the anchor date, merging new and late-arriving sales.

    An empty output directory is first backfilled as of the previous week. Each SKU's `status` is
    `new`, `restated` (late-arriving sales updated a stored week) or otherwise `shifted`.
    """
    sales = ShopDataset(spark, data_dir, config).timed_sales
    store = TableStore(spark, output_dir)
    if HISTORY not in store:
        prev_anchor = config.anchor - timedelta(weeks=1)
        advance_history(
            store,
            sales.filter(loaded_by(prev_anchor)),
            prev_anchor,
            config.history_weeks,
        )
    advance_history(store, sales, config.anchor, config.history_weeks)
    return read_history(store)
