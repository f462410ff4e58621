"""Streaming jobs for raw sales. They reuse the batch operators, so results match batch runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.parsing import mean_price
from shelfcast.operators import levels, weekly
from shelfcast.operators.cleaning import clean_prices, filter_valid_dates
from shelfcast.operators.joins import LookupTable
from shelfcast.operators.staging import (
    QUARANTINE,
    STAGED,
    STAGING_ROUTE_EXPR,
    add_date_and_week,
)
from shelfcast.sources.schemas import PAID_PRICE, PRICES
from shelfcast.sources.store import StoreTransaction
from shelfcast.streaming.job import StreamJob, build_upsert_job


def build_sales_staging_job(
    raw_sales: DataFrame, sku_map: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> StreamJob:
    """Build a job that appends typed sales with week and `goods_id`, quarantining undated rows."""
    goods_lookup = LookupTable(sku_map, ["sku_id"])
    sale_columns = ["sku_id", "goods_id", "goods_num", *PRICES, "loaded_at"]
    table_columns = {
        STAGED: ["data_date", "own_week", *sale_columns],
        QUARANTINE: ["raw_row"],
    }

    def stage_batch(transaction: StoreTransaction, batch_df: DataFrame) -> None:
        typed_df = clean_prices(add_date_and_week(batch_df, config.anchor)).drop(
            "bad_price"
        )
        enriched_df = goods_lookup.join(typed_df, spread_by="loaded_at")
        transaction.split(enriched_df, STAGING_ROUTE_EXPR, table_columns, append=True)

    return StreamJob(raw_sales, stage_batch, read=lambda store: store.read(STAGED))


def weekly_sales(
    raw_sales: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> StreamJob:
    """Build a job that maintains weekly units, row count and mean paid price per SKU."""
    sales = filter_valid_dates(raw_sales, config.anchor)
    totals = weekly.weekly_sales(
        sales, row_count="count(*)", goods_price=mean_price(PAID_PRICE)
    )
    return build_upsert_job(totals, "weekly_sales", ["sku_id", "own_week"])


def rule_forecast(
    raw_sales: DataFrame, targets: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> StreamJob:
    """Build a job that maintains the level and rule-based forecast for each target SKU.

    `targets` must include `goods_season`. Sales are aggregated first, so the join with `targets`
    processes one row per updated SKU.
    """
    season_lookup = LookupTable(targets.select("sku_id", "goods_season"), ["sku_id"])

    def compute_forecast(updates_df: DataFrame) -> DataFrame:
        forecast_df = levels.rule_forecast(
            season_lookup.join_balanced(updates_df, "inner"), config
        )
        return forecast_df.select("sku_id", "level", *config.forecast_columns)

    pivot_df = weekly.sales_pivot(
        filter_valid_dates(raw_sales, config.anchor), config.history_weeks
    )
    return build_upsert_job(pivot_df, "rule_forecast", ["sku_id"], compute_forecast)
