"""Streaming jobs for daily traffic and for combined traffic and sales metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.arithmetic import safe_divide
from shelfcast.operators.cleaning import filter_valid_dates
from shelfcast.operators.columns import aggregate
from shelfcast.operators.frames import (
    TRAFFIC_WINDOWS,
    unpivot_windows,
    add_traffic_windows,
)
from shelfcast.operators.joins import LookupTable
from shelfcast.operators.launch import compute_listing_spans
from shelfcast.operators.stored import merge_weeks
from shelfcast.operators.weekly import traffic_pivot
from shelfcast.sources.store import StoreTransaction
from shelfcast.streaming.job import StreamJob, cached, build_upsert_job

_SALES_PER_CLICK = "sales_per_click"


def build_target_traffic_job(
    raw_traffic: DataFrame,
    target_goods: DataFrame,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> StreamJob:
    """Build a job that maintains windowed traffic totals over recent weeks for `target_goods`."""
    target_lookup = LookupTable(target_goods, ["goods_id"])

    def compute_windows(updates_df: DataFrame) -> DataFrame:
        totals = add_traffic_windows(
            target_lookup.join_balanced(updates_df, "left_semi")
        )
        return unpivot_windows(totals, TRAFFIC_WINDOWS, keep=["goods_id"])

    pivot_df = traffic_pivot(
        filter_valid_dates(raw_traffic, config.anchor), config.lags
    )
    return build_upsert_job(
        pivot_df, "target_traffic", ["goods_id", "win"], compute_windows
    )


def build_launch_dates_job(
    raw_traffic: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> StreamJob:
    """Build a job that maintains product launch dates, revising them as earlier export lines arrive."""
    launches = compute_listing_spans(filter_valid_dates(raw_traffic, config.anchor))
    return build_upsert_job(launches, "launch_dates", ["goods_id"])


def sales_per_click(
    raw_sales: DataFrame,
    raw_traffic: DataFrame,
    sku_map: DataFrame,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> StreamJob:
    """Build a job that maintains units, clicks and units per click for each product and week.

    A metric is null if its source has no rows for that product and week. The streams are unioned
    and aggregated rather than joined, so neither waits for the other. Each micro-batch is
    pre-aggregated by SKU before joining the SKU map, and the output table serves as the state.
    """
    goods_lookup = LookupTable(
        sku_map.selectExpr("sku_id", "goods_id AS sku_goods_id"), ["sku_id"]
    )
    sum_exprs = {"units": "sum(units)", "goods_click": "sum(goods_click)"}
    metric_exprs = {**sum_exprs, "units_per_click": safe_divide(*sum_exprs.values())}

    def merge_batch(transaction: StoreTransaction, batch_df: DataFrame) -> None:
        weekly_df = aggregate(batch_df, ["sku_id", "goods_id", "own_week"], **sum_exprs)
        with cached(weekly_df):
            goods_sales = goods_lookup.join_balanced(
                weekly_df.filter("sku_id IS NOT NULL"), "inner"
            )
            goods_sales = goods_sales.selectExpr(
                "sku_goods_id AS goods_id", "own_week", *sum_exprs
            )
            combined_df = goods_sales.unionByName(weekly_df.drop("sku_id")).filter(
                "goods_id IS NOT NULL"
            )
            updates_df = aggregate(
                combined_df, ["goods_id", "own_week"], **metric_exprs
            )
            merge_weeks(
                transaction, _SALES_PER_CLICK, updates_df, "goods_id", **metric_exprs
            )

    sales = filter_valid_dates(raw_sales, config.anchor)
    sales = sales.selectExpr("sku_id", "own_week", "coalesce(goods_num, 0) AS units")
    traffic = filter_valid_dates(raw_traffic, config.anchor)
    traffic = traffic.selectExpr(
        "goods_id", "own_week", "coalesce(goods_click, 0) AS goods_click"
    )
    facts = sales.unionByName(traffic, allowMissingColumns=True)
    return StreamJob(
        facts, merge_batch, read=lambda store: store.read(_SALES_PER_CLICK)
    )
