"""Smooth weekly sales to estimate each SKU's underlying demand level."""

from __future__ import annotations

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig, Smoother
from shelfcast.functions.series_kernels import smooth_histories
from shelfcast.functions.smoothing import demand_level, smoothed
from shelfcast.operators.columns import aggregate, with_exprs, series_columns


def smooth_sales(
    panel: DataFrame, smoother: Smoother = DEFAULT_CONFIG.smoother
) -> DataFrame:
    """Add `sales_smo_<w>`: the Kalman-smoothed weekly units, null for a SKU that never sold."""
    smoothed_exprs = enumerate(smoothed(series_columns(panel, "sales"), smoother))
    return with_exprs(
        panel, **{f"sales_smo_{week}": expr for week, expr in smoothed_exprs}
    )


def add_recency_levels(
    panel: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add `level_<frame>`: the recency-weighted mean of each frame's smoothed weekly sales."""
    sales_columns = series_columns(panel, "sales")
    level_exprs = {
        f"level_{frame.name}": demand_level(sales_columns, frame, config.smoother)
        for frame in config.frames
    }
    return with_exprs(panel, **level_exprs)


def add_current_level(
    panel: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add `level`: the recency-weighted mean of the latest smoothed weekly sales."""
    sales_columns = series_columns(panel, "sales")
    return with_exprs(
        panel, level=demand_level(sales_columns, config.score_frame, config.smoother)
    )


def smooth_full_history(
    weekly_sales: DataFrame, smoother: Smoother = DEFAULT_CONFIG.smoother
) -> DataFrame:
    """Return `units` and `smoothed` for every week from each SKU's first sale through week 0.

    Each SKU's history is collected into one row. The input is already aggregated by week, so row
    size is bounded by the number of weeks.
    """
    histories = aggregate(
        weekly_sales.filter("own_week >= 0").repartition("sku_id"),
        ["sku_id"],
        weeks="max(own_week) + 1",
        sold="collect_list(struct(own_week, units))",
    )
    return histories.mapInArrow(
        partial(smooth_histories, variances=astuple(smoother)),
        "sku_id string, own_week int, units bigint, smoothed double",
    )
