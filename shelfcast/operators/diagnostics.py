"""Diagnostics for history that is hard to forecast or does not reflect real demand.

Window functions are partitioned by SKU or goods after daily aggregation, so partition size is
bounded by the number of days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shelfcast.functions.arithmetic import double, safe_divide, total
from shelfcast.functions.dates import date_literal
from shelfcast.operators.columns import aggregate, with_exprs
from shelfcast.operators.weekly import weekly_sales

# Thresholds for infrequent and for variable demand (Syntetos, Boylan and Croston 2005).
_ADI_THRESHOLD = 1.32
_CV_SQUARED_THRESHOLD = 0.49


def classify_demand(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Classify each target's demand pattern, from its first selling week to the anchor.

    `mean_interval` is the average demand interval (ADI) in weeks, and `size_variation` is the
    squared coefficient of variation of units in selling weeks. Targets with no selling week are
    classified as `none`.
    """
    selling_weeks = weekly_sales(sales.filter("own_week >= 0")).filter("units > 0")
    sku_stats = aggregate(
        with_exprs(selling_weeks, units="double(units)"),
        ["sku_id"],
        selling_weeks="count(*)",
        mean_interval="(max(own_week) + 1) / count(*)",
        size_variation="(count(*) * sum(units * units) - pow(sum(units), 2)) / pow(sum(units), 2)",
    )
    is_variable = f"size_variation >= {_CV_SQUARED_THRESHOLD}"
    return with_exprs(
        targets.join(sku_stats, "sku_id", "left"),
        selling_weeks="coalesce(selling_weeks, 0)",
        demand_class=f"""CASE
            WHEN selling_weeks IS NULL THEN 'none'
            WHEN mean_interval < {_ADI_THRESHOLD} THEN if({is_variable}, 'erratic', 'smooth')
            ELSE if({is_variable}, 'lumpy', 'intermittent')
        END""",
    )


def detect_stockouts(
    sales: DataFrame, anchor: date, lookback_days: int, max_probability: float
) -> DataFrame:
    """Detect improbably long gaps in each SKU's sales and estimate the lost units.

    A gap starts after a selling day and ends before the next one; if there is none, it is flagged
    `is_open` and runs to the anchor. `chance` is the probability of that many days without a sale,
    by Laplace's rule of succession from the SKU's selling days in the preceding `lookback_days`.
    """
    positive_sales = sales.filter("sku_id IS NOT NULL AND goods_num > 0")
    daily_sales = aggregate(
        positive_sales, ["sku_id", "data_date"], units="sum(goods_num)"
    )
    sku_window = "PARTITION BY sku_id ORDER BY day"
    lookback_window = (
        f"{sku_window} RANGE BETWEEN {lookback_days - 1} PRECEDING AND CURRENT ROW"
    )
    next_sale_day = f"lead(day) OVER ({sku_window})"
    gaps = with_exprs(
        with_exprs(daily_sales, day="unix_date(data_date)"),
        days_out=f"coalesce({next_sale_day} - 1, unix_date({date_literal(anchor)})) - day",
        is_open=f"{next_sale_day} IS NULL",
        selling_days=f"count(*) OVER ({lookback_window})",
        recent_units=f"sum(units) OVER ({lookback_window})",
    )
    terms = f"sequence({lookback_days + 1} - selling_days, {lookback_days})"
    probability = (
        f"aggregate({terms}, 1D, (product, n) -> product * n / (n + days_out))"
    )
    scored_gaps = with_exprs(gaps.filter("days_out > 0"), chance=probability)
    return scored_gaps.filter(f"chance < {double(max_probability)}").selectExpr(
        "sku_id",
        "date_add(data_date, 1) AS first_day",
        "days_out",
        "selling_days",
        "chance",
        f"recent_units * days_out / {lookback_days} AS missed_units",
        "is_open",
    )


def detect_traffic_spikes(traffic: DataFrame, factor: int) -> DataFrame:
    """Detect days of suspected bot traffic for each goods id.

    A day is flagged when both clicks and clicks per cart click are at least `factor` times their
    daily medians for that goods id. Real demand spikes also raise cart clicks and are not flagged.
    """
    daily_traffic = aggregate(
        traffic.filter("goods_id IS NOT NULL"),
        ["goods_id", "data_date"],
        goods_click=total("goods_click"),
        cart_click=total("cart_click"),
    )
    clicks_per_cart = safe_divide("goods_click", "greatest(cart_click, 0) + 1")
    with_medians = with_exprs(
        daily_traffic,
        usual_clicks="median(goods_click) OVER (PARTITION BY goods_id)",
        usual_per_cart=f"median({clicks_per_cart}) OVER (PARTITION BY goods_id)",
    )
    return with_medians.filter(
        f"goods_click >= {factor} * greatest(usual_clicks, 1)"
        f" AND {clicks_per_cart} >= {factor} * greatest(usual_per_cart, 1)"
    ).drop("usual_per_cart")
