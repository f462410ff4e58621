"""Weekly aggregations of fact rows, in long format or pivoted to one column per week.

Partial aggregation runs before the shuffle, so a best-selling SKU costs no more to shuffle than
any other. Every operator also supports streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.arithmetic import total
from shelfcast.functions.parsing import mean_price
from shelfcast.operators.columns import aggregate, with_exprs
from shelfcast.operators.launch import (
    LAUNCH_COLUMNS,
    first_row_exprs,
    infer_launch_dates,
)
from shelfcast.sources.schemas import LIST_PRICE, PAID_PRICE, TRAFFIC_MEASURES

_MEAN_PRICE_AGGREGATES = {
    column: mean_price(column) for column in (LIST_PRICE, PAID_PRICE)
}


def weekly_sales(sales: DataFrame, **aggregates: str) -> DataFrame:
    """Compute `units` and any additional `aggregates` for each SKU and week present in `sales`."""
    return aggregate(
        _drop_null_sku_ids(sales),
        ["sku_id", "own_week"],
        units=total("goods_num"),
        **aggregates,
    )


def aggregate_weekly_traffic(traffic: DataFrame) -> DataFrame:
    """Sum the traffic measures for each goods ID and week present in `traffic`."""
    sum_exprs = {measure: total(measure) for measure in TRAFFIC_MEASURES}
    return aggregate(
        _drop_null_goods_ids(traffic), ["goods_id", "own_week"], **sum_exprs
    )


def sales_pivot(sales: DataFrame, weeks: int, **aggregates: str) -> DataFrame:
    """Pivot each SKU's sales into `sales_<week>` columns, plus any additional `aggregates`.

    Older weeks are deliberately not filtered out: a SKU with only older sales gets a row of zeros,
    which distinguishes it from one that never sold.
    """
    pivot_exprs = _weekly_pivot_exprs("goods_num", "sales", weeks)
    return aggregate(_drop_null_sku_ids(sales), ["sku_id"], **pivot_exprs, **aggregates)


def traffic_pivot(
    traffic: DataFrame, weeks: int, measures: Sequence[str] = TRAFFIC_MEASURES
) -> DataFrame:
    """Pivot traffic into `<measure>_<week>` columns for each goods ID with a row in any week."""
    preaggregated = _preaggregate_traffic(
        _drop_null_goods_ids(traffic), weeks, measures
    )
    return aggregate(
        preaggregated, ["goods_id"], **_traffic_pivot_exprs(measures, weeks)
    )


def compute_mean_prices(sales: DataFrame) -> DataFrame:
    """Compute each SKU's mean list and paid prices over its rows, not weighted by units."""
    return aggregate(_drop_null_sku_ids(sales), ["sku_id"], **_MEAN_PRICE_AGGREGATES)


def add_discount(prices: DataFrame) -> DataFrame:
    """Add the `discount` amount: list price minus paid price."""
    return with_exprs(prices, discount=f"{LIST_PRICE} - {PAID_PRICE}")


def summarize_sales(sales: DataFrame, weeks: int) -> DataFrame:
    """Compute each SKU's sales pivot, mean prices and discount in a single pass."""
    return add_discount(sales_pivot(sales, weeks, **_MEAN_PRICE_AGGREGATES))


def summarize_traffic(
    traffic: DataFrame, weeks: int, measures: Sequence[str]
) -> DataFrame:
    """Compute the traffic pivot and `open_date` for each goods ID in a single pass."""
    pivot_exprs = _traffic_pivot_exprs(measures, weeks)
    preaggregated = _preaggregate_traffic(
        traffic, weeks, measures, **first_row_exprs("line_no", LAUNCH_COLUMNS)
    )
    return infer_launch_dates(preaggregated, **pivot_exprs).selectExpr(
        "goods_id", "open_date", *pivot_exprs
    )


def _preaggregate_traffic(
    traffic: DataFrame, weeks: int, measures: Sequence[str], **keep: str
) -> DataFrame:
    """Aggregate batch traffic by week and repartition by goods ID before a multi-measure pivot.

    Large exports are ordered by date, so a task sees most goods IDs only once. Pivoting several
    measures directly would shuffle dozens of partial sums for every daily row.
    """
    if len(measures) < 2 or traffic.isStreaming:
        return traffic
    daily_traffic = with_exprs(traffic, own_week=f"least(own_week, {weeks})")
    sum_exprs = {measure: f"sum({measure})" for measure in measures}
    return aggregate(
        daily_traffic, ["goods_id", "own_week"], **sum_exprs, **keep
    ).repartition("goods_id")


def _traffic_pivot_exprs(measures: Sequence[str], weeks: int) -> dict[str, str]:
    return {
        name: expr
        for m in measures
        for name, expr in _weekly_pivot_exprs(m, m, weeks).items()
    }


def _weekly_pivot_exprs(measure: str, prefix: str, weeks: int) -> dict[str, str]:
    return {
        f"{prefix}_{week}": total(measure, f"own_week = {week}")
        for week in range(weeks)
    }


def _drop_null_sku_ids(sales: DataFrame) -> DataFrame:
    return sales.filter("sku_id IS NOT NULL")


def _drop_null_goods_ids(traffic: DataFrame) -> DataFrame:
    return traffic.filter("goods_id IS NOT NULL")
