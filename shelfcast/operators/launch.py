"""Infer goods launch dates from daily traffic data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.config import Frame
from shelfcast.functions.dates import days_before
from shelfcast.operators.columns import aggregate, with_exprs

# The traffic columns that determine the launch date, and the expression that derives it.
LAUNCH_COLUMNS = ("data_date", "onsale_days")
LAUNCH_DATE_EXPR = "date_sub(data_date, onsale_days)"


def first_row_exprs(order_by: str, columns: Sequence[str]) -> dict[str, str]:
    """Build aggregates selecting `columns` from a group's first row by unique column `order_by`."""
    return {
        order_by: f"min({order_by})",
        **{c: f"min_by({c}, {order_by})" for c in columns},
    }


def get_first_row_per_key(
    rows: DataFrame, key: str, order_by: str, columns: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Return the first row for each non-null key, plus any `agg_exprs` over all of its rows.

    Uses an aggregation rather than a window function, so it shuffles only one row per key and
    task, and supports streaming DataFrames.
    """
    non_null_rows = rows.filter(f"{key} IS NOT NULL")
    return aggregate(
        non_null_rows, [key], **first_row_exprs(order_by, columns), **agg_exprs
    )


def infer_launch_dates(traffic: DataFrame, **agg_exprs: str) -> DataFrame:
    """Return the first row per `goods_id` in file order, its `open_date`, and any `agg_exprs`.

    If that row has no `onsale_days`, the launch date is null: later rows may reflect a relisting.
    """
    first_rows = get_first_row_per_key(
        traffic, "goods_id", "line_no", LAUNCH_COLUMNS, **agg_exprs
    )
    return with_exprs(first_rows, open_date=LAUNCH_DATE_EXPR)


def compute_listing_spans(traffic: DataFrame) -> DataFrame:
    """Return the `open_date`, its source line number, and the `last_seen` date per `goods_id`."""
    launches = infer_launch_dates(traffic, last_seen="max(data_date)")
    return launches.select("goods_id", "line_no", "open_date", "last_seen")


def add_days_on_sale(rows: DataFrame, frames: Sequence[Frame]) -> DataFrame:
    """Add `onsale_<frame>`: days since launch at each frame's as-of date (negative pre-launch)."""
    return with_exprs(
        rows, **{f"onsale_{f.name}": days_before(f.as_of, "open_date") for f in frames}
    )


def find_launch_date_conflicts(traffic: DataFrame) -> DataFrame:
    """Return goods with conflicting launch dates, and the dates selected by file and date order."""
    valid_traffic = traffic.filter("goods_id IS NOT NULL AND onsale_days IS NOT NULL")
    launches = aggregate(
        with_exprs(valid_traffic, launch=LAUNCH_DATE_EXPR),
        ["goods_id", "launch"],
        first_line="min(line_no)",
        first_day="min(data_date)",
    )
    return aggregate(
        launches,
        ["goods_id"],
        date_count="count(*)",
        earliest="min(launch)",
        latest="max(launch)",
        by_file_order="min_by(launch, first_line)",
        by_date_order="min_by(launch, struct(first_day, datediff(first_day, launch)))",
    ).filter("date_count > 1")
