"""Clean raw fact exports: parse dates and prices, and assign week buckets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from shelfcast.functions.dates import days_before, whole_weeks
from shelfcast.functions.parsing import (
    date_from_number,
    parse_date_number,
    is_bad_price,
    value_or_raise,
    price,
)
from shelfcast.operators.columns import with_exprs, with_expr_once
from shelfcast.sources.schemas import PRICES

COMPACT_DATE = "yyyyMMdd"


def parse_dates(
    facts: DataFrame,
    column: str = "data_date",
    pattern: str = COMPACT_DATE,
    strict: bool = False,
) -> DataFrame:
    """Parse a string column as dates. Malformed values become null, or fail the job if `strict`."""
    if pattern == COMPACT_DATE:
        facts = with_exprs(facts, _number=parse_date_number(column))
        expr = date_from_number("_number")
    else:
        expr = f"try_to_date({column}, {pattern!r})"
    if strict:
        expr = value_or_raise(
            expr, f"{column} IS NOT NULL AND ({expr}) IS NULL", column
        )
    return with_expr_once(facts, column, expr).drop("_number")


def week_bucket(facts: DataFrame, anchor: date) -> DataFrame:
    """Add `own_week`: whole weeks from `data_date` to the anchor, negative after the anchor."""
    return with_exprs(facts, own_week=whole_weeks(days_before(anchor, "data_date")))


def filter_valid_dates(raw_facts: DataFrame, anchor: date) -> DataFrame:
    """Keep rows with a valid date and add their week bucket. Does not deduplicate."""
    return week_bucket(parse_dates(raw_facts).filter("data_date IS NOT NULL"), anchor)


def filter_week_range(
    raw_facts: DataFrame, anchor: date, newest: int, oldest: int | None = None
) -> DataFrame:
    """Apply `filter_valid_dates` to the weeks from `newest` back to `oldest` (unbounded if None).

    Filtering on the raw date string allows predicate pushdown. An IN list lets Parquet skip row
    groups by dictionary filtering, even if malformed dates make their min/max statistics useless.
    """

    def format_date(days_before_anchor: int) -> str:
        return f"'{anchor - timedelta(days=days_before_anchor):%Y%m%d}'"

    predicate = f"<= {format_date(7 * newest)}"
    if oldest is not None:
        predicate = (
            f"IN ({', '.join(map(format_date, range(7 * newest, 7 * oldest + 7)))})"
        )
    return filter_valid_dates(raw_facts.filter(f"data_date {predicate}"), anchor)


def clean_prices(
    sales: DataFrame, columns: Sequence[str] = PRICES, strict: bool = False
) -> DataFrame:
    """Parse price strings as decimals, and flag rows with any malformed price in `bad_price`.

    Malformed prices become null, or fail the job if `strict`. Blanks are missing, not malformed.
    """
    prices = {
        c: value_or_raise(price(c), is_bad_price(c), c) if strict else price(c)
        for c in columns
    }
    return with_exprs(
        sales, **prices, bad_price=" OR ".join(map(is_bad_price, columns))
    )
