"""Finalize weekly unit totals after a grace period so that published labels stay stable.

A sale is on time if it was loaded before its week closed. Lateness depends only on the row, not on
processing time, so the final totals are independent of arrival order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.arithmetic import total
from shelfcast.functions.dates import days_before, whole_weeks
from shelfcast.operators.cleaning import filter_valid_dates
from shelfcast.operators.columns import aggregate, with_exprs
from shelfcast.operators.stored import merge_weeks
from shelfcast.operators.weekly import weekly_sales
from shelfcast.sources.store import TableStore, StoreTransaction
from shelfcast.streaming.job import StreamJob, cached

CLOSED_WEEKS = "closed_weeks"
OPEN_WEEKS = "open_weeks"
LATE_SALES = "late_sales"

_OLDEST_OPEN_WEEK = "oldest_open_week"
_IS_LATE = f"own_week > {_OLDEST_OPEN_WEEK}"
_SUM_AGGREGATES = {
    column: f"sum({column})" for column in ("units", "late_units", "late_rows")
}


def build_closed_weeks_job(
    raw_sales: DataFrame, config: ForecastConfig = DEFAULT_CONFIG, grace_days: int = 3
) -> StreamJob:
    """Build a job that moves finalized weekly totals to `closed_weeks`.

    A week closes once the job sees data loaded after its grace period. Late sales count toward
    `late_units`, never `units`, and their full rows are stored in `late_sales`.
    """
    # Week 0 is the oldest open week for the seven days ending on the last day of its grace period.
    last_grace_day = config.anchor + timedelta(days=grace_days)
    oldest_open_week_expr = whole_weeks(days_before(last_grace_day, "date(loaded_at)"))
    sales = filter_valid_dates(raw_sales, config.anchor).filter("sku_id IS NOT NULL")
    sales = with_exprs(sales, **{_OLDEST_OPEN_WEEK: oldest_open_week_expr})
    return StreamJob(
        sales, _apply_sales_batch, read=lambda store: store.read(CLOSED_WEEKS)
    )


def close_all_weeks(store: TableStore) -> None:
    """Close all remaining open weeks once the input has ended."""
    open_weeks = store.read(OPEN_WEEKS)
    with store.update() as update:
        merge_weeks(update, CLOSED_WEEKS, open_weeks, "sku_id", **_SUM_AGGREGATES)
        update.replace(OPEN_WEEKS, open_weeks.limit(0))


def _apply_sales_batch(update: StoreTransaction, sales: DataFrame) -> None:
    update.append(LATE_SALES, sales.filter(_IS_LATE).drop(_OLDEST_OPEN_WEEK))
    batch_totals = weekly_sales(
        with_exprs(
            sales, goods_num=f"if({_IS_LATE}, 0, goods_num)", booked="goods_num"
        ),
        late_units=total("booked", _IS_LATE),
        late_rows=f"count_if({_IS_LATE})",
        still_open=f"min({_OLDEST_OPEN_WEEK})",
    )
    with cached(batch_totals):
        previous_oldest_open = update.notes.get(_OLDEST_OPEN_WEEK)
        candidate_weeks = [
            previous_oldest_open,
            batch_totals.selectExpr("min(still_open)").first()[0],
        ]
        oldest_open = min(
            (week for week in candidate_weeks if week is not None), default=None
        )
        update.notes[_OLDEST_OPEN_WEEK] = oldest_open
        is_closed = "false" if oldest_open is None else f"own_week > {oldest_open}"

        weekly_totals = batch_totals.drop("still_open")
        if OPEN_WEEKS in update.store:
            weekly_totals = weekly_totals.unionByName(update.store.read(OPEN_WEEKS))
            weekly_totals = aggregate(
                weekly_totals, ["sku_id", "own_week"], **_SUM_AGGREGATES
            )
        merge_weeks(
            update,
            CLOSED_WEEKS,
            weekly_totals.filter(is_closed),
            "sku_id",
            **_SUM_AGGREGATES,
        )
        update.replace(OPEN_WEEKS, weekly_totals.filter(f"NOT {is_closed}"))
