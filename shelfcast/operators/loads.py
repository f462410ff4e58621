"""Merge incremental sales loads into stored tables.

Each merge is committed atomically with the record that it was applied. Merges are therefore
idempotent: retrying after a failure or replaying a load does not change the result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfcast.errors import StoreError
from shelfcast.functions.arithmetic import total
from shelfcast.functions.dates import run_day
from shelfcast.operators.cleaning import filter_valid_dates
from shelfcast.operators.columns import aggregate, with_exprs, series_columns_by_index
from shelfcast.operators.deliveries import (
    ACCEPTED_FILES,
    BAD_LINES,
    DELIVERY_COLUMNS,
    GOOD_LINES,
    COLUMNS_BY_OUTCOME,
    REJECTED_FILES,
    validate_headers,
    get_latest_versions,
    parse_delivery_records,
    filter_newer_versions,
)
from shelfcast.operators.joins import LookupTable
from shelfcast.operators.ledger import PendingBatches
from shelfcast.operators.stored import (
    merge_weeks,
    get_affected_partitions,
    week_partition_expr,
)
from shelfcast.operators.weekly import sales_pivot
from shelfcast.sources.scratch import materialize_as_parquet
from shelfcast.sources.store import TableStore, StoreTransaction

WEEKLY_SALES = "weekly_sales"
HISTORY = "history"
VERSIONS = "versions"

_MERGE_AGGREGATES = {
    "units": "sum(units)",
    "row_count": "sum(row_count)",
    "last_batch": "max(last_batch)",
}


def merge_sales_batches(
    store: TableStore, sales: DataFrame, first_cutoff: date
) -> None:
    """Merge each batch of dated `sales` into the stored weekly totals, in order.

    New batches are added, and changed batches replace their previous contribution.
    """
    pending = PendingBatches(store, sales, first_cutoff)
    for batch in pending.batches:
        with store.update() as txn:
            if pending.is_new(batch):
                changes = _to_weekly_schema(pending.totals([batch]))
                merge_weeks(txn, WEEKLY_SALES, changes, "sku_id", **_MERGE_AGGREGATES)
            else:
                _recompute_weekly_totals(txn, pending, batch)
            pending.record(txn, [batch])
    if WEEKLY_SALES not in store:
        with store.update() as txn:
            txn.declare(WEEKLY_SALES, like=_to_weekly_schema(pending.totals([])))


def advance_history(
    store: TableStore, raw_sales: DataFrame, anchor: date, weeks: int
) -> None:
    """Roll the stored weekly columns forward to `anchor` and merge any unapplied sales.

    Rerunning with the current anchor shifts nothing but still merges late-arriving sales. Sales
    dated after the anchor stay in the batch totals until the anchor reaches their week.
    """
    shift = _get_week_shift(store, anchor) if HISTORY in store else 0
    first_anchor = date.fromisoformat(
        store.notes.get("first_anchor", anchor.isoformat())
    )
    pending = PendingBatches(
        store, filter_valid_dates(raw_sales, first_anchor), run_day(first_anchor)
    )
    if HISTORY in store and not shift and not pending.batches:
        return

    def align_to_anchor(totals: DataFrame, units: str, row_count: str) -> DataFrame:
        week_expr = f"own_week + {(anchor - first_anchor).days // 7}"
        return with_exprs(totals, own_week=week_expr, units=units, row_count=row_count)

    added = align_to_anchor(pending.totals(pending.batches), "units", "row_count")
    retracted = align_to_anchor(
        pending.applied_totals(pending.batches), "-units", "-row_count"
    )
    applied = align_to_anchor(pending.applied_totals(), "units", "0L")
    changes = aggregate(
        added.union(retracted).union(
            applied.filter(f"own_week >= 0 AND own_week < {shift}")
        ),
        ["sku_id", "own_week"],
        goods_num="sum(units)",
        row_count="sum(row_count)",
    ).filter("goods_num != 0 OR row_count != 0")

    new_weeks = shift or store.notes.get("new_weeks", weeks)
    restated = f"any(own_week BETWEEN {new_weeks} AND {weeks - 1})"
    rows = sales_pivot(
        changes, weeks, row_count="sum(row_count)", known="false", restated=restated
    )
    if HISTORY in store:
        rows = rows.unionByName(_shift_history(store.read(HISTORY), shift))
    history = aggregate(
        rows,
        ["sku_id"],
        status="if(any(known), if(any(restated), 'restated', 'shifted'), 'new')",
        **{
            name: total(name)
            for name in (*series_columns_by_index(rows, "sales").values(), "row_count")
        },
    )
    anchors = {"anchor": anchor.isoformat(), "first_anchor": first_anchor.isoformat()}
    with store.update(**anchors, new_weeks=new_weeks) as txn:
        txn.replace(HISTORY, history.filter("row_count > 0"))
        pending.record(txn, pending.batches)


def read_history(store: TableStore) -> DataFrame:
    """Read each SKU's `status` and weekly columns, as written by `advance_history`."""
    return store.read(HISTORY).drop("row_count")


def merge_deliveries(store: TableStore, deliveries: DataFrame) -> None:
    """Upsert deliveries by file name, keeping the lines from the latest accepted version.

    Each file body is read once, and previously processed deliveries are not parsed. Valid and
    invalid lines are partitioned by delivery time, and only affected partitions are rewritten.
    """
    if VERSIONS in store:
        processed = store.read(ACCEPTED_FILES).union(
            store.read(REJECTED_FILES).drop("reason")
        )
        new_file_ids = deliveries.select("file_id").join(
            processed, "file_id", "left_anti"
        )
        # File bodies dominate the data size; avoid shuffling them if the new ids can be broadcast.
        deliveries = LookupTable(new_file_ids, ["file_id"]).join_balanced(
            deliveries, "left_semi"
        )
    records = materialize_as_parquet(
        parse_delivery_records(validate_headers(deliveries)), "records"
    )

    def filter_by_outcome(name: str) -> DataFrame:
        columns = dict.fromkeys([*DELIVERY_COLUMNS, *COLUMNS_BY_OUTCOME[name]])
        return records.filter(f"outcome = '{name}'").select(*columns)

    incoming = get_latest_versions(filter_by_outcome(ACCEPTED_FILES))
    stored = store.read(VERSIONS) if VERSIONS in store else incoming.limit(0)
    new_versions = LookupTable(filter_newer_versions(incoming, stored), ["file_id"])
    tables = {
        name: new_versions.join(
            filter_by_outcome(name), "left_semi", spread_by="file_id"
        )
        for name in (GOOD_LINES, BAD_LINES)
    }
    tables[VERSIONS] = new_versions.table.drop("replaces_at")

    partition_expr = _delivery_partition_expr("loaded_at")
    partitions = get_affected_partitions(
        new_versions.table, partition_expr, _delivery_partition_expr("replaces_at")
    )
    replaced = new_versions.narrowed(
        new_versions.table.select("file_name"), ["file_name"]
    )
    with store.update() as txn:
        for name, rows in tables.items():
            if name in store:
                rows = rows.union(
                    replaced.join(store.read(name, partitions), "left_anti", "file_id")
                )
            txn.replace_parts(name, rows, partition_expr, partitions)
        for name in (ACCEPTED_FILES, REJECTED_FILES):
            txn.append(name, filter_by_outcome(name))


def _to_weekly_schema(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "sku_id", "own_week", "units", "row_count", "batch AS last_batch"
    )


def _recompute_weekly_totals(
    txn: StoreTransaction, pending: PendingBatches, batch: int
) -> None:
    """Rebuild partitions affected by the old or new version of `batch` from all batch totals."""
    partition_expr = week_partition_expr("own_week")
    revised = pending.totals([batch])
    partitions = get_affected_partitions(
        revised.union(pending.applied_totals([batch])), partition_expr
    )
    other_totals = pending.applied_totals().filter(
        expr(partition_expr).isin(partitions) & (col("batch") != batch)
    )
    weekly = aggregate(
        _to_weekly_schema(revised.union(other_totals)),
        ["sku_id", "own_week"],
        **_MERGE_AGGREGATES,
    )
    txn.replace_parts(WEEKLY_SALES, weekly, partition_expr, partitions)


def _get_week_shift(store: TableStore, anchor: date) -> int:
    weeks, days = divmod((anchor - date.fromisoformat(store.notes["anchor"])).days, 7)
    if days or weeks < 0:
        raise StoreError(
            f"{anchor} is not a whole number of weeks after {store.notes['anchor']}"
        )
    return weeks


def _shift_history(history: DataFrame, shift: int) -> DataFrame:
    """Shift the weekly columns back by `shift` weeks. Statuses carry over when `shift` is 0."""
    week_columns = series_columns_by_index(history, "sales")
    return with_exprs(
        history,
        **{
            name: week_columns.get(week - shift, "0L")
            for week, name in week_columns.items()
        },
        known="true" if shift else "status != 'new'",
        restated="false" if shift else "status = 'restated'",
    ).drop("status")


def _delivery_partition_expr(timestamp_column: str) -> str:
    return week_partition_expr(f"unix_date(date({timestamp_column})) / 7")
