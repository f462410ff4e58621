"""Incremental merges and upserts that avoid a full table rewrite on every load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.operators.columns import aggregate, with_exprs
from shelfcast.sources.store import TableStore, StoreTransaction

_WEEKS_PER_PARTITION = 4
_NUM_PARTITIONS = 64

# Maximum number of pending upsert batches before they are compacted into the base table.
MAX_PENDING_UPSERTS = 8


def week_partition_expr(week_expr: str) -> str:
    """Return SQL for a week's partition ID. IDs wrap after about five years to cap their number."""
    return f"pmod(floor(({week_expr}) / {_WEEKS_PER_PARTITION}), {_NUM_PARTITIONS})"


def get_affected_partitions(df: DataFrame, *partition_exprs: str) -> list[int]:
    """Collect the distinct partition IDs that `week_partition_expr` expressions yield for `df`."""
    partitions = (
        df.selectExpr(f"explode(array({', '.join(partition_exprs)})) AS part")
        .dropna()
        .distinct()
    )
    return [row.part for row in partitions.collect()]


def merge_weeks(
    txn: StoreTransaction, name: str, changes: DataFrame, key: str, **aggregates: str
) -> None:
    """Merge one row per `key` and `own_week` into a table, rewriting only affected partitions.

    `aggregates` combine each existing row with its incoming change. `changes` is read twice.
    """
    partition_expr = week_partition_expr("own_week")
    affected_partitions = []
    if name in txn.store:
        affected_partitions = get_affected_partitions(changes, partition_expr)
        existing = txn.store.read(name, affected_partitions)
        changes = aggregate(
            existing.unionByName(changes), [key, "own_week"], **aggregates
        )
    txn.replace_parts(name, changes, partition_expr, affected_partitions)


def upsert(
    txn: StoreTransaction, name: str, changes: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert `changes` into a merge-on-read table by key; read it with `read_upserted`.

    Changes to SKUs or goods are scattered across the table, so they are appended to a separate
    changes table, at a cost proportional to the batch size, and compacted periodically.
    """
    store = txn.store
    changes_table = _changes_table_name(name)
    if name not in store:
        txn.replace(name, changes)
        return
    num_pending = len(store.paths(changes_table)) if changes_table in store else 0
    if num_pending < MAX_PENDING_UPSERTS:
        txn.append(changes_table, with_exprs(changes, change_no=str(num_pending)))
    else:
        txn.replace(name, read_upserted(store, name, keys))
        txn.replace(changes_table, with_exprs(changes, change_no="0"))


def read_upserted(store: TableStore, name: str, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key of a table maintained by `upsert`."""
    base = store.read(name)
    if _changes_table_name(name) not in store:
        return base
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY change_no DESC)"
    )
    latest_changes = (
        with_exprs(store.read(_changes_table_name(name)), age=rank_expr)
        .filter("age = 1")
        .select(*base.columns)
    )
    return latest_changes.unionByName(
        base.join(latest_changes, list(keys), "left_anti")
    )


def _changes_table_name(name: str) -> str:
    return f"{name}_changes"
