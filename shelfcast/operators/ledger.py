"""Track each ingestion batch's contribution to a stored table.

Load timestamps cannot identify new rows: files in a load share a timestamp and arrive in any order.
Changes are detected with a digest of each batch's rows instead. A batch replayed unchanged is
skipped, and a changed batch replaces its previous contribution.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.errors import InputError
from shelfcast.functions.arithmetic import total
from shelfcast.functions.dates import date_literal, whole_weeks
from shelfcast.operators.columns import aggregate, with_exprs
from shelfcast.sources.store import TableStore, StoreTransaction

BATCH_TOTALS = "batch_totals"
APPLIED_BATCHES = "applied_batches"


class PendingBatches:
    """Batches of dated `sales` that are new or have changed since they were applied to a store.

    Batch 0 holds rows loaded before `first_cutoff`; each later batch covers the next seven days.
    Every batch in `sales` must be complete. Only pending `batches` are aggregated and shuffled.
    """

    def __init__(self, store: TableStore, sales: DataFrame, first_cutoff: date):
        elapsed_weeks = whole_weeks(
            f"datediff(date(loaded_at), {date_literal(first_cutoff)})"
        )
        sales = with_exprs(
            sales.filter("sku_id IS NOT NULL"),
            batch=f"greatest({elapsed_weeks} + 1, 0)",
        )
        self._store = store
        self._marks = _find_changed_batches(sales, store.notes.get(APPLIED_BATCHES, {}))
        self.batches = sorted(self._marks)

        totals = aggregate(
            sales.filter(col("batch").isin(self.batches)),
            ["batch", "sku_id", "own_week"],
            units=total("goods_num"),
            row_count="count(*)",
        )
        self._offered = TableStore(store.spark)
        with self._offered.update() as txn:
            txn.replace_parts(BATCH_TOTALS, totals, "batch")

    def totals(self, batches: Iterable[int]) -> DataFrame:
        """Return the incoming `units` and `row_count` by `batch`, `sku_id` and `own_week`."""
        return self._offered.read(BATCH_TOTALS, batches)

    def applied_totals(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Return the totals already applied to the store for `batches` (default: all)."""
        if BATCH_TOTALS not in self._store:
            return self.totals([])
        return self._store.read(BATCH_TOTALS, batches)

    def is_new(self, batch: int) -> bool:
        """Return True if no version of the batch has been applied to the store."""
        return str(batch) not in self._store.notes.get(APPLIED_BATCHES, {})

    def record(self, txn: StoreTransaction, batches: list[int]) -> None:
        """Mark `batches` as applied and write their totals as part of the transaction."""
        batch_metadata = {str(batch): self._marks[batch] for batch in batches}
        txn.notes[APPLIED_BATCHES] = txn.notes.get(APPLIED_BATCHES, {}) | batch_metadata
        txn.replace_parts(BATCH_TOTALS, self.totals(batches), "batch", batches)


def _find_changed_batches(
    sales: DataFrame, applied: dict[str, dict]
) -> dict[int, dict]:
    summaries = aggregate(
        sales,
        ["batch"],
        digest="string(sum(CAST(xxhash64(sku_id, own_week, goods_num) AS decimal(20))))",
        since="string(min(loaded_at))",
        untimed="count_if(loaded_at IS NULL)",
    )
    changed = {}
    for batch, digest, min_loaded_at, null_count in summaries.collect():
        previous = applied.get(str(batch), {"digest": None, "since": min_loaded_at})
        if null_count:
            raise InputError(
                f"{null_count} sales have no loaded_at to assign them to a batch"
            )
        if digest != previous["digest"]:
            if min_loaded_at > previous["since"]:
                raise InputError(
                    f"batch {batch} lacks its rows loaded at {previous['since']}"
                )
            changed[batch] = {"digest": digest, "since": min_loaded_at}
    return changed
