"""Apply streaming micro-batches to stored tables with exactly-once semantics.

These jobs do not use watermarks, because sales can arrive weeks late and must still be counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.stored import read_upserted, upsert
from shelfcast.sources.store import TableStore, StoreTransaction

# Defaults for configs not set on the session. RocksDB keeps state on disk because it grows with
# the product catalog, and AQE adapts a cached micro-batch's partitioning to its size.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_LAST_BATCH = "last_batch"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to write each micro-batch and read the stored result."""

    rows: DataFrame
    apply: Callable[[StoreTransaction, DataFrame], None]
    read: Callable[[TableStore], DataFrame]
    output_mode: str = "append"

    def start(self, store: TableStore, **trigger) -> StreamingQuery:
        """Start the query from the store's checkpoint, using the `availableNow` trigger by default.

        `trigger` is passed to `DataStreamWriter.trigger`, e.g. `processingTime="10 minutes"`.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > store.notes.get(_LAST_BATCH, -1):
                with store.update(**{_LAST_BATCH: batch_id}) as transaction:
                    self.apply(transaction, batch_df)
            else:
                # This batch was committed before a restart; replay it only to update Spark's state.
                batch_df.write.format("noop").mode("append").save()

        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        with _override_stream_settings(self.rows.sparkSession):
            return writer.start(checkpointLocation=(store.root / "_checkpoint").path)

    def catch_up(self, store: TableStore) -> DataFrame:
        """Process all available files and return the result."""
        self.start(store).awaitTermination()
        if _LAST_BATCH not in store.notes:
            # No files have arrived yet, so initialize empty tables.
            with store.update(**{_LAST_BATCH: -1}) as transaction:
                self.apply(
                    transaction, store.spark.createDataFrame([], self.rows.schema)
                )
        return self.read(store)


def build_upsert_job(
    aggregated_df: DataFrame,
    table_name: str,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that transforms a streaming aggregate's updated rows and upserts them by `keys`."""
    return StreamJob(
        aggregated_df,
        apply=lambda transaction, updates_df: upsert(
            transaction, table_name, transform(updates_df), keys
        ),
        read=lambda store: read_upserted(store, table_name, keys),
        output_mode="update",
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a micro-batch, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _override_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs; a query copies the session config at startup."""
    unset_keys = [key for key in _STREAM_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STREAM_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
