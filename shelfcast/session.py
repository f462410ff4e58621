"""SparkSession setup and related utilities."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lets a task write staged and quarantined rows concurrently, without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Active overrides: (session, config key) -> (reference count, original value).
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_conf_lock = threading.Lock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the `spark-submit` master, or in local mode with `local_cores`.

    This is only a convenience; the library works with any SparkSession.
    """
    builder = SparkSession.builder.appName("shelfcast")
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
        # In local mode, even a file of a few megabytes is worth splitting across cores.
        builder = builder.config("spark.sql.files.openCostInBytes", "1m")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item in a thread pool so that the Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def raised_setting(spark: SparkSession, name: str, least: int) -> Iterator[None]:
    """Temporarily raise a numeric config to a minimum of `least`; safe for overlapping threads."""
    with _conf_lock:
        ref_count, original = _conf_overrides.get(
            (spark, name), (0, spark.conf.get(name, None))
        )
        spark.conf.set(name, max(least, int(spark.conf.get(name))))
        _conf_overrides[spark, name] = ref_count + 1, original
    try:
        yield
    finally:
        with _conf_lock:
            ref_count, original = _conf_overrides.pop((spark, name))
            if ref_count > 1:
                _conf_overrides[spark, name] = ref_count - 1, original
            elif original is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame (e.g. of fitted parameters) via Arrow to avoid Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
