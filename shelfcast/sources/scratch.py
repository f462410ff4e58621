"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import StoreError
from shelfcast.sources.files import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    spark_context = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if spark_context.getCheckpointDir() is None:
            spark_context.setCheckpointDir(
                configured_dir or _create_local_checkpoint_dir(spark)
            )
        return configured_dir or spark_context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a subdirectory of the checkpoint directory that is deleted on application exit."""
    return _create_temp_dir(HadoopPath(spark, get_checkpoint_dir(spark)), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage to avoid recomputing it downstream."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as Parquet so that downstream reads benefit from column pruning."""
    path = f"{create_scratch_dir(df.sparkSession, prefix)}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _create_local_checkpoint_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise StoreError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _create_temp_dir(
        HadoopPath(spark, Path(tempfile.gettempdir()).as_uri()), "shelfcast"
    )


def _create_temp_dir(parent: HadoopPath, prefix: str) -> str:
    temp_dir = parent.new_subfolder(prefix)
    temp_dir.remove_on_exit()
    return temp_dir.path
