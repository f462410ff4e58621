"""Helpers for reading corpus tables and joining results to DataFrames with arbitrary columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    trim,
    xxhash64,
)

from shelfcast.llm.texts import utf8_bytes
from shelfcast.operators.joins import LookupTable


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a top-level column."""
    struct_col = temp_column_name()
    return _unnest(df.withColumn(struct_col, struct), struct_col)


def text_digest() -> Column:
    """Return a hash of `text`, used to distinguish rows that share a `doc_id`."""
    return xxhash64(utf8_bytes())


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any two rows share a `doc_id`."""
    return (
        not docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def join_results(docs: DataFrame, results: DataFrame, digest: Column) -> DataFrame:
    """Left join `docs` to `results`, which must have one row per `doc_id` and `digest`."""
    struct_col = temp_column_name()
    return _unnest(
        _join_on_doc_key(docs, results, digest, struct_col, "left"), struct_col
    )


def exclude_docs(docs: DataFrame, excluded: DataFrame, digest: Column) -> DataFrame:
    """Anti join `docs` against `excluded` on `doc_id` and `digest`."""
    keys = excluded.select("doc_id", "digest").distinct()
    return _join_on_doc_key(docs, keys, digest, temp_column_name(), "left_anti")


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL or bare hostname, or null if there is none."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
    host = regexp_extract(lower(trim(url.cast("string"))), pattern, 1)
    return nullif(host, lit(""))


def _join_on_doc_key(
    docs: DataFrame, results: DataFrame, digest: Column, struct_col: str, how: str
) -> DataFrame:
    """Join on `doc_id` and `digest`, broadcasting small `results` to avoid shuffling the texts."""
    lookup = LookupTable(results, ["doc_id", "digest"])
    key_col = temp_column_name()
    value_cols = [column for column in results.columns if column not in lookup.keys]
    right = lookup.table.select(
        F.struct(*lookup.keys).alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    # Comparing structs makes the join null-safe, so null ids still match.
    condition = F.struct("doc_id", digest.alias("digest")) == col(key_col)
    return docs.join(
        broadcast(right) if lookup.is_small else right, condition, how
    ).drop(key_col)


def _unnest(df: DataFrame, struct_col: str) -> DataFrame:
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
