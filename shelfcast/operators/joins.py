"""Many-to-one joins that handle skewed join keys.

One brand, category path, goods or SKU can account for a third of a table. Spark's adaptive skew
handling does not split a join whose other side comes directly from an aggregation, as most lookups
here do. Both joins accept `inner`, `left`, `left_semi` or `left_anti` for `how`, and null keys
never match.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, lit, xxhash64
from pyspark.sql.types import ArrayType, DataType, DecimalType, StringType, StructType

from shelfcast.functions.arithmetic import total
from shelfcast.sources.scratch import materialize

# Session config for the maximum size of a broadcast lookup, in uncompressed bytes.
BROADCAST_THRESHOLD_KEY = "spark.shelfcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

ROW_COUNT_COLUMN = "_rows"

_SALT_BUCKETS_PER_PARTITION = 4
_MIN_ROWS_PER_SALT_BUCKET = 100
_HASHED_BYTES_PER_TASK = 32 * 2**20


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str = "sku_id",
    count_in: DataFrame | None = None,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join `rows` to `lookup`, which has one row per key, splitting hot keys into salt buckets.

    Only lookup rows for hot keys are replicated, once per bucket. A row's salt depends on its
    `spread_by` column and partition, not on row order, so it is stable across task retries.
    Counting keys scans `rows` a second time; pass `count_in` to scan a cheaper DataFrame with the
    same keys instead. If the scanned DataFrame has a `ROW_COUNT_COLUMN` column, each row is
    weighted by that value.

    The lookup is never broadcast, since Spark would estimate its size from compressed files.
    If `lookup_bytes` is given, a shuffle hash join is used: each task hashes a bounded share of
    the lookup and streams its `rows` instead of buffering them for a sort.
    """
    key_hash = xxhash64(*keys)
    count_source = rows if count_in is None else count_in
    weight = (
        col(ROW_COUNT_COLUMN) if ROW_COUNT_COLUMN in count_source.columns else lit(1)
    )
    key_counts = count_source.groupBy(key_hash.alias("_key")).agg(
        F.sum(weight).alias("count")
    )
    # Safe to broadcast: at most a few rows per shuffle partition, regardless of table size.
    hot_keys = broadcast(_find_hot_keys(key_counts))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_buckets = df.withColumn("_key", key_hash).join(hot_keys, "_key", "left")
        return with_buckets.withColumn("_salt", expr(salt_expr)).drop("_key", "_pieces")

    num_buckets = "coalesce(_pieces, 1)"
    left = add_salt(
        rows, f"pmod(xxhash64({spread_by}, spark_partition_id()), {num_buckets})"
    )
    right = add_salt(lookup, f"explode(sequence(0, {num_buckets} - 1))")
    join_keys = [*keys, "_salt"]
    if lookup_bytes is not None:
        tasks = math.ceil(lookup_bytes / _HASHED_BYTES_PER_TASK)
        if tasks > _get_shuffle_partitions(rows):
            left = left.repartition(tasks, *join_keys)
            right = right.repartition(tasks, *join_keys)
    right = right.hint("merge" if lookup_bytes is None else "shuffle_hash")
    return _select_left_columns_first(
        left.join(right, join_keys, how).drop("_salt"), rows
    )


class LookupTable:
    """A table with one row per key, materialized and sized before it is joined.

    Small tables are broadcast to avoid shuffling the other side. Larger tables are joined with
    `salted_join`.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = materialize(table)
        row_bytes = " + ".join(
            ["16L", *(_byte_size_expr(f.name, f.dataType) for f in table.schema)]
        )
        self.size = self.table.selectExpr(total(row_bytes)).first()[0]
        self.is_small = self.size <= _get_broadcast_threshold(table)

    def narrowed(self, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Return a lookup over a row or column subset of this table, reusing its size estimate."""
        lookup = copy.copy(self)
        lookup.table, lookup.keys = table, list(keys)
        return lookup

    def join(
        self,
        rows: DataFrame,
        how: str = "left",
        spread_by: str = "sku_id",
        count_in: DataFrame | None = None,
    ) -> DataFrame:
        """Join `rows`, whose keys may be skewed, to the lookup."""
        if self.is_small:
            return self.join_balanced(rows, how)
        return salted_join(
            rows, self.table, self.keys, how, spread_by, count_in, self.size
        )

    def join_balanced(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join `rows` to the lookup without salting, for input aggregated to a few rows per key."""
        table = broadcast(self.table) if self.is_small else self.table
        return _select_left_columns_first(rows.join(table, self.keys, how), rows)


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count for each.

    The bucket size is at least a fixed fraction of the total row count, so there are fewer than
    four hot keys per shuffle partition regardless of table size.
    """
    num_buckets = _SALT_BUCKETS_PER_PARTITION * _get_shuffle_partitions(key_counts)
    bucket_size = key_counts.selectExpr(
        f"greatest(sum(count) / {num_buckets}, {_MIN_ROWS_PER_SALT_BUCKET})"
    ).scalar()
    bucket_counts = key_counts.select(
        "_key", ceil(col("count") / bucket_size).alias("_pieces")
    )
    return bucket_counts.filter("_pieces > 1")


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(rows: DataFrame) -> int:
    conf = rows.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES)))


def _byte_size_expr(value: str, kind: DataType) -> str:
    """Return a SQL expression that estimates a value's in-row size in bytes."""
    match kind:
        case StringType():
            return f"(16 + coalesce(octet_length({value}), 0))"
        case StructType():
            field_sizes = (
                _byte_size_expr(f"{value}.{field.name}", field.dataType)
                for field in kind
            )
            return f"(16 + {' + '.join(field_sizes)})"
        case ArrayType():
            merge_expr = (
                f"(bytes, item) -> bytes + {_byte_size_expr('item', kind.elementType)}"
            )
            return f"(32 + coalesce(aggregate({value}, 0L, {merge_expr}), 0))"
        case _:
            return "24" if isinstance(kind, DecimalType) else "8"


def _select_left_columns_first(joined: DataFrame, rows: DataFrame) -> DataFrame:
    return joined.selectExpr(
        *rows.columns, *(c for c in joined.columns if c not in rows.columns)
    )
