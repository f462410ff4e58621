"""Exact ranks and top-N rows per group, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.operators.columns import aggregate, with_exprs
from shelfcast.operators.joins import ROW_COUNT_COLUMN
from shelfcast.sources.scratch import materialize

# Number of bands (log-scale buckets) per unit of natural log. Values in a band are within 1.6% of
# each other, and the full 64-bit range fits in fewer than 6,000 bands.
_BAND_DENSITY = 64


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_column: str, weight: str = "1"
) -> DataFrame:
    """Return `below`, `equal` and `group_size` row counts per group and distinct non-null value.

    Rows are first counted by value. Cumulative counts are then computed at two levels, within each
    narrow band and across a group's bands, so no window partition holds all of a group's rows.
    The keys must not be null.
    """
    partition_by = ", ".join(keys)
    non_null_rows = df.filter(f"{value_column} IS NOT NULL")
    band_expr = (
        f"floor(sign({value_column}) * log1p(abs({value_column})) * {_BAND_DENSITY})"
    )
    value_counts = materialize(
        aggregate(non_null_rows, [*keys, value_column], equal=f"sum({weight})")
    )
    value_counts = with_exprs(value_counts, band=band_expr)
    band_counts = aggregate(
        value_counts, [*keys, "band"], size="sum(equal)"
    ).selectExpr(
        *keys,
        "band",
        f"sum(size) OVER (PARTITION BY {partition_by} ORDER BY band) - size AS below_band",
        f"sum(size) OVER (PARTITION BY {partition_by}) AS group_size",
    )
    within_band = f"sum(equal) OVER (PARTITION BY {partition_by}, band ORDER BY {value_column}) - equal"
    return value_counts.join(band_counts, [*keys, "band"]).selectExpr(
        *keys,
        value_column,
        f"below_band + {within_band} AS below",
        "equal",
        "group_size",
    )


def compute_average_ranks(
    df: DataFrame, keys: Sequence[str], value_column: str, rank_column: str
) -> DataFrame:
    """Rank each distinct value within its group, ascending from 1; ties get their average rank.

    `ROW_COUNT_COLUMN` holds the number of rows with each value.
    """
    rank_expr = f"below + (equal + 1) / 2 AS {rank_column}"
    counts = compute_cumulative_counts(df, keys, value_column)
    return counts.selectExpr(
        *keys, value_column, rank_expr, f"equal AS {ROW_COUNT_COLUMN}"
    )


def get_top_n_per_group(df: DataFrame, key: str, order_by: str, n: int) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in the `place` column.

    Spark applies the limit in each task before the shuffle (a partial `WindowGroupLimit`), so a
    group's reducer receives only a few rows from each map task rather than the whole group.
    """
    max_n = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > max_n:
        raise ValueError(
            f"spark.sql.optimizer.windowGroupLimitThreshold allows {max_n} places"
        )
    ranked = with_exprs(
        df, place=f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by})"
    )
    return ranked.filter(f"place <= {n}")
