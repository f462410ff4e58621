"""Features that compare a target SKU with the other targets of its goods, brand or category.

A single brand or category can contain a third of all SKUs, so window functions over a group would
be skewed. Groups are aggregated and joined back instead. This scans the input up to two more
times, so pass materialized frames to these operators.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.arithmetic import safe_divide, total
from shelfcast.operators.columns import aggregate, with_exprs, series_columns_by_index
from shelfcast.operators.frames import unpivot_windows, derive_window_features
from shelfcast.operators.joins import ROW_COUNT_COLUMN, LookupTable
from shelfcast.operators.ranking import compute_average_ranks
from shelfcast.session import run_concurrently

# Maps each SKU hierarchy to its group id column.
HIERARCHIES = {
    "goods": "goods_id",
    "brand": "brand_id",
    "cat1": "cat_level1_id",
    "path": "category_path",
}
TOTAL_COLUMNS = tuple(f"{hierarchy}_total" for hierarchy in HIERARCHIES)
SHARE_COLUMNS = tuple(f"{hierarchy}_share" for hierarchy in HIERARCHIES)


def add_group_totals(
    frames: DataFrame, hierarchies: Sequence[str] = tuple(HIERARCHIES)
) -> DataFrame:
    """Add group-level aggregates for each hierarchy h; null if the SKU has no group.

    `h_skus` counts the group's targets. If the frames have sales windows, `h_total_<i>` sums
    them, treating nulls as 0, and `h_sellers` counts the targets with any sales history.
    """
    agg_exprs = {"skus": "count(*)"}
    if windows := _window_sum_exprs(frames):
        agg_exprs |= {"sellers": "count(sales_win_1)", **windows}

    def build_lookups(names: Sequence[str]) -> dict[str, LookupTable]:
        totals = aggregate_by_hierarchy(
            frames, {name: HIERARCHIES[name] for name in names}, ["frame"], **agg_exprs
        )
        return dict.fromkeys(
            names, LookupTable(totals, ["hierarchy", "group_id", "frame"])
        )

    # Aggregate goods separately: their cardinality is close to that of SKUs, which would prevent
    # the much smaller hierarchies from being broadcast.
    passes = [
        [h for h in hierarchies if (h == "goods") == is_goods]
        for is_goods in (True, False)
    ]
    lookups = ChainMap(
        *run_concurrently(frames.sparkSession, build_lookups, filter(None, passes))
    )
    joined = frames
    for hierarchy in hierarchies:
        key = HIERARCHIES[hierarchy]
        lookup = lookups[hierarchy]
        hierarchy_totals = lookup.table.filter(f"hierarchy = '{hierarchy}'").selectExpr(
            f"group_id AS {key}",
            "frame",
            *(f"{name} AS {hierarchy}_{name}" for name in agg_exprs),
        )
        joined = lookup.narrowed(hierarchy_totals, [key, "frame"]).join(
            joined, count_in=frames
        )
    return joined


def sales_shares(
    frames: DataFrame, hierarchies: Sequence[str] = tuple(HIERARCHIES)
) -> DataFrame:
    """Add `h_share` for each hierarchy h: the SKU's share of its group's total sales."""
    shares = {
        f"{h}_share": safe_divide("sales_win{i}", h + "_total{i}") for h in hierarchies
    }
    return derive_window_features(frames, **shares)


def click_share(frames: DataFrame) -> DataFrame:
    """Add `click_total` and `click_share`. Requires click windows and goods-level totals.

    All clicks for a `goods_id` are attributed to each of its targets, so the total is clicks times
    target count, and the share reflects how many targets compete for the same clicks.
    """
    totals = derive_window_features(
        frames, click_total="coalesce(click_win{i}, 0) * goods_skus"
    )
    return derive_window_features(
        totals, click_share=safe_divide("click_win{i}", "click_total{i}")
    )


def category_deviation(frames: DataFrame) -> DataFrame:
    """Add `path_mean` and the SKU's `path_deviation` from it. Requires category path totals."""
    means = derive_window_features(
        frames, path_mean=safe_divide("path_total{i}", "path_sellers")
    )
    return derive_window_features(
        means, path_deviation="double(sales_win{i}) - path_mean{i}"
    )


def category_rank(windows: DataFrame, frames: DataFrame) -> DataFrame:
    """Add `path_rank` to unpivoted `windows`, ranking `sales_win` per category path in `frames`.

    Ranks ascend from 1, ties get their average rank, and SKUs with no sales history are unranked.
    """
    group_keys = ["category_path", "frame", "win"]
    sales = unpivot_windows(frames, ["sales_win"], keep=group_keys[:2])
    ranks = LookupTable(
        compute_average_ranks(sales, group_keys, "sales_win", "path_rank"),
        [*group_keys, "sales_win"],
    )
    # The rank table already has row counts, so only SKUs with no sales history need counting.
    unranked = unpivot_windows(
        frames.filter("sales_win_1 IS NULL"), ["sales_win"], keep=group_keys[:2]
    )
    counts = ranks.table.select(*ranks.keys, ROW_COUNT_COLUMN).union(
        with_exprs(unranked, one="1L")
    )
    return ranks.join(windows, count_in=counts).drop(ROW_COUNT_COLUMN)


def aggregate_by_hierarchy(
    skus: DataFrame,
    id_exprs: Mapping[str, str],
    keys: Sequence[str] = (),
    /,
    **agg_exprs: str,
) -> DataFrame:
    """Compute `agg_exprs` per `hierarchy` and non-null `group_id` in a single shuffle.

    `id_exprs` maps each hierarchy to its group id expression; `keys` are extra grouping columns.
    """
    pairs = ", ".join(
        f"'{hierarchy}', {group_id}" for hierarchy, group_id in id_exprs.items()
    )
    stacked = skus.selectExpr(
        "*", f"stack({len(id_exprs)}, {pairs}) AS (hierarchy, group_id)"
    )
    members = stacked.filter("group_id IS NOT NULL")
    return aggregate(members, ["hierarchy", "group_id", *keys], **agg_exprs)


def aggregate_group_totals(frames: DataFrame) -> DataFrame:
    """Return the target count and total units per hierarchy, group, frame and window."""
    totals = aggregate_by_hierarchy(
        frames,
        HIERARCHIES,
        ["frame"],
        sku_count="count(*)",
        **_window_sum_exprs(frames),
    )
    keys = ["hierarchy", "group_id", "frame"]
    windows = unpivot_windows(totals, ["total"], keep=[*keys, "sku_count"])
    return windows.select(*keys, "win", "sku_count", "total")


def _window_sum_exprs(frames: DataFrame) -> dict[str, str]:
    dtypes = dict(frames.dtypes)
    windows = series_columns_by_index(frames, "sales_win").items()
    return {
        f"total_{i}": f"CAST({total(column)} AS {dtypes[column]})"
        for i, column in windows
    }
