"""Distinct counts, quantiles and heavy hitters per category, computed from mergeable summaries.

Sketches are used where they reduce cost. Where sales must be aggregated per SKU for the catalog
join anyway, those counts serve as the summary and give exact results at no extra cost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.arithmetic import double
from shelfcast.operators.catalog import or_unknown, with_catalog
from shelfcast.operators.cleaning import clean_prices
from shelfcast.operators.columns import aggregate, with_exprs
from shelfcast.operators.joins import LookupTable
from shelfcast.operators.ranking import compute_cumulative_counts
from shelfcast.operators.reports import rank_top_skus_by_path
from shelfcast.sources.schemas import PAID_PRICE
from shelfcast.sources.scratch import materialize

_VALID_SALE_FILTER = "sku_id IS NOT NULL AND goods_num > 0"

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14

# Number of quantiles of units per category path, each with a rank error of at most 1/accuracy.
# Percentile ranks derived from them have an error of at most 1/200 + 1/1000.
_NUM_QUANTILES = 100
_QUANTILE_ACCURACY = 1000


def estimate_distinct_skus_sold(
    sales: DataFrame, catalog: DataFrame, window_weeks: int
) -> DataFrame:
    """Estimate distinct SKUs sold per top-level category, weekly and over a trailing window.

    One sketch is built per week; trailing windows merge those sketches instead of rescanning SKUs.
    """
    group_keys = ["cat_level1_id", "own_week"]
    weekly_counts = aggregate(
        sales.filter(_VALID_SALE_FILTER), ["sku_id", "own_week"], sale_rows="count(*)"
    )
    sketches = aggregate(
        with_exprs(
            with_catalog(weekly_counts, catalog),
            cat_level1_id=or_unknown("cat_level1_id"),
        ),
        group_keys,
        sale_rows="sum(sale_rows)",
        skus=f"hll_sketch_agg(xxhash64(sku_id), {_HLL_PRECISION_BITS})",
    )
    # Union each sketch with itself so its estimate depends only on its registers, not on row order.
    exploded_sketches = with_exprs(
        sketches,
        skus="hll_union(skus, skus)",
        weeks_back=f"explode(sequence(0, {window_weeks - 1}))",
    )
    return aggregate(
        with_exprs(exploded_sketches, own_week="own_week - weeks_back"),
        group_keys,
        sale_rows="max(if(weeks_back = 0, sale_rows, NULL))",
        skus_week="max(if(weeks_back = 0, hll_sketch_estimate(skus), NULL))",
        **{f"skus_{window_weeks}_weeks": "hll_sketch_estimate(hll_union_agg(skus))"},
    ).filter("sale_rows IS NOT NULL")


def compute_price_quantiles(
    sales: DataFrame, catalog: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles of the paid price over each top-level category's sales.

    Prices are grouped as strings, so each distinct value is parsed once per category, not per sale.
    """
    sku_prices = materialize(aggregate(sales, ["sku_id", PAID_PRICE], sales="count(*)"))
    category_lookup = LookupTable(catalog.select("sku_id", "cat_level1_id"), ["sku_id"])
    categorized = category_lookup.join(sku_prices, spread_by=PAID_PRICE)
    categorized = with_exprs(categorized, cat_level1_id=or_unknown("cat_level1_id"))
    raw_prices = aggregate(
        categorized, ["cat_level1_id", PAID_PRICE], sales="sum(sales)"
    )
    prices = clean_prices(raw_prices, [PAID_PRICE])
    counts = compute_cumulative_counts(
        prices, ["cat_level1_id"], PAID_PRICE, weight="sales"
    )
    rank_expr = "greatest((pct * group_size + 99) div 100, 1)"
    return (
        with_exprs(counts, pct=f"explode(array({', '.join(map(str, percentiles))}))")
        .filter(f"{rank_expr} BETWEEN below + 1 AND below + equal")
        .selectExpr(
            "cat_level1_id",
            "pct",
            "group_size AS price_count",
            f"{PAID_PRICE} AS price",
        )
    )


def add_category_percentile(skus: DataFrame) -> DataFrame:
    """Add `rank_fraction`: the approximate percentile rank of `units` within the category path.

    Ties count as half.
    """
    skus = materialize(skus)
    midpoints = ", ".join(
        double((i + 0.5) / _NUM_QUANTILES) for i in range(_NUM_QUANTILES)
    )
    quantiles_expr = (
        f"percentile_approx(units, array({midpoints}), {_QUANTILE_ACCURACY})"
    )
    quantile_lookup = LookupTable(
        aggregate(skus, ["category_path"], quantiles=quantiles_expr), ["category_path"]
    )
    doubled_rank_expr = (
        "aggregate(quantiles, 0, (n, q) -> n + int(q < units) + int(q <= units))"
    )
    return with_exprs(
        quantile_lookup.join(skus),
        rank_fraction=f"{doubled_rank_expr} / {2 * _NUM_QUANTILES}",
    ).drop("quantiles")


def find_best_sellers(
    sales: DataFrame, catalog: DataFrame, min_percent: float
) -> DataFrame:
    """Return SKUs that account for at least `min_percent` of their category path's total units."""
    sku_units = aggregate(
        sales.filter(_VALID_SALE_FILTER), ["sku_id"], units="sum(goods_num)"
    )
    # At most this many SKUs per path can reach the threshold, so the top-N cutoff misses none.
    top_n = math.ceil(100 / min_percent)
    return (
        rank_top_skus_by_path(sku_units, catalog, top_n)
        .filter(f"units * 100D >= path_units * {double(min_percent)}")
        .select("sku_id", "category_path", "units", "path_units")
    )
