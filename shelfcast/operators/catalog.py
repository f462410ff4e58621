"""Product hierarchy lookups: the SKU-to-goods mapping and goods attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.operators.columns import with_exprs
from shelfcast.operators.joins import LookupTable, salted_join
from shelfcast.sources.schemas import CATEGORY_LEVELS

# Placeholder for null ids in grouping keys.
UNKNOWN = "nan"
UNKNOWN_PATH = "_".join([UNKNOWN] * len(CATEGORY_LEVELS))


def or_unknown(column: str) -> str:
    """Return SQL that casts an id to a string, replacing null with `nan`."""
    return f"coalesce(CAST({column} AS string), '{UNKNOWN}')"


def category_path(
    goods: DataFrame, levels: Sequence[str] = CATEGORY_LEVELS
) -> DataFrame:
    """Add a non-null `category_path`: the category ids, top level first, joined with `_`."""
    return with_exprs(
        goods, category_path=f"concat_ws('_', {', '.join(map(or_unknown, levels))})"
    )


def sku_catalog(sku_map: DataFrame, goods_info: DataFrame) -> DataFrame:
    """Return one row per catalogued SKU, with its goods attributes and category path."""
    return salted_join(sku_map, category_path(goods_info), ["goods_id"], "inner")


def with_catalog(sku_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join the catalog to a DataFrame that is already aggregated to a few rows per SKU.

    Unmatched SKUs are kept with a null goods id and attributes, and share the category path
    `UNKNOWN_PATH`.
    """
    joined = sku_df.join(catalog, "sku_id", "left")
    return with_exprs(
        joined, category_path=f"coalesce(category_path, '{UNKNOWN_PATH}')"
    )


def target_goods(targets: DataFrame, sku_map: DataFrame) -> DataFrame:
    """Return the distinct goods ids of the target SKUs, including uncatalogued goods."""
    target_skus = sku_map.filter("goods_id IS NOT NULL").join(
        targets, "sku_id", "left_semi"
    )
    return target_skus.select("goods_id").distinct()


def filter_target_traffic(traffic: DataFrame, goods: DataFrame) -> DataFrame:
    """Semi-join daily traffic to `goods`, so targets sharing a goods id do not duplicate rows."""
    return LookupTable(goods, ["goods_id"]).join(
        traffic, "left_semi", spread_by="line_no"
    )
