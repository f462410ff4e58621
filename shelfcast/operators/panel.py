"""Build the SKU panel: a wide table with one row per target SKU."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.operators.catalog import UNKNOWN_PATH, category_path
from shelfcast.operators.columns import with_exprs, series_columns
from shelfcast.operators.joins import salted_join


def build_sku_panel(
    targets: DataFrame,
    sku_map: DataFrame,
    goods_info: DataFrame,
    sku_tables: Sequence[DataFrame] = (),
    goods_tables: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join the targets to the catalog and to any tables with one row per `sku_id` or `goods_id`.

    No target is dropped. Goods-level tables are joined through the catalog, so an uncatalogued SKU
    keeps its sales but has no goods, traffic or launch date. Targets are mapped to goods first,
    so wide rows are built and shuffled for targets only. Goods-level tables are joined to each
    other, leaving a single many-to-one join from SKUs to goods.
    """
    # Force a sort-merge join: millions of SKUs can compress enough for Spark to broadcast them.
    mapped = targets.join(sku_map.hint("merge"), "sku_id", "left")
    goods = category_path(goods_info)
    if goods_tables:
        goods = goods.join(
            mapped.select("goods_id").distinct(), "goods_id", "left_semi"
        )
    for table in goods_tables:
        goods = goods.join(table, "goods_id", "left")
    panel = with_exprs(
        salted_join(mapped, goods, ["goods_id"]),
        goods_id="if(category_path IS NOT NULL, goods_id, NULL)",
        category_path=f"coalesce(category_path, '{UNKNOWN_PATH}')",
    )
    for table in sku_tables:
        panel = panel.join(table, "sku_id", "left")
    return panel


def advance_panel(panel: DataFrame, weeks: int, pivot: DataFrame) -> DataFrame:
    """Roll the panel's history forward by `weeks` and add a `sales_pivot` of new sales.

    The pivot's weeks are relative to the new anchor. SKUs with no sales in either input stay null.
    """
    columns = series_columns(panel, "sales")
    shifted_exprs = [f"if({columns[0]} IS NULL, NULL, 0)"] * weeks + columns
    sum_exprs = {
        column: f"coalesce({existing} + new_{column}, {existing}, new_{column})"
        for column, existing in zip(columns, shifted_exprs, strict=False)
    }
    new_sales = pivot.withColumnsRenamed(
        {column: f"new_{column}" for column in columns}
    )
    # As with the SKU map, small files could make Spark broadcast a row for every SKU.
    return with_exprs(
        panel.join(new_sales.hint("merge"), "sku_id", "left"), **sum_exprs
    ).select(*panel.columns)
