"""Schemas of the tables exported by the shop.

*Goods* refers to a product, a *SKU* is a sellable variant of it, and a *target* is a SKU to forecast.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

PAID_PRICE = "goods_price"
LIST_PRICE = "orginal_shop_price"  # The misspelling matches the source column name.
PRICES = (PAID_PRICE, LIST_PRICE)
TRAFFIC_MEASURES = ("goods_click", "cart_click", "favorites_click", "sales_uv")
CATEGORY_LEVELS = tuple(f"cat_level{level}_id" for level in range(1, 6))


@dataclass(frozen=True)
class InputTable:
    """An input table's name, ordered column types and primary key used in joins.

    The `optional` columns are populated during ingestion, so raw CSV files may omit them.
    """

    name: str
    columns: dict[str, str]
    key: str | None = None
    optional: tuple[str, ...] = ("line_no", "loaded_at")

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


SALES = InputTable(
    "goods_sale",
    {
        "data_date": "string",
        "sku_id": "string",
        "goods_num": "bigint",
        PAID_PRICE: "string",
        LIST_PRICE: "string",
        "loaded_at": "timestamp_ntz",
    },
)

# For jobs that depend on ingestion time: `loaded_at` must not fall back to file modification time.
TIMED_SALES = replace(SALES, optional=())

TRAFFIC = InputTable(
    "goods_daily",
    {
        "line_no": "bigint",
        "data_date": "string",
        "goods_id": "string",
        **dict.fromkeys(TRAFFIC_MEASURES, "bigint"),
        "onsale_days": "int",
        "loaded_at": "timestamp_ntz",
    },
)

SKU_MAP = InputTable(
    "sku_map", {"sku_id": "string", "goods_id": "string"}, key="sku_id"
)

GOODS_INFO = InputTable(
    "goods_info",
    {
        "goods_id": "string",
        **dict.fromkeys(CATEGORY_LEVELS, "string"),
        "brand_id": "string",
        "goods_season": "int",
    },
    key="goods_id",
)

TARGETS = InputTable("forecast_targets", {"sku_id": "string"}, key="sku_id")

FORECAST_INPUTS = {
    table.name: table for table in (SALES, TRAFFIC, SKU_MAP, GOODS_INFO, TARGETS)
}

SALE_FILES = InputTable(
    "sale_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "loaded_at": "timestamp_ntz",
        "body": "string",
    },
    key="file_id",
)
