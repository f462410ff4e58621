"""Jobs that build SKU and product history: catalog, launch dates, weekly aggregates and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.operators import cleaning, smoothing, weekly
from shelfcast.operators.columns import series_columns
from shelfcast.operators.launch import add_days_on_sale, infer_launch_dates
from shelfcast.plans.shop import ShopDataset
from shelfcast.sources.schemas import (
    CATEGORY_LEVELS,
    LIST_PRICE,
    PAID_PRICE,
    TRAFFIC_MEASURES,
)

_CATALOG_COLUMNS = (
    "sku_id",
    "goods_id",
    "brand_id",
    "goods_season",
    *CATEGORY_LEVELS,
    "category_path",
)
_LAUNCH_COLUMNS = ("open_date", "onsale_train", "onsale_score AS onsale_test")


def clean_prices(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse raw sales dates and prices. Flag malformed prices, or fail on them if `strict`."""
    sales = cleaning.parse_dates(ShopDataset(spark, data_dir).raw_sales)
    return cleaning.clean_prices(sales, strict=strict).drop("loaded_at")


def sku_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product, brand, season, categories and category path of each catalog SKU."""
    return ShopDataset(spark, data_dir).catalog().selectExpr(*_CATALOG_COLUMNS)


def launch_dates(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Infer each target product's launch date and age per frame from its first traffic row."""
    shop = ShopDataset(spark, data_dir, config)
    launches = infer_launch_dates(shop.traffic).join(
        shop.target_goods(), "goods_id", "left_semi"
    )
    with_days_on_sale = add_days_on_sale(launches, config.frames)
    return with_days_on_sale.selectExpr(
        "goods_id", "line_no", "data_date", *_LAUNCH_COLUMNS
    )


def weekly_sales(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate unit sales by SKU and week over the full history."""
    return weekly.weekly_sales(ShopDataset(spark, data_dir, config).sales)


def weekly_traffic(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate clicks, cart clicks, favourite clicks and buyers by target product and week."""
    shop = ShopDataset(spark, data_dir, config)
    return weekly.aggregate_weekly_traffic(shop.traffic).join(
        shop.target_goods(), "goods_id", "left_semi"
    )


def sales_pivot(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pivot each SKU's recent unit sales to one column per week, filling missing weeks with 0."""
    return ShopDataset(spark, data_dir, config).sales_pivot()


def traffic_pivot(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pivot each target product's recent traffic to one column per measure and week."""
    shop = ShopDataset(spark, data_dir, config)
    return shop.traffic_pivot().join(shop.target_goods(), "goods_id", "left_semi")


def mean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's mean list price, mean paid price and discount over all its sales."""
    return weekly.add_discount(
        weekly.compute_mean_prices(ShopDataset(spark, data_dir).sales)
    )


def sku_panel(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join catalog, launch date, prices, weekly sales and weekly traffic onto each target SKU."""
    shop = ShopDataset(spark, data_dir, config)
    panel = add_days_on_sale(shop.model_panel(TRAFFIC_MEASURES), config.frames)
    week_cols = [
        c
        for prefix in ("sales", *TRAFFIC_MEASURES)
        for c in series_columns(panel, prefix)
    ]
    return panel.selectExpr(
        *_CATALOG_COLUMNS,
        *_LAUNCH_COLUMNS,
        LIST_PRICE,
        PAID_PRICE,
        "discount",
        *week_cols,
    )


def smooth_sales(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Smooth each target SKU's recent weekly sales to separate the demand level from noise."""
    smoothed = smoothing.smooth_sales(
        ShopDataset(spark, data_dir, config).target_sales(), config.smoother
    )
    return smoothed.selectExpr("sku_id", *series_columns(smoothed, "sales_smo"))


def smooth_full_history(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Smooth each SKU's full weekly sales history, for planning with a longer lookback."""
    return smoothing.smooth_full_history(
        weekly_sales(spark, data_dir, config), config.smoother
    )
