"""Category-level demand reports for purchasing, pricing and assortment planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.arithmetic import total
from shelfcast.operators import reports, summaries
from shelfcast.operators.columns import aggregate
from shelfcast.plans.shop import ShopDataset


def category_funnel(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the weekly conversion funnel (clicks, carts, buyers, units) by top-level category."""
    shop = ShopDataset(spark, data_dir, config)
    return reports.build_category_funnel(
        shop.sales, shop.traffic, shop.sku_map, shop.goods_info
    )


def top_skus_per_category(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    places: int = 10,
) -> DataFrame:
    """Return the top target SKUs in each category path, ranked by recent unit sales."""
    shop = ShopDataset(spark, data_dir, config)
    recent_sales = shop.sales_within(0, config.lags - 1)
    return reports.get_top_skus_per_category(
        recent_sales, shop.targets, shop.catalog(), places
    )


def launch_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit sales by product age and top-level category, for planning new products."""
    shop = ShopDataset(spark, data_dir)
    return reports.compute_launch_curve(
        shop.sales, shop.traffic, shop.sku_map, shop.goods_info
    )


def price_response(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate price elasticity by top-level category from weekly SKU sales and paid prices."""
    shop = ShopDataset(spark, data_dir, config)
    return reports.estimate_price_elasticity(shop.sales, shop.catalog())


def sales_spectrum(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the frequency spectrum of each category path's daily unit sales for the last year."""
    shop = ShopDataset(spark, data_dir, config)
    trailing_year_sales = shop.sales_within(0, reports.WEEKS_PER_YEAR - 1)
    return reports.compute_sales_spectrum(
        trailing_year_sales, shop.catalog(), config.anchor
    )


def approx_selling_skus(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate distinct SKUs sold per top-level category, by week and over a rolling window."""
    shop = ShopDataset(spark, data_dir, config)
    return summaries.estimate_distinct_skus_sold(
        shop.sales, shop.catalog(), config.lags
    )


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute paid price quantiles by top-level category, for price bands and outlier detection."""
    shop = ShopDataset(spark, data_dir)
    return summaries.compute_price_quantiles(shop.sales, shop.catalog(), percents)


def approx_category_percentile(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate each target SKU's percentile rank by recent unit sales within its category path."""
    shop = ShopDataset(spark, data_dir, config)
    recent_units = total("goods_num", f"own_week BETWEEN 0 AND {config.lags - 1}")
    panel = shop.panel([aggregate(shop.sales, ["sku_id"], units=recent_units)])
    return summaries.add_category_percentile(
        panel.select("sku_id", "category_path", "units")
    )


def approx_best_sellers(
    spark: SparkSession, data_dir: str, min_percent: float = 2.0
) -> DataFrame:
    """Find SKUs with at least `min_percent` percent of their category path's all-time units."""
    shop = ShopDataset(spark, data_dir)
    return summaries.find_best_sellers(shop.sales, shop.catalog(), min_percent)
