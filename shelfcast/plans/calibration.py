"""Jobs that calibrate hand-tuned forecast parameters against data and cluster SKUs for planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.models import calibration, clusters
from shelfcast.operators import reports
from shelfcast.plans.shop import ShopDataset


def fit_smoother_variances(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit the smoother's level and noise variances to all target SKUs by maximum likelihood."""
    sales_pivot = ShopDataset(spark, data_dir, config).target_sales("inner")
    return calibration.fit_smoother_variances(sales_pivot, config)


def fit_week_factors(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate a market-wide factor per history week, controlling for launches and delistings."""
    return calibration.fit_week_factors(
        ShopDataset(spark, data_dir, config).sales, config.history_weeks
    )


def fit_recency_weights(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit the recency weights of the rule-based demand level to the training label."""
    sales_pivot = ShopDataset(spark, data_dir, config).target_sales("inner")
    return calibration.fit_recency_weights(sales_pivot, config)


def season_horizon_factors(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate seasonal factors by season code and forecast horizon from last year's sales."""
    shop = ShopDataset(spark, data_dir, config)
    prior_year_sales = shop.sales_within(reports.WEEKS_PER_YEAR - config.reach)
    return reports.estimate_season_horizon_factors(
        prior_year_sales, shop.catalog(), config
    )


def demand_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    groups: int = 8,
) -> DataFrame:
    """Cluster target SKUs by demand shape, such as rising, declining or peaked."""
    sales_pivot = ShopDataset(spark, data_dir, config).target_sales("inner")
    return clusters.demand_shape_clusters(sales_pivot, groups, config)
