"""Data quality checks to run on the raw exports before relying on a forecast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.operators import diagnostics, launch, quality
from shelfcast.plans.shop import ShopDataset
from shelfcast.plans.staging import SALES_FACT, TRAFFIC_FACT
from shelfcast.session import run_concurrently
from shelfcast.sources.store import TableStore

_ENTITY_KEY_BY_FACT = {SALES_FACT: "sku_id", TRAFFIC_FACT: "goods_id"}


def quarantine_bad_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid fact rows in full and return one row per missing or malformed value."""
    shop = ShopDataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    invalid_rows = {
        SALES_FACT: quality.find_invalid_rows(shop.raw_sales, quality.SALES_CHECKS),
        TRAFFIC_FACT: quality.find_invalid_rows(
            shop.raw_traffic, quality.TRAFFIC_CHECKS
        ),
    }
    with store.update() as update:
        run_concurrently(
            spark, lambda fact: update.replace(fact, invalid_rows[fact]), invalid_rows
        )
    violations = [
        quality.explode_violations(store.read(fact), fact, key)
        for fact, key in _ENTITY_KEY_BY_FACT.items()
    ]
    return reduce(DataFrame.unionByName, violations)


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows that joins would drop and duplicates that sums would double-count."""
    shop = ShopDataset(spark, data_dir)
    return quality.build_key_integrity_report(
        shop.raw_sales, shop.raw_traffic, shop.sku_map, shop.goods_info, shop.targets
    )


def target_coverage(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report input data coverage and sales freshness for each target SKU."""
    shop = ShopDataset(spark, data_dir, config)
    return quality.compute_target_coverage(
        shop.sales,
        shop.traffic,
        shop.sku_map,
        shop.goods_info,
        shop.targets,
        config.history_weeks,
    )


def launch_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose traffic implies multiple launch dates, making age depend on row order."""
    return launch.find_launch_date_conflicts(ShopDataset(spark, data_dir).traffic)


def demand_classes(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Classify target SKUs by rising forecast difficulty: smooth, erratic, intermittent, lumpy."""
    shop = ShopDataset(spark, data_dir, config)
    return diagnostics.classify_demand(shop.sales, shop.targets)


def stockout_suspects(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    lookback_days: int = 28,
    max_chance: float = 1e-4,
) -> DataFrame:
    """Detect gaps in a SKU's sales that suggest a stockout rather than a lack of demand."""
    sales = ShopDataset(spark, data_dir, config).sales
    return diagnostics.detect_stockouts(sales, config.anchor, lookback_days, max_chance)


def traffic_spikes(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Detect days when a product's clicks spiked but cart clicks did not, a sign of bot traffic."""
    return diagnostics.detect_traffic_spikes(
        ShopDataset(spark, data_dir).traffic, factor
    )
