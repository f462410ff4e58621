"""Streaming jobs that process all available input files and then stop.

Rerunning a job with the same output directory processes only new files. To run one continuously,
build its job from `shelfcast.streaming` and call `start` with a trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.plans.shop import ShopDataset
from shelfcast.sources.inputs import read_stream
from shelfcast.sources.schemas import SALES, TRAFFIC
from shelfcast.sources.store import TableStore
from shelfcast.streaming import sales, traffic
from shelfcast.streaming.closed_weeks import close_all_weeks, build_closed_weeks_job


def stream_stage_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Parse incoming sales, add week and product ID, and append them to staging exactly once."""
    sku_map_df = ShopDataset(spark, data_dir).sku_map
    job = sales.build_sales_staging_job(
        read_stream(spark, data_dir, SALES), sku_map_df, config
    )
    return job.catch_up(TableStore(spark, output_dir))


def stream_weekly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Maintain each SKU's weekly units and mean paid price, with no cutoff for late data."""
    job = sales.weekly_sales(read_stream(spark, data_dir, SALES), config)
    return job.catch_up(TableStore(spark, output_dir))


def stream_closed_weeks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    more_to_come: bool = False,
) -> DataFrame:
    """Finalize weekly units after a three-day grace period and track late sales separately.

    Unless `more_to_come` is set, weeks still open at the end of the input are also closed.
    """
    job = build_closed_weeks_job(read_stream(spark, data_dir, SALES), config)
    store = TableStore(spark, output_dir)
    job.catch_up(store)
    if not more_to_come:
        close_all_weeks(store)
    return job.read(store)


def stream_rule_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Update each target SKU's level and rule-based forecast as new or late sales arrive."""
    targets_df = ShopDataset(spark, data_dir).panel()
    job = sales.rule_forecast(read_stream(spark, data_dir, SALES), targets_df, config)
    return job.catch_up(TableStore(spark, output_dir))


def stream_target_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Maintain windowed traffic aggregates over the latest weeks for target products."""
    goods_df = ShopDataset(spark, data_dir).target_goods()
    job = traffic.build_target_traffic_job(
        read_stream(spark, data_dir, TRAFFIC), goods_df, config
    )
    return job.catch_up(TableStore(spark, output_dir))


def stream_launch_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each product's launch date, updating it when a lower `line_no` arrives."""
    job = traffic.build_launch_dates_job(read_stream(spark, data_dir, TRAFFIC))
    return job.catch_up(TableStore(spark, output_dir))


def stream_sales_per_click(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Combine the sales and traffic streams into running units per click by product and week."""
    streams = [read_stream(spark, data_dir, table) for table in (SALES, TRAFFIC)]
    job = traffic.sales_per_click(
        *streams, ShopDataset(spark, data_dir).sku_map, config
    )
    return job.catch_up(TableStore(spark, output_dir))
