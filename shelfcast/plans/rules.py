"""Rule-based forecast jobs, which need no trained model, and the planning views built on them."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.dates import date_literal, loaded_by
from shelfcast.operators import levels, origins
from shelfcast.operators.columns import series_columns
from shelfcast.operators.panel import advance_panel
from shelfcast.operators.smoothing import add_current_level
from shelfcast.operators.staging import RECENT, read_staged, stage_table
from shelfcast.operators.weekly import sales_pivot
from shelfcast.plans.shop import ShopDataset
from shelfcast.plans.staging import SALES_FACT, StagedShopDataset
from shelfcast.sources.forecast_csv import write_forecast, read_forecast
from shelfcast.sources.scratch import (
    materialize,
    create_scratch_dir,
    materialize_as_parquet,
)
from shelfcast.sources.store import TableStore


@dataclass(frozen=True)
class WeeklyRunSeries:
    """Weekly runs over the same inputs that incrementally update the `first` run's sales panel."""

    first: StagedShopDataset

    @property
    def recent(self) -> str:
        """SQL predicate for sales loaded after the first run's cutoff or dated after its anchor."""
        anchor = self.first.config.anchor
        return f"NOT ({loaded_by(anchor)}) OR data_date > {date_literal(anchor)}"

    def sales_panel(self, shop: StagedShopDataset) -> DataFrame:
        """Return target SKU seasons and weekly sales for a run that has just staged its sales."""
        config = shop.config
        week_offset = (config.anchor - self.first.config.anchor).days // 7
        if week_offset == 0:
            return self._first_panel
        recent_df = read_staged(shop.store(SALES_FACT), config.anchor, [RECENT])
        return advance_panel(
            self._first_panel, week_offset, sales_pivot(recent_df, config.history_weeks)
        )

    @cached_property
    def _first_panel(self) -> DataFrame:
        panel_df = self.first.sales_panel()
        pruned_df = panel_df.select(
            "sku_id", "goods_season", *series_columns(panel_df, "sales")
        )
        return materialize_as_parquet(pruned_df, "panel")


def rule_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish a forecast from each target SKU's smoothed level; null for SKUs with no sales."""
    return _publish_rule_forecast(
        ShopDataset(spark, data_dir, config).sales_panel(), output_dir, config
    )


def weekly_forecast_run(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    *,
    series: WeeklyRunSeries | None = None,
) -> DataFrame:
    """Stage the sales loaded by one weekly run's cutoff and publish a forecast from them."""
    shop = StagedShopDataset.at(spark, data_dir, staging_dir, config)
    loaded_df = shop.timed_sales.filter(loaded_by(config.anchor))
    recent_predicate = series.recent if series else None
    # Leave the input fingerprint empty so that no other job resumes from this partial data.
    stage_table(
        shop.store(SALES_FACT),
        loaded_df,
        config.anchor,
        recent=recent_predicate,
        inputs="",
    )
    panel_df = series.sales_panel(shop) if series else shop.sales_panel()
    return _publish_rule_forecast(panel_df, output_dir, config)


def weekly_forecast_runs(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    runs: int = 6,
) -> DataFrame:
    """Run the last `runs` weekly forecasts up to the anchor in order and union their output."""
    staging_dir = staging_dir or create_scratch_dir(spark, "staging")
    output_dir = output_dir or create_scratch_dir(spark, "output")
    first_config = replace(config, anchor=config.anchor - timedelta(weeks=runs - 1))
    series = WeeklyRunSeries(
        StagedShopDataset.at(spark, data_dir, staging_dir, first_config)
    )
    snapshots = []
    for weeks_ago in reversed(range(runs)):
        run_config = replace(config, anchor=config.anchor - timedelta(weeks=weeks_ago))
        published_df = weekly_forecast_run(
            spark, data_dir, staging_dir, output_dir, run_config, series=series
        )
        snapshot_df = published_df.selectExpr(
            f"{date_literal(run_config.anchor)} AS anchor", "*"
        )
        snapshots.append(materialize(snapshot_df))
    return reduce(DataFrame.union, snapshots)


def rule_backtest(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    last_origin: int = 39,
) -> DataFrame:
    """Run a rolling-origin backtest of the rule-based forecast and report errors by horizon."""
    shop = ShopDataset(spark, data_dir, config)
    seasons_df = shop.panel().select("sku_id", "goods_season")
    return origins.rule_backtest(shop.sales, seasons_df, last_origin, config)


def forecast_revisions(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Attribute each target SKU's week-over-week level change to late sales and the new week."""
    shop = ShopDataset(spark, data_dir, config)
    return levels.forecast_revisions(shop.sales, shop.targets, config)


def forecast_rollup(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Roll up the rule-based forecast by product, brand, category and shop for purchasing."""
    forecast_df = levels.rule_forecast(
        ShopDataset(spark, data_dir, config).sales_panel(), config
    )
    return levels.forecast_rollup(forecast_df, config)


def cold_start_levels(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Impute demand levels for target SKUs with no sales from their product or category."""
    panel_df = ShopDataset(spark, data_dir, config).sales_panel()
    return levels.cold_start_levels(add_current_level(panel_df, config))


def top_down_levels(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate product levels to target SKUs by recent sales share to stabilize sparse demand."""
    panel_df = ShopDataset(spark, data_dir, config).sales_panel()
    return levels.top_down_levels(add_current_level(panel_df, config), config.lags)


def _publish_rule_forecast(
    panel_df: DataFrame, output_dir: str | None, config: ForecastConfig
) -> DataFrame:
    store = TableStore(panel_df.sparkSession, output_dir)
    write_forecast(store, levels.rule_forecast(panel_df, config), config)
    return read_forecast(store, config)
