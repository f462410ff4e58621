"""Individual forecast steps with their inputs and outputs, for debugging unexpected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.operators import (
    catalog,
    cleaning,
    frames,
    horizon,
    launch,
    staging,
    weekly,
)
from shelfcast.operators.columns import with_exprs
from shelfcast.operators.levels import cold_start_levels
from shelfcast.operators.smoothing import add_current_level
from shelfcast.plans.shop import ShopDataset
from shelfcast.sources import forecast_csv
from shelfcast.sources.schemas import CATEGORY_LEVELS, TRAFFIC_MEASURES
from shelfcast.sources.store import TableStore


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct sales date string with its parsed date, if valid, and row count."""
    counts_df = ShopDataset(spark, data_dir).raw_sales.groupBy("data_date").count()
    parsed_df = cleaning.parse_dates(with_exprs(counts_df, date_text="data_date"))
    return parsed_df.selectExpr("date_text", "data_date", "count AS row_count")


def week_bucket(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the week index and row count for each sales date."""
    dates_df = parse_dates(spark, data_dir).filter("data_date IS NOT NULL")
    return cleaning.week_bucket(dates_df, config.anchor).select(
        "data_date", "own_week", "row_count"
    )


def stage_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Stage traffic for all products, including non-targets, and read the staged table back."""
    store = TableStore(spark, output_dir)
    staging.stage_table(store, ShopDataset(spark, data_dir).raw_traffic, config.anchor)
    return staging.read_staged(store, config.anchor)


def target_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that have a target SKU."""
    return ShopDataset(spark, data_dir).target_goods()


def filter_target_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw traffic for target products, including rows with invalid dates."""
    shop = ShopDataset(spark, data_dir)
    return catalog.filter_target_traffic(shop.raw_traffic, shop.target_goods())


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic row used to infer each product's launch date."""
    columns = ["data_date", *TRAFFIC_MEASURES, "onsale_days", "loaded_at"]
    return launch.get_first_row_per_key(
        ShopDataset(spark, data_dir).traffic, "goods_id", "line_no", columns
    )


def launch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the launch date and last traffic date of every product, including non-targets."""
    return launch.compute_listing_spans(ShopDataset(spark, data_dir).traffic)


def days_on_sale(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the product age feature for each target SKU in each frame."""
    shop = ShopDataset(spark, data_dir, config)
    launch_dates_df = launch.infer_launch_dates(shop.traffic).select(
        "goods_id", "open_date"
    )
    ages_df = launch.add_days_on_sale(
        shop.panel(by_goods=[launch_dates_df]), config.frames
    )
    return frames.build_lag_frames(ages_df, config).select(
        *frames.FRAME_KEY, "open_date", "onsale"
    )


def category_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category path that each product is grouped under."""
    paths_df = catalog.category_path(ShopDataset(spark, data_dir).goods_info)
    return paths_df.select("goods_id", *CATEGORY_LEVELS, "category_path")


def price_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price and discount features for each target SKU."""
    shop = ShopDataset(spark, data_dir)
    prices_df = shop.targets.join(
        weekly.compute_mean_prices(shop.sales), "sku_id", "left"
    )
    return weekly.add_discount(prices_df)


def reweight_weeks(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each target SKU's weekly units, adjusted for market-wide peaks and dips."""
    return frames.reweight_weeks(
        ShopDataset(spark, data_dir, config).target_sales(), config.week_factors
    )


def lag_frame(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each target SKU's label and sales lags in the training and scoring frames."""
    return frames.build_lag_frames(
        ShopDataset(spark, data_dir, config).target_sales(), config
    )


def window_mean(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each target SKU's sales lags and their mean in both frames."""
    return frames.add_mean_sales(lag_frame(spark, data_dir, config))


def window_median(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each target SKU's sales lags and their median in both frames."""
    return frames.add_median_sales(lag_frame(spark, data_dir, config))


def cumulative_traffic(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each product's cumulative cart, favourite and buyer counts over the latest weeks."""
    pivot_df = weekly.traffic_pivot(
        ShopDataset(spark, data_dir, config).traffic, config.lags
    )
    cumulative_df = frames.add_cumulative_traffic(pivot_df)
    return frames.unpivot_windows(
        cumulative_df, list(frames.CUMULATIVE_TRAFFIC_MEASURES), keep=["goods_id"]
    )


def click_lags(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each product's non-cumulative click count for each of the latest weeks."""
    pivot_df = weekly.traffic_pivot(
        ShopDataset(spark, data_dir, config).traffic, config.lags
    )
    return frames.unpivot_windows(
        frames.add_click_lags(pivot_df), ["click_win"], keep=["goods_id"]
    )


def season_adjust(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each target SKU's rule-based level before and after seasonal adjustment."""
    levels_df = add_current_level(
        ShopDataset(spark, data_dir, config).sales_panel(), config
    )
    adjusted_df = horizon.season_adjust(levels_df, "level", config.season_factors)
    return adjusted_df.select(
        "sku_id", "goods_season", "level", "season_factor", "adjusted"
    )


def spread_horizon(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Project each target SKU's season-adjusted level across the forecast horizon."""
    adjusted_df = season_adjust(spark, data_dir, config).select("sku_id", "adjusted")
    return horizon.spread_horizon(adjusted_df, config.horizon_factors)


def forecast_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish a placeholder forecast with missing levels imputed, and read it back."""
    shop = ShopDataset(spark, data_dir, config)
    levels_df = cold_start_levels(add_current_level(shop.sales_panel(), config))
    forecast_df = horizon.forecast_weeks(shop.panel([levels_df]), "level", config)
    store = TableStore(spark, output_dir)
    forecast_csv.write_forecast(store, forecast_df, config)
    return forecast_csv.read_forecast(store, config)
