"""Feature engineering jobs for all target SKUs in the training and scoring frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.operators import features, frames, hierarchy, origins, smoothing
from shelfcast.operators.columns import series_columns
from shelfcast.operators.frames import (
    FRAME_KEY,
    TRAFFIC_WINDOWS,
    WEEKLY_SERIES,
    unpivot_windows,
)
from shelfcast.operators.hierarchy import HIERARCHIES
from shelfcast.operators.launch import add_days_on_sale
from shelfcast.plans.shop import ShopDataset
from shelfcast.sources.schemas import LIST_PRICE, PAID_PRICE, TRAFFIC_MEASURES
from shelfcast.sources.scratch import materialize
from shelfcast.sources.store import TableStore

FEATURE_TABLE = "window_features"

_ATTRIBUTE_COLUMNS = (
    "goods_id",
    "brand_id",
    "goods_season",
    "cat_level1_id",
    "category_path",
)
_FRAME_KEY_WITH_PATH = (*FRAME_KEY, "category_path")


def lag_frames(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Split the panel by time into a labelled, reweighted training frame and a scoring frame."""
    shop = ShopDataset(spark, data_dir, config)
    panel = add_days_on_sale(shop.model_panel(TRAFFIC_MEASURES), config.frames)
    frames_df = frames.build_lag_frames(
        smoothing.smooth_sales(panel, config.smoother), config
    )
    lag_columns = [
        column for name in WEEKLY_SERIES for column in series_columns(frames_df, name)
    ]
    return frames_df.selectExpr(
        *FRAME_KEY,
        *_ATTRIBUTE_COLUMNS,
        LIST_PRICE,
        PAID_PRICE,
        "discount",
        "onsale",
        "label",
        *lag_columns,
    )


def recency_level(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the rule-based demand level: a recency-weighted mean of the smoothed lags."""
    levels = smoothing.add_recency_levels(
        ShopDataset(spark, data_dir, config).target_sales(), config
    )
    return frames.build_lag_frames(levels, config).select(*FRAME_KEY, "level")


def window_mean_median(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the mean and the median of each frame's weekly units."""
    frames_df = frames.build_lag_frames(
        ShopDataset(spark, data_dir, config).target_sales(), config
    )
    frames_df = frames.add_median_sales(frames.add_mean_sales(frames_df))
    return frames_df.select(*FRAME_KEY, "mean_sale", "median_sale")


def cumulative_sales(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each frame's cumulative units over its latest week, latest two weeks, and so on."""
    frames_df = frames.build_lag_frames(
        ShopDataset(spark, data_dir, config).target_sales(), config
    )
    return unpivot_windows(frames.add_cumulative_sales(frames_df), ["sales_win"])


def traffic_windows(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute goods-level click lags and cumulative cart, favourite and buyer counts per target."""
    shop = ShopDataset(spark, data_dir, config)
    frames_df = frames.build_lag_frames(
        shop.panel(by_goods=[shop.traffic_pivot()]), config
    )
    return unpivot_windows(frames.add_traffic_windows(frames_df), TRAFFIC_WINDOWS)


def group_totals(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum the target SKUs' sales windows by goods, brand, top-level category and category path."""
    return hierarchy.aggregate_group_totals(
        _build_sales_windows(ShopDataset(spark, data_dir, config), HIERARCHIES)
    )


def sales_shares(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each target SKU's share of units in its goods, brand, top-level category and path."""
    frames_df = materialize(
        _build_sales_windows(ShopDataset(spark, data_dir, config), HIERARCHIES)
    )
    windows = unpivot_windows(
        hierarchy.add_group_totals(frames_df), ["sales_win", *hierarchy.TOTAL_COLUMNS]
    )
    return hierarchy.sales_shares(windows).drop(*hierarchy.TOTAL_COLUMNS)


def click_share(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each target SKU's share of the clicks attributed to all targets with its goods ID."""
    shop = ShopDataset(spark, data_dir, config)
    panel = shop.panel(by_goods=[shop.traffic_pivot(["goods_click"])])
    frames_df = frames.add_click_lags(frames.build_lag_frames(panel, config))
    frames_df = materialize(
        frames_df.selectExpr(
            *FRAME_KEY, "goods_id", *series_columns(frames_df, "click_win")
        )
    )
    totals = hierarchy.add_group_totals(frames_df, ["goods"])
    windows = unpivot_windows(totals, ["click_win"], keep=[*FRAME_KEY, "goods_skus"])
    return hierarchy.click_share(windows).drop("goods_skus")


def category_deviation(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the deviation of each target SKU's sales windows from its category path mean."""
    frames_df = materialize(
        _build_sales_windows(ShopDataset(spark, data_dir, config), ["path"])
    )
    totals = hierarchy.add_group_totals(frames_df, ["path"])
    windows = unpivot_windows(
        totals,
        ["sales_win", "path_total"],
        keep=[*_FRAME_KEY_WITH_PATH, "path_sellers"],
    )
    return hierarchy.category_deviation(windows).select(
        *FRAME_KEY, "win", "category_path", "sales_win", "path_mean", "path_deviation"
    )


def category_rank(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank each target SKU's sales windows within its category path; ties get the average rank."""
    frames_df = materialize(
        _build_sales_windows(ShopDataset(spark, data_dir, config), ["path"])
    )
    ranks = hierarchy.category_rank(
        unpivot_windows(frames_df, ["sales_win"], keep=_FRAME_KEY_WITH_PATH), frames_df
    )
    return ranks.select(*FRAME_KEY, "win", "category_path", "sales_win", "path_rank")


def sales_per_click(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the ratio of each target SKU's sales windows to single-week, goods-level clicks."""
    shop = ShopDataset(spark, data_dir, config)
    frames_df = frames.build_lag_frames(
        shop.sales_panel(shop.traffic_pivot(["goods_click"])), config
    )
    frames_df = frames.add_click_lags(frames.add_cumulative_sales(frames_df))
    return frames.sales_per_click(
        unpivot_windows(frames_df, ["sales_win", "click_win"])
    )


def window_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build and store all 19 window features, for reuse across model experiments."""
    shop = ShopDataset(spark, data_dir, config)
    store = TableStore(spark, output_dir)
    window_features = features.build_window_features(
        shop.sales_panel(shop.traffic_pivot()), config
    )
    with store.update(anchor=config.anchor.isoformat()) as txn:
        txn.replace(FEATURE_TABLE, window_features)
    return store.read(FEATURE_TABLE)


def model_features(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the demand model's features for both frames, and the training label."""
    return ShopDataset(spark, data_dir, config).model_features()


def feature_drift(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure feature drift from training to scoring, to show where the model extrapolates."""
    features_df = model_features(spark, data_dir, config)
    return features.compute_feature_drift(
        features_df, features.get_feature_names(config)
    )


def rolling_training_set(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    label_weeks: int = 33,
) -> DataFrame:
    """Build rolling-origin training examples over the full year, without look-ahead leakage."""
    shop = ShopDataset(spark, data_dir, config)
    return origins.rolling_training_set(shop.sales, shop.targets, label_weeks, config)


def _build_sales_windows(shop: ShopDataset, hierarchies: Sequence[str]) -> DataFrame:
    frames_df = frames.add_cumulative_sales(
        frames.build_lag_frames(shop.sales_panel(), shop.config)
    )
    group_columns = [HIERARCHIES[name] for name in hierarchies]
    return frames_df.selectExpr(
        *FRAME_KEY, *group_columns, *series_columns(frames_df, "sales_win")
    )
