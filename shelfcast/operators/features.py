"""Build the model's feature table and the full window feature table, and measure feature drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.config import DEFAULT_CONFIG, SCORE, TRAIN, ForecastConfig
from shelfcast.operators import hierarchy
from shelfcast.operators.columns import aggregate, series_columns
from shelfcast.operators.frames import (
    FRAME_KEY,
    TRAFFIC_WINDOWS,
    unpivot_windows,
    add_cumulative_sales,
    build_lag_frames,
    derive_window_features,
    sales_per_click,
    add_traffic_windows,
    add_mean_sales,
    add_median_sales,
)
from shelfcast.operators.hierarchy import HIERARCHIES, SHARE_COLUMNS, TOTAL_COLUMNS
from shelfcast.operators.launch import add_days_on_sale
from shelfcast.operators.smoothing import add_recency_levels
from shelfcast.sources.scratch import materialize, materialize_as_parquet

# The model's features: six per SKU, of which `guize` is the rule-based demand level, and three
# per window length.
SKU_FEATURES = (
    "guize",
    "mean_sale",
    "median_sale",
    "goods_price",
    "discount",
    "onsale",
)
MODEL_WINDOW_FEATURES = ("sales_win", "goods_share", "path_share")
_MODEL_HIERARCHIES = ("goods", "path")

WINDOW_FEATURES = (
    "sales_win",
    *TRAFFIC_WINDOWS,
    "click_total",
    *TOTAL_COLUMNS,
    *SHARE_COLUMNS,
    "click_share",
    "sales_per_click",
    "path_mean",
    "path_deviation",
    "path_rank",
)

# Below this training standard deviation, a feature is effectively constant and its shift is null.
_MIN_STDDEV = 1e-9


def get_window_columns(features: Sequence[str], lags: int) -> list[str]:
    """Return the window feature column names, ordered by window length."""
    return [f"{name}_{i}" for i in range(1, lags + 1) for name in features]


def get_feature_names(config: ForecastConfig = DEFAULT_CONFIG) -> list[str]:
    """Return the feature names in model input order."""
    return [*SKU_FEATURES, *get_window_columns(MODEL_WINDOW_FEATURES, config.lags)]


def model_features(
    panel: DataFrame,
    config: ForecastConfig = DEFAULT_CONFIG,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the label and features for both frames from a panel with sales, prices and `open_date`.

    Missing values stay null. The panel columns in `extra_cols` are passed through.
    """
    frames = build_lag_frames(
        add_days_on_sale(add_recency_levels(panel, config), config.frames), config
    )
    frames = add_cumulative_sales(add_median_sales(add_mean_sales(frames)))
    frames = frames.withColumnRenamed("level", "guize")
    window_cols = series_columns(frames, "sales_win")
    sku_cols = [
        *FRAME_KEY,
        "goods_id",
        "category_path",
        "label",
        *SKU_FEATURES,
        *window_cols,
        *extra_cols,
    ]

    totals = hierarchy.add_group_totals(
        materialize(frames.selectExpr(*sku_cols)), _MODEL_HIERARCHIES
    )
    shares = hierarchy.sales_shares(totals, _MODEL_HIERARCHIES)
    features = derive_window_features(shares, sales_win="double(sales_win{i})")
    return features.selectExpr(
        *FRAME_KEY, "label", *get_feature_names(config), *extra_cols
    )


def select_training_rows(features: DataFrame) -> DataFrame:
    """Return the labelled training rows, which cover every target with sales history."""
    return features.filter(f"frame = '{TRAIN}' AND label IS NOT NULL")


def select_scoring_rows(features: DataFrame) -> DataFrame:
    """Return the scoring row used to forecast each target."""
    return features.filter(f"frame = '{SCORE}'")


def build_window_features(
    panel: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build all window features by SKU, frame and window from a panel with sales and traffic."""
    frames = add_traffic_windows(add_cumulative_sales(build_lag_frames(panel, config)))
    window_cols = get_window_columns(["sales_win", *TRAFFIC_WINDOWS], config.lags)
    frames = materialize_as_parquet(
        frames.selectExpr(*FRAME_KEY, *HIERARCHIES.values(), *window_cols), "frames"
    )

    id_cols = [*FRAME_KEY, "category_path", "goods_skus", "path_sellers"]
    return (
        unpivot_windows(
            hierarchy.add_group_totals(frames),
            ["sales_win", *TRAFFIC_WINDOWS, *TOTAL_COLUMNS],
            id_cols,
        )
        .transform(hierarchy.category_rank, frames)
        .transform(hierarchy.sales_shares)
        .transform(hierarchy.click_share)
        .transform(hierarchy.category_deviation)
        .transform(sales_per_click)
        .selectExpr(*FRAME_KEY, "win", *WINDOW_FEATURES)
    )


def pivot_windows(windows: DataFrame, features: Sequence[str], lags: int) -> DataFrame:
    """Pivot per-window rows to the wide format that models expect: one row per SKU and frame."""
    agg_exprs = {
        f"{name}_{i}": f"max(if(win = {i}, {name}, NULL))"
        for i in range(1, lags + 1)
        for name in features
    }
    return aggregate(windows, FRAME_KEY, **agg_exprs)


def compute_feature_drift(
    features: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute each feature's null count, mean and standard deviation per frame, and its mean shift.

    `shift` is in standard deviations of the training frame.
    """
    value_exprs = ", ".join(f"double({name})" for name in feature_names)
    long_df = features.selectExpr(
        "frame", f"posexplode(array({value_exprs})) AS (id, value)"
    )
    statistics = {
        "nulls": "count_if(value IS NULL)",
        "mean": "avg(value)",
        "std": "stddev_pop(value)",
    }
    agg_exprs = {
        f"{frame}_{name}": f"{sql} FILTER (WHERE frame = '{frame}')"
        for name, sql in statistics.items()
        for frame in (TRAIN, SCORE)
    }
    feature_ids = features.sparkSession.range(len(feature_names), numPartitions=1)
    drift = aggregate(
        long_df.unionByName(feature_ids, allowMissingColumns=True), ["id"], **agg_exprs
    )
    return drift.selectExpr(
        f"array({', '.join(map(repr, feature_names))})[int(id)] AS feature",
        *agg_exprs,
        f"if(train_std >= {_MIN_STDDEV}, (score_mean - train_mean) / train_std, NULL) AS shift",
    )
