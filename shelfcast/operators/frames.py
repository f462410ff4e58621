"""Training and scoring frames, and their row-level features.

A frame reindexes the weeks from its offset onwards as lags 0, 1, 2 and so on. Both frames are
stored in one DataFrame and identified by the `frame` column, so every downstream step applies to
both. None of these transformations shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig, Frame
from shelfcast.functions.arithmetic import case_when, safe_divide, row_mean, row_median
from shelfcast.operators.columns import (
    with_exprs,
    series_columns_by_index,
    series_columns,
    unstack,
)
from shelfcast.sources.schemas import TRAFFIC_MEASURES

FRAME_KEY = ("sku_id", "frame")

# Source columns in the panel: series suffixed by week, and values suffixed by frame name.
WEEKLY_SERIES = ("sales", "sales_smo", *TRAFFIC_MEASURES)
_FRAME_VALUE_COLUMNS = ("onsale", "level", "label")

# Traffic measures with cumulative sums, keyed by output column prefix.
CUMULATIVE_TRAFFIC_MEASURES = {
    "cart_win": "cart_click",
    "favorites_win": "favorites_click",
    "uv_win": "sales_uv",
}
TRAFFIC_WINDOWS = ("click_win", *CUMULATIVE_TRAFFIC_MEASURES)

_BIGINT_DIGITS = 19
_MAX_FACTOR_SCALE = 6


def reweight_weeks(panel: DataFrame, factors: Sequence[float]) -> DataFrame:
    """Multiply each week's units by its factor, rounded to at most six decimal places.

    The results use a decimal type so that sums are exact and equal sums tie when ranked.
    """
    decimals = [
        Decimal(f"{factor:.{_MAX_FACTOR_SCALE}f}").normalize() for factor in factors
    ]
    scale = max(1, *(-factor.as_tuple().exponent for factor in decimals))
    dtype = f"decimal({_BIGINT_DIGITS + scale},{scale})"
    weeks = series_columns_by_index(panel, "sales").items()
    return with_exprs(
        panel, **{c: f"CAST({c} * {decimals[w]:f}BD AS {dtype})" for w, c in weeks}
    )


def build_lag_frames(
    panel: DataFrame,
    config: ForecastConfig = DEFAULT_CONFIG,
    frames: Sequence[Frame] = (),
) -> DataFrame:
    """Return one row per panel row and frame, with lags for each weekly series in the panel.

    Only the sales lags are reweighted. The label is computed first, and smoothed sales and
    levels must already be in the panel, so all of these use unweighted units.
    """
    frames = frames or config.frames
    if series_columns_by_index(panel, "sales"):
        labels = {f"label_{frame.name}": _label_expr(frame) for frame in frames}
        panel = reweight_weeks(with_exprs(panel, **labels), config.week_factors)

    # Map each output column to its source panel column for each frame.
    column_mapping = {
        name: {frame.name: f"{name}_{frame.name}" for frame in frames}
        for name in _FRAME_VALUE_COLUMNS
        if f"{name}_{frames[0].name}" in panel.columns
    }
    column_mapping |= {
        f"{name}_{lag}": {
            frame.name: f"{name}_{frame.offset + lag}" for frame in frames
        }
        for name in WEEKLY_SERIES
        if series_columns_by_index(panel, name)
        for lag in range(config.lags)
    }
    source_columns = {
        f"{name}_{frame.name}"
        for name in _FRAME_VALUE_COLUMNS
        for frame in config.frames
    }
    source_columns |= {
        column for name in WEEKLY_SERIES for column in series_columns(panel, name)
    }

    frame_names = ", ".join(repr(frame.name) for frame in frames)
    return with_exprs(panel, frame=f"explode(array({frame_names}))").selectExpr(
        *FRAME_KEY,
        *(
            column
            for column in panel.columns
            if column not in {*source_columns, *FRAME_KEY}
        ),
        *(
            f"{case_when('frame', cases)} AS {name}"
            for name, cases in column_mapping.items()
        ),
    )


def build_lag_frame(
    panel: DataFrame, frame: Frame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run `build_lag_frames` for a single frame."""
    return build_lag_frames(panel, config, [frame])


def add_mean_sales(frames: DataFrame) -> DataFrame:
    """Add `mean_sale`: the mean of the sales lags, including weeks without sales."""
    return with_exprs(frames, mean_sale=row_mean(series_columns(frames, "sales")))


def add_median_sales(frames: DataFrame) -> DataFrame:
    """Add `median_sale`: the exact median of the sales lags."""
    return with_exprs(frames, median_sale=row_median(series_columns(frames, "sales")))


def add_cumulative_sales(frames: DataFrame) -> DataFrame:
    """Add `sales_win_<i>`: total units over the i most recent lags."""
    return with_exprs(frames, **_cumulative_sum_exprs(frames, "sales", "sales_win"))


def add_cumulative_traffic(
    frames: DataFrame, measures: Mapping[str, str] = CUMULATIVE_TRAFFIC_MEASURES
) -> DataFrame:
    """Add cumulative sums over the i most recent lags (default: carts, favourites and buyers)."""
    sum_exprs = {}
    for prefix, measure in measures.items():
        sum_exprs |= _cumulative_sum_exprs(frames, measure, prefix)
    return with_exprs(frames, **sum_exprs)


def add_click_lags(frames: DataFrame) -> DataFrame:
    """Add `click_win_<i>`: clicks in the i-th most recent lag only, not a cumulative sum."""
    lags = series_columns_by_index(frames, "goods_click").items()
    return with_exprs(
        frames, **{f"click_win_{lag + 1}": column for lag, column in lags}
    )


def add_traffic_windows(frames: DataFrame) -> DataFrame:
    """Add window features for all four traffic measures."""
    return add_cumulative_traffic(add_click_lags(frames))


def sales_per_click(frames: DataFrame) -> DataFrame:
    """Add `sales_per_click`: each sales window divided by the corresponding click window."""
    return derive_window_features(
        frames, sales_per_click=safe_divide("sales_win{i}", "click_win{i}")
    )


def derive_window_features(frames: DataFrame, /, **templates: str) -> DataFrame:
    """Add derived window features from SQL templates, where `{i}` is the window column suffix.

    Wide input gets one column per window length; `unpivot_windows` output gets a single column.
    """
    lengths = series_columns_by_index(frames, "sales_win") or series_columns_by_index(
        frames, "click_win"
    )
    suffixes = [f"_{length}" for length in lengths] or [""]
    features = {
        name + i: sql.format(i=i) for name, sql in templates.items() for i in suffixes
    }
    return with_exprs(frames, **features)


def unpivot_windows(
    frames: DataFrame, features: Sequence[str], keep: Sequence[str] = FRAME_KEY
) -> DataFrame:
    """Unpivot to one row per input row and window length `win`, with one column per feature."""
    return unstack(
        frames, keep, "win", {name: series_columns(frames, name) for name in features}
    )


def _label_expr(frame: Frame) -> str:
    return (
        "CAST(NULL AS bigint)"
        if frame.label_week is None
        else f"sales_{frame.label_week}"
    )


def _cumulative_sum_exprs(
    frames: DataFrame, measure: str, prefix: str
) -> dict[str, str]:
    lags = series_columns(frames, measure)
    dtype = dict(frames.dtypes)[lags[0]]
    lengths = range(1, len(lags) + 1)
    return {
        f"{prefix}_{i}": f"CAST({' + '.join(lags[:i])} AS {dtype})" for i in lengths
    }
