"""Prediction intervals for the demand model, using split conformal calibration.

The model is fitted on a training set, and its residuals on a calibration set determine the
interval widths (Papadopoulos et al. 2002). Demand is count data, so residuals are scaled by the
square root of the prediction, and slow- and fast-moving SKUs are calibrated separately.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.config import TreeParams
from shelfcast.errors import ModelError
from shelfcast.functions.arithmetic import case_when, double
from shelfcast.models.boosting import DemandModel, fit_demand_model, predict_demand
from shelfcast.operators.columns import aggregate, with_exprs
from shelfcast.sources.scratch import materialize

_ERROR_SCALE = "sqrt(greatest(base, 0) + 0.25)"
_QUANTILE_ERROR = 0.001


@dataclass(frozen=True)
class IntervalModel:
    """A demand model with its prediction band edges and each band's scaled residual bounds."""

    model: DemandModel
    band_edges: Sequence[float]
    error_ranges: Mapping[int, Sequence[float]]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the prediction `base` and bounds `low_units` and `high_units`, both clipped at 0."""
        band_expr = f"least({_band_index(self.band_edges)}, {max(self.error_ranges)})"
        lower, upper = (
            case_when(
                "band",
                {band: double(bounds[i]) for band, bounds in self.error_ranges.items()},
            )
            for i in (0, 1)
        )
        banded = with_exprs(
            predict_demand(self.model, df), band=band_expr, scale=_ERROR_SCALE
        )
        intervals = with_exprs(
            banded,
            low_units=f"greatest(base + scale * {lower}, 0D)",
            high_units=f"greatest(base + scale * {upper}, 0D)",
        )
        return intervals.drop("band", "scale")


def fit_intervals(
    train_df: DataFrame,
    calibration_df: DataFrame,
    features: Sequence[str],
    params: TreeParams,
    coverage: float,
    num_bands: int,
) -> IntervalModel:
    """Fit prediction intervals at the given `coverage` from disjoint training and calibration sets.

    Predictions are binned into `num_bands` equal-frequency bands, each calibrated separately.
    """
    if calibration_df.isEmpty():
        raise ModelError("there are too few examples to set some aside for calibration")
    model = fit_demand_model(train_df, features, params)
    scored = predict_demand(model, calibration_df)
    residuals = materialize(
        scored.selectExpr("base", f"(label - base) / {_ERROR_SCALE} AS error")
    )

    # Edges are observed predictions and inclusive upper bounds, so only the top band can be empty.
    probs = [band / num_bands for band in range(1, num_bands)]
    edges = (
        sorted(set(residuals.approxQuantile("base", probs, _QUANTILE_ERROR)))
        if probs
        else []
    )

    tail_prob = (1 - coverage) / 2
    bounds_expr = (
        f"percentile_approx(error, array({double(tail_prob)}, {double(1 - tail_prob)}))"
    )
    ranges = aggregate(
        with_exprs(residuals, band=_band_index(edges)), ["band"], ends=bounds_expr
    )
    return IntervalModel(model, edges, dict(ranges.collect()))


def _band_index(edges: Sequence[float]) -> str:
    return " + ".join(["0", *(f"int(base > {double(edge)})" for edge in edges)])
