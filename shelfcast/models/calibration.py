"""Calibrate the forecast's manually configured parameters from data.

In each fit, one Spark aggregation reduces all SKUs to sufficient statistics whose size depends
only on the number of weeks. The optimisation runs on those, without another pass over the data.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.errors import ModelError
from shelfcast.functions.smoothing import smoother_weights
from shelfcast.operators.columns import aggregate, series_columns
from shelfcast.operators.weekly import sales_pivot
from shelfcast.session import create_small_dataframe

MIN_VARIANCE = 0.001

_GRID_POINTS = 80
_MAX_SCORING_STEPS = 1_000
_MAX_SCALING_STEPS = 200_000
_TOLERANCE = 1e-10


def fit_smoother_variances(
    pivot: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate level variance `q` and noise variance `r` by maximum likelihood over all series.

    Returns one row. `default_log_likelihood` is the log-likelihood of the configured variances.
    """
    count, scatter = _scatter_matrix(pivot)
    fit_values = [None] * 4
    if count:
        smoother = config.smoother
        likelihood = _LocalLevelLikelihood(scatter / count, smoother.initial_variance)
        fitted = likelihood.maximiser()
        configured = np.array([smoother.level_variance, smoother.noise_variance])
        fit_values = [
            *fitted,
            count * likelihood.at(fitted),
            count * likelihood.at(configured),
        ]
    return create_small_dataframe(
        pivot.sparkSession,
        [(count, *fit_values)],
        "series_count bigint, q double, r double, "
        "log_likelihood double, default_log_likelihood double",
    )


def fit_recency_weights(
    pivot: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit non-negative weights summing to 1 that minimise the training level's RMSE on week 0."""
    count, scatter = _scatter_matrix(pivot)
    rows = []
    if count:
        # Smoother rows and weights both sum to 1, so every error is linear in y - y[0].
        frame = config.train_frame
        lag_matrix = smoother_weights(len(scatter), config.smoother)[
            frame.offset :
        ].astype(float)
        mse_matrix = lag_matrix @ (scatter / count) @ lag_matrix.T
        fitted = minimise_on_simplex(mse_matrix)
        configured = np.array(frame.level_weights) / sum(frame.level_weights)
        rmse, rule_rmse = (
            math.sqrt(max(w @ mse_matrix @ w, 0)) for w in (fitted, configured)
        )
        rows = [
            (lag, weight, rmse, rule_rmse, count) for lag, weight in enumerate(fitted)
        ]
    schema = (
        "lag_no int, weight double, rmse double, rule_rmse double, sku_count bigint"
    )
    return create_small_dataframe(pivot.sparkSession, rows, schema)


def fit_week_factors(sales: DataFrame, weeks: int) -> DataFrame:
    """Fit market-wide factors for the latest `weeks`, modelling units as SKU size x week factor.

    Factors are normalised to a mean of 1. A SKU is included only from its first sale to its last,
    so launches and delistings do not bias the factors. SKUs with the same active span are summed
    before fitting.
    """
    pivot = sales_pivot(
        sales,
        weeks,
        newest="greatest(min(own_week), 0)",
        oldest=f"least(max(own_week), {weeks - 1})",
    )
    sum_exprs = ", ".join(
        f"sum(greatest({c}, 0))" for c in series_columns(pivot, "sales")
    )
    spans = aggregate(
        pivot.filter("newest <= oldest"),
        ["newest", "oldest"],
        skus="count(*)",
        units=f"array({sum_exprs})",
    ).collect()

    on_sale = np.zeros((len(spans), weeks), dtype=np.int64)
    units = np.zeros_like(on_sale)
    skus = np.zeros(weeks, dtype=np.int64)
    for i, span in enumerate(spans):
        on_sale[i, span.newest : span.oldest + 1] = 1
        units[i] = span.units
        skus += span.skus * on_sale[i]
    rows = zip(
        range(weeks),
        skus,
        units.sum(axis=0),
        _week_factors(units, on_sale),
        strict=True,
    )
    schema = "own_week int, sku_count bigint, units bigint, factor double"
    return create_small_dataframe(sales.sparkSession, rows, schema)


def _scatter_matrix(pivot: DataFrame) -> tuple[int, np.ndarray]:
    """Return the series count and the sum of the outer products of y - y[0] over all series y."""
    columns = series_columns(pivot, "sales")
    deltas = pivot.selectExpr(*(f"double({c} - {columns[0]}) AS {c}" for c in columns))
    upper = np.triu_indices(len(columns))
    products = ", ".join(
        f"sum({columns[i]} * {columns[j]})" for i, j in zip(*upper, strict=True)
    )
    count, sums = deltas.selectExpr("count(*)", f"array({products})").first()
    scatter = np.zeros((len(columns), len(columns)))
    if count:
        scatter[upper] = scatter.T[upper] = sums
    return count, scatter


class _LocalLevelLikelihood:
    """Mean log-likelihood of a local level model as a function of (q, r), given the mean scatter.

    Under the model, y - y[0] is normal with covariance p + q min(i, j) + r [i = j].
    """

    def __init__(self, scatter: np.ndarray, initial_variance: float):
        week_indices = np.arange(len(scatter))
        self.scatter = scatter
        self.initial_variance = initial_variance
        self.parts = np.stack(
            [np.minimum.outer(week_indices, week_indices), np.eye(len(week_indices))]
        )

    def at(self, variances: np.ndarray) -> np.ndarray:
        """Evaluate the mean log-likelihood at each (q, r) along the last axis of `variances`."""
        covariance = self._covariance(variances)
        trace_term = np.einsum("...ij,ji", np.linalg.inv(covariance), self.scatter)
        return -(np.linalg.slogdet(2 * math.pi * covariance)[1] + trace_term) / 2

    def maximiser(self) -> np.ndarray:
        """Find the maximum-likelihood (q, r) by grid search, refined with Fisher scoring."""
        axis = np.geomspace(MIN_VARIANCE, 1 + 4 * self.scatter.max(), _GRID_POINTS)
        grid = np.array(list(itertools.product(axis, axis)))
        estimate = grid[self.at(grid).argmax()]
        for _ in range(_MAX_SCORING_STEPS):
            step = self._scoring_target(estimate) - estimate
            while self.at(estimate + step) < self.at(estimate) - _TOLERANCE:
                step /= 2
            estimate = np.maximum(estimate + step, MIN_VARIANCE)
            if np.all(np.abs(step) <= _TOLERANCE * estimate):
                return estimate
        raise ModelError(
            f"the variances have not settled after {_MAX_SCORING_STEPS} steps"
        )

    def _covariance(self, variances: np.ndarray) -> np.ndarray:
        return self.initial_variance + np.tensordot(variances, self.parts, 1)

    def _scoring_target(self, variances: np.ndarray) -> np.ndarray:
        """Return the feasible point that maximises the local quadratic approximation."""
        precision = np.linalg.inv(self._covariance(variances))
        scaled = precision @ self.parts
        gradient = np.einsum(
            "aij,ji->a", scaled, precision @ self.scatter - self.parts[1]
        )
        fisher = np.einsum("aij,bji->ab", scaled, scaled)

        min_step = MIN_VARIANCE - variances
        steps = [np.linalg.solve(fisher, gradient)]
        for fixed, free in ((0, 1), (1, 0)):
            step = min_step.copy()
            step[free] = (gradient[free] - fisher[0, 1] * min_step[fixed]) / fisher[
                free, free
            ]
            steps.append(step)
        feasible = np.maximum(steps, min_step)
        return variances + max(
            feasible, key=lambda step: step @ (gradient - fisher @ step / 2)
        )


def minimise_on_simplex(quadratic: np.ndarray) -> np.ndarray:
    """Minimise w' Q w subject to w >= 0 and sum(w) = 1, using Wolfe's (1976) active-set method."""
    quadratic = quadratic / max(quadratic.max(), _TOLERANCE)
    weights = np.eye(len(quadratic))[quadratic.diagonal().argmin()]
    while True:
        active = weights > 0
        active[(quadratic @ weights).argmin()] = True
        point = weights
        while (target := _minimise_on_hyperplane(quadratic, active)).min() < 0:
            ratios = np.where(
                target < 0, point / np.where(target < 0, point - target, 1), np.inf
            )
            point = np.maximum(point + ratios.min() * (target - point), 0)
            active[ratios.argmin()] = False
        if target @ quadratic @ target >= weights @ quadratic @ weights:
            return weights
        weights = target


def _minimise_on_hyperplane(quadratic: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Minimise w' Q w subject to sum(w) = 1 and w = 0 outside `active`."""
    size = active.sum()
    kkt_matrix = np.ones((size + 1, size + 1))
    kkt_matrix[:size, :size] = quadratic[np.ix_(active, active)]
    kkt_matrix[size, size] = 0
    weights = np.zeros(len(quadratic))
    weights[active] = np.linalg.lstsq(kkt_matrix, np.eye(size + 1)[size])[0][:size]
    return weights / weights.sum()


def _week_factors(units: np.ndarray, on_sale: np.ndarray) -> np.ndarray:
    """Estimate week factors by iterative proportional fitting (Deming and Stephan 1940)."""
    span_units = units.sum(axis=1)
    week_units = units.sum(axis=0)
    if not week_units.any():
        return np.zeros(len(week_units))

    def scale_to(totals: np.ndarray, exposure: np.ndarray) -> np.ndarray:
        return np.divide(totals, exposure, out=np.zeros(len(totals)), where=totals > 0)

    factors = np.ones(len(week_units))
    for _ in range(_MAX_SCALING_STEPS):
        previous = factors
        factors = scale_to(
            week_units, scale_to(span_units, on_sale @ factors) @ on_sale
        )
        factors /= factors.mean()
        if np.all(np.abs(factors - previous) <= _TOLERANCE * factors):
            return factors
    raise ModelError(
        f"the week factors have not settled after {_MAX_SCALING_STEPS} steps"
    )
