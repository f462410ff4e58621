"""Kalman smoothing of fixed-length series using plain column arithmetic.

With level variance q, noise variance r and initial variance p, the smoothed series s of y, most
recent week first, minimises

    (s[0] - y[0])^2 / p  +  sum((s[w] - y[w])^2) / r  +  sum((s[w+1] - s[w])^2) / q

(Kalman 1960; Rauch, Tung and Striebel 1965). The minimiser is linear in y, with weights that do
not depend on the data, so all SKUs share one small matrix and no per-row filtering is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import cache

import numpy as np

from shelfcast.config import Frame, Smoother
from shelfcast.functions.arithmetic import weighted_sum


@cache
def smoother_weights(weeks: int, smoother: Smoother) -> np.ndarray:
    """Compute the matrix W such that s = W y, as exact fractions. Each row sums to 1."""
    level_precision = 1 / _to_fraction(smoother.level_variance)
    obs_precision = np.full(weeks, 1 / _to_fraction(smoother.noise_variance))
    obs_precision[0] += 1 / _to_fraction(smoother.initial_variance)

    # Setting the gradient to zero gives a tridiagonal system, solved with the Thomas algorithm.
    pivots = obs_precision + [
        level_precision * ((w > 0) + (w < weeks - 1)) for w in range(weeks)
    ]
    weights = np.diag(obs_precision)
    for w in range(1, weeks):
        pivots[w] -= level_precision**2 / pivots[w - 1]
        weights[w] += weights[w - 1] * (level_precision / pivots[w - 1])
    weights[-1] /= pivots[-1]
    for w in reversed(range(weeks - 1)):
        weights[w] = (weights[w] + weights[w + 1] * level_precision) / pivots[w]
    weights.flags.writeable = False
    return weights


def smoothed(series: Sequence[str], smoother: Smoother) -> list[str]:
    """Build a SQL expression for the smoothed value of each week in `series`."""
    return [
        weighted_sum(series, row) for row in smoother_weights(len(series), smoother)
    ]


def demand_level(series: Sequence[str], frame: Frame, smoother: Smoother) -> str:
    """Compute the recency-weighted mean of a frame's smoothed lags as one sum over `series`."""
    lag_weights = np.array([_to_fraction(weight) for weight in frame.level_weights])
    lag_matrix = smoother_weights(len(series), smoother)[
        frame.offset : frame.offset + len(lag_weights)
    ]
    return weighted_sum(series, lag_weights @ lag_matrix / lag_weights.sum())


def _to_fraction(value: float) -> Fraction:
    return Fraction(str(value))
