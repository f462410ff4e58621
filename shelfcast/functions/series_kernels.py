"""Executor-side NumPy kernels for time series that are too long for column expressions."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of SKU-weeks that a task densifies per chunk.
_CHUNK_WEEKS = 250_000


def smooth_histories(
    batches: Iterable[pa.RecordBatch], variances: tuple[float, float, float]
) -> Iterator[pa.RecordBatch]:
    """Expand rows of (`sku_id`, `weeks`, `sold`) into one smoothed row per SKU and week.

    `weeks` is the series length, and `sold` holds its sparse (`own_week`, `units`) entries.
    """
    for batch in batches:
        chunk_ids = np.cumsum(batch["weeks"].to_numpy()) // _CHUNK_WEEKS
        for start, n_rows in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            chunk = batch.slice(start, n_rows)
            lengths = chunk["weeks"].to_numpy()
            units = _to_dense(chunk["sold"], lengths)
            yield pa.record_batch(
                {
                    "sku_id": chunk["sku_id"].take(
                        np.repeat(np.arange(n_rows), lengths)
                    ),
                    "own_week": _positions_in_series(lengths).astype(np.int32),
                    "units": units,
                    "smoothed": smooth_series(units.astype(float), lengths, *variances),
                }
            )


def smooth_series(
    values: np.ndarray,
    lengths: np.ndarray,
    level_var: float,
    noise_var: float,
    initial_var: float,
) -> np.ndarray:
    """Apply a Kalman smoother with the given variances to each series concatenated in `values`."""
    # The prior variance depends only on the position within a series.
    prior = np.full(lengths.max(), float(initial_var))
    for week in range(1, len(prior)):
        prior[week] = (
            prior[week - 1] * noise_var / (prior[week - 1] + noise_var) + level_var
        )
    position = _positions_in_series(lengths)
    gain = (prior / (prior + noise_var))[position]

    decay = np.where(position == 0, 0.0, 1 - gain)
    filtered = _solve_linear_recurrence(decay, (1 - decay) * values, len(prior))

    is_last = np.roll(position, -1) == 0
    rts_gain = np.where(is_last, 0.0, gain * noise_var / (gain * noise_var + level_var))
    smoothed = _solve_linear_recurrence(
        rts_gain[::-1], ((1 - rts_gain) * filtered)[::-1], len(prior)
    )[::-1]

    # Each value is a weighted mean of its series; clip so rounding cannot push it out of range.
    starts = np.flatnonzero(position == 0)
    low, high = (
        np.repeat(f.reduceat(values, starts), lengths) for f in (np.minimum, np.maximum)
    )
    return np.clip(smoothed, low, high)


def fourier_amplitudes(sales: pa.ListArray, days: int) -> pa.ListArray:
    """Compute Fourier amplitudes for 1 to `days / 2` cycles from each row's (day, units) list."""
    series = _to_dense(sales, np.full(len(sales), days)).reshape(len(sales), days)
    spectrum = np.abs(np.fft.rfft(series, axis=1))[:, 1:] / days
    offsets = np.arange(len(sales) + 1, dtype=np.int32) * spectrum.shape[1]
    return pa.ListArray.from_arrays(offsets, spectrum.ravel())


def _to_dense(sparse: pa.ListArray, lengths: np.ndarray) -> np.ndarray:
    """Convert (position, value) lists to concatenated, zero-filled series of the given lengths."""
    position, value = (field.to_numpy() for field in sparse.flatten().flatten())
    starts = np.repeat(np.cumsum(lengths) - lengths, sparse.value_lengths().to_numpy())
    dense = np.zeros(lengths.sum(), dtype=value.dtype)
    dense[starts + position] = value
    return dense


def _positions_in_series(lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _solve_linear_recurrence(
    weight: np.ndarray, term: np.ndarray, max_length: int
) -> np.ndarray:
    """Solve x[i] = weight[i] x[i-1] + term[i] by prefix scan; a zero weight starts a new series."""
    weight, solution = weight.copy(), term.copy()
    stride = 1
    while stride < max_length:
        solution[stride:] += weight[stride:] * solution[:-stride]
        weight[stride:] = weight[stride:] * weight[:-stride]
        stride *= 2
    return solution
