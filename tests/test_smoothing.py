"""Tests for the smoother weights and long-series kernel against a reference Kalman smoother."""

from dataclasses import astuple

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast import ForecastConfig, Smoother
from shelfcast.functions.series_kernels import smooth_series
from shelfcast.functions.smoothing import smoother_weights
from shelfcast.plans import history
from tests.support import collect_by_key, sale_row, write_input_tables

variances = st.sampled_from([0.001, 0.3, 1.0, 3.7838, 250.0])
smoothers = st.builds(Smoother, variances, variances, variances)
weekly_units = st.lists(st.integers(-50, 10_000), min_size=1, max_size=20)
few_examples = settings(max_examples=60, deadline=None, database=None)


def reference_kalman_smoother(series, smoother):
    q, r, p = astuple(smoother)
    mean, means, filtered_vars = series[0], [], []
    for value in series:
        gain = p / (p + r)
        mean += gain * (value - mean)
        means.append(mean)
        filtered_vars.append((1 - gain) * p)
        p = filtered_vars[-1] + q
    for t in reversed(range(len(series) - 1)):
        means[t] += (
            filtered_vars[t] / (filtered_vars[t] + q) * (means[t + 1] - means[t])
        )
    return means


@few_examples
@given(weekly_units, smoothers)
def test_weights_match_reference_smoother(series, smoother):
    weights = smoother_weights(len(series), smoother)
    assert all(row.sum() == 1 and row.min() > 0 for row in weights)
    expected = reference_kalman_smoother(series, smoother)
    assert weights.astype(float) @ series == pytest.approx(expected, abs=1e-7)


@few_examples
@given(st.lists(weekly_units, min_size=1, max_size=5), smoothers)
def test_concatenated_series_are_smoothed_independently(batch, smoother):
    values = np.concatenate(batch).astype(float)
    lengths = np.array([len(s) for s in batch])
    expected = np.concatenate(
        [reference_kalman_smoother(series, smoother) for series in batch]
    )
    assert smooth_series(values, lengths, *astuple(smoother)) == pytest.approx(
        expected, abs=1e-7
    )


def test_smooth_sales_matches_known_values(spark, tmp_path):
    sales = [sale_row("ramp", week, week + 1) for week in range(15)]
    sales += [sale_row("flat", week, 4) for week in range(15)] + [
        sale_row("spike", 0, 10)
    ]
    data_dir = write_input_tables(
        tmp_path, ["ramp", "flat", "spike", "never"], goods_sale=sales
    )
    by_sku = {
        row.sku_id: row[1:] for row in history.smooth_sales(spark, data_dir).collect()
    }
    assert by_sku["flat"] == (4.0,) * 15
    assert by_sku["never"] == (None,) * 15
    assert by_sku["ramp"][::14] == pytest.approx((1.381965, 14.381967), abs=1e-6)
    assert by_sku["spike"][:3] == pytest.approx(
        (7.639320, 2.917961, 1.114562), abs=1e-6
    )

    fitted = Smoother(3.783800210667802, 6.948506969195851)
    by_sku = collect_by_key(
        history.smooth_sales(spark, data_dir, ForecastConfig(smoother=fitted)), "sku_id"
    )
    assert by_sku["ramp"][1:] == pytest.approx(
        reference_kalman_smoother(range(1, 16), fitted)
    )


def test_history_from_year_one_is_smoothed_without_truncation(spark, tmp_path):
    sales = [sale_row(sku, "00010101", 5) for sku in "abc"] + [
        sale_row("a", 0, 9),
        sale_row("short", 0, 2),
    ]
    smoothed_df = history.smooth_full_history(
        spark, write_input_tables(tmp_path, goods_sale=sales)
    )
    pdf = smoothed_df.toArrow().to_pandas().sort_values("own_week")
    num_weeks = 105_253
    assert pdf.groupby("sku_id").size().to_dict() == {
        **dict.fromkeys("abc", num_weeks),
        "short": 1,
    }
    expected = reference_kalman_smoother([9, *[0] * (num_weeks - 2), 5], Smoother())
    assert np.allclose(pdf[pdf.sku_id == "a"].smoothed, expected)
