"""Check fitted parameters and clusters against their optimality conditions using per-SKU data."""

import itertools
import math

import numpy as np
import pytest

from shelfcast.errors import ModelError
from shelfcast.plans import calibration, calibration_sql, history_sql
from tests.support import to_pandas_by_sku, sale_row, run_sql, write_input_tables

TARGETS_WITH_SALES_SQL = (
    f"FROM forecast_targets JOIN ({history_sql.SALES_PIVOT}) USING (sku_id)"
)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(sql, data_dir):
    return (
        run_sql(sql, data_dir).set_index("sku_id").sort_index().dropna().astype(float)
    )


def write_series_inputs(input_dir, series):
    sales = [
        sale_row(f"s{n}", week, int(units))
        for (n, week), units in np.ndenumerate(series)
    ]
    return write_input_tables(
        input_dir, [f"s{n}" for n in range(len(series))], goods_sale=sales
    )


def log_likelihood(series, q, r):
    """Compute the log-likelihood from the Kalman filter's one-step prediction errors."""
    mean, state_var, total = series[:, 0], 1.0, 0.0
    for observed in series.T:
        innovation_var = state_var + r
        total -= (
            math.log(2 * math.pi * innovation_var)
            + (observed - mean) ** 2 / innovation_var
        ).sum() / 2
        mean = mean + state_var / innovation_var * (observed - mean)
        state_var = state_var * r / innovation_var + q
    return total


def assert_maximum_likelihood(fit, series):
    assert fit.series_count == len(series)
    assert min(fit.q, fit.r) >= 0.001
    assert fit.log_likelihood == pytest.approx(
        log_likelihood(series, fit.q, fit.r), rel=1e-9
    )
    assert fit.default_log_likelihood == pytest.approx(
        log_likelihood(series, 1, 1), rel=1e-9
    )
    local_grid = [
        (fit.q * a, fit.r * b)
        for a, b in itertools.product([0.998, 1, 1.002], repeat=2)
    ]
    global_grid = itertools.product(np.geomspace(0.001, 1e9, 25), repeat=2)
    grid_log_likelihoods = [
        log_likelihood(series, max(q, 0.001), max(r, 0.001))
        for q, r in (*local_grid, *global_grid)
    ]
    assert max(grid_log_likelihoods) <= fit.log_likelihood + 1e-7


def test_smoother_variances_maximize_likelihood(spark, data_dir):
    fit = calibration.fit_smoother_variances(spark, data_dir).first()
    assert_maximum_likelihood(fit, table(TARGETS_WITH_SALES_SQL, data_dir).to_numpy())


@pytest.mark.parametrize(
    "series",
    [[[4] * 15], [range(0, 15_000, 1000)], [[0, *[9000, -9000] * 7]]],
    ids=["constant", "only level", "only noise"],
)
def test_smoother_variances_at_lower_bound(spark, tmp_path, series):
    fit = calibration.fit_smoother_variances(
        spark, write_series_inputs(tmp_path, series)
    ).first()
    assert min(fit.q, fit.r) == pytest.approx(0.001)
    assert_maximum_likelihood(fit, np.array(series, dtype=float))


def test_recency_weights_minimize_rmse(spark, data_dir):
    fit = calibration.fit_recency_weights(spark, data_dir).orderBy("lag_no").toPandas()
    lags = table(history_sql.SMOOTH_SALES, data_dir).to_numpy()[:, 7:]
    label = table(TARGETS_WITH_SALES_SQL, data_dir).sales_0.to_numpy()
    weights = fit.weight.to_numpy()
    rule_weights = np.array([13, 7, 6, 5, 4, 5, 0, 1]) / 41
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert set(fit.sku_count) == {len(label)}
    assert np.allclose(fit.rmse, np.sqrt(np.mean((lags @ weights - label) ** 2)))
    assert np.allclose(
        fit.rule_rmse, np.sqrt(np.mean((lags @ rule_weights - label) ** 2))
    )

    # KKT condition: at the minimum, all lags with positive weight share the smallest gradient.
    gradient = lags.T @ (lags @ weights - label)
    assert gradient[weights > 0] == pytest.approx(gradient.min(), rel=1e-6)


def test_week_factors_reproduce_weekly_totals(spark, data_dir):
    fit = calibration.fit_week_factors(spark, data_dir).toPandas()
    fit = fit.set_index("own_week").sort_index()
    cells = run_sql(calibration_sql.WEEK_FACTOR_CELLS, data_dir)
    cells["factor"] = cells.own_week.map(fit.factor)
    by_sku = cells.groupby("sku_id")
    cells["fitted"] = (
        cells.factor * by_sku.units.transform("sum") / by_sku.factor.transform("sum")
    )

    by_week = cells.groupby("own_week")
    assert (list(fit.sku_count), list(fit.units)) == (
        list(by_week.size()),
        list(by_week.units.sum()),
    )
    assert np.allclose(by_week.fitted.sum(), fit.units, rtol=1e-7)
    assert fit.factor.mean() == pytest.approx(1)


def test_sku_launch_does_not_bias_week_factors(spark, tmp_path):
    sales = [sale_row("steady", week, 2) for week in range(14)] + [
        sale_row("steady", 14, -5)
    ]
    sales += [sale_row("launched", week, 100) for week in range(3)]
    fit = calibration.fit_week_factors(
        spark, write_input_tables(tmp_path, goods_sale=sales)
    )
    assert [row.factor for row in sorted(fit.collect())] == pytest.approx(
        [15 / 14] * 14 + [0]
    )


def test_fits_handle_empty_input(spark, empty_dir):
    assert calibration.fit_smoother_variances(spark, empty_dir).collect() == [
        (0, *[None] * 4)
    ]
    assert calibration.fit_recency_weights(spark, empty_dir).count() == 0
    assert calibration.demand_shape_clusters(spark, empty_dir).count() == 0
    factors = sorted(calibration.fit_week_factors(spark, empty_dir).collect())
    assert factors == [(week, 0, 0, 0) for week in range(15)]


def test_skus_are_assigned_to_nearest_centroid(spark, data_dir):
    result = to_pandas_by_sku(calibration.demand_shape_clusters(spark, data_dir))
    smoothed = table(history_sql.SMOOTH_SALES, data_dir)
    smoothed = smoothed[smoothed.sum(axis=1) > 0.5]
    assert list(result.index) == list(smoothed.index)
    cluster_sizes = result.groupby("cluster_id").size()
    assert (
        list(cluster_sizes.index) == list(range(8))
        and cluster_sizes.is_monotonic_decreasing
    )

    normalized = smoothed.div(np.linalg.norm(smoothed, axis=1), axis=0)
    centroids = normalized.groupby(result.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(normalized.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_id]
    )
    assert np.mean(distances.argmin(axis=1) == result.cluster_id) >= 0.98


@pytest.mark.parametrize("distinct", [1, 3, 8, 9])
def test_clustering_is_scale_invariant(spark, tmp_path, distinct):
    shapes = np.eye(15)[:distinct] * 3 + 1
    series = [shape * scale for shape in shapes for scale in (1, 7, 49)]
    result = to_pandas_by_sku(
        calibration.demand_shape_clusters(spark, write_series_inputs(tmp_path, series))
    )
    cluster_sizes = result.cluster_id.value_counts()
    assert len(cluster_sizes) == min(distinct, 8) and (cluster_sizes % 3 == 0).all()


@pytest.mark.parametrize(
    ("job", "limit"),
    [
        (calibration.fit_smoother_variances, "calibration._MAX_SCORING_STEPS"),
        (calibration.fit_week_factors, "calibration._MAX_SCALING_STEPS"),
        (calibration.demand_shape_clusters, "clusters._MAX_ITERATIONS"),
    ],
)
def test_raises_when_fit_does_not_converge(spark, small_dir, monkeypatch, job, limit):
    monkeypatch.setattr(f"shelfcast.models.{limit}", 1)
    with pytest.raises(ModelError, match="not settled"):
        job(spark, small_dir)
