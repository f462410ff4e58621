"""End-to-end tests for the demand forecast and model persistence."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from shelfcast.errors import InputError, ModelError, StoreError
from shelfcast.operators.features import get_feature_names
from shelfcast.plans import features_sql, forecast, rules_sql, staging
from shelfcast.sources.forecast_csv import FORECAST
from shelfcast.sources.store import TableStore
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    to_pandas_by_sku,
    connect_duckdb,
    rank_correlation,
    run_sql,
    stop_at_publish,
    write_input_tables,
)

WEEK_FACTORS = {
    "week1": 1,
    "week2": 1.3,
    "week3": 1.7,
    "week4": 2.23125,
    "week5": 0.74375,
}
DIMENSION_TABLES = ("sku_map", "goods_info", "forecast_targets")


def export_csv(data_dir, csv_dir, tables):
    """Export the tables to CSV without the line_no and loaded_at columns."""
    csv_dir.mkdir()
    columns = "COLUMNS(lambda name: name NOT IN ('line_no', 'loaded_at'))"
    with connect_duckdb(data_dir) as connection:
        for table in tables:
            order_by = "ORDER BY line_no" if table == "goods_daily" else ""
            relation = connection.sql(f"SELECT {columns} FROM {table} {order_by}")
            relation.write_csv(f"{csv_dir}/{table}.csv")
    return csv_dir


def test_full_model_tracks_recent_sales_and_seasonality(spark, medium_dir, tmp_path):
    result = to_pandas_by_sku(
        forecast.forecast_from_staged(spark, medium_dir, output_dir=tmp_path)
    )
    features = run_sql(features_sql.MODEL_FEATURES, medium_dir).set_index(
        ["frame", "sku_id"]
    )
    assert list(result.index) == sorted(features.loc["score"].index)
    assert np.isfinite(result).all(axis=None)
    assert rank_correlation(result.base, features.loc["score"].sales_win_8) > 0.5

    levels = (
        run_sql(rules_sql.TARGET_LEVELS, medium_dir).set_index("sku_id").sort_index()
    )
    for week, factor in WEEK_FACTORS.items():
        assert np.allclose(result[week], result.base * levels.season_factor * factor)

    output_store = TableStore(spark, tmp_path)
    published = pd.concat(map(pd.read_csv, (tmp_path / FORECAST).glob("*.csv")))
    assert list(published.columns) == ["sku_id", *WEEK_FACTORS]
    assert np.allclose(
        published.set_index("sku_id").sort_index(), result[list(WEEK_FACTORS)]
    )

    importances = (
        output_store.read(forecast.FEATURE_IMPORTANCES).orderBy("feature_no").toPandas()
    )
    assert (
        list(importances.feature) == get_feature_names() == list(features.columns[1:])
    )
    assert importances.importance.min() >= 0
    assert importances.importance.sum() == pytest.approx(1)


def test_csv_and_parquet_inputs_produce_same_forecast(
    spark, small_dir, tmp_path, quick
):
    csv_dir = export_csv(
        small_dir, tmp_path / "csv", ("goods_sale", "goods_daily", *DIMENSION_TABLES)
    )
    from_csv = forecast.demand_forecast(spark, csv_dir, config=quick).collect()
    assert_same_rows(
        from_csv, forecast.demand_forecast(spark, small_dir, config=quick).collect()
    )


def test_interrupted_run_resumes_from_staged_tables(spark, odd_dir, tmp_path, quick):
    job_dirs = tmp_path / "staging", tmp_path / "output"
    # The two staged tables are published first; the third publish is the feature importances.
    with stop_at_publish(3), pytest.raises(SimulatedCrash):
        forecast.demand_forecast(spark, odd_dir, *job_dirs, quick)
    assert not (tmp_path / "output" / FORECAST).exists()
    staged_paths = set((tmp_path / "staging").rglob("*"))

    result = to_pandas_by_sku(
        forecast.demand_forecast(spark, odd_dir, *job_dirs, quick)
    )
    assert set((tmp_path / "staging").rglob("*")) == staged_paths
    assert list(result.index) == sorted(
        run_sql("FROM forecast_targets", odd_dir).sku_id
    )
    assert np.isfinite(result).all(axis=None)


def test_forecast_from_staged_requires_complete_staging_but_not_raw_facts(
    spark, small_dir, tmp_path, quick
):
    dimensions_dir = export_csv(small_dir, tmp_path / "csv", DIMENSION_TABLES)

    def run_forecast():
        staging_dir = tmp_path / "staging"
        return forecast.forecast_from_staged(
            spark, dimensions_dir, staging_dir, config=quick
        )

    with pytest.raises(StoreError, match="no complete staged table"):
        run_forecast()
    staging.preprocess_facts(spark, small_dir, tmp_path / "staging")
    assert run_forecast().count() == len(run_sql("FROM forecast_targets", small_dir))

    next((tmp_path / "staging").glob("traffic/*/part=staged/*.parquet")).write_bytes(
        b""
    )
    with pytest.raises(StoreError, match="traffic has no complete staged table"):
        run_forecast()


def test_forecast_raises_on_missing_labels_or_duplicate_targets(spark, tmp_path):
    with pytest.raises(ModelError, match="no labelled examples"):
        forecast.demand_forecast(spark, write_input_tables(tmp_path / "unsold", ["a"]))
    with pytest.raises(InputError, match="repeats"):
        forecast.demand_forecast(
            spark, write_input_tables(tmp_path / "repeated", ["a", "a"])
        )


def test_saved_model_predictions_match_fitted_model(spark, small_dir, tmp_path, quick):
    summary = forecast.fit_demand_model(spark, small_dir, tmp_path, quick).first()
    features = run_sql(features_sql.MODEL_FEATURES, small_dir)
    labels = features.label.dropna()
    assert summary[:3] == (len(labels), 30, quick.trees.trees)
    assert summary[3:5] == pytest.approx((labels.mean(), labels.std(ddof=0)))
    assert summary.train_rmse < summary.baseline_rmse

    loaded = to_pandas_by_sku(
        forecast.predict_demand(spark, small_dir, tmp_path, quick)
    )
    fitted = to_pandas_by_sku(
        forecast.forecast_from_staged(spark, small_dir, config=quick)
    )
    assert loaded.base.equals(fitted.base)
    recent_sales = (
        features[features.frame == "score"].set_index("sku_id").sales_win_8.sort_index()
    )
    assert np.allclose(loaded.sales_win_8, recent_sales, equal_nan=True)

    loaded_importances = forecast.feature_importance(
        spark, small_dir, tmp_path
    ).collect()
    fitted_importances = forecast.feature_importance(
        spark, small_dir, config=quick
    ).collect()
    assert_same_rows(loaded_importances, fitted_importances)

    weights = {"train_level_weights": (1, 1), "score_level_weights": (1, 1)}
    two_lag_config = replace(quick, lags=2, week_factors=(1,) * 9, **weights)
    with pytest.raises(ModelError, match="the model reads"):
        forecast.predict_demand(spark, small_dir, tmp_path, two_lag_config)
