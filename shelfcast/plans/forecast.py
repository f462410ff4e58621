"""Demand forecast jobs: train the model, score target SKUs and write a five-week forecast CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.models import boosting
from shelfcast.models.boosting import DemandModel
from shelfcast.models.demand import model_forecast, score, train
from shelfcast.models.evaluation import fit_summary
from shelfcast.models.explanation import explain_demand
from shelfcast.operators.features import (
    get_feature_names,
    select_scoring_rows,
    select_training_rows,
)
from shelfcast.plans.shop import ShopDataset
from shelfcast.plans.staging import SALES_FACT, TRAFFIC_FACT, StagedShopDataset
from shelfcast.sources.forecast_csv import FORECAST, write_forecast, read_forecast
from shelfcast.sources.scratch import materialize
from shelfcast.sources.store import TableStore

logger = logging.getLogger(__name__)

FEATURE_IMPORTANCES = "feature_importances"


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run the end-to-end pipeline, from raw exports to a published forecast for each target SKU.

    Rerunning after an interruption resumes from the staged tables that were fully written.
    """
    shop = StagedShopDataset.at(spark, data_dir, staging_dir, config)
    shop.check_keys()
    output_store = TableStore(spark, output_dir)
    _publish_forecast(shop.stage(SALES_FACT, TRAFFIC_FACT, resume=True), output_store)
    return read_forecast(output_store, config)


def forecast_from_staged(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the forecast from staged facts and return it with base demand and seasonal factors.

    If `staging_dir` is set, the job never reads the raw fact tables and fails if a staged table is
    missing or incomplete. Otherwise, it first stages the fact tables in a scratch directory.
    """
    shop = StagedShopDataset.at(spark, data_dir, staging_dir, config)
    shop.check_keys()
    if staging_dir is None:
        shop.stage(SALES_FACT, TRAFFIC_FACT)
    forecast = _publish_forecast(shop, TableStore(spark, output_dir))
    return forecast.select("sku_id", "base", "season_factor", *config.forecast_columns)


def fit_demand_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Train the demand model on all labelled target SKUs, save it and return a fit summary."""
    train_df = materialize(
        select_training_rows(ShopDataset(spark, data_dir, config).model_features())
    )
    model = train(train_df, config)
    with TableStore(spark, model_dir).update() as update:
        model.save(update)
    return fit_summary(model, train_df)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return feature importances for the saved model, or a new one if `model_dir` is None."""
    if model_dir is None:
        model = train(
            materialize(ShopDataset(spark, data_dir, config).model_features()), config
        )
    else:
        model = DemandModel.load(TableStore(spark, model_dir))
    return boosting.feature_importance(spark, model)


def predict_demand(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return each target SKU's recent unit sales and the base demand predicted by a saved model.

    Fails if the model's features do not match those of the scoring frame. If `model_dir` is None,
    a model is first trained and saved to a scratch directory.
    """
    features = ShopDataset(spark, data_dir, config).model_features()
    store = TableStore(spark, model_dir)
    if model_dir is None:
        features = materialize(features)
        with store.update() as update:
            train(features, config).save(update)

    model = DemandModel.load(store)
    model.require_features(get_feature_names(config))
    sales_col = f"sales_win_{config.lags}"
    return score(model, features).selectExpr(
        "sku_id", f"bigint({sales_col}) AS {sales_col}", "base"
    )


def explain_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Decompose each target SKU's base demand into feature contributions relative to the mean.

    Loads the saved model, or trains a new one if `model_dir` is None.
    """
    features = materialize(ShopDataset(spark, data_dir, config).model_features())
    if model_dir is None:
        model = train(features, config)
    else:
        model = DemandModel.load(TableStore(spark, model_dir))
    return explain_demand(model, select_scoring_rows(features))


def _publish_forecast(shop: ShopDataset, output_store: TableStore) -> DataFrame:
    """Train and score, then overwrite the feature importances and forecast in `output_store`."""
    model, forecast = model_forecast(shop.model_panel(), shop.config)
    importances = boosting.feature_importance(shop.spark, model)
    with output_store.update(anchor=shop.config.anchor.isoformat()) as update:
        update.replace(FEATURE_IMPORTANCES, importances.coalesce(1))
    write_forecast(output_store, forecast, shop.config)

    for row in importances.collect():
        logger.info("Importance of %-14s %.4f", row.feature, row.importance)
    logger.info("Published the forecast in %s", (output_store.root / FORECAST).path)
    return forecast
