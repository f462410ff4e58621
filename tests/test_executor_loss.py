"""Jobs survive losing everything that an executor holds: its shuffle output and cached blocks."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shelfcast.plans import features, features_sql, rules, rules_sql
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    features.model_features: features_sql.MODEL_FEATURES,
    rules.cold_start_levels: rules_sql.COLD_START_LEVELS,
}


def simulate_executor_loss(spark):
    context = spark.sparkContext._jsc
    environment = context.sc().env()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for cached in context.getPersistentRDDs().values():
        cached.unpersist(True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_a_loss_after_each_checkpoint(
    spark, odd_dir, without_broadcasts, monkeypatch, job
):
    checkpoint, losses = DataFrame.checkpoint, []

    def checkpoint_then_lose(rows):
        kept = checkpoint(rows)
        simulate_executor_loss(spark)
        losses.append(kept)
        return kept

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_then_lose)
    assert_matches_sql(job(spark, odd_dir), SQL_BY_JOB[job], odd_dir)
    assert losses
