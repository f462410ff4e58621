"""Tests for holdout evaluation, prediction intervals and per-week models."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from shelfcast import TreeParams
from shelfcast.models import evaluation

FEATURES = ["signal", "gap", "noise", "constant"]


@pytest.fixture(scope="module")
def planted(spark):
    """Build synthetic examples whose label tracks `signal` and is much higher if `gap` is null."""
    return spark.range(600).selectExpr(
        "string(id) AS sku_id",
        "id % 20 AS signal",
        "if(id % 7 = 0, NULL, id % 3 - 1) AS gap",
        "pmod(hash(id), 10) AS noise",
        "1 AS constant",
        "id % 20 + if(id % 7 = 0, 30, 0) + pmod(hash(id, 1), 3) AS label",
    )


def test_tuning_scores_smaller_models_by_truncating_largest_ensemble(planted):
    params = TreeParams()
    grid = evaluation.tune_hyperparameters(
        planted, FEATURES, params, depths=(1, 3), tree_counts=(2, 5)
    ).toPandas()
    assert list(grid[grid.is_best].index) == [grid.holdout_rmse.idxmin()]
    assert (grid.holdout_rmse < grid.baseline_rmse).all()
    assert 0.15 < grid.holdout_count[0] / grid.example_count[0] < 0.25

    standalone_df = evaluation.compare_feature_sets(
        planted, {"all": FEATURES}, replace(params, trees=2)
    )
    rmse_by_params = grid.set_index(["max_depth", "tree_count"]).holdout_rmse
    assert rmse_by_params[3, 2] == pytest.approx(standalone_df.first().holdout_rmse)

    folds = evaluation.assign_folds(planted, params.seed).toPandas()
    residuals = folds[folds.fold == 0].label - folds[folds.fold != 0].label.mean()
    assert grid.baseline_rmse[0] == pytest.approx(np.sqrt((residuals**2).mean()))
