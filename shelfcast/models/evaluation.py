"""Evaluate the demand model on held-out SKUs.

These errors are for model comparison only. They do not measure forecast accuracy, because the
label week leaks into the training frame's smoothed level and mean prices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Row

from shelfcast.config import TreeParams
from shelfcast.errors import ModelError
from shelfcast.functions.arithmetic import double, exact_mean
from shelfcast.models.boosting import DemandModel, fit_demand_model, predict_demand
from shelfcast.operators.columns import aggregate, with_exprs
from shelfcast.session import run_concurrently, create_small_dataframe
from shelfcast.sources.scratch import materialize

FOLDS = 5
HELD_OUT = "fold = 0"


def assign_folds(examples: DataFrame, seed: int, group: str = "sku_id") -> DataFrame:
    """Add a deterministic `fold` by hashing `group` and the seed, and materialize the examples."""
    return materialize(
        with_exprs(examples, fold=f"int(pmod(xxhash64({group}, {seed}), {FOLDS}))")
    )


def fit_summary(model: DemandModel, examples: DataFrame) -> DataFrame:
    """Return a one-row summary of model size, training RMSE and mean-label baseline RMSE."""
    return aggregate(
        predict_demand(model, examples, "prediction"),
        [],
        training_rows="count(*)",
        feature_count=str(len(model.features)),
        tree_count=str(model.trees.getNumTrees),
        label_mean=exact_mean("label"),
        baseline_rmse="stddev_pop(label)",
        train_rmse=_rmse(),
    )


def cross_validate(
    examples: DataFrame, sku_map: DataFrame, features: Sequence[str], params: TreeParams
) -> DataFrame:
    """Return each example's `prediction` and mean-label `baseline`, both computed out of fold.

    Folds are grouped by goods, because SKUs of the same goods have correlated sales.
    """
    with_goods = examples.join(sku_map, "sku_id", "left")
    examples = assign_folds(with_goods, params.seed, group="coalesce(goods_id, sku_id)")

    def predict_fold(fold: int) -> DataFrame:
        train_df = examples.filter(f"fold != {fold}")
        model = fit_demand_model(train_df, features, params)
        baseline = train_df.selectExpr(exact_mean("label")).first()[0]
        return predict_demand(
            model, examples.filter(f"fold = {fold}"), "prediction"
        ).selectExpr(
            "sku_id", "fold", "label", "prediction", f"{double(baseline)} AS baseline"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(examples.sparkSession, predict_fold, range(FOLDS)),
    )


def tune_hyperparameters(
    examples: DataFrame,
    features: Sequence[str],
    params: TreeParams,
    depths: Sequence[int],
    tree_counts: Sequence[int],
) -> DataFrame:
    """Grid-search depth and tree count by holdout RMSE, preferring the smaller model on ties.

    Each prefix of a boosted ensemble is itself a model, so each depth is fitted only once.
    """
    spark = examples.sparkSession
    examples = assign_folds(examples, params.seed)
    split = _describe_split(examples)

    def evaluate_depth(depth: int) -> dict[tuple[int, int], float]:
        depth_params = replace(params, max_depth=depth, trees=max(tree_counts))
        model = fit_demand_model(
            examples.filter(f"NOT {HELD_OUT}"), features, depth_params
        )
        staged_rmse = model.rmse_by_tree_count(examples.filter(HELD_OUT))
        return {
            (depth, num_trees): staged_rmse[num_trees - 1] for num_trees in tree_counts
        }

    rmse_by_size = {}
    for depth_results in run_concurrently(spark, evaluate_depth, depths):
        rmse_by_size |= depth_results
    best_size = min(rmse_by_size, key=lambda size: (rmse_by_size[size], size))
    rows = [
        (
            *size,
            split.examples,
            split.held_out,
            rmse,
            split.baseline_rmse,
            size == best_size,
        )
        for size, rmse in rmse_by_size.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "max_depth int, tree_count int, example_count bigint, holdout_count bigint, "
        "holdout_rmse double, baseline_rmse double, is_best boolean",
    )


def compare_feature_sets(
    examples: DataFrame, feature_sets: Mapping[str, Sequence[str]], params: TreeParams
) -> DataFrame:
    """Fit one model per named feature set and return its training and holdout RMSE."""
    examples = assign_folds(examples, params.seed)
    split = _describe_split(examples)

    def evaluate(name: str) -> DataFrame:
        model = fit_demand_model(
            examples.filter(f"NOT {HELD_OUT}"), feature_sets[name], params
        )
        return aggregate(
            predict_demand(model, examples, "prediction"),
            [],
            feature_set=repr(name),
            feature_count=str(len(model.features)),
            example_count=f"{split.examples}L",
            holdout_count=f"{split.held_out}L",
            train_rmse=_rmse(f"NOT {HELD_OUT}"),
            holdout_rmse=_rmse(HELD_OUT),
        )

    return reduce(
        DataFrame.union, run_concurrently(examples.sparkSession, evaluate, feature_sets)
    )


def _describe_split(examples: DataFrame) -> Row:
    """Return the split's row counts and the holdout RMSE of predicting the mean training label."""
    holdout = f"if({HELD_OUT}, label, NULL)"
    train = f"if({HELD_OUT}, NULL, label)"
    split = aggregate(
        examples,
        [],
        examples="count(*)",
        held_out=f"count({holdout})",
        baseline_rmse=f"sqrt(var_pop({holdout}) + pow(avg({holdout}) - avg({train}), 2))",
    ).first()
    if not 0 < split.held_out < split.examples:
        raise ModelError(
            f"{split.examples} examples are too few to hold some of them out"
        )
    return split


def _rmse(condition: str = "true") -> str:
    return f"sqrt(avg(pow(prediction - label, 2)) FILTER (WHERE {condition}))"
