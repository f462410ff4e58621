"""Attribute demand predictions to features by following each row's decision path in each tree.

A node's value is the tree's mean prediction for the training examples that reach it. At each
split, the change in value from parent to child is attributed to the split's feature.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row

from shelfcast.functions.arithmetic import double
from shelfcast.models.boosting import DemandModel, filled, predict_demand
from shelfcast.operators.columns import with_exprs, unstack
from shelfcast.sources.scratch import create_scratch_dir


def explain_demand(model: DemandModel, df: DataFrame) -> DataFrame:
    """Return one `contribution` per SKU and feature, summing to `base` - `mean_base` per SKU."""
    path = f"{create_scratch_dir(df.sparkSession, 'trees')}/model"
    model.trees.save(path)
    node_rows = (
        df.sparkSession.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )

    features, mean_base = model.features, 0.0
    terms: dict[str, list[str]] = {feature: [] for feature in features}
    for tree_id, weight in enumerate(model.trees.treeWeights):
        nodes = {node.id: node for node in node_rows if node.treeID == tree_id}
        mean_base += weight * nodes[0].prediction
        for feature, expr in _split_contributions(
            nodes, nodes[0], features, weight, reached="true"
        ):
            terms[feature].append(expr)

    contributions = {
        f"credit_{feature}": _balanced_sum(exprs) for feature, exprs in terms.items()
    }
    columns = {
        "feature": list(map(repr, features)),
        "feature_value": [f"double({feature})" for feature in features],
        "contribution": list(contributions),
    }
    with_contributions = with_exprs(predict_demand(model, df), **contributions)
    return unstack(
        with_contributions, ["sku_id", "base"], "feature_no", columns
    ).selectExpr("sku_id", *columns, "base", f"{double(mean_base)} AS mean_base")


def _split_contributions(
    nodes: Mapping[int, Row],
    node: Row,
    features: Sequence[str],
    weight: float,
    reached: str,
) -> Iterator[tuple[str, str]]:
    """Yield the feature and SQL contribution expression for each split in the subtree at `node`."""
    if node.leftChild < 0:
        return
    feature = features[node.split.featureIndex]
    goes_left = (
        f"{filled(feature)} <= {double(node.split.leftCategoriesOrThreshold[0])}"
    )
    left = nodes[node.leftChild]
    right = nodes[node.rightChild]
    deltas = (
        double(weight * (child.prediction - node.prediction)) for child in (left, right)
    )
    yield feature, f"if({reached}, if({goes_left}, {', '.join(deltas)}), 0D)"
    yield from _split_contributions(
        nodes, left, features, weight, f"{reached} AND {goes_left}"
    )
    yield from _split_contributions(
        nodes, right, features, weight, f"{reached} AND NOT {goes_left}"
    )


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, as chaining hundreds of terms would nest too deeply."""
    if len(terms) < 2:
        return terms[0] if terms else "0D"
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
