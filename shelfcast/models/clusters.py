"""Cluster SKUs by the shape of their smoothed demand, independent of sales volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig, Smoother
from shelfcast.errors import ModelError
from shelfcast.functions.arithmetic import case_when, double
from shelfcast.models.partitioning import spread_for_training
from shelfcast.operators.columns import aggregate, with_exprs, series_columns
from shelfcast.operators.smoothing import smooth_sales
from shelfcast.sources.scratch import materialize

# SKUs are excluded unless their total smoothed units exceed this threshold.
MIN_UNITS = 0.5

_NUM_RESTARTS = 10
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-3


def demand_shapes(
    pivot: DataFrame, smoother: Smoother = DEFAULT_CONFIG.smoother
) -> DataFrame:
    """Return L2-normalised smoothed weekly sales (`shape_0` onwards) for SKUs above `MIN_UNITS`."""
    sales_cols = series_columns(pivot, "sales")
    with_peak = with_exprs(
        pivot, peak=f"greatest({', '.join(f'abs({c})' for c in sales_cols)})"
    )
    # Scale before smoothing so that proportional series get bit-identical shapes.
    scaled = with_exprs(with_peak, **{c: f"try_divide({c}, peak)" for c in sales_cols})
    smoothed = smooth_sales(scaled, smoother)
    smoothed_cols = series_columns(smoothed, "sales_smo")
    with_norm = with_exprs(
        smoothed,
        length=f"if(peak * ({' + '.join(smoothed_cols)}) > {MIN_UNITS}, {_l2_norm(smoothed_cols)}, NULL)",
    )
    shape_exprs = [
        f"{c} / length AS shape_{week}" for week, c in enumerate(smoothed_cols)
    ]
    return materialize(with_norm.selectExpr("sku_id", *shape_exprs)).filter(
        "shape_0 IS NOT NULL"
    )


def demand_shape_clusters(
    pivot: DataFrame, num_clusters: int, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each SKU's k-means cluster and its distance from the centroid.

    Clusters are numbered by descending size. There are fewer than `num_clusters` only if there are
    fewer distinct shapes.
    """
    shapes = demand_shapes(pivot, config.smoother)
    columns = series_columns(shapes, "shape")
    assemble = VectorAssembler(inputCols=columns, outputCol="features").transform
    distinct_shapes = materialize(aggregate(shapes, columns, skus="count(*)"))
    shape_count = distinct_shapes.count()
    num_clusters = min(num_clusters, shape_count)
    if shape_count < 2:
        return shapes.selectExpr("sku_id", "0 AS cluster_id", "0D AS distance")
    train_df = assemble(spread_for_training(distinct_shapes, columns, shape_count))

    # K-means occasionally leaves a cluster empty or fails to converge, so retry with a new seed.
    for attempt in range(_NUM_RESTARTS):
        model = KMeans(
            k=num_clusters,
            weightCol="skus",
            initMode="random" if attempt else "k-means||",
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            seed=config.trees.seed + attempt,
        ).fit(train_df)
        assigned = model.transform(assemble(shapes))
        centroid = f"array({', '.join(f'avg({column})' for column in columns)})"
        clusters = aggregate(
            assigned, ["prediction"], size="count(*)", centre=centroid
        ).collect()
        if len(clusters) == num_clusters and model.summary.numIter < _MAX_ITERATIONS:
            break
    else:
        raise ModelError(
            f"k-means has not settled on {num_clusters} non-empty clusters"
        )

    clusters.sort(key=lambda cluster: (-cluster.size, cluster.prediction))
    cluster_ids = {
        cluster.prediction: str(rank) for rank, cluster in enumerate(clusters)
    }
    centroids = {
        c.prediction: f"array({', '.join(map(double, c.centre))})" for c in clusters
    }
    offsets = [f"({column} - centre[{i}])" for i, column in enumerate(columns)]
    return with_exprs(assigned, centre=case_when("prediction", centroids)).selectExpr(
        "sku_id",
        f"{case_when('prediction', cluster_ids)} AS cluster_id",
        f"{_l2_norm(offsets)} AS distance",
    )


def _l2_norm(exprs: Sequence[str]) -> str:
    return f"sqrt({' + '.join(f'{expr} * {expr}' for expr in exprs)})"
