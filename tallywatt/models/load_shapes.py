"""Cluster daily electricity consumption into typical load shapes with k-means."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from tallywatt.models.features import get_complete_days
from tallywatt.operators.joins import broadcast_if_small
from tallywatt.schemas import METER_POINT_KEY
from tallywatt.session import checkpoint_to_shared_dir, run_concurrently

_DAY_KEY = (*METER_POINT_KEY, "usage_date")
_DAYS_PER_PARTITION = 50_000
_MIN_PARTITIONS = 4


@dataclass(frozen=True)
class LoadShapes:
    """Clustering result: ``days`` has each day's cluster and squared distance to its centroid, ``centres`` the centroids."""

    days: DataFrame
    centres: DataFrame


def cluster_load_shapes(
    clean_readings: DataFrame, num_clusters: int = 5, seeds: Sequence[int] = (1, 2, 3)
) -> LoadShapes:
    """Cluster complete days with positive consumption by load shape: each half hour's share of the daily total.

    A poor initialisation wastes clusters on a few outlier days, so one model is fitted per seed and the one with
    the lowest training cost is used.
    """
    shape = expr("transform(kwh, value -> double(value) / double(day_kwh)) AS shape")
    days = checkpoint_to_shared_dir(
        get_complete_days(clean_readings)
        .where("day_kwh > 0")
        .select(*_DAY_KEY, "day_kwh", shape)
    )
    assigned = _assign_clusters(
        days.withColumn("features", array_to_vector(col("shape"))), num_clusters, seeds
    )
    centroids = checkpoint_to_shared_dir(
        assigned.groupBy("cluster").agg(
            count("*").alias("days"),
            vector_to_array(Summarizer.mean(col("features"))).alias("centre"),
        )
    )
    squared_distance = "aggregate(zip_with(shape, centre, (own, mean) -> pow(own - mean, 2)), 0D, (sum, part) -> sum + part)"
    with_centroids = assigned.join(
        broadcast_if_small(centroids, num_clusters), "cluster"
    )
    return LoadShapes(
        with_centroids.selectExpr(
            *_DAY_KEY, "day_kwh", "cluster", f"{squared_distance} AS distance"
        ),
        centroids,
    )


def _assign_clusters(
    days: DataFrame, num_clusters: int, seeds: Sequence[int]
) -> DataFrame:
    """Add a ``cluster`` column. K-means needs two distinct shapes; with fewer, every day is assigned to cluster 0.

    K-means samples by row position, so the training data is partitioned and sorted by key to keep it deterministic.
    """
    num_days, has_distinct_shapes = days.selectExpr(
        "count(*)", "min(xxhash64(shape)) < max(xxhash64(shape))"
    ).first()
    if not has_distinct_shapes:
        return days.withColumn("cluster", lit(0))
    num_partitions = max(num_days // _DAYS_PER_PARTITION + 1, _MIN_PARTITIONS)
    sorted_days = days.repartition(num_partitions, *_DAY_KEY).sortWithinPartitions(
        *_DAY_KEY
    )
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=5e-4, predictionCol="cluster"
        )
        for seed in seeds
    ]
    training_data = checkpoint_to_shared_dir(sorted_days.select("features"))
    models = run_concurrently(
        days.sparkSession,
        *(partial(estimator.fit, training_data) for estimator in estimators),
    )
    return min(
        models, key=lambda model: round(model.summary.trainingCost / num_days, 9)
    ).transform(days)
