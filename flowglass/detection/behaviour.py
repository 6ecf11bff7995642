"""Unsupervised clustering of flows by duration, packet counts and byte counts."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowglass.detection.features import SEED, as_features, build_training_set
from flowglass.operators.signals import signals
from flowglass.schema import BACKWARD_BYTES, FORWARD_BYTES

DIMENSIONS = (
    "flow_duration",
    "total_fwd_packets",
    "total_backward_packets",
    FORWARD_BYTES,
    BACKWARD_BYTES,
)


def assign_behaviour_groups(
    flows: DataFrame, num_clusters: int = 8, seed: int = SEED
) -> DataFrame:
    """Return the flows whose five dimensions are all non-negative, with their k-means cluster as ``group_id``.

    Also adds ``point``: ln(1 + x) of each dimension, standardized to zero mean and unit variance.
    """
    valid_flows = flows.filter(" AND ".join(f"{name} >= 0" for name in DIMENSIONS))
    stats = signals(
        valid_flows, {name: F.log1p(name) for name in DIMENSIONS}, by=()
    ).first()
    standardized = (
        (
            (F.log1p(name) - stats[f"{name}_mean"]) / stats[f"{name}_std"]
            if stats[f"{name}_std"]
            else F.lit(0.0)
        )
        for name in DIMENSIONS
    )
    scaled_flows = valid_flows.withColumn("point", F.array(*standardized))
    if not any(stats[f"{name}_std"] for name in DIMENSIONS):
        return scaled_flows.withColumn("group_id", F.lit(0))
    train_df = build_training_set(
        scaled_flows, stats.flow_count, as_features(F.col("point"), len(DIMENSIONS))
    )
    centres = (
        KMeans(k=num_clusters, maxIter=100, tol=0.01, seed=seed)
        .fit(train_df)
        .clusterCenters()
    )
    distances = F.array(*map(_squared_distance, centres))
    return scaled_flows.withColumn(
        "group_id",
        (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
    )


def _squared_distance(centre: Sequence[float]) -> Column:
    return F.expr(
        " + ".join(
            f"pow(point[{index}] - ({float(value)!r}D), 2)"
            for index, value in enumerate(centre)
        )
    )


def group_centres(clustered_flows: DataFrame) -> DataFrame:
    """Return each cluster's ``flow_count`` and centroid, with one column per dimension."""
    centre_cols = (
        F.avg(F.col("point")[index]).alias(f"{name}_centre")
        for index, name in enumerate(DIMENSIONS)
    )
    return clustered_flows.groupBy("group_id").agg(
        F.count("*").alias("flow_count"), *centre_cols
    )
