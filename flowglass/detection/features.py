"""Turning flows into model input."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowglass.functions.wide import array_of
from flowglass.schema import MEASURE_COLUMNS
from flowglass.workspace import checkpoint

SEED = 42
TEST_SPLIT_MODULUS = 5
# A tree model learns from about this many labelled flows at most. Trees this shallow gain nothing from more.
MAX_TRAINING_ROWS = 5_000_000

_FEATURE_VALUE_LIMIT = 1e30
_SINGLE_TASK_MAX_ROWS = 600


def with_data_split(
    flows: DataFrame, test_every: int = TEST_SPLIT_MODULUS
) -> DataFrame:
    """Add ``data_split``: ``unlabelled``, else ``test`` for every fifth ``flow_id``, else ``train``."""
    held_out = F.col("flow_id") % test_every == 0
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(held_out, "test")
        .otherwise("train")
    )
    return flows.withColumn("data_split", split)


def as_features(values: Column, size: int) -> Column:
    """An array as the ``features`` vector. Declaring its size spares MLlib a job to find it out."""
    return array_to_vector(values).alias(
        "features", metadata={"ml_attr": {"num_attrs": size}}
    )


def as_target(index: Column, classes: int = 2) -> Column:
    """A class index as the ``target`` column, declared likewise."""
    return index.cast("double").alias(
        "target", metadata={"ml_attr": {"type": "nominal", "num_vals": max(classes, 2)}}
    )


def build_feature_vector() -> Column:
    """All 78 measures as features for a tree model. No value is too broken for it.

    Trees only compare values. Null goes below all real values and NaN above, where a split can single them out.
    """
    lowest = F.lit(-_FEATURE_VALUE_LIMIT)
    highest = F.lit(_FEATURE_VALUE_LIMIT)
    bounded = F.transform(
        array_of(MEASURE_COLUMNS),
        lambda value: F.least(F.greatest(value, lowest), highest),
    )
    return as_features(bounded, len(MEASURE_COLUMNS))


def is_sampled(rows: Column | int, max_rows: int) -> Column:
    """True for about ``max_rows`` of so many flows, chosen by a hash of ``flow_id``, and for all if they are fewer."""
    return (
        F.pmod(F.xxhash64(F.lit(SEED), "flow_id"), F.greatest(F.lit(rows), F.lit(1)))
        < max_rows
    )


def build_training_set(
    flows: DataFrame, rows: int, *columns: Column, max_rows: int | None = None
) -> DataFrame:
    """The columns for all ``rows`` flows, or for ``max_rows`` drawn from them, laid out for training.

    MLlib seeds its random choices per partition. So flows are dealt out and ordered by ``flow_id``, over a number of
    tasks that follows from their count alone, and a model depends neither on how they were filed nor on the cluster.
    """
    if max_rows is not None:
        flows = flows.filter(is_sampled(rows, max_rows))
        rows = min(rows, max_rows)
    tasks = math.isqrt(rows // _SINGLE_TASK_MAX_ROWS) + 1
    return checkpoint(
        flows.repartition(tasks, "flow_id")
        .sortWithinPartitions("flow_id")
        .select(*columns)
    )
