"""Approximate aggregations using bounded-size sketches, for queries whose exact result needs a full shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowglass.functions.numbers import finite_or_null
from flowglass.functions.times import utc_day
from flowglass.functions.wide import array_of, name_at
from flowglass.operators.clusters import MIN_CLUSTER_EDGES
from flowglass.operators.columns import build_index_range
from flowglass.schema import DATA_COLUMNS

# 2**14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14
# A quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 1000
NUM_MERGE_TASKS = 128
PERCENTILE_LEVELS = (25, 50, 75, 95, 99)


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str] = DATA_COLUMNS
) -> DataFrame:
    """Return the exact ``value_count`` and a ``distinct_estimate`` of each column's non-null values."""
    sketch_template = (
        f"hll_sketch_agg(IF({{0}} IS NULL, NULL, xxhash64({{0}})), {REGISTER_BITS})"
    )
    summaries = array_of(
        columns, f"struct(count({{0}}) AS value_count, {sketch_template} AS sketch)"
    ).alias("summaries")
    # Merge in two stages so that no single task receives the sketches of every scan task.
    merge_key = F.spark_partition_id() % NUM_MERGE_TASKS
    partial_summaries = (
        df.withColumn("_merger", merge_key).groupBy("_merger").agg(summaries)
    )
    per_column = partial_summaries.select(
        F.posexplode("summaries").alias("index", "summary")
    ).select("index", "summary.*")
    padded = per_column.unionByName(
        build_index_range(df.sparkSession, len(columns)), allowMissingColumns=True
    )
    return padded.groupBy(name_at(columns, F.col("index")).alias("column_name")).agg(
        F.zeroifnull(F.sum("value_count")).alias("value_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
            "distinct_estimate"
        ),
    )


def estimate_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    by: str = "label",
    percentiles: Sequence[int] = PERCENTILE_LEVELS,
) -> DataFrame:
    """Return the approximate percentile of the finite values for each group, measure and ``percent_level``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(name).alias("measure_name"),
            F.count(finite_or_null(F.col(name))).alias("value_count"),
            F.percentile_approx(
                finite_or_null(F.col(name)), probabilities, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for name in measures
    )
    per_measure = (
        df.groupBy(by)
        .agg(F.array(*summaries).alias("measures"))
        .select(by, F.inline("measures"))
    )
    per_level = per_measure.select(
        "*", F.posexplode("estimates").alias("level", "quantile_estimate")
    )
    percent_level = F.lit(list(percentiles))[F.col("level")].alias("percent_level")
    return per_level.select(
        by, "measure_name", percent_level, "value_count", "quantile_estimate"
    )


def estimate_cluster_medians(
    edges: DataFrame, outcome_col: str, min_edges: int = MIN_CLUSTER_EDGES
) -> DataFrame:
    """Return the exact ``outcome_count`` and the approximate median outcome of each significant entity."""
    summary = edges.groupBy("entity").agg(
        F.count("*").alias("cluster_size"),
        F.count(outcome_col).alias("outcome_count"),
        F.percentile_approx(outcome_col, 0.5, QUANTILE_ACCURACY).alias(
            "median_estimate"
        ),
    )
    return summary.filter(F.col("cluster_size") >= min_edges).drop("cluster_size")


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.002
) -> DataFrame:
    """Return the values that account for at least ``min_share`` of a column's non-null rows.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket always meets the
    threshold, and at most ``1 / min_share`` buckets can. The second pass counts only the values in those
    buckets, about 3% of the distinct values at worst, so ``count_estimate`` is in fact exact.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(math.ceil(32 / min_share))).alias(
        "_bucket"
    )
    values = df.filter(F.col(column).isNotNull()).select(column, bucket)
    is_frequent = F.col("count") / F.col("total_flows") >= min_share
    bucket_counts = (
        values.groupBy("_bucket")
        .count()
        .selectExpr("*", "sum(count) OVER () AS total_flows")
    )
    candidates = values.join(
        F.broadcast(bucket_counts.filter(is_frequent).drop("count")), "_bucket"
    )
    heavy_hitters = (
        candidates.groupBy(column, "total_flows").count().filter(is_frequent)
    )
    return heavy_hitters.select(
        column, F.col("count").alias("count_estimate"), "total_flows"
    )


def daily_sketches(flows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count flows with no missing ``columns`` and build an HLL ``sketch`` of their combinations per UTC ``capture_day``."""
    by_day = flows.dropna(subset=["captured_at", *columns]).groupBy(
        utc_day(F.col("captured_at")).alias("capture_day")
    )
    sketch = F.hll_sketch_agg(F.xxhash64(*columns), REGISTER_BITS)
    return by_day.agg(F.count("*").alias("flow_count"), sketch.alias("sketch"))


def estimate_running_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct combinations using only the output of :func:`daily_sketches`."""
    cumulative_window = Window.orderBy("capture_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "capture_day",
        "flow_count",
        F.hll_sketch_estimate("sketch").alias("day_pairs"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "pairs_so_far"
        ),
    )
