"""Benign versus malicious traffic: durations, payloads, rates and TCP flags.

Functions that compare the two classes expect the ``is_malicious`` column added by
:func:`flowglass.operators.quality.flag_malicious`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowglass.functions.flows import rate_band, tcp_flag_pattern
from flowglass.functions.numbers import power_of_ten_below
from flowglass.functions.statistics import (
    merge_moments,
    pearson,
    to_sample_stddev,
    has_multiple_values,
)
from flowglass.functions.times import MICROS_PER_SECOND, utc_day
from flowglass.operators.frequency import count_values
from flowglass.operators.ordering import compute_exact_medians, with_running_totals
from flowglass.operators.signals import signals
from flowglass.schema import FORWARD_BYTES


def compute_duration_moments(flows: DataFrame, *by: str | Column) -> DataFrame:
    """Compute mergeable signals of the flow duration under the measure name ``duration``."""
    return signals(flows, {"duration": F.col("flow_duration")}, by)


def to_duration_summary(moments: DataFrame) -> DataFrame:
    """Convert ``duration_std`` to the sample standard deviation for reporting; null for a single flow."""
    return moments.withColumn(
        "duration_std", to_sample_stddev(F.col("duration_std"), F.col("flow_count"))
    )


def class_summary(flows: DataFrame) -> DataFrame:
    """Return each class's flow count and the mean, sample standard deviation, minimum and maximum duration."""
    return to_duration_summary(compute_duration_moments(flows, "is_malicious"))


def correlation(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Return a single row with the Pearson ``correlation`` of two columns; null if either is constant."""
    return df.agg(pearson(F.col(x_col), F.col(y_col)).alias("correlation"))


def compute_duration_subtotals(flows: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Roll up the duration summary by class, day and sensor, with ``detail_level`` from 0 (grand total) to 3.

    Flows are pre-aggregated per file before joining the file metadata, so the join never shuffles individual flows.
    """
    rollup_cols = ["is_malicious", "capture_day", "sensor"]
    per_file = compute_duration_moments(
        flows,
        "file_id",
        "is_malicious",
        utc_day(F.col("captured_at")).alias("capture_day"),
    )
    subtotals = (
        per_file.join(file_metadata.select("file_id", "sensor"), "file_id", "left")
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("detail_level"),
            F.sum("flow_count").alias("flow_count"),
            *merge_moments("duration", "flow_count"),
        )
    )
    return to_duration_summary(subtotals).select(
        "detail_level", *subtotals.drop("detail_level").columns
    )


def sweep_thresholds(flows: DataFrame, value_col: str = "flow_duration") -> DataFrame:
    """Use each distinct value as a ``threshold`` and return the count and rate of flows at or above it per class."""
    counts = flows.groupBy(F.col(value_col).alias("threshold")).agg(
        F.expr("count_if(is_malicious = 1) AS malicious"),
        F.expr("count_if(is_malicious = 0) AS benign"),
    )
    flagged_counts = {
        "malicious_flagged": F.col("malicious"),
        "benign_flagged": F.col("benign"),
    }
    return with_running_totals(counts, [F.desc("threshold")], flagged_counts).select(
        "threshold",
        *flagged_counts,
        F.try_divide("malicious_flagged", "malicious_flagged_total").alias(
            "detection_rate"
        ),
        F.try_divide("benign_flagged", "benign_flagged_total").alias(
            "false_alarm_rate"
        ),
    )


def _filter_valid_duration_and_payload(flows: DataFrame) -> DataFrame:
    return flows.filter((F.col("flow_duration") >= 0) & (F.col(FORWARD_BYTES) >= 0))


def aggregate_payload_by_duration(flows: DataFrame) -> DataFrame:
    """Compute the mean and exact median forward payload per class and order of magnitude of the duration."""
    binned_flows = _filter_valid_duration_and_payload(flows).withColumn(
        "duration_from", power_of_ten_below(F.col("flow_duration"))
    )
    summary = compute_exact_medians(
        binned_flows, ["is_malicious", "duration_from"], FORWARD_BYTES, "payload"
    )
    return summary.withColumnRenamed("row_count", "flow_count").drop("payload_count")


def fit_payload_regression(flows: DataFrame, by: str = "label") -> DataFrame:
    """Fit a least-squares line of forward payload on duration in seconds per group; null if duration is constant."""
    # Fit on integer microseconds, which doubles represent exactly.
    micros = F.col("flow_duration")
    payload = F.col(FORWARD_BYTES)
    raw_slope = F.when(
        has_multiple_values(payload),
        F.try_divide(F.covar_pop(micros, payload), F.var_pop(micros)),
    ).otherwise(0.0)
    slope = F.when(has_multiple_values(micros), raw_slope)
    groups = _filter_valid_duration_and_payload(flows).groupBy(by)
    return groups.agg(
        F.count("*").alias("flow_count"),
        (slope * MICROS_PER_SECOND).alias("slope"),
        (F.avg(payload) - slope * F.avg(micros)).alias("intercept"),
        F.pow(pearson(micros, payload), 2).alias("r_squared"),
    )


def compute_rate_histogram(
    flows: DataFrame, rate_col: str = "flow_packets_s"
) -> DataFrame:
    """Count flows per class and ``rate_band``, with each band's share of its class."""
    counts = count_values(
        flows, "is_malicious", rate_band(F.col(rate_col)).alias("rate_band")
    )
    return counts.withColumn(
        "class_share",
        F.expr("flow_count / sum(flow_count) OVER (PARTITION BY is_malicious)"),
    )


def count_tcp_flag_patterns(flows: DataFrame) -> DataFrame:
    """Count flows per label and TCP ``flag_pattern``, with their share of the label and its ``lift`` over all flows.

    Eight flags with three states give at most 6,561 patterns, which bounds the window and broadcast sizes.
    """
    counts = count_values(flows, "label", tcp_flag_pattern().alias("flag_pattern"))
    pattern_counts = count_values(counts, "flag_pattern", weight="flow_count")
    overall_shares = pattern_counts.selectExpr(
        "flag_pattern", "flow_count / sum(flow_count) OVER () AS overall_share"
    )
    label_share = F.col("flow_count") / F.sum("flow_count").over(
        Window.partitionBy("label")
    )
    return (
        counts.withColumn("label_share", label_share)
        .join(F.broadcast(overall_shares), "flag_pattern")
        .selectExpr(
            "label",
            "flag_pattern",
            "flow_count",
            "label_share",
            "label_share / overall_share AS lift",
        )
    )
