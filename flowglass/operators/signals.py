"""Signals (per-label summary statistics of a measure) and outlier detection based on them.

Measures are given as ``{name: expression}``. A signal table has a ``flow_count`` and, for each name, the
columns ``<name>_mean``, ``<name>_std`` (population), ``<name>_min`` and ``<name>_max``.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowglass.functions.numbers import coerce_to_double, is_finite
from flowglass.functions.statistics import (
    OUTLIER_Z,
    STRICT_OUTLIER_Z,
    merge_moments,
    moments,
    z_score,
)
from flowglass.operators.joins import join_lookup
from flowglass.operators.ordering import with_row_number
from flowglass.workspace import Snapshot, snapshot

# Signal names and the flow columns that they summarize.
BYTE_RATE_MEASURES = {"bytes_s": "flow_bytes_s"}
TRAFFIC_MEASURES = {"duration": "flow_duration", **BYTE_RATE_MEASURES}
PACKET_MEASURES = {
    "fwd_packets": "total_fwd_packets",
    "bwd_packets": "total_backward_packets",
    "packets_s": "flow_packets_s",
}

# Decimal places of each statistic in published output.
PUBLISHED_DECIMALS = {"mean": 3, "std": 3, "min": 1, "max": 1}


def build_zero_filled_measures(columns: Mapping[str, str]) -> dict[str, Column]:
    """Build measures from ``{name: column}``, replacing null, NaN, infinite and non-numeric values with 0."""
    return {name: coerce_to_double(F.col(column)) for name, column in columns.items()}


def signals(
    df: DataFrame,
    measures: Mapping[str, Column],
    by: Sequence[str | Column] = ("label",),
) -> DataFrame:
    """Compute the signal table in a single aggregation. Supports streaming DataFrames."""
    agg_exprs = (
        agg_expr
        for name, value in measures.items()
        for agg_expr in moments(value, name)
    )
    return df.groupBy(*by).agg(F.count("*").alias("flow_count"), *agg_exprs)


def merge_signals(
    partial_signals: DataFrame, names: Iterable[str], by: Sequence[str]
) -> DataFrame:
    """Merge partial signals computed over disjoint sets of flows into one row per group."""
    agg_exprs = (
        agg_expr for name in names for agg_expr in merge_moments(name, "flow_count")
    )
    return partial_signals.groupBy(*by).agg(
        F.sum("flow_count").alias("flow_count"), *agg_exprs
    )


def _get_decimals_by_column(names: Iterable[str]) -> dict[str, int]:
    return {
        f"{name}_{statistic}": decimals
        for name in names
        for statistic, decimals in PUBLISHED_DECIMALS.items()
    }


def round_signals(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Round the statistics to their published decimal places, with ties rounded away from zero."""
    return df.withColumns(
        {
            column: F.round(column, decimals)
            for column, decimals in _get_decimals_by_column(names).items()
        }
    )


def format_signals(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Format the statistics as strings with their published decimal places, never in scientific notation."""
    return df.withColumns(
        {
            name: F.format_string(f"%.{decimals}f", name)
            for name, decimals in _get_decimals_by_column(names).items()
        }
    )


def flag_outliers(
    df: DataFrame, name: str = "bytes_s", z: float = OUTLIER_Z
) -> DataFrame:
    """Add ``outlier_flag``: YES if the maximum is more than ``z`` standard deviations above the mean, else NO."""
    max_z_score = z_score(F.col(f"{name}_max"), name)
    return df.withColumn("outlier_flag", F.when(max_z_score > z, "YES").otherwise("NO"))


def rank_signals(
    df: DataFrame, name: str = "bytes_s", label_col: str = "label"
) -> DataFrame:
    """Add ``place``, the 1-based rank by descending mean, breaking ties by label."""
    return with_row_number(df, [F.desc(f"{name}_mean"), label_col])


def find_baseline_outliers(
    df: DataFrame,
    baseline: DataFrame | Snapshot,
    value_col: str,
    by: Sequence[str],
    z: float = STRICT_OUTLIER_Z,
) -> DataFrame:
    """Return the rows more than ``z`` standard deviations above their group's mean, with their ``z_score``.

    ``baseline`` must be a signal table with a measure named after ``value_col``.
    """
    scored = join_lookup(df, baseline, by).select(
        *df.columns, z_score(F.col(value_col), value_col).alias("z_score")
    )
    return scored.filter(F.col("z_score") > z)


def find_outlier_rows(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = ("label",),
    z: float = STRICT_OUTLIER_Z,
) -> DataFrame:
    """Return the rows that trigger an outlier flag, using :func:`find_baseline_outliers` with their own signals."""
    return find_baseline_outliers(
        df, signals(df, {value_col: F.col(value_col)}, by), value_col, by, z
    )


def compute_sigma_clipped_signals(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = ("label",),
    z: float = STRICT_OUTLIER_Z,
    max_clips: int = 10,
) -> DataFrame:
    """Compute signals over the finite values that remain after iteratively removing high outliers.

    ``flow_count`` and ``kept_count`` are a group's counts before and after clipping; ``clips`` counts the iterations
    that removed values. Only each group's cutoff carries over between iterations, so the rows are never rewritten.
    """
    finite_rows = df.filter(is_finite(F.col(value_col)))
    cutoff = F.col(f"{value_col}_mean") + z * F.col(f"{value_col}_std")
    has_outliers = (F.col(f"{value_col}_std") > 0) & (
        F.col(f"{value_col}_max") > cutoff
    )
    agg_exprs = [
        F.count("*").alias("kept_count"),
        *moments(F.col(value_col), value_col),
    ]
    stats = finite_rows.groupBy(*by).agg(
        F.count("*").alias("flow_count"), F.lit(0).alias("clips"), *agg_exprs
    )
    for iteration in range(1, max_clips + 1):
        state = snapshot(stats, unsettled=F.count_if(has_outliers))
        if not state.metrics["unsettled"]:
            return state.frame
        inliers = join_lookup(finite_rows, state, by).filter(
            has_outliers & (F.col(value_col) <= cutoff)
        )
        clipped_stats = inliers.groupBy(*by, "flow_count").agg(
            F.lit(iteration).alias("clips"), *agg_exprs
        )
        stats = (
            state.frame.filter(~has_outliers)
            .unionByName(clipped_stats)
            .repartition(*by)
        )
    return stats
