"""Compute statistics for all measures at once. Null, NaN and infinite values are excluded per measure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowglass.functions.numbers import signed_log
from flowglass.functions.statistics import point_biserial_correlation, moments, z_score
from flowglass.functions.wide import name_at
from flowglass.operators.columns import build_index_range, unpivot_measures
from flowglass.schema import MEASURE_COLUMNS


def _compute_value_moments(
    flows: DataFrame, measures: Sequence[str], by: str
) -> DataFrame:
    grouped = unpivot_measures(flows, measures, keep=[by]).groupBy(by, "measure")
    return grouped.agg(
        F.count("value").alias("value_count"), *moments(F.col("value"), "value")
    )


def _with_measure_names(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "measure", name_at(measures, F.col("measure"))
    ).withColumnRenamed("measure", "measure_name")


def _fill_missing_measures(
    df: DataFrame, measures: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add a row with ``count_cols`` set to 0 for each missing measure, and map measure indexes to names."""
    all_measures = build_index_range(df.sparkSession, len(measures), "measure")
    return _with_measure_names(
        all_measures.join(df, "measure", "left").fillna(0, list(count_cols)), measures
    )


def compute_measure_signals(
    flows: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS, by: str = "label"
) -> DataFrame:
    """Compute the value count, moments and ``peak_z`` (the z-score of the maximum) per group and measure."""
    stats = _compute_value_moments(flows, measures, by)
    return _with_measure_names(
        stats.withColumn("peak_z", z_score(F.col("value_max"), "value")), measures
    )


def compute_class_correlations(
    flows: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute each measure's Pearson ``correlation`` with ``is_malicious``; null if either is constant."""
    class_stats = _compute_value_moments(flows, measures, "is_malicious").filter(
        "value_count > 0"
    )
    correlations = class_stats.groupBy("measure").agg(
        F.sum("value_count").alias("flow_count"),
        point_biserial_correlation("value", "value_count", "is_malicious").alias(
            "correlation"
        ),
    )
    return _fill_missing_measures(correlations, measures, ["flow_count"])


def compute_class_separation(
    flows: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute each measure's AUC for separating malicious from benign flows; see :func:`compute_auc`."""
    values = unpivot_measures(flows, measures, keep=["is_malicious"])
    auc_scores = compute_auc(values, "value", by=["measure"])
    return _fill_missing_measures(
        auc_scores, measures, ["benign_count", "malicious_count"]
    )


def compute_auc(df: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact area under the ROC curve per group as ``auc``.

    This is the probability that a malicious row scores higher than a benign row (a win), with ties counting half.
    Rows are counted per distinct score. Scores are bucketed by magnitude, to make sorting cheap, and by range
    partition, to bound bucket size even when scores are tightly clustered. Wins within a bucket are counted
    locally; wins across buckets are derived from one subtotal per bucket.
    """
    scored = df.filter(F.col(score_col).isNotNull())
    counts = scored.groupBy(*by, score_col).agg(
        F.expr("count_if(is_malicious = 0) AS benign"),
        F.expr("count_if(is_malicious = 1) AS malicious"),
    )

    def aggregate_wins(
        subtotals: DataFrame, keys: Sequence[str], *order_by: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        cumulative = subtotals.withColumn(
            "benign_below", F.sum("benign").over(window) - F.col("benign")
        )
        return cumulative.groupBy(*keys).agg(
            F.expr("sum(wins + double(malicious) * benign_below) AS wins"),
            F.expr("coalesce(sum(benign), 0) AS benign"),
            F.expr("coalesce(sum(malicious), 0) AS malicious"),
        )

    bucketed = counts.repartitionByRange(*by, score_col).select(
        "*",
        F.spark_partition_id().alias("score_range"),
        F.floor(signed_log(F.col(score_col)) * 1024).alias("magnitude"),
        F.expr("double(malicious) * benign / 2 AS wins"),
    )
    totals = aggregate_wins(
        aggregate_wins(bucketed, ["magnitude", *by, "score_range"], score_col),
        by,
        "score_range",
        "magnitude",
    )
    return totals.selectExpr(
        *by,
        "benign AS benign_count",
        "malicious AS malicious_count",
        "try_divide(wins, double(benign) * malicious) AS auc",
    )
