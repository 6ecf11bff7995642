"""Model evaluation on held-out flows."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flowglass.detection.detector import fit_forest, build_forest_classifier, with_score
from flowglass.detection.features import (
    MAX_TRAINING_ROWS,
    as_target,
    is_sampled,
    build_feature_vector,
    build_training_set,
)
from flowglass.functions.times import utc_day
from flowglass.operators.frequency import count_values
from flowglass.operators.quality import filter_labelled_flows
from flowglass.workspace import run_concurrently


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Return the confusion matrix as ``flow_count`` per true class (``is_malicious``) and ``predicted`` class."""
    return count_values(scored, "is_malicious", "predicted")


def precision_and_recall(predictions: DataFrame) -> DataFrame:
    """Return the actual, predicted and correct counts for each label, with its ``precision`` and ``recall``."""
    pair_counts = count_values(predictions, "label", "predicted_label")
    unpivoted = pair_counts.selectExpr(
        "stack(2, label, flow_count, 0L, predicted_label, 0L, flow_count) AS (label, actual, proposed)",
        "label = predicted_label AS correct",
    )
    totals = unpivoted.groupBy("label").agg(
        F.expr("sum(actual) AS flow_count"),
        F.expr("sum(proposed) AS predicted_count"),
        F.expr("sum(IF(correct, actual, 0)) AS correct_count"),
    )
    return totals.selectExpr(
        "*",
        "try_divide(correct_count, predicted_count) AS precision",
        "try_divide(correct_count, flow_count) AS recall",
    )


def score_leave_one_day_out(
    flows: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Score the labelled flows of each UTC ``capture_day`` with a detector trained on all other days.

    All folds share one training sample of up to ``max_rows`` flows, but scoring is not sampled. A day's ``score`` is
    null if either class is missing from the other days.
    """
    dated_flows = (
        filter_labelled_flows(flows)
        .withColumn("capture_day", utc_day(F.col("captured_at")))
        .dropna(subset="captured_at")
    )
    in_sample = is_sampled(dated_flows.count(), max_rows)
    target = F.col("is_malicious")
    daily_counts = dated_flows.groupBy("capture_day").agg(
        F.count_if(in_sample), F.count_if(in_sample & (target == 1))
    )
    daily_counts = daily_counts.toDF("capture_day", "rows", "malicious").collect()
    row_count = sum(day.rows for day in daily_counts)
    malicious_count = sum(day.malicious for day in daily_counts)
    train_df = build_training_set(
        dated_flows.filter(in_sample),
        row_count,
        F.col("capture_day"),
        build_feature_vector(),
        as_target(target),
    )
    passthrough_cols = ("flow_id", "capture_day", "is_malicious")
    unscored = dated_flows.select(
        *passthrough_cols, F.lit(None).cast("double").alias("score")
    )

    def score_day(day: Row) -> DataFrame:
        is_held_out = F.col("capture_day") == day.capture_day
        if not 0 < malicious_count - day.malicious < row_count - day.rows:
            return unscored.filter(is_held_out)
        forest = fit_forest(build_forest_classifier(), train_df.filter(~is_held_out))
        return with_score(
            forest,
            dated_flows.filter(is_held_out).select(
                *passthrough_cols, build_feature_vector()
            ),
        ).select(*unscored.columns)

    scored_folds = run_concurrently(
        flows.sparkSession, *(partial(score_day, day) for day in daily_counts)
    )
    return reduce(DataFrame.union, scored_folds or [unscored])
