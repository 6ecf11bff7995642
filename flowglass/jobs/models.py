"""Train a model, store its prediction for every flow, and report evaluation metrics.

Each job overwrites the Parquet table ``flows`` and its CSV reports under ``output``, and returns that table.
"""

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowglass.detection import evaluation
from flowglass.detection.attack_types import AttackClassifier
from flowglass.detection.behaviour import assign_behaviour_groups, group_centres
from flowglass.detection.detector import ALERT_THRESHOLD, Detector
from flowglass.detection.features import with_data_split
from flowglass.functions.flows import is_malicious
from flowglass.operators.frequency import count_values
from flowglass.operators.measures import compute_auc
from flowglass.sources.delimited import write_table
from flowglass.sources.tables import store_table
from flowglass.workspace import run_concurrently

log = logging.getLogger(__name__)


def _write_reports(output: str, **reports: DataFrame) -> None:
    spark = next(iter(reports.values())).sparkSession
    run_concurrently(
        spark,
        *(
            partial(write_table, table, f"{output}/{name}")
            for name, table in reports.items()
        ),
    )
    log.info("Wrote %s under %s", " and ".join(reports), output)


def detect_malicious(flows: DataFrame, output: str) -> DataFrame:
    """Train a detector, save it under ``models``, score with the saved model, and report ``confusion`` and ``auc``."""
    spark = flows.sparkSession
    flows = with_data_split(flows)
    model_path = f"{output}/models/{uuid.uuid4().hex}"
    Detector.learn(flows.filter("data_split = 'train'")).save(spark, model_path)
    log.info("Saved the detector at %s", model_path)
    scored = Detector.load(spark, model_path).score(flows)
    predictions = scored.select(
        "flow_id",
        "data_split",
        is_malicious(F.col("label")).alias("is_malicious"),
        "score",
    )
    predictions = predictions.withColumn(
        "predicted", (F.col("score") >= ALERT_THRESHOLD).cast("int")
    )
    predictions = store_table(predictions, f"{output}/flows")
    test_set = predictions.filter("data_split = 'test'")
    _write_reports(
        output,
        confusion=evaluation.confusion_counts(test_set),
        auc=compute_auc(test_set, "score"),
    )
    return predictions


def classify_attacks(flows: DataFrame, output: str) -> DataFrame:
    """Predict a label for every flow, and report ``precision_recall`` per label on the test set."""
    flows = with_data_split(flows)
    classified = AttackClassifier.learn(flows.filter("data_split = 'train'")).predict(
        flows
    )
    predictions = store_table(
        classified.select("flow_id", "data_split", "label", "predicted_label"),
        f"{output}/flows",
    )
    _write_reports(
        output,
        precision_recall=evaluation.precision_and_recall(
            predictions.filter("data_split = 'test'")
        ),
    )
    return predictions


def cross_validate_by_day(flows: DataFrame, output: str) -> DataFrame:
    """Cross-validate the detector, holding out one capture day at a time, and report ``auc_by_day``."""
    predictions = store_table(
        evaluation.score_leave_one_day_out(flows), f"{output}/flows"
    )
    _write_reports(
        output, auc_by_day=compute_auc(predictions, "score", by=["capture_day"])
    )
    return predictions


def cluster_by_behaviour(flows: DataFrame, output: str) -> DataFrame:
    """Cluster flows by behaviour, and report ``group_centres`` (centroids and sizes) and ``group_labels``."""
    clustered = store_table(
        assign_behaviour_groups(flows).select("flow_id", "label", "group_id", "point"),
        f"{output}/flows",
    )
    _write_reports(
        output,
        group_centres=group_centres(clustered),
        group_labels=count_values(clustered, "group_id", "label"),
    )
    return clustered
