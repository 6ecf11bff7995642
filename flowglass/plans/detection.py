"""Models that detect, classify and explain malicious flows."""

from pyspark.sql import DataFrame, SparkSession

from flowglass.detection import explanations
from flowglass.detection.anomalies import BenignBaseline
from flowglass.detection.detector import Detector
from flowglass.detection.features import with_data_split
from flowglass.jobs import models
from flowglass.sources.tables import load_table
from flowglass.workspace import new_scratch_path


def malicious_flow_detector(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a detector on 80% of the labelled flows and return a score and prediction for every flow."""
    flows = load_table(spark, data_dir, "flows", spread=True)
    return models.detect_malicious(flows, output or new_scratch_path(spark, "detector"))


def attack_type_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a label for every flow, including unlabelled flows."""
    flows = load_table(spark, data_dir, "flows", spread=True)
    return models.classify_attacks(
        flows, output or new_scratch_path(spark, "attack-types")
    )


def detector_day_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run leave-one-day-out cross-validation to check whether the detector generalizes across days."""
    return models.cross_validate_by_day(
        load_table(spark, data_dir, "flows"),
        output or new_scratch_path(spark, "day-validation"),
    )


def detector_measure_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a detector and rank the 78 measures by feature importance."""
    flows = with_data_split(load_table(spark, data_dir, "flows"))
    return Detector.learn(flows.filter("data_split = 'train'")).importances(spark)


def benign_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flow against a baseline of benign traffic and flag anomalies."""
    flows = with_data_split(load_table(spark, data_dir, "flows", spread=True))
    scored_flows = BenignBaseline.learn(flows.filter("data_split = 'train'")).score(
        flows
    )
    return scored_flows.select("flow_id", "data_split", "anomaly_score", "is_anomaly")


def malicious_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of the malicious class on duration, packet rate and TCP flags; return its coefficients."""
    return explanations.fit_logistic_coefficients(load_table(spark, data_dir, "flows"))


def detection_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn up to 16 interpretable rules that separate malicious from benign flows, and evaluate each on the flows."""
    flows = load_table(spark, data_dir, "flows")
    return explanations.evaluate_rules(flows, explanations.learn_rules(flows))


def flow_behaviour_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign flows to eight clusters by duration, packet counts and byte counts."""
    clustered_flows = models.cluster_by_behaviour(
        load_table(spark, data_dir, "flows"),
        output or new_scratch_path(spark, "behaviour"),
    )
    return clustered_flows.drop("point")
