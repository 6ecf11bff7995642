"""Test model accuracy on held-out flows and model behaviour with insufficient training data."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowglass.detection import evaluation, explanations
from flowglass.detection.anomalies import BenignBaseline
from flowglass.detection.attack_types import AttackClassifier
from flowglass.detection.behaviour import DIMENSIONS, assign_behaviour_groups
from flowglass.detection.detector import Detector, build_forest_classifier
from flowglass.detection.features import build_training_set
from flowglass.detection.sparse_forest import SparseForest
from flowglass.jobs import models
from flowglass.plans import detection, streams
from flowglass.schema import MEASURE_COLUMNS, TCP_FLAGS
from tests.builders import START_TIME, make_flows_df
from tests.recording import recording


@pytest.fixture(scope="module")
def flows(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/flows.parquet").set_index("flow_id").sort_index()
    )


def index_by_flow_id(df):
    return df.toPandas().set_index("flow_id", verify_integrity=True).sort_index()


def auc(is_malicious, scores):
    positives = is_malicious.sum()
    return (scores.rank()[is_malicious].sum() - positives * (positives + 1) / 2) / (
        positives * (len(scores) - positives)
    )


def report(report_dir):
    return pd.concat(
        pd.read_csv(part, keep_default_na=False) for part in report_dir.glob("part-*")
    )


def held_out(flows):
    return (flows.index % 5 == 0) & flows.label.notna()


def test_detector_achieves_and_reports_high_auc_on_held_out_flows(
    spark, data_dir, flows, tmp_path
):
    scored = index_by_flow_id(
        detection.malicious_flow_detector(spark, data_dir, str(tmp_path))
    )
    test_set = scored[held_out(flows)]
    assert scored.index.equals(flows.index) and scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= 0.5)).all() and set(
        test_set.data_split
    ) == {"test"}
    assert set(scored.data_split[flows.label.isna()]) == {"unlabelled"}
    assert report(tmp_path / "auc").auc.item() == pytest.approx(
        auc(test_set.is_malicious == 1, test_set.score)
    )
    assert report(tmp_path / "auc").auc.item() > 0.92
    assert report(tmp_path / "confusion").flow_count.sum() == len(test_set)


def test_scores_are_independent_of_held_out_labels_and_row_order(spark, tmp_path):
    def compute_scores(test_label, repartition):
        rows = (
            dict.fromkeys(MEASURE_COLUMNS[:30], n * 7 % 31)
            | {"label": test_label if n % 5 == 0 else ["BENIGN", "Flood"][n % 31 > 9]}
            for n in range(1, 200)
        )
        return index_by_flow_id(
            models.detect_malicious(
                repartition(make_flows_df(spark, *rows)), str(tmp_path)
            )
        ).score

    assert compute_scores("BENIGN", lambda df: df).equals(
        compute_scores("Flood", lambda df: df.repartition(3))
    )


def test_sampled_training_set_is_independent_of_input_order_and_partitioning(spark):
    def collect_sample(df):
        training_df = build_training_set(
            df.toDF("flow_id"), 1_000_000, F.col("flow_id"), max_rows=20_000
        )
        return training_df.select(F.spark_partition_id(), "flow_id").toArrow()

    sample = collect_sample(spark.range(1_000_000, numPartitions=3))
    assert sample.equals(collect_sample(spark.range(999_999, -1, -1, numPartitions=11)))
    assert len(sample) == pytest.approx(20_000, rel=0.05)


def test_classifier_predicts_rarest_of_many_labels(spark):
    def make_attack_row(label_id):
        return {
            name: label_id >> (i % 7) & 1 for i, name in enumerate(MEASURE_COLUMNS)
        } | {"label": f"Attack {label_id}"}

    flows_df = make_flows_df(
        spark,
        *(
            make_attack_row(label_id)
            for label_id in range(120)
            for _ in range(30 if label_id else 8)
        ),
    )
    predictions = index_by_flow_id(
        AttackClassifier.learn(flows_df, max_rows=20).predict(flows_df)
    )
    assert predictions.predicted_label.equals(predictions.label)


def test_classifier_fits_hundreds_of_labels_in_one_pass_per_tree_level(spark, tmp_path):
    feature_exprs = (
        f"16 * getbit(id % 500, {i % 9}) + pmod(hash(id, {i}), 16) AS {name}"
        for i, name in enumerate(MEASURE_COLUMNS)
    )
    flows_df = spark.range(8_000).selectExpr(
        "id AS flow_id", *feature_exprs, "concat('Attack ', id % 500) AS label"
    )
    with recording(spark, tmp_path) as event_log:
        classifier = AttackClassifier.learn(flows_df)
    stage_count = sum(
        event["Event"] == "SparkListenerStageCompleted" for event in event_log.events
    )
    tree_levels, setup_stages = 11, 8
    assert stage_count <= 2 * tree_levels + setup_stages
    predictions = index_by_flow_id(classifier.predict(flows_df))
    assert len(predictions) == 8_000 and predictions.predicted_label.equals(
        predictions.label
    )
    invalid_df = make_flows_df(
        spark,
        dict.fromkeys(MEASURE_COLUMNS),
        {"flow_bytes_s": math.nan, "flow_packets_s": -math.inf},
    )
    assert index_by_flow_id(classifier.predict(invalid_df)).predicted_label.isin(
        classifier.labels
    ).tolist() == [True, True]
    assert classifier.predict(flows_df.where("flow_id < 0")).collect() == []


@pytest.fixture(scope="module")
def noisy_examples(spark):
    features_sql = ", ".join(f"double(pmod(hash(id, {i}), 1000))" for i in range(9))
    examples_df = spark.range(15_000, numPartitions=1).selectExpr(
        "id AS flow_id", f"array({features_sql}) AS values"
    )
    return examples_df.selectExpr(
        "*",
        "IF(values[0] < 300, 0, int(values[1] / 6) + pmod(hash(flow_id), 9)) AS target",
    )


def test_sparse_forest_leaf_counts_are_complete_and_independent_of_partitioning(
    noisy_examples,
):
    def compute_leaf_counts(examples_df):
        forest = SparseForest.fit(
            build_forest_classifier(3, 2), examples_df, 15_000, 200
        )
        return {node: dict(zip(*leaf)) for node, leaf in forest.leaves.items()}

    leaf_counts = compute_leaf_counts(noisy_examples)
    assert leaf_counts == compute_leaf_counts(noisy_examples.repartition(70))
    assert sum(sum(leaf.values()) for leaf in leaf_counts.values()) == pytest.approx(
        3 * 15_000, rel=0.02
    )


def test_sparse_forest_predicts_class_with_highest_summed_probability(noisy_examples):
    forest = SparseForest.fit(
        build_forest_classifier(4, 5), noisy_examples, 15_000, 200
    )
    feature, last_left_bin, left_child = forest.nodes
    for values, predicted in noisy_examples.select(
        "values", forest.predict(F.col("values"))
    ).collect():
        probability_sums = np.zeros(200)
        for node in range(4):
            while node not in forest.leaves:
                node = left_child[node] + (
                    values[feature[node]]
                    > forest.edges[feature[node]][last_left_bin[node]]
                )
            classes, counts = forest.leaves[node]
            probability_sums[classes] += counts / counts.sum()
        assert predicted == probability_sums.argmax()
    assert min(counts.sum() for _, counts in forest.leaves.values()) >= 2


def test_sparse_forest_distinguishes_null_and_nan_from_finite_values(spark):
    value_expr = "array(NULL, -1e20, 0, 1e20, double('NaN'))[id % 5]"
    examples_df = spark.range(200).selectExpr(
        "id AS flow_id", f"array({value_expr}) AS values", "id % 5 AS target"
    )
    forest = SparseForest.fit(build_forest_classifier(3, 4), examples_df, 200, 5)
    pairs = examples_df.select("target", forest.predict(F.col("values"))).collect()
    assert set(pairs) == {(target, target) for target in range(5)}


def test_classifier_predicts_most_frequent_label_when_features_are_constant(spark):
    flows_df = make_flows_df(
        spark, *({"label": f"Attack {label_id}"} for label_id in range(150)), *[{}] * 30
    )
    assert set(
        index_by_flow_id(
            AttackClassifier.learn(flows_df).predict(flows_df)
        ).predicted_label
    ) == {"BENIGN"}


def test_attack_classifier_accuracy_and_reported_metrics(
    spark, data_dir, flows, tmp_path
):
    predictions = index_by_flow_id(
        detection.attack_type_classifier(spark, data_dir, str(tmp_path))
    )
    test_set = predictions[held_out(flows)]
    is_correct = test_set.label == test_set.predicted_label
    assert predictions.index.equals(flows.index)
    assert set(predictions.predicted_label) <= set(
        predictions.label[predictions.data_split == "train"]
    )
    assert (
        is_correct.mean() > 0.85 and is_correct[test_set.label != "BENIGN"].mean() > 0.6
    )
    benign_metrics = (
        report(tmp_path / "precision_recall").set_index("label").loc["BENIGN"]
    )
    assert float(benign_metrics.recall) == pytest.approx(
        is_correct[test_set.label == "BENIGN"].mean()
    )
    assert float(benign_metrics.precision) == pytest.approx(
        is_correct[test_set.predicted_label == "BENIGN"].mean()
    )


def test_detector_generalizes_to_unseen_days(spark, data_dir, flows, tmp_path):
    scored = index_by_flow_id(
        detection.detector_day_validation(spark, data_dir, str(tmp_path))
    )
    auc_by_day = {
        str(day): auc(rows.is_malicious == 1, rows.score)
        for day, rows in scored.groupby("capture_day")
    }
    assert (
        scored.index.equals(flows.dropna(subset=["label", "captured_at"]).index)
        and min(auc_by_day.values()) > 0.9
    )
    assert report(tmp_path / "auc_by_day").set_index(
        "capture_day"
    ).auc.to_dict() == pytest.approx(auc_by_day)


def test_held_out_day_has_null_scores_when_training_days_have_one_class(spark):
    flows_df = make_flows_df(
        spark, {}, {"label": "Flood"}, {"captured_at": START_TIME + timedelta(days=1)}
    )
    assert index_by_flow_id(
        evaluation.score_leave_one_day_out(flows_df)
    ).score.isna().tolist() == [True, True, False]


def test_detector_trained_on_first_day_generalizes_to_later_days(
    spark, data_dir, flows
):
    scored = index_by_flow_id(streams.stream_flow_scoring(spark, data_dir))
    on_first_day = flows.captured_at.dt.date == flows.captured_at.min().date()
    assert scored.in_training.equals(flows.label.notna() & on_first_day)
    test_mask = flows.label.notna() & ~scored.in_training
    assert auc(flows.label[test_mask] != "BENIGN", scored.score[test_mask]) > 0.9


def test_feature_importance_ranks_all_measures_and_ignores_constants(
    spark, data_dir, flows
):
    ranking = (
        detection.detector_measure_importance(spark, data_dir)
        .toPandas()
        .sort_values("importance_rank")
    )
    importance = ranking.set_index("measure_name").importance
    assert (
        sorted(importance.index) == sorted(MEASURE_COLUMNS)
        and importance.is_monotonic_decreasing
    )
    assert importance.sum() == pytest.approx(1)
    assert (
        importance[
            [name for name in MEASURE_COLUMNS if flows[name].nunique() == 1]
        ].sum()
        < 0.01
    )


def test_anomaly_scores_separate_attacks_from_benign_flows(spark, data_dir, flows):
    scored = index_by_flow_id(detection.benign_baseline_anomalies(spark, data_dir))
    test_mask = held_out(flows)
    assert np.isfinite(scored.anomaly_score).all()
    assert (
        0.005
        <= scored.is_anomaly[
            (scored.data_split == "train") & (flows.label == "BENIGN")
        ].mean()
        <= 0.02
    )
    assert (
        scored.anomaly_score[scored.is_anomaly].min()
        > scored.anomaly_score[~scored.is_anomaly].max()
    )
    assert (
        auc(flows.label[test_mask] != "BENIGN", scored.anomaly_score[test_mask]) > 0.85
    )


def test_logistic_coefficients_match_newtons_method(spark, data_dir, flows):
    magnitude_cols = list(explanations.MAGNITUDE_COLUMNS)
    valid_flows = flows.dropna(subset=["label", *explanations.INPUT_COLUMNS])
    valid_flows = valid_flows[
        (
            (valid_flows[magnitude_cols] >= 0)
            & np.isfinite(valid_flows[magnitude_cols])
        ).all(axis=1)
    ]
    features = np.column_stack(
        [
            np.log1p(valid_flows[magnitude_cols]),
            valid_flows[list(TCP_FLAGS)] > 0,
            np.ones(len(valid_flows)),
        ]
    )
    target, ridge, weights = (
        (valid_flows.label != "BENIGN").to_numpy(),
        np.diag([0.001] * 10 + [0]),
        np.zeros(11),
    )
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features / len(
            valid_flows
        ) + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - target) / len(valid_flows) + ridge @ weights
        )
    terms = [*explanations.INPUT_COLUMNS, "intercept"]
    expected = [
        (term, pytest.approx(weight, abs=0.002), len(valid_flows))
        for term, weight in zip(terms, weights)
    ]
    assert detection.malicious_odds_model(spark, data_dir).collect() == expected


def test_rule_predicates_match_each_valid_flow_exactly_once(spark, data_dir, flows):
    valid_flows = flows[
        flows.label.notna()
        & np.isfinite(flows[list(explanations.INPUT_COLUMNS)]).all(axis=1)
    ]
    rules = detection.detection_rules(spark, data_dir).collect()
    matched_ids, correct_count = [], 0
    for rule in rules:
        is_malicious = (
            valid_flows.query(rule.rule_text.replace(" AND ", " and ")).label
            != "BENIGN"
        )
        assert rule[1:] == (
            len(is_malicious),
            is_malicious.sum(),
            is_malicious.mean() > 0.5,
        )
        assert rule.rule_text.count(" AND ") < 4
        matched_ids += list(is_malicious.index)
        correct_count += (is_malicious == rule.predicted).sum()
    assert (
        len(rules) <= 16
        and sorted(matched_ids) == list(valid_flows.index)
        and correct_count / len(valid_flows) > 0.85
    )


def test_behaviour_groups_have_low_within_cluster_variance(
    spark, data_dir, flows, tmp_path
):
    groups = index_by_flow_id(
        detection.flow_behaviour_groups(spark, data_dir, str(tmp_path))
    ).group_id
    features = flows[list(DIMENSIONS)]
    points = np.log1p(features[(features >= 0).all(axis=1)])
    points = (points - points.mean()) / points.std(ddof=0)
    centres = points.groupby(groups).mean()
    distances = pd.DataFrame(
        {
            group: ((points - centre) ** 2).sum(axis=1)
            for group, centre in centres.iterrows()
        }
    )
    assert (
        groups.index.equals(points.index)
        and (distances.idxmin(axis=1) == groups).mean() > 0.97
    )
    assert ((points - centres.loc[groups].to_numpy()) ** 2).to_numpy().mean() < 0.25
    reported_centres = (
        report(tmp_path / "group_centres")
        .set_index("group_id")
        .sort_index()
        .drop(columns="flow_count")
    )
    assert reported_centres.to_numpy() == pytest.approx(centres.to_numpy())


def test_models_handle_single_class_and_invalid_measures(spark, tmp_path):
    invalid_row = {
        **dict.fromkeys(MEASURE_COLUMNS),
        "flow_bytes_s": math.nan,
        "flow_packets_s": -math.inf,
        "label": None,
    }
    flows_df = make_flows_df(spark, {}, {}, invalid_row)
    Detector.learn(flows_df).save(spark, str(tmp_path))
    assert index_by_flow_id(
        Detector.load(spark, str(tmp_path)).score(flows_df)
    ).score.tolist() == [0, 0, 0]
    assert set(
        index_by_flow_id(
            AttackClassifier.learn(flows_df).predict(flows_df)
        ).predicted_label
    ) == {"BENIGN"}
    assert index_by_flow_id(
        BenignBaseline.learn(flows_df).score(flows_df)
    ).is_anomaly.tolist() == [False, False, True]
    assert explanations.evaluate_rules(
        flows_df, explanations.learn_rules(flows_df)
    ).collect() == [("TRUE", 2, 0, 0)]
    assert {
        row[1:] for row in explanations.fit_logistic_coefficients(flows_df).collect()
    } == {(None, 2)}
    assert index_by_flow_id(assign_behaviour_groups(flows_df)).group_id.tolist() == [
        0,
        0,
    ]
