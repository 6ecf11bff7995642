"""Multiclass random forest that predicts a flow's attack type."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowglass.detection.detector import fit_forest, build_forest_classifier
from flowglass.detection.features import (
    MAX_TRAINING_ROWS,
    SEED,
    as_target,
    is_sampled,
    build_feature_vector,
    build_training_set,
)
from flowglass.detection.sparse_forest import SparseForest
from flowglass.functions.wide import array_of
from flowglass.operators.frequency import count_values
from flowglass.schema import MEASURE_COLUMNS

MIN_DEPTH = 8
# MLlib keeps a count for every label at every node. With more labels than this, and the deeper trees they get, one
# level's histograms can take several times MLlib's 256 MB per-task limit, so SparseForest is used instead.
MAX_DENSE_LABELS = 127


@dataclass(frozen=True)
class AttackClassifier:
    """Predicts one of ``labels``, the distinct labels in the training data."""

    labels: list[str]
    forest: RandomForestClassificationModel | SparseForest | None

    @classmethod
    def learn(
        cls,
        flows: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        trees: int = 10,
        seed: int = SEED,
    ) -> "AttackClassifier":
        """Train on up to ``max_rows`` flows per label. Tree depth increases with the number of labels."""
        label_counts = dict(
            sorted(count_values(flows.filter("label IS NOT NULL"), "label").collect())
        )
        labels = list(label_counts)
        if len(labels) < 2:
            return cls(labels, None)
        estimator = build_forest_classifier(
            trees, max(MIN_DEPTH, len(labels).bit_length() + 2), seed
        ).setImpurity("entropy")
        label_lookup = pa.table(
            {
                "label": labels,
                "_index": range(len(labels)),
                "_flows": list(label_counts.values()),
            }
        )
        indexed = flows.join(
            F.broadcast(flows.sparkSession.createDataFrame(label_lookup)), "label"
        )
        sampled = indexed.filter(is_sampled(F.col("_flows"), max_rows))
        row_count = sum(min(count, max_rows) for count in label_counts.values())
        if len(labels) > MAX_DENSE_LABELS:
            train_df = sampled.select(
                "flow_id",
                array_of(MEASURE_COLUMNS).alias("values"),
                F.col("_index").alias("target"),
            )
            return cls(
                labels, SparseForest.fit(estimator, train_df, row_count, len(labels))
            )
        train_df = build_training_set(
            sampled,
            row_count,
            build_feature_vector(),
            as_target(F.col("_index"), len(labels)),
        )
        return cls(labels, fit_forest(estimator, train_df))

    def predict(self, flows: DataFrame) -> DataFrame:
        """Add ``predicted_label``, which is null only if the training data had no labelled flows."""
        if self.forest is None:
            return flows.withColumn(
                "predicted_label", F.lit(next(iter(self.labels), None)).cast("string")
            )
        if isinstance(self.forest, SparseForest):
            return flows.withColumn(
                "predicted_label",
                F.lit(self.labels)[self.forest.predict(array_of(MEASURE_COLUMNS))],
            )
        predictions = self.forest.transform(flows.select("*", build_feature_vector()))
        decoded = predictions.withColumn(
            "predicted_label", F.lit(self.labels)[F.col("prediction").cast("int")]
        )
        return decoded.selectExpr(*flows.columns, "predicted_label")
