"""Random forest that classifies flows as malicious or benign from their measures."""

import json
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.detection.features import (
    MAX_TRAINING_ROWS,
    SEED,
    as_target,
    build_feature_vector,
    build_training_set,
)
from flowglass.operators.quality import filter_labelled_flows
from flowglass.schema import MEASURE_COLUMNS
from flowglass.sources import filesystem

NUM_TREES = 20
MAX_DEPTH = 7
ALERT_THRESHOLD = 0.5


def class_counts(labelled_flows: DataFrame) -> tuple[int, int]:
    """Return the total row count and the malicious row count."""
    return tuple(
        labelled_flows.selectExpr("count(1)", "count_if(is_malicious = 1)").first()
    )


def build_forest_classifier(
    trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> RandomForestClassifier:
    """Build the detector's estimator, which expects ``features`` and ``target`` columns."""
    return RandomForestClassifier(
        labelCol="target",
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=2,
        seed=seed,
    )


def fit_forest(
    estimator: RandomForestClassifier, train_df: DataFrame
) -> RandomForestClassificationModel:
    """Fit a forest. Copying it drops the training summary, which would serialize the session into every task."""
    return estimator.fit(train_df).copy()


def with_score(forest: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability that a row is malicious given its ``features``."""
    scored = forest.transform(df).withColumn("score", vector_to_array("probability")[1])
    return scored.drop("rawPrediction", "probability", "prediction")


@dataclass(frozen=True)
class Detector:
    """Scores flows from 0 to 1. If either class is missing from the training data, every flow scores ``base_rate``."""

    forest: RandomForestClassificationModel | None
    base_rate: float

    @classmethod
    def learn(
        cls, flows: DataFrame, max_rows: int = MAX_TRAINING_ROWS, **forest_params: int
    ) -> "Detector":
        """Train on up to ``max_rows`` labelled flows. See :func:`build_forest_classifier` for ``forest_params``."""
        labelled_flows = filter_labelled_flows(flows)
        row_count, malicious_count = class_counts(labelled_flows)
        if not 0 < malicious_count < row_count:
            return cls(None, float(malicious_count > 0))
        train_df = build_training_set(
            labelled_flows,
            row_count,
            build_feature_vector(),
            as_target(F.col("is_malicious")),
            max_rows=max_rows,
        )
        return cls(
            fit_forest(build_forest_classifier(**forest_params), train_df),
            malicious_count / row_count,
        )

    def score(self, flows: DataFrame) -> DataFrame:
        """Add ``score``, which depends only on a flow's measures. Also supports streaming DataFrames."""
        if self.forest is None:
            return flows.withColumn("score", F.lit(self.base_rate))
        return with_score(self.forest, flows.select("*", build_feature_vector())).drop(
            "features"
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each measure's feature ``importance`` (its share of the total impurity decrease) and rank."""
        importances = (
            self.forest.featureImportances.toArray()
            if self.forest
            else [0.0] * len(MEASURE_COLUMNS)
        )
        df = spark.createDataFrame(
            pa.table({"measure_name": MEASURE_COLUMNS, "importance": importances})
        )
        return df.selectExpr(
            "*",
            "row_number() OVER (ORDER BY importance DESC, measure_name) AS importance_rank",
        )

    def save(
        self, spark: SparkSession, path: str, **extra_metadata: str | None
    ) -> None:
        """Save to ``path``, failing if it already has a detector. Metadata is written last as the commit marker."""
        if detector_exists(spark, path):
            raise FileExistsError(path)
        if self.forest is not None:
            self.forest.write().overwrite().save(f"{path}/forest")
        metadata = {
            "has_forest": self.forest is not None,
            "base_rate": self.base_rate,
            **extra_metadata,
        }
        filesystem.publish_text(spark, f"{path}/detector.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        """Load a saved detector."""
        metadata = load_detector_metadata(spark, path)
        forest = (
            RandomForestClassificationModel.load(f"{path}/forest")
            if metadata["has_forest"]
            else None
        )
        return cls(forest, metadata["base_rate"])


def detector_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a fully saved detector."""
    return filesystem.is_file(spark, f"{path}/detector.json")


def load_detector_metadata(spark: SparkSession, path: str) -> dict:
    """Load a saved detector's metadata, including any extra fields passed to :meth:`Detector.save`."""
    return json.loads(filesystem.read_text(spark, f"{path}/detector.json"))
