"""Detector that is trained once on the first capture day, then persisted and reused."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.detection.detector import (
    Detector,
    load_detector_metadata,
    detector_exists,
)
from flowglass.functions.times import utc_day


def _is_labelled_on(day: str | None) -> Column:
    is_on_day = utc_day(F.col("captured_at")) == F.lit(day).cast("date")
    return F.coalesce(is_on_day, F.lit(False)) & F.col("label").isNotNull()


def save_first_day_detector(flows: DataFrame, path: str) -> None:
    """Train a detector on the earliest UTC day's labelled flows and save it, unless one already exists at ``path``."""
    spark = flows.sparkSession
    if not detector_exists(spark, path):
        first_day = flows.agg(utc_day(F.min("captured_at")).cast("string")).first()[0]
        Detector.learn(flows.filter(_is_labelled_on(first_day))).save(
            spark, path, training_day=first_day
        )


@dataclass(frozen=True)
class FirstDayDetector:
    """A saved detector and the day it was trained on."""

    detector: Detector
    training_day: str | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FirstDayDetector":
        """Load a detector saved by :func:`save_first_day_detector`."""
        return cls(
            Detector.load(spark, path),
            load_detector_metadata(spark, path).get("training_day"),
        )

    def score(self, flows: DataFrame) -> DataFrame:
        """Add ``score`` and ``in_training``, which flags the labelled flows from the training day."""
        return self.detector.score(flows).withColumn(
            "in_training", _is_labelled_on(self.training_day)
        )
