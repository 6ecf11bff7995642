"""Anomaly detection against a benign traffic baseline, for attacks that have no training examples.

Measures span many orders of magnitude and can be negative, so they are transformed with a signed eighth root.
This works as well as a log transform at a fraction of the cost.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowglass.functions.wide import array_of
from flowglass.operators.columns import unpivot_measures
from flowglass.schema import BENIGN, MEASURE_COLUMNS

FALSE_ALARM_RATE = 0.01

# Floor on the standard deviation, so a measure that is nearly constant in benign flows cannot dominate the score.
_MIN_DEVIATION = 0.1
_MAX_Z = 50.0


@dataclass(frozen=True)
class BenignBaseline:
    """Per-measure mean and standard deviation of benign flows, and the anomaly score threshold."""

    means: np.ndarray
    deviations: np.ndarray
    cutoff: float

    @classmethod
    def learn(
        cls, flows: DataFrame, false_alarm_rate: float = FALSE_ALARM_RATE
    ) -> "BenignBaseline":
        """Fit the baseline on the benign flows, with a threshold that flags ``false_alarm_rate`` of them."""
        benign = flows.filter(F.col("label") == BENIGN)
        signed_root = F.expr("signum(value) * sqrt(sqrt(sqrt(abs(value))))")
        values = unpivot_measures(benign, MEASURE_COLUMNS).withColumn(
            "value", signed_root
        )
        stats = values.groupBy("measure").agg(
            F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
        )
        means, deviations = np.full((2, len(MEASURE_COLUMNS)), np.nan)
        for measure, mean, deviation in stats.dropna().collect():
            means[measure], deviations[measure] = mean, max(deviation, _MIN_DEVIATION)
        scores = benign.select(_anomaly_score(means, deviations).alias("score"))
        cutoff = scores.agg(
            F.percentile_approx("score", 1 - false_alarm_rate, 2000)
        ).first()[0]
        return cls(means, deviations, cutoff or 0.0)

    def score(self, flows: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, the root mean square of a flow's z-scores, and ``is_anomaly``."""
        scored = flows.withColumn(
            "anomaly_score", _anomaly_score(self.means, self.deviations)
        )
        return scored.withColumn("is_anomaly", F.col("anomaly_score") > self.cutoff)


def _anomaly_score(means: np.ndarray, deviations: np.ndarray) -> Column:
    """Return the root mean square z-score. Null and NaN measures score 0; infinite ones are clipped to ``_MAX_Z``.

    NumPy is twice as fast as the JVM here, because an expression this long falls back to interpreted evaluation.
    """

    @F.arrow_udf("double")
    def root_mean_square(rows: pa.Array) -> pa.Array:
        values = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(means))
        z_scores = (
            np.sign(values) * np.sqrt(np.sqrt(np.sqrt(np.abs(values)))) - means
        ) / deviations
        clipped = np.clip(np.nan_to_num(z_scores), -_MAX_Z, _MAX_Z)
        return pa.array(np.sqrt(np.square(clipped).mean(axis=1)))

    return root_mean_square(array_of(MEASURE_COLUMNS))
