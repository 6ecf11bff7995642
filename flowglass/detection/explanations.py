"""Small interpretable models trained on duration, packet rate and the eight TCP flags."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowglass.detection.detector import class_counts
from flowglass.detection.features import (
    MAX_TRAINING_ROWS,
    SEED,
    as_features,
    as_target,
    build_training_set,
)
from flowglass.functions.wide import all_finite, array_of
from flowglass.operators.quality import all_of, filter_labelled_flows
from flowglass.schema import TCP_FLAGS

MAGNITUDE_COLUMNS = ("flow_duration", "flow_packets_s")
INPUT_COLUMNS = (*MAGNITUDE_COLUMNS, *TCP_FLAGS)

_BRANCH_PATTERN = re.compile(r"  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


class Condition(NamedTuple):
    """A split predicate: ``column > threshold`` if ``above``, else ``column <= threshold``."""

    column: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        """Return the condition as a boolean column expression."""
        return (F.col(self.column) > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.column} {'>' if self.above else '<='} {np.format_float_positional(self.threshold, trim='-')}"


Rule = tuple[Condition, ...]


def fit_logistic_coefficients(
    flows: DataFrame, l2_penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression on ``is_malicious`` and return the ``coefficient`` of each ``term``.

    Magnitudes are encoded as ln(1 + x) and flags as 0 or 1, without standardization. The objective is the mean log
    loss plus ``l2_penalty`` times the sum of squared coefficients. Coefficients are null if either class is missing.
    """
    valid_flows = filter_labelled_flows(flows).filter(
        all_finite(INPUT_COLUMNS) & (F.least(*MAGNITUDE_COLUMNS) >= 0)
    )
    row_count, malicious_count = class_counts(valid_flows)
    coefficients = [None] * (len(INPUT_COLUMNS) + 1)
    if 0 < malicious_count < row_count:
        inputs = F.concat(
            array_of(MAGNITUDE_COLUMNS, "log1p({0})"),
            array_of(TCP_FLAGS, "double({0} > 0)"),
        )
        train_df = valid_flows.select(
            as_features(inputs, len(INPUT_COLUMNS)), as_target(F.col("is_malicious"))
        )
        estimator = LogisticRegression(
            labelCol="target",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-9,
            maxIter=500,
        )
        model = estimator.fit(train_df)
        coefficients = [*model.coefficients.toArray(), model.intercept]
    terms = pa.table(
        {
            "term": [*INPUT_COLUMNS, "intercept"],
            "coefficient": pa.array(coefficients, pa.float64()),
        }
    )
    return flows.sparkSession.createDataFrame(terms).withColumn(
        "flow_count", F.lit(row_count).cast("bigint")
    )


def learn_rules(
    flows: DataFrame, max_conditions: int = 4, max_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Fit a decision tree on up to ``max_rows`` flows and return its root-to-leaf paths as rules.

    Every flow with finite inputs matches exactly one rule.
    """
    valid_flows = filter_labelled_flows(flows).filter(all_finite(INPUT_COLUMNS))
    row_count, malicious_count = class_counts(valid_flows)
    if not 0 < malicious_count < row_count:
        return [()]
    estimator = DecisionTreeClassifier(
        labelCol="target", maxDepth=max_conditions, maxBins=64, seed=SEED
    )
    features = as_features(array_of(INPUT_COLUMNS), len(INPUT_COLUMNS))
    tree = estimator.fit(
        build_training_set(
            valid_flows,
            row_count,
            features,
            as_target(F.col("is_malicious")),
            max_rows=max_rows,
        )
    )
    return _parse_leaf_rules(tree.toDebugString)


def _parse_leaf_rules(debug_string: str) -> list[Rule]:
    """Parse root-to-leaf paths from MLlib's ``toDebugString``, which indents a branch by two spaces plus its depth."""
    rules, path = [], []
    for line in debug_string.splitlines():
        if branch := _BRANCH_PATTERN.fullmatch(line):
            indent, feature, comparison, threshold = branch.groups()
            path[len(indent) :] = [
                Condition(
                    INPUT_COLUMNS[int(feature)], comparison == ">", float(threshold)
                )
            ]
        elif line.lstrip().startswith("Predict"):
            rules.append(tuple(path))
    return rules


def evaluate_rules(flows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the total and malicious flows that match each rule as written, and predict the majority class."""
    valid_flows = filter_labelled_flows(flows).filter(all_finite(INPUT_COLUMNS))
    rule_texts = (
        F.when(
            all_of(map(Condition.holds, rule)), " AND ".join(map(str, rule)) or "TRUE"
        )
        for rule in rules
    )
    counts = valid_flows.groupBy(F.coalesce(*rule_texts).alias("rule_text")).agg(
        F.count("*").alias("flow_count"), F.sum("is_malicious").alias("malicious_count")
    )
    return counts.selectExpr("*", "int(2 * malicious_count > flow_count) AS predicted")
