"""Correlation matrix and principal component analysis (PCA) of the measures.

Each task aggregates its rows into a co-moment matrix with NumPy, and the partial results are then merged.
Their size depends only on the number of measures.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowglass.functions.wide import array_of
from flowglass.schema import MEASURE_COLUMNS

NUM_MERGE_TASKS = 64


class CorrelationResult(NamedTuple):
    """A Pearson correlation ``matrix`` over ``rows`` rows. The entries of a constant measure are NaN."""

    rows: int
    matrix: np.ndarray


def compute_correlations(
    df: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> CorrelationResult:
    """Compute Pearson correlations in a single pass, using only rows where all measures are non-null and finite."""
    num_measures = len(measures)
    schema = "rows bigint, mean array<double>, scatter array<double>"

    # The task functions are nested so that they are pickled by value and executors need not import this package.
    def merge_partials(partials: Iterable[tuple]) -> tuple:
        def merge_pair(left: tuple, right: tuple) -> tuple:
            (left_count, left_mean, left_scatter), (
                right_count,
                right_mean,
                right_scatter,
            ) = (left, right)
            weight = right_count / (left_count + right_count)
            delta = np.asarray(right_mean) - left_mean
            correction = np.outer(delta, delta).ravel() * (left_count * weight)
            return (
                left_count + right_count,
                left_mean + delta * weight,
                left_scatter + right_scatter + correction,
            )

        return reduce(
            merge_pair,
            (stats for stats in partials if stats[0]),
            (0, np.zeros(num_measures), np.zeros(num_measures * num_measures)),
        )

    def to_record_batch(
        row_count: int, mean: np.ndarray, scatter: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"rows": [row_count], "mean": [mean], "scatter": [scatter]}
        )

    def compute_batch_stats(batch: pa.RecordBatch) -> tuple:
        values = (
            batch.column(0)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, num_measures)
        )
        values = values[np.isfinite(values).all(axis=1)]
        if not len(values):
            return (0,)
        # Averaging offsets from the first row keeps a constant measure's mean exact, so its scatter is exactly 0.
        mean = values[0] + (values - values[0]).mean(axis=0)
        centred = values - mean
        return len(values), mean, (centred.T @ centred).ravel()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(*merge_partials(map(compute_batch_stats, batches)))

    def aggregate_partials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for batch in batches
        )
        yield to_record_batch(
            *merge_partials(stats for batch in columns for stats in zip(*batch))
        )

    partials = df.select(array_of(measures).alias("values")).mapInArrow(
        aggregate_partition, schema
    )
    merged_partials = (
        partials.hint("rebalance")
        .coalesce(NUM_MERGE_TASKS)
        .mapInArrow(aggregate_partials, schema)
    )
    row_count, _, scatter = merge_partials(merged_partials.collect())
    scatter = scatter.reshape(num_measures, num_measures)
    norms = np.sqrt(np.where(scatter.diagonal() > 0, scatter.diagonal(), np.nan))
    return CorrelationResult(
        row_count, np.clip(scatter / np.outer(norms, norms), -1.0, 1.0)
    )


def compute_correlation_matrix(
    df: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Return one row per pair of measures with their ``correlation``, which is null if either is constant."""
    row_count, matrix = compute_correlations(df, measures)
    row_indices, col_indices = np.triu_indices(len(measures), k=1)
    names = np.array(measures)
    columns = {
        "measure_a": names[row_indices],
        "measure_b": names[col_indices],
        "flow_count": np.full(len(row_indices), row_count),
        "correlation": pa.array(matrix[row_indices, col_indices], from_pandas=True),
    }
    return df.sparkSession.createDataFrame(pa.table(columns))


def compute_principal_components(
    df: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS, num_components: int = 5
) -> DataFrame:
    """Return the correlation matrix's leading eigenvectors, one ``loading`` per component and non-constant measure.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    matrix = compute_correlations(df, measures).matrix
    has_variance = ~np.isnan(matrix.diagonal())
    names = np.array(measures)[has_variance]
    eigenvalues, eigenvectors = np.linalg.eigh(
        matrix[np.ix_(has_variance, has_variance)]
    )
    eigenvalues, eigenvectors = (
        eigenvalues[::-1][:num_components],
        eigenvectors.T[::-1][:num_components],
    )
    columns = {
        "component": np.repeat(
            np.arange(1, len(eigenvectors) + 1, dtype=np.int32), len(names)
        ),
        "measure_name": np.tile(names, len(eigenvectors)),
        "variance_share": np.repeat(eigenvalues, len(names)) / len(names),
        "loading": np.ravel(
            [vector * np.sign(max(vector, key=abs)) for vector in eigenvectors]
        ),
    }
    return df.sparkSession.createDataFrame(pa.table(columns))
