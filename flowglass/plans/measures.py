"""Summary statistics, class separation and correlations for all 78 measures."""

from pyspark.sql import DataFrame, SparkSession

from flowglass.operators import correlations, measures
from flowglass.operators.quality import (
    flag_malicious,
    filter_labelled_flows,
    filter_valid_flows,
)
from flowglass.plans import sql
from flowglass.schema import MEASURE_COLUMNS
from flowglass.sources.tables import load_table


def all_measure_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and an outlier score for each label and measure."""
    return measures.compute_measure_signals(
        load_table(spark, data_dir, "flows", spread=True)
    )


ALL_MEASURE_SIGNALS_SQL = f"""
SELECT label, measure_name, count(value) AS value_count, {sql.moments("value")},
    if(value_min < value_max, (value_max - value_mean) / value_std, NULL) AS peak_z
FROM {sql.MEASURE_VALUES_SUBQUERY} GROUP BY label, measure_name
"""


def measure_class_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's correlation with the malicious flag over the valid flows."""
    return measures.compute_class_correlations(
        flag_malicious(
            filter_valid_flows(load_table(spark, data_dir, "flows", spread=True))
        )
    )


MEASURE_CLASS_CORRELATION_SQL = f"""
SELECT measure_name, count(value) AS flow_count, nullif(corr(value, {sql.IS_MALICIOUS_EXPR}), 'NaN') AS correlation
FROM (SELECT unnest({list(MEASURE_COLUMNS)}) AS measure_name)
LEFT JOIN (FROM {sql.MEASURE_VALUES_SUBQUERY} WHERE {sql.VALID_FLOW_PREDICATE}) USING (measure_name)
GROUP BY measure_name
"""


def measure_class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's ROC AUC for malicious versus benign flows, a metric that is robust to outliers."""
    return measures.compute_class_separation(
        filter_labelled_flows(load_table(spark, data_dir, "flows", spread=True))
    )


MEASURE_CLASS_SEPARATION_SQL = f"""
WITH ranked AS (
    SELECT measure_name, label <> 'BENIGN' AS malicious, rank() OVER (PARTITION BY measure_name ORDER BY value)
        + (count(*) OVER (PARTITION BY measure_name, value) - 1) / 2 AS mid_rank
    FROM {sql.MEASURE_VALUES_SUBQUERY} WHERE label IS NOT NULL AND value IS NOT NULL)
SELECT measure_name, count(*) FILTER (NOT malicious) AS benign_count, count(*) FILTER (malicious) AS malicious_count,
    (sum(mid_rank) FILTER (malicious) - malicious_count * (malicious_count + 1) / 2)
        / nullif(benign_count * malicious_count, 0) AS auc
FROM (SELECT unnest({list(MEASURE_COLUMNS)}) AS measure_name) LEFT JOIN ranked USING (measure_name)
GROUP BY measure_name
"""


def measure_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures to identify redundant columns."""
    return correlations.compute_correlation_matrix(load_table(spark, data_dir, "flows"))


def measure_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five principal components and each measure's loadings."""
    return correlations.compute_principal_components(
        load_table(spark, data_dir, "flows")
    )
