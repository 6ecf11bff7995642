"""Approximate aggregations with known error bounds, computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from flowglass.operators import sketches
from flowglass.operators.clusters import build_edge_list
from flowglass.schema import FORWARD_BYTES
from flowglass.sources.tables import load_table, store_table
from flowglass.workspace import new_scratch_path


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to identify candidates for frequency tables."""
    return sketches.estimate_distinct_counts(
        load_table(spark, data_dir, "flows", spread=True)
    )


def approx_label_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration, byte-rate and packet-rate quantiles for each label."""
    flows = load_table(spark, data_dir, "flows")
    return sketches.estimate_quantiles(
        flows, ["flow_duration", "flow_bytes_s", "flow_packets_s"]
    )


def approx_cluster_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median forward payload of each duration cluster."""
    edges = build_edge_list(load_table(spark, data_dir, "flows"), keep=[FORWARD_BYTES])
    return sketches.estimate_cluster_medians(edges, FORWARD_BYTES)


def approx_heavy_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter durations that each account for at least 0.2% of the flows."""
    return sketches.find_heavy_hitters(
        load_table(spark, data_dir, "flows"), "flow_duration"
    )


APPROX_HEAVY_DURATIONS_SQL = """
SELECT flow_duration, count(*) AS count_estimate, (sum(count(*)) OVER ())::BIGINT AS total_flows
FROM flows WHERE flow_duration IS NOT NULL GROUP BY flow_duration QUALIFY 500 * count_estimate >= total_flows
"""


def approx_daily_distinct_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct counts of (port, packet count) pairs from stored sketches."""
    daily_sketches = sketches.daily_sketches(
        load_table(spark, data_dir, "flows"), ["destination_port", "total_fwd_packets"]
    )
    return sketches.estimate_running_distinct(
        store_table(
            daily_sketches,
            f"{output or new_scratch_path(spark, 'sketches')}/daily_sketches",
        )
    )
