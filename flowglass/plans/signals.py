"""Per-label summary statistics (signals) and outlier detection."""

from pyspark.sql import DataFrame, SparkSession

from flowglass.operators import signals
from flowglass.operators.quality import quality_filter
from flowglass.operators.signals import (
    BYTE_RATE_MEASURES,
    PACKET_MEASURES,
    TRAFFIC_MEASURES,
    build_zero_filled_measures,
)
from flowglass.plans import sql
from flowglass.sources.tables import load_table

_QUALITY_FLOWS_SUBQUERY = f"""(
    SELECT flow_id, label, flow_duration::DOUBLE AS duration, {sql.zero_fill("flow_bytes_s")} AS bytes_s,
        total_fwd_packets AS fwd_packets, total_backward_packets AS bwd_packets,
        {sql.zero_fill("flow_packets_s")} AS packets_s
    FROM flows WHERE {sql.QUALITY_FLOW_PREDICATE})"""


def _load_quality_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_filter(load_table(spark, data_dir, "flows"))


def label_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label duration and byte-rate statistics over quality-filtered flows, rounded for reporting."""
    stats_df = signals.signals(
        _load_quality_flows(spark, data_dir),
        build_zero_filled_measures(TRAFFIC_MEASURES),
    )
    return signals.round_signals(stats_df, TRAFFIC_MEASURES)


LABEL_SIGNALS_SQL = f"""
SELECT label, count(*) AS flow_count, {sql.moments("duration", rounded=True)}, {sql.moments("bytes_s", rounded=True)}
FROM {_QUALITY_FLOWS_SUBQUERY} GROUP BY label
"""


def signal_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label signals, flagging labels whose maximum byte rate has a z-score above 3."""
    return signals.flag_outliers(label_signals(spark, data_dir))


SIGNAL_OUTLIERS_SQL = f"""
SELECT *, if(bytes_s_std > 0 AND (bytes_s_max - bytes_s_mean) / bytes_s_std > 3, 'YES', 'NO') AS outlier_flag
FROM ({LABEL_SIGNALS_SQL})
"""


def signals_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the label signals by mean byte rate, highest first."""
    return signals.rank_signals(label_signals(spark, data_dir)).orderBy("place")


SIGNALS_RANKED_SQL = f"""
SELECT *, row_number() OVER (ORDER BY bytes_s_mean DESC, label NULLS FIRST) AS place FROM ({LABEL_SIGNALS_SQL})
"""


def label_packet_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-label mean and standard deviation of packet counts and rate over quality-filtered flows."""
    stats_df = signals.signals(
        _load_quality_flows(spark, data_dir),
        build_zero_filled_measures(PACKET_MEASURES),
    )
    return stats_df.drop(
        *(f"{name}_{stat}" for name in PACKET_MEASURES for stat in ("min", "max"))
    )


LABEL_PACKET_SIGNALS_SQL = f"""
SELECT label, count(*) AS flow_count, avg(fwd_packets) AS fwd_packets_mean, stddev_pop(fwd_packets) AS fwd_packets_std,
    avg(bwd_packets) AS bwd_packets_mean, stddev_pop(bwd_packets) AS bwd_packets_std,
    avg(packets_s) AS packets_s_mean, stddev_pop(packets_s) AS packets_s_std
FROM {_QUALITY_FLOWS_SUBQUERY} GROUP BY label
"""


def outlier_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flows whose byte rate is more than three standard deviations above their label's mean."""
    rates = _load_quality_flows(spark, data_dir).withColumns(
        build_zero_filled_measures(BYTE_RATE_MEASURES)
    )
    return signals.find_outlier_rows(
        rates.select("flow_id", "label", "bytes_s"), "bytes_s"
    )


OUTLIER_FLOWS_SQL = f"""
SELECT flow_id, label, bytes_s,
    (bytes_s - avg(bytes_s) OVER peers) / nullif(stddev_pop(bytes_s) OVER peers, 0) AS z_score
FROM {_QUALITY_FLOWS_SUBQUERY} WINDOW peers AS (PARTITION BY label) QUALIFY z_score > 3 + 1e-9
"""


def clipped_label_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each label's baseline byte rate by sigma-clipping high outliers for up to ten iterations."""
    rates = load_table(spark, data_dir, "flows").selectExpr(
        "flow_id", "label", "flow_bytes_s AS bytes_s"
    )
    return signals.compute_sigma_clipped_signals(rates, "bytes_s").selectExpr(
        "label",
        "flow_count",
        "kept_count",
        "clips AS rounds",
        "bytes_s_mean",
        "bytes_s_std",
        "bytes_s_max",
    )


CLIPPED_LABEL_SIGNALS_SQL = """
WITH RECURSIVE clipped AS (
    SELECT label, flow_bytes_s AS rate, 0 AS step FROM flows WHERE isfinite(flow_bytes_s)
    UNION ALL
    SELECT label, rate, step + 1 FROM clipped WHERE step < 10 WINDOW peers AS (PARTITION BY label)
    QUALIFY rate = min(rate) OVER peers OR rate <= avg(rate) OVER peers + 3.000000001 * stddev_pop(rate) OVER peers),
steps AS (
    SELECT label, step, count(*) AS kept, avg(rate) AS mean, stddev_pop(rate) AS deviation, max(rate) AS highest
    FROM clipped GROUP BY ALL)
SELECT label, max(kept) AS flow_count, min(kept) AS kept_count, (count(DISTINCT kept) - 1)::INTEGER AS rounds,
    arg_max(mean, step) AS bytes_s_mean, arg_max(deviation, step) AS bytes_s_std, arg_max(highest, step) AS bytes_s_max
FROM steps GROUP BY label
"""
