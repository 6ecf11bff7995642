"""Streaming jobs that run until all available input is processed.

When rerun with the same ``output``, each job reads only the files added to its source table since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from flowglass.detection.first_day import save_first_day_detector
from flowglass.plans import sql
from flowglass.sources.lines import land_new_files, stream_data_lines
from flowglass.sources.tables import load_table, stream_table
from flowglass.streaming import incidents, records, summaries
from flowglass.workspace import new_scratch_path


def stream_csv_label_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count valid flows per label as CSV files arrive in a landing directory."""
    output = output or new_scratch_path(spark, "label-counts")
    landing_dir = land_new_files(
        load_table(spark, data_dir, "flow_csv_lines"), f"{output}/landing"
    )
    return summaries.label_counts(
        stream_data_lines(spark, landing_dir), output
    ).result()


STREAM_CSV_LABEL_COUNTS_SQL = f"""
SELECT label, count(*) AS flow_count, {sql.IS_MALICIOUS_EXPR} AS is_malicious FROM {sql.VALID_CSV_ROWS_SUBQUERY} GROUP BY label
"""


def stream_quality_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return the connection records that pass the quality rules, deduplicating redeliveries."""
    record_stream = stream_table(spark, data_dir, "service_records")
    valid_df = records.passing_records(
        record_stream, output or new_scratch_path(spark, "passing-records")
    ).result()
    return valid_df.select(
        "record_id", "logged_at", "service", "src_bytes", "dst_bytes", "label"
    )


STREAM_QUALITY_FILTER_SQL = """
SELECT DISTINCT record_id, logged_at, service, src_bytes, dst_bytes, label FROM service_records
WHERE protocol_type <> '' AND service <> '' AND flag <> '' AND duration BETWEEN 0 AND 1e6
    AND src_bytes BETWEEN 0 AND 1e8 AND dst_bytes BETWEEN 0 AND 1e8
    AND concat_ws(' ', protocol_type, service, flag, label) NOT ILIKE '%test%'
"""


def stream_label_signals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each label's byte-rate statistics and outlier flag as flows arrive."""
    flow_stream = stream_table(spark, data_dir, "flows")
    return summaries.label_signals(
        flow_stream, output or new_scratch_path(spark, "label-signals")
    ).result()


STREAM_LABEL_SIGNALS_SQL = f"""
SELECT label, count(*) AS flow_count, {sql.moments("bytes_s")},
    if(bytes_s_std > 0 AND (bytes_s_max - bytes_s_mean) / bytes_s_std > 3 + 1e-9, 'YES', 'NO') AS outlier_flag
FROM (SELECT label, {sql.zero_fill("flow_bytes_s")} AS bytes_s FROM flows WHERE {sql.QUALITY_FLOW_PREDICATE}) GROUP BY label
"""


def stream_thresholded_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit duration-to-label edges as soon as their duration reaches the minimum cluster size."""
    flow_stream = stream_table(spark, data_dir, "flows")
    return incidents.thresholded_edges(
        flow_stream, output or new_scratch_path(spark, "released-edges")
    ).result()


STREAM_THRESHOLDED_EDGES_SQL = (
    f"SELECT flow_id, entity, token FROM {sql.SIGNIFICANT_EDGES_SUBQUERY}"
)


def stream_attack_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute flow volume and malicious share in sliding ten-minute windows, updating them as late flows arrive."""
    flow_stream = stream_table(spark, data_dir, "flows")
    return summaries.attack_windows(
        flow_stream, output or new_scratch_path(spark, "attack-windows")
    ).result()


STREAM_ATTACK_WINDOWS_SQL = f"""
SELECT window_start, count(*) AS flow_count, sum({sql.IS_MALICIOUS_EXPR})::BIGINT AS malicious_count,
    avg({sql.IS_MALICIOUS_EXPR}) AS malicious_share
FROM (
    SELECT label, time_bucket(INTERVAL 5 MINUTE, captured_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM flows WHERE captured_at IS NOT NULL AND label IS NOT NULL)
GROUP BY window_start
"""


def stream_hourly_top_ports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the top ten ports by flow count for each capture hour."""
    flow_stream = stream_table(spark, data_dir, "flows")
    return summaries.hourly_top_ports(
        flow_stream, output or new_scratch_path(spark, "hourly-top-ports")
    ).result()


STREAM_HOURLY_TOP_PORTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, captured_at) AS hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, destination_port)::INTEGER AS port_rank,
    destination_port, count(*) AS flow_count
FROM flows WHERE captured_at IS NOT NULL AND destination_port BETWEEN 0 AND 65535
GROUP BY hour_start, destination_port QUALIFY port_rank <= 10
"""


def stream_attack_episodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize malicious flows into episodes by label and port, so that a burst is reported as one incident."""
    flow_stream = stream_table(spark, data_dir, "flows")
    return incidents.attack_episodes(
        flow_stream, output or new_scratch_path(spark, "attack-episodes")
    ).result()


STREAM_ATTACK_EPISODES_SQL = """
WITH instants AS (
    SELECT label, destination_port, captured_at, count(*) AS flows,
        epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER attack AS gap
    FROM flows WHERE captured_at IS NOT NULL AND destination_port IS NOT NULL AND label <> 'BENIGN'
    GROUP BY label, destination_port, captured_at
    WINDOW attack AS (PARTITION BY label, destination_port ORDER BY captured_at))
SELECT label, destination_port, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
    sum(flows)::BIGINT AS flow_count
FROM (
    SELECT *, count(*) FILTER (gap > 300e6) OVER (PARTITION BY label, destination_port ORDER BY captured_at) AS episode
    FROM instants)
GROUP BY label, destination_port, episode
"""


def stream_rate_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit alerts for incoming flows whose packet rate is well above the benign baseline for their port."""
    output = output or new_scratch_path(spark, "rate-alerts")
    incidents.store_rate_baseline(
        load_table(spark, data_dir, "flows"), f"{output}/baseline"
    )
    return incidents.rate_alerts(
        stream_table(spark, data_dir, "flows"), f"{output}/baseline", output
    ).result()


STREAM_RATE_ALERTS_SQL = """
WITH rated AS (FROM flows WHERE isfinite(flow_packets_s)),
baseline AS (
    SELECT destination_port, avg(flow_packets_s) AS mean, stddev_pop(flow_packets_s) AS deviation
    FROM rated WHERE label = 'BENIGN' GROUP BY destination_port HAVING min(flow_packets_s) < max(flow_packets_s))
SELECT flow_id, destination_port, flow_packets_s, (flow_packets_s - mean) / deviation AS z_score
FROM rated JOIN baseline USING (destination_port) WHERE z_score > 3 + 1e-9
"""


def stream_flow_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming flow with a detector trained on the first capture day."""
    output = output or new_scratch_path(spark, "flow-scores")
    save_first_day_detector(load_table(spark, data_dir, "flows"), f"{output}/model")
    return records.flow_scores(
        stream_table(spark, data_dir, "flows"), f"{output}/model", output
    ).result()
