"""Comparisons of benign and malicious traffic by duration, payload, rate, TCP flags and port."""

from pyspark.sql import DataFrame, SparkSession

from flowglass.operators import ports, traffic
from flowglass.operators.quality import (
    flag_malicious,
    filter_labelled_flows,
    filter_valid_flows,
)
from flowglass.plans import sql
from flowglass.schema import TCP_FLAGS
from flowglass.sources.tables import load_table

_VALID_FLOWS_SUBQUERY = f"(SELECT *, {sql.IS_MALICIOUS_EXPR} AS is_malicious FROM flows WHERE {sql.VALID_FLOW_PREDICATE})"
_DURATION_SUMMARY_EXPRS = """count(*) AS flow_count, avg(flow_duration) AS duration_mean,
    stddev_samp(flow_duration) AS duration_std,
    min(flow_duration) AS duration_min, max(flow_duration) AS duration_max"""


def _load_validated_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_malicious(filter_valid_flows(load_table(spark, data_dir, "flows")))


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow duration statistics for benign and malicious traffic."""
    return traffic.class_summary(_load_validated_flows(spark, data_dir))


CLASS_SUMMARY_SQL = f"SELECT is_malicious, {_DURATION_SUMMARY_EXPRS} FROM {_VALID_FLOWS_SUBQUERY} GROUP BY is_malicious"


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between flow duration and ``is_malicious``."""
    return traffic.correlation(
        _load_validated_flows(spark, data_dir), "flow_duration", "is_malicious"
    )


LABEL_CORRELATION_SQL = f"SELECT nullif(corr(flow_duration, is_malicious), 'NaN') AS correlation FROM {_VALID_FLOWS_SUBQUERY}"


def traffic_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up duration statistics by class, day and sensor, with subtotals at each level."""
    return traffic.compute_duration_subtotals(
        _load_validated_flows(spark, data_dir),
        load_table(spark, data_dir, "capture_files"),
    )


TRAFFIC_SUBTOTALS_SQL = f"""
SELECT (3 - bit_count(grouping(is_malicious, capture_day, sensor)))::INTEGER AS detail_level,
    is_malicious, capture_day, sensor, {_DURATION_SUMMARY_EXPRS}
FROM (SELECT *, {sql.CAPTURE_DAY_EXPR} AS capture_day FROM {_VALID_FLOWS_SUBQUERY} LEFT JOIN capture_files USING (file_id))
GROUP BY ROLLUP (is_malicious, capture_day, sensor) HAVING count(*) > 0
"""


def duration_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detection and false alarm rates for alerting on flows at or above each duration threshold."""
    return traffic.sweep_thresholds(_load_validated_flows(spark, data_dir))


DURATION_THRESHOLD_SWEEP_SQL = f"""
SELECT DISTINCT flow_duration AS threshold, (sum(is_malicious) OVER longer)::BIGINT AS malicious_flagged,
    (sum(1 - is_malicious) OVER longer)::BIGINT AS benign_flagged,
    malicious_flagged / nullif(sum(is_malicious) OVER (), 0) AS detection_rate,
    benign_flagged / nullif(sum(1 - is_malicious) OVER (), 0) AS false_alarm_rate
FROM {_VALID_FLOWS_SUBQUERY} WINDOW longer AS (ORDER BY flow_duration DESC)
"""


def duration_payload_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median forward payload per class and order-of-magnitude duration bucket."""
    return traffic.aggregate_payload_by_duration(
        filter_labelled_flows(load_table(spark, data_dir, "flows"))
    )


DURATION_PAYLOAD_TREND_SQL = f"""
SELECT {sql.IS_MALICIOUS_EXPR} AS is_malicious,
    if(flow_duration = 0, '0', rpad('1', length(flow_duration::VARCHAR)::INTEGER, '0'))::BIGINT AS duration_from,
    count(*) AS flow_count, avg(total_length_of_fwd_packets) AS payload_mean,
    median(total_length_of_fwd_packets::DOUBLE) AS payload_median
FROM flows WHERE label IS NOT NULL AND flow_duration >= 0 AND total_length_of_fwd_packets >= 0 GROUP BY ALL
"""


def payload_duration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of forward payload on duration for each label."""
    return traffic.fit_payload_regression(load_table(spark, data_dir, "flows"))


PAYLOAD_DURATION_REGRESSION_SQL = """
SELECT label, count(*) AS flow_count, if(min(x) < max(x), 1e6 * regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (SELECT label, flow_duration AS x, total_length_of_fwd_packets AS y FROM flows)
WHERE x >= 0 AND y >= 0 GROUP BY label
"""


def packet_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a packet rate histogram for each class, bucketed by order of magnitude."""
    return traffic.compute_rate_histogram(
        filter_labelled_flows(load_table(spark, data_dir, "flows"))
    )


PACKET_RATE_HISTOGRAM_SQL = f"""
SELECT {sql.IS_MALICIOUS_EXPR} AS is_malicious,
    CASE WHEN rate IS NULL THEN 'missing' WHEN NOT isfinite(rate) THEN 'not_finite' WHEN rate < 0 THEN 'negative'
        WHEN rate < 1 THEN 'below_1' ELSE '1e' || (length(printf('%.0f', floor(rate))) - 1) END AS rate_band,
    count(*) AS flow_count, count(*) / sum(count(*)) OVER (PARTITION BY is_malicious) AS class_share
FROM (SELECT label, flow_packets_s AS rate FROM flows) WHERE label IS NOT NULL GROUP BY is_malicious, rate_band
"""


def tcp_flag_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and lift of each TCP flag combination per label."""
    return traffic.count_tcp_flag_patterns(load_table(spark, data_dir, "flows"))


TCP_FLAG_PATTERNS_SQL = f"""
SELECT *, flow_count / sum(flow_count) OVER (PARTITION BY label) AS label_share,
    label_share * sum(flow_count) OVER () / sum(flow_count) OVER (PARTITION BY flag_pattern) AS lift
FROM (
    SELECT label, {" || ".join(f"coalesce(({flag} > 0)::INTEGER::VARCHAR, '?')" for flag in TCP_FLAGS)} AS flag_pattern,
        count(*) AS flow_count
    FROM flows GROUP BY ALL)
"""


def top_ports_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 ports by valid flow count."""
    return ports.get_top_ports(_load_validated_flows(spark, data_dir))


TOP_PORTS_RANKED_SQL = f"""
SELECT destination_port, count(*) AS flow_count,
    dense_rank() OVER (ORDER BY count(*) DESC, destination_port) AS port_rank
FROM {_VALID_FLOWS_SUBQUERY} GROUP BY destination_port QUALIFY port_rank <= 20
"""


def top_ports_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 ports by flow count for each label, to show which ports each attack targets."""
    return ports.top_ports_per_label(_load_validated_flows(spark, data_dir))


TOP_PORTS_PER_LABEL_SQL = f"""
SELECT label, destination_port, count(*) AS flow_count,
    row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, destination_port)::INTEGER AS port_rank,
    count(*) / sum(count(*)) OVER (PARTITION BY label) AS label_share
FROM {_VALID_FLOWS_SUBQUERY} GROUP BY label, destination_port QUALIFY port_rank <= 20
"""


def port_attack_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each port's share of malicious traffic and its most frequent attack label."""
    return ports.build_attack_profile(_load_validated_flows(spark, data_dir))


PORT_ATTACK_PROFILE_SQL = f"""
SELECT destination_port, count(*) AS flow_count, sum(is_malicious)::BIGINT AS malicious_count,
    avg(is_malicious) AS malicious_share, count(DISTINCT label) FILTER (is_malicious = 1) AS attack_labels,
    first(label ORDER BY label_flows DESC, label) FILTER (is_malicious = 1) AS top_attack,
    avg(flow_duration) AS duration_mean
FROM (SELECT *, count(*) OVER (PARTITION BY destination_port, label) AS label_flows FROM {_VALID_FLOWS_SUBQUERY})
GROUP BY destination_port
"""


def daily_port_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's top 20 ports with the previous capture day and flag those new to the top 20."""
    return ports.compare_daily_top_ports(load_table(spark, data_dir, "flows"))


DAILY_PORT_SHIFT_SQL = f"""
WITH ranked AS (
    SELECT {sql.CAPTURE_DAY_EXPR} AS capture_day, destination_port, count(*) AS flow_count,
        row_number() OVER (PARTITION BY capture_day ORDER BY count(*) DESC, destination_port)::INTEGER AS port_rank,
        dense_rank() OVER (ORDER BY capture_day) AS day_no
    FROM flows WHERE captured_at IS NOT NULL AND destination_port BETWEEN 0 AND 65535
    GROUP BY capture_day, destination_port)
SELECT today.* EXCLUDE (day_no), earlier.port_rank AS previous_rank,
    if(today.day_no > 1, coalesce(earlier.flow_count, 0), NULL) AS previous_count,
    if(today.day_no > 1, (earlier.port_rank <= 20) IS NOT TRUE, NULL) AS is_new
FROM ranked today LEFT JOIN ranked earlier
    ON earlier.day_no = today.day_no - 1 AND earlier.destination_port = today.destination_port
WHERE today.port_rank <= 20
"""
