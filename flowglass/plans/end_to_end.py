"""The four file-to-file jobs, run on files staged from the line tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.functions.statistics import MOMENTS
from flowglass.functions.text import TAB
from flowglass.jobs import (
    cluster_discovery,
    exploration,
    signal_discovery,
    traffic_summary,
)
from flowglass.plans import sql
from flowglass.sources.lines import stage_lines_as_files
from flowglass.sources.tables import load_table
from flowglass.workspace import new_scratch_path


def traffic_summary_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the union of label counts, top 20 ports, per-class duration statistics and duration-class correlation."""
    input_path = stage_lines_as_files(load_table(spark, data_dir, "flow_csv_lines"))
    summary = traffic_summary.run(
        spark, input_path, output or new_scratch_path(spark, "traffic-summary")
    )
    correlation = spark.range(1, numPartitions=1).withColumn(
        "correlation", F.lit(summary.correlation).cast("double")
    )

    def build_report(
        name: str, df: DataFrame, item_expr: str, *columns: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS report", f"string({item_expr}) AS item", *columns
        )

    reports = (
        build_report("freq_label", summary.freq_label, "label", "flow_count"),
        build_report(
            "top_ports",
            summary.top_ports,
            "destination_port",
            "flow_count",
            "port_rank",
        ),
        build_report(
            "flow_summary",
            summary.flow_summary,
            "is_malicious",
            *(f"duration_{moment}" for moment in MOMENTS),
        ),
        build_report("correlation", correlation, "'all'", "correlation"),
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), reports
    )


TRAFFIC_SUMMARY_JOB_SQL = f"""
WITH valid AS {sql.VALID_CSV_ROWS_SUBQUERY}
SELECT 'freq_label' AS report, label AS item, count(*) AS flow_count FROM valid GROUP BY label
UNION ALL BY NAME
SELECT 'top_ports' AS report, port::VARCHAR AS item, count(*) AS flow_count,
    row_number() OVER (ORDER BY count(*) DESC, port) AS port_rank
FROM valid GROUP BY port QUALIFY port_rank <= 20
UNION ALL BY NAME
SELECT 'flow_summary' AS report, {sql.IS_MALICIOUS_EXPR}::VARCHAR AS item, avg(duration) AS duration_mean,
    stddev_samp(duration) AS duration_std, min(duration) AS duration_min, max(duration) AS duration_max
FROM valid GROUP BY item
UNION ALL BY NAME
SELECT 'correlation' AS report, 'all' AS item, nullif(corr(duration, {sql.IS_MALICIOUS_EXPR}), 'NaN') AS correlation FROM valid
"""


def exploration_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return frequency tables of the raw ports and packet counts, and write a sample and small extracts."""
    input_path = stage_lines_as_files(
        load_table(spark, data_dir, "flow_csv_lines"), ordered=True
    )
    return exploration.run(
        spark, input_path, output or new_scratch_path(spark, "exploration")
    )


EXPLORATION_JOB_SQL = f"""
SELECT report, field_value, count(*) AS flow_count,
    row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, field_value DESC) AS place,
    printf('%7d %s', count(*), field_value) AS report_line
FROM (
    SELECT unnest(['dst_port', 'total_fwd_pkts', 'total_bwd_pkts']) AS report,
        unnest([f[1], coalesce(f[3], ''), coalesce(f[4], '')]) AS field_value
    FROM (SELECT {sql.split_csv_fields()} AS f FROM flow_csv_lines WHERE {sql.NON_BLANK_DATA_LINE_PREDICATE}))
GROUP BY report, field_value
"""


def cluster_discovery_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """For each significant duration in the CSV files, aggregate the forward payload of flows joined on label.

    An ``outcome_count`` that overflows bigint is returned as null; the written report keeps the full value.
    """
    input_path = stage_lines_as_files(load_table(spark, data_dir, "flow_csv_lines"))
    outcomes = cluster_discovery.run(
        spark, input_path, output or new_scratch_path(spark, "cluster-discovery")
    )
    return outcomes.withColumn(
        "outcome_count", F.col("outcome_count").try_cast("bigint")
    )


_CSV_EDGES_SUBQUERY = f"""(
    SELECT f[2] AS entity, f[79] AS token, {sql.parse_decimal("f[5]")} AS outcome
    FROM (SELECT {sql.split_csv_fields()} AS f FROM flow_csv_lines WHERE line_no <> 1) WHERE len(f) >= 79)"""
CLUSTER_DISCOVERY_JOB_SQL = sql.aggregate_joined_outcomes(
    _CSV_EDGES_SUBQUERY, count_type="BIGINT"
)


def signal_discovery_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute ranked per-label duration and byte-rate statistics, with outlier flags, from quality-filtered TSV lines."""
    input_path = stage_lines_as_files(
        load_table(spark, data_dir, "flow_tsv_lines"), TAB, ordered=True
    )
    return signal_discovery.run(
        spark, input_path, output or new_scratch_path(spark, "signal-discovery")
    )


SIGNAL_DISCOVERY_JOB_SQL = f"""
WITH numbers AS (
    SELECT f[-1] AS label,
        try_cast(regexp_extract(f[2], '^{sql.WHITESPACE_PATTERN}*({sql.NUMBER_PATTERN})', 1) AS DOUBLE) AS raw_duration,
        try_cast(regexp_extract(f[15], '^{sql.WHITESPACE_PATTERN}*({sql.NUMBER_PATTERN})', 1) AS DOUBLE) AS raw_rate,
        {sql.zero_fill("raw_duration")} AS duration, {sql.zero_fill("raw_rate")} AS bytes_s
    FROM {sql.QUALITY_TSV_LINES_SUBQUERY}),
signals AS (
    SELECT label, count(*) AS flow_count,
        {sql.moments("duration", rounded=True)}, {sql.moments("bytes_s", rounded=True)}
    FROM numbers GROUP BY label)
SELECT *, if(bytes_s_std > 0 AND (bytes_s_max - bytes_s_mean) / bytes_s_std > 3, 'YES', 'NO') AS outlier_flag,
    row_number() OVER (ORDER BY bytes_s_mean DESC, label) AS place
FROM signals
"""
