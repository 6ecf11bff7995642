"""Profiles of flow byte ratios and service code structure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.functions import text
from flowglass.jobs.signal_discovery import write_ratio_report
from flowglass.operators import codes, ratios
from flowglass.sources.tables import load_table
from flowglass.workspace import materialize, new_scratch_path

_RATIO_BUCKET_EXPR = "CASE WHEN ratio = 0 THEN 'ZERO' WHEN ratio < 0.5 THEN 'LO' WHEN ratio < 2 THEN 'MID' ELSE 'HI' END"
_FLOW_RATIOS_SUBQUERY = f"""(
    SELECT *, coalesce(total_length_of_fwd_packets, 0) / coalesce(nullif(total_length_of_bwd_packets, 0), 1) AS ratio,
        {_RATIO_BUCKET_EXPR} AS bucket
    FROM flows)"""
_SERVICE_CODES_SUBQUERY = """(
    SELECT record_id, coalesce(service, '') AS code, CASE WHEN length(code) = 0 THEN 'EMPTY' WHEN length(code) < 5
        THEN 'SHORT' WHEN length(code) <= 10 THEN 'MEDIUM' ELSE 'LONG' END AS bucket
    FROM service_records)"""


def _build_lowercase_sql(expr: str) -> str:
    """Build a lowercase expression that handles the two Unicode special cases DuckDB's per-character ``lower`` misses."""
    final_sigma_expr = rf"regexp_replace({expr}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma_expr}, 'İ', 'i' || chr(775)))"


def _load_flow_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratios.with_ratio(load_table(spark, data_dir, "flows"))


def _load_service_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return codes.count_codes(load_table(spark, data_dir, "service_records"), "service")


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flow's ratio of forward to backward bytes, treating a zero denominator as 1."""
    return _load_flow_ratios(spark, data_dir).select("flow_id", "ratio")


SAFE_RATIO_SQL = f"SELECT flow_id, ratio FROM {_FLOW_RATIOS_SUBQUERY}"


def ratio_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each flow's byte ratio as ZERO, LO, MID or HI."""
    return _load_flow_ratios(spark, data_dir).select("flow_id", "bucket")


RATIO_BUCKET_SQL = f"SELECT flow_id, bucket FROM {_FLOW_RATIOS_SUBQUERY}"


def ratio_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows by forward-to-backward byte ratio bucket."""
    return ratios.count_by_bucket(_load_flow_ratios(spark, data_dir))


RATIO_BUCKET_COUNTS_SQL = f"SELECT bucket, count(*) AS flow_count FROM {_FLOW_RATIOS_SUBQUERY} GROUP BY bucket"


def ratio_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize byte ratios by forward packet count and write the summary as a text report."""
    profile = ratios.build_ratio_profile(
        _load_flow_ratios(spark, data_dir), "total_fwd_packets"
    )
    summary = materialize(profile.drop(*ratios.BUCKET_COLUMNS.values()))
    write_ratio_report(
        summary,
        "total_fwd_packets",
        f"{output or new_scratch_path(spark, 'ratios')}/ratio_summary",
    )
    return summary


RATIO_SUMMARY_SQL = f"""
SELECT total_fwd_packets, count(*) AS flow_count, avg(ratio) AS ratio_mean, min(ratio) AS ratio_min,
    max(ratio) AS ratio_max
FROM {_FLOW_RATIOS_SUBQUERY} GROUP BY total_fwd_packets
"""


def service_family_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize byte ratios by service family (the lowercased code prefix), deduplicating redelivered records."""
    records = ratios.with_ratio(
        load_table(spark, data_dir, "service_records"), "src_bytes", "dst_bytes"
    )
    family = text.lower_case(text.prefix(text.as_text(F.col("service")))).alias(
        "family"
    )
    profile = ratios.build_ratio_profile(
        records.select("record_id", family, "ratio", "bucket").distinct(), "family"
    )
    return profile.selectExpr(
        "family",
        "flow_count AS record_count",
        "ratio_mean",
        *ratios.BUCKET_COLUMNS.values(),
    )


SERVICE_FAMILY_RATIOS_SQL = f"""
SELECT {_build_lowercase_sql("split_part(coalesce(service, ''), '-', 1)")} AS family, count(*) AS record_count,
    avg(ratio) AS ratio_mean,
    count(*) FILTER (bucket = 'ZERO') AS zero_count, count(*) FILTER (bucket = 'LO') AS lo_count,
    count(*) FILTER (bucket = 'MID') AS mid_count, count(*) FILTER (bucket = 'HI') AS hi_count
FROM (
    SELECT DISTINCT record_id, service, coalesce(src_bytes, 0) / coalesce(nullif(dst_bytes, 0), 1) AS ratio,
        {_RATIO_BUCKET_EXPR} AS bucket
    FROM service_records)
GROUP BY ALL
"""


def service_affix_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count service code prefixes and suffixes, keeping those that occur in more than five records."""
    return codes.find_common_affixes(_load_service_code_counts(spark, data_dir))


SERVICE_AFFIX_FREQUENCY_SQL = f"""
SELECT affix_kind, affix, count(*) AS record_count
FROM (
    SELECT unnest(['prefix', 'suffix']) AS affix_kind,
        unnest([string_split(code, '-')[1], string_split(code, '-')[-1]]) AS affix
    FROM {_SERVICE_CODES_SUBQUERY})
GROUP BY ALL HAVING record_count > 5
"""


def prefix_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of common service code prefixes (the text before the first hyphen)."""
    return (
        service_affix_frequency(spark, data_dir)
        .filter("affix_kind = 'prefix'")
        .drop("affix_kind")
    )


PREFIX_FREQUENCY_SQL = f"SELECT affix, record_count FROM ({SERVICE_AFFIX_FREQUENCY_SQL}) WHERE affix_kind = 'prefix'"


def suffix_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of common service code suffixes (the text after the last hyphen)."""
    return (
        service_affix_frequency(spark, data_dir)
        .filter("affix_kind = 'suffix'")
        .drop("affix_kind")
    )


SUFFIX_FREQUENCY_SQL = f"SELECT affix, record_count FROM ({SERVICE_AFFIX_FREQUENCY_SQL}) WHERE affix_kind = 'suffix'"


def service_case_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case-insensitive duplicate service codes as candidates for merging."""
    return codes.find_case_duplicates(
        _load_service_code_counts(spark, data_dir)
    ).withColumnRenamed("code_lower", "service_lower")


SERVICE_CASE_DUPLICATES_SQL = f"""
SELECT {_build_lowercase_sql("code")} AS service_lower, count(*) AS record_count, count(DISTINCT code) AS spellings
FROM {_SERVICE_CODES_SUBQUERY} GROUP BY ALL HAVING record_count > 1
"""


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case-insensitive duplicate flow labels and count the case variants of each."""
    return codes.find_case_duplicates(
        codes.count_codes(load_table(spark, data_dir, "flows"), "label")
    )


DUPLICATE_CLUSTERS_SQL = f"""
SELECT {_build_lowercase_sql("code")} AS code_lower, count(*) AS record_count, count(DISTINCT code) AS spellings
FROM (SELECT coalesce(label, '') AS code FROM flows) GROUP BY ALL HAVING record_count > 1
"""


def length_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each connection record's service code by length as EMPTY, SHORT, MEDIUM or LONG."""
    records = load_table(spark, data_dir, "service_records")
    return records.select(
        "record_id", text.length_bucket(F.col("service")).alias("bucket")
    )


LENGTH_BUCKET_SQL = f"SELECT record_id, bucket FROM {_SERVICE_CODES_SUBQUERY}"


def service_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count service codes by length bucket to detect empty and overly long values."""
    return codes.compute_length_distribution(_load_service_code_counts(spark, data_dir))


SERVICE_LENGTH_DISTRIBUTION_SQL = f"SELECT bucket, count(*) AS record_count FROM {_SERVICE_CODES_SUBQUERY} GROUP BY bucket"


def length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flow labels by length bucket."""
    return codes.compute_length_distribution(
        codes.count_codes(load_table(spark, data_dir, "flows"), "label")
    )


LENGTH_DISTRIBUTION_SQL = """
SELECT CASE WHEN length(label) > 10 THEN 'LONG' WHEN length(label) > 4 THEN 'MEDIUM' WHEN length(label) > 0 THEN 'SHORT'
    ELSE 'EMPTY' END AS bucket, count(*) AS record_count
FROM flows GROUP BY bucket
"""
