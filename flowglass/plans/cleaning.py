"""Queries that clean and filter raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.functions.text import TAB
from flowglass.jobs.signal_discovery import publish_frequencies
from flowglass.operators import lines
from flowglass.operators.quality import filter_lines_by_rules
from flowglass.plans import sql
from flowglass.sources.lines import (
    get_first_header,
    write_compacted,
    write_lines,
    write_per_file,
)
from flowglass.sources.tables import load_table
from flowglass.workspace import new_scratch_path, run_concurrently

_STRIP_CR_EXPR = "replace(line_text, chr(13), '')"
_COLLAPSE_WHITESPACE_EXPR = f"""regexp_replace(regexp_replace({_STRIP_CR_EXPR}, '^{sql.WHITESPACE_PATTERN}+|{sql.WHITESPACE_PATTERN}+$', '', 'g'),
    '{sql.WHITESPACE_PATTERN}{{2,}}', chr(9), 'g')"""
_NOT_PORT_ZERO_PREDICATE = (
    f"line_no <> 1 AND NOT regexp_matches(line_text, '^{sql.WHITESPACE_PATTERN}*0,')"
)


def clean_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Collapse the whitespace in every TSV line and report its field count before and after."""
    output = output or new_scratch_path(spark, "cleaned-lines")
    raw_lines = load_table(spark, data_dir, "flow_tsv_lines")
    cleaned = lines.clean_lines(raw_lines)
    preview_lines = lines.preview_cleaned_lines(raw_lines)
    run_concurrently(
        spark,
        lambda: write_per_file(
            cleaned.withColumn("line_text", F.col("cleaned_text")), f"{output}/cleaned"
        ),
        lambda: write_lines(
            preview_lines.select("line_text"), f"{output}/sample_before"
        ),
        lambda: write_lines(
            preview_lines.select("cleaned_text"), f"{output}/sample_after"
        ),
    )
    return cleaned.select("line_id", "cleaned_text", "fields_before", "fields_after")


CLEAN_LINES_SQL = f"""
SELECT line_id, {_COLLAPSE_WHITESPACE_EXPR} AS cleaned_text, len(string_split(line_text, chr(9)))::INTEGER AS fields_before,
    len(string_split(cleaned_text, chr(9)))::INTEGER AS fields_after
FROM flow_tsv_lines
"""


def clean_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five TSV lines before and after cleaning."""
    return lines.preview_cleaned_lines(load_table(spark, data_dir, "flow_tsv_lines"))


CLEAN_BEFORE_AFTER_SQL = f"SELECT *, {_COLLAPSE_WHITESPACE_EXPR} AS cleaned_text FROM flow_tsv_lines ORDER BY file_id, line_no LIMIT 5"


def clean_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Trim and normalize the whitespace in every TSV field, preserving column alignment."""
    cleaned = lines.clean_fields(load_table(spark, data_dir, "flow_tsv_lines"))
    path = f"{output or new_scratch_path(spark, 'cleaned-fields')}/cleaned"
    write_compacted(cleaned.withColumn("line_text", F.col("cleaned_text")), path, TAB)
    return cleaned.select("line_id", "cleaned_text", "changed_fields")


CLEAN_FIELDS_SQL = f"""
SELECT line_id, array_to_string(list_transform(f, lambda v: {sql.normalize_whitespace("v")}), chr(9)) AS cleaned_text,
    len(list_filter(f, lambda v: v <> {sql.normalize_whitespace("v")}))::INTEGER AS changed_fields
FROM (SELECT line_id, string_split({_STRIP_CR_EXPR}, chr(9)) AS f FROM flow_tsv_lines)
"""


def cleaned_frequency_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return ranked flow counts per label and per port after cleaning the TSV fields."""
    ports_and_labels = lines.extract_ports_and_labels(
        lines.get_non_blank_data_lines(load_table(spark, data_dir, "flow_tsv_lines"))
    )
    return publish_frequencies(
        ports_and_labels, output or new_scratch_path(spark, "frequencies")
    )


CLEANED_FREQUENCY_TABLES_SQL = f"""
SELECT report, field_value, count(*) AS flow_count,
    row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, field_value) AS place
FROM (
    SELECT unnest(['port', 'label']) AS report, unnest([{sql.normalize_whitespace("f[1]")}, {sql.normalize_whitespace("f[-1]")}]) AS field_value
    FROM (SELECT string_split({_STRIP_CR_EXPR}, chr(9)) AS f FROM flow_tsv_lines WHERE {sql.NON_BLANK_DATA_LINE_PREDICATE}))
GROUP BY report, field_value
"""


def quality_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the raw TSV lines that have all required fields, in-range values and no test traffic marker."""
    raw_lines = load_table(spark, data_dir, "flow_tsv_lines")
    valid_lines = filter_lines_by_rules(lines.get_data_lines(raw_lines))
    write_lines(
        valid_lines.select("line_text"),
        f"{output or new_scratch_path(spark, 'quality')}/filtered",
        get_first_header(raw_lines, TAB),
    )
    return valid_lines.select("line_id", "file_id", "line_text")


QUALITY_FILTER_SQL = (
    f"SELECT line_id, file_id, line_text FROM {sql.QUALITY_TSV_LINES_SUBQUERY}"
)


def lines_without_port_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw CSV lines whose destination port is not 0, flagging each file's first five as its preview."""
    filtered_lines = lines.drop_port_zero_lines(
        lines.get_data_lines(load_table(spark, data_dir, "flow_csv_lines"))
    )
    return lines.flag_preview_lines(filtered_lines).drop("line_no")


LINES_WITHOUT_PORT_ZERO_SQL = f"""
SELECT line_id, file_id, line_text, row_number() OVER (PARTITION BY file_id ORDER BY line_no) <= 5 AS in_preview
FROM flow_csv_lines WHERE {_NOT_PORT_ZERO_PREDICATE}
"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five CSV data lines whose destination port is not 0."""
    return lines.preview(
        lines.drop_port_zero_lines(
            lines.get_data_lines(load_table(spark, data_dir, "flow_csv_lines"))
        )
    )


PREVIEW_SQL = f"SELECT * FROM flow_csv_lines WHERE {_NOT_PORT_ZERO_PREDICATE} ORDER BY file_id, line_no LIMIT 5"
