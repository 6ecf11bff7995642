"""File ingestion: header normalization, type inference, format conversion, delivery checks and incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.jobs import loading
from flowglass.jobs.daily_signals import DailySignalsTable
from flowglass.jobs.deliveries import DeliveredFlowsTable
from flowglass.operators import ingest
from flowglass.operators.lines import convert_to_tsv, drop_repeated_headers
from flowglass.plans import sql
from flowglass.schema import MEASURE_TYPES, MEASURE_COLUMNS
from flowglass.sources.lines import (
    read_data_lines,
    stage_lines_as_files,
    write_per_file,
)
from flowglass.sources.tables import load_table
from flowglass.workspace import new_scratch_path

_FLOAT_PATTERN = f"' *({sql.NUMBER_PATTERN}|NaN|Infinity|-Infinity) *'"
_HEADER_FIELDS_EXPR = sql.split_csv_fields(
    rf"regexp_replace({sql.LINE_TEXT_EXPR}, '^\x{{FEFF}}', '')"
)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type of each CSV column and count its values by type."""
    input_path = stage_lines_as_files(
        drop_repeated_headers(
            load_table(spark, data_dir, "flow_csv_lines", spread=True)
        )
    )
    return ingest.infer_column_types(read_data_lines(spark, input_path))


CSV_TYPE_INFERENCE_SQL = f"""
WITH lines AS (SELECT file_id, line_no, {sql.LINE_TEXT_EXPR} AS line FROM flow_csv_lines),
complete AS (
    SELECT {sql.split_csv_fields("line")} AS f
    FROM lines ANTI JOIN (FROM lines WHERE line_no = 1) USING (file_id, line) WHERE len(f) = 79),
kinds AS (
    SELECT field_position, CASE WHEN trim(value, ' ') = '' THEN 'empty' WHEN {sql.parse_integer("value")} IS NOT NULL
        THEN 'integer' WHEN regexp_full_match(value, {_FLOAT_PATTERN}) THEN 'float' ELSE 'text' END AS kind
    FROM (SELECT unnest(range(1, 80)) AS field_position, unnest(f) AS value FROM complete)
    UNION ALL SELECT range, NULL FROM range(1, 80)),
counts AS (
    SELECT field_position::INTEGER AS field_position,
        count(*) FILTER (kind = 'empty') AS empty_values, count(*) FILTER (kind = 'integer') AS integer_values,
        count(*) FILTER (kind = 'float') AS float_values, count(*) FILTER (kind = 'text') AS text_values
    FROM kinds GROUP BY ALL)
SELECT field_position, CASE WHEN text_values > 0 OR integer_values + float_values = 0 THEN 'string'
    WHEN float_values > 0 THEN 'double' ELSE 'bigint' END AS inferred_type, * EXCLUDE (field_position)
FROM counts
"""


def header_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each CSV file's raw header names to normalized, unique column names."""
    return ingest.parse_header_columns(load_table(spark, data_dir, "flow_csv_lines"))


HEADER_NORMALIZATION_SQL = f"""
WITH names AS (
    SELECT file_id, generate_subscripts(f, 1)::INTEGER AS field_position, unnest(f) AS raw_name
    FROM (SELECT file_id, {_HEADER_FIELDS_EXPR} AS f FROM flow_csv_lines WHERE line_no = 1)),
cleaned AS (
    SELECT *, array_to_string(regexp_extract_all(raw_name, '[A-Za-z0-9]+'), '_') AS words,
        coalesce(nullif(words, ''), 'column') AS name,
        row_number() OVER (PARTITION BY file_id, lower(name) ORDER BY field_position) AS occurrence
    FROM names)
SELECT file_id, field_position, raw_name,
    regexp_replace(raw_name, '^{sql.WHITESPACE_PATTERN}+|{sql.WHITESPACE_PATTERN}+$', '', 'g') AS stripped_name,
    lower(name) || if(occurrence > 1, '_' || occurrence, '') AS column_name
FROM cleaned
"""


def typed_flow_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV lines into a typed table, quarantine malformed lines and return each line's load status."""
    lines = load_table(spark, data_dir, "flow_csv_lines", spread=True)
    flows, quarantined_lines = loading.write_typed_tables(
        lines, output or new_scratch_path(spark, "typed-flows")
    )
    loaded_flows = flows.select(
        "line_id", F.lit("ok").alias("status"), *MEASURE_COLUMNS[:6], "label"
    )
    return quarantined_lines.select("line_id", "status", "bad_field").unionByName(
        loaded_flows, allowMissingColumns=True
    )


TYPED_FLOW_LOAD_SQL = f"""
WITH checked AS (
    SELECT line_id, f, list_position(list_transform({list(MEASURE_TYPES.values())}, lambda kind, i:
            trim(f[i], ' ') = ''
            OR if(kind = 'bigint', {sql.parse_integer("f[i]")} IS NOT NULL, regexp_full_match(f[i], {_FLOAT_PATTERN}))
        ), false) AS unfit,
        CASE WHEN len(f) <> 79 THEN 'field_count' WHEN unfit > 0 THEN 'bad_number' ELSE 'ok' END AS status,
        if(status = 'ok', f, NULL) AS ok
    FROM (SELECT line_id, {sql.split_csv_fields()} AS f FROM flow_csv_lines WHERE {sql.NON_BLANK_DATA_LINE_PREDICATE}))
SELECT line_id, status, if(status = 'bad_number', unfit, NULL) AS bad_field,
    {", ".join(f"{sql.parse_integer(f'ok[{position}]')} AS {name}" for position, name in enumerate(MEASURE_COLUMNS[:6], start=1))},
    nullif(ok[79], '') AS label
FROM checked
"""


def mixed_format_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count labels by format and compression across uncompressed and gzipped CSV and TSV files."""
    lines_by_format = {
        file_format: load_table(spark, data_dir, f"flow_{file_format}_lines")
        for file_format in loading.DELIMITERS
    }
    data_cards = load_table(spark, data_dir, "capture_files")
    export_dirs = loading.export_delivery_files(
        lines_by_format, data_cards, output or new_scratch_path(spark, "deliveries")
    )
    return loading.count_labels_by_format(spark, export_dirs)


MIXED_FORMAT_SCAN_SQL = f"""
SELECT file_format, coalesce(file_name LIKE '%.gz', false) AS gzipped, f[-1] AS label, count(*) AS flow_count,
    count(DISTINCT f[1]) AS distinct_ports
FROM (
    SELECT 'csv' AS file_format, file_id, {sql.split_csv_fields()} AS f FROM flow_csv_lines WHERE {sql.NON_BLANK_DATA_LINE_PREDICATE}
    UNION ALL SELECT 'tsv', file_id, {sql.TSV_FIELDS_EXPR} FROM flow_tsv_lines WHERE {sql.NON_BLANK_DATA_LINE_PREDICATE})
LEFT JOIN capture_files USING (file_id)
GROUP BY ALL
"""


def csv_to_tsv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert each CSV line to unquoted TSV and write one TSV file per source file."""
    tsv_lines = convert_to_tsv(load_table(spark, data_dir, "flow_csv_lines"))
    write_per_file(tsv_lines, f"{output or new_scratch_path(spark, 'converted')}/tsv")
    return tsv_lines.selectExpr(
        "line_id", "file_id", "line_no", "line_text AS tsv_text", "field_count"
    )


CSV_TO_TSV_SQL = f"""
SELECT line_id, file_id, line_no, array_to_string(f, chr(9)) AS tsv_text, len(f)::INTEGER AS field_count
FROM (SELECT *, {sql.split_csv_fields()} AS f FROM flow_csv_lines)
"""


def data_card_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate CSV row and column counts against the data cards to detect truncated, missing and unexpected files."""
    data_cards = load_table(spark, data_dir, "capture_files").filter(
        "stored_in = 'flow_csv_lines'"
    )
    return ingest.validate_data_cards(
        load_table(spark, data_dir, "flow_csv_lines"), data_cards
    )


DATA_CARD_CHECK_SQL = f"""
WITH loaded AS (
    SELECT file_id, count(*) FILTER ({sql.NON_BLANK_DATA_LINE_PREDICATE}) AS lines,
        (max(len({_HEADER_FIELDS_EXPR})) FILTER (line_no = 1))::INTEGER AS loaded_columns
    FROM flow_csv_lines GROUP BY file_id)
SELECT file_id, coalesce(lines, 0) AS loaded_rows, loaded_columns, stated_rows, stated_columns,
    CASE WHEN stored_in IS NULL THEN 'no_card' WHEN lines IS NULL THEN 'no_data'
        WHEN loaded_columns <> stated_columns THEN 'column_mismatch'
        WHEN stated_rows NOT IN (lines, lines + 1) THEN 'row_mismatch' ELSE 'ok' END AS status
FROM loaded FULL JOIN (FROM capture_files WHERE stored_in = 'flow_csv_lines') USING (file_id)
"""


def delivery_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each day's deliveries into the flow table and return it. Redelivered files replace earlier versions."""
    table = DeliveredFlowsTable(
        spark, output or new_scratch_path(spark, "delivered-flows")
    )
    merged_flows = table.catch_up(
        load_table(spark, data_dir, "flows"),
        load_table(spark, data_dir, "capture_files"),
    )
    return merged_flows.select(
        "flow_id", "file_id", "file_name", "captured_at", "destination_port", "label"
    )


DELIVERY_UPSERT_SQL = """
SELECT flow_id, file_id, file_name, captured_at, destination_port, label
FROM flows JOIN capture_files USING (file_id)
QUALIFY rank() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1
"""


def signal_table_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each day's deliveries, including late-arriving rows, into the daily per-label signals table and return it."""
    table = DailySignalsTable(spark, output or new_scratch_path(spark, "daily-signals"))
    return table.catch_up(
        load_table(spark, data_dir, "flows"),
        load_table(spark, data_dir, "capture_files"),
    )


SIGNAL_TABLE_MERGE_SQL = f"""
SELECT {sql.CAPTURE_DAY_EXPR} AS capture_day, label, count(*) AS flow_count,
    {sql.moments("duration")}, {sql.moments("bytes_s")}
FROM (SELECT *, {sql.zero_fill("flow_duration")} AS duration, {sql.zero_fill("flow_bytes_s")} AS bytes_s FROM flows)
GROUP BY ALL
"""
