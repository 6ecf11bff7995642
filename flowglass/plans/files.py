"""Conversion and export of delimited files. Each query returns the data read back from its files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.functions.text import TAB, as_text
from flowglass.jobs.loading import convert_files
from flowglass.operators import columns
from flowglass.operators.frequency import COUNT_LINE_FORMAT, TieBreak, frequency
from flowglass.operators.lines import get_data_lines
from flowglass.operators.quality import quality_filter
from flowglass.plans import sql
from flowglass.schema import CORE_COLUMNS
from flowglass.sources.delimited import (
    NULL_MARKER,
    read_raw_table,
    read_table,
    write_table,
)
from flowglass.sources.lines import (
    read_line_table,
    stage_lines_as_files,
    write_formatted,
)
from flowglass.sources.tables import load_table
from flowglass.workspace import new_scratch_path


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw CSV headers and select the port, the byte rate and the two columns with duplicate headers."""
    raw_df = read_raw_table(
        spark, stage_lines_as_files(load_table(spark, data_dir, "flow_csv_lines"))
    )
    return columns.select_positions(columns.normalize_headers(raw_df), [1, 15, 35, 56])


NORMALIZE_HEADERS_SQL = f"""
SELECT nullif(f[1], '') AS destination_port, nullif(f[15], '') AS flow_bytes_s, nullif(f[35], '') AS fwd_header_length,
    nullif(f[56], '') AS fwd_header_length_2
FROM (SELECT {sql.split_csv_fields()} AS f FROM flow_csv_lines WHERE {sql.NON_BLANK_DATA_LINE_PREDICATE})
"""


def convert_delimiter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the source CSV files to TSV and return the converted data lines."""
    output = output or new_scratch_path(spark, "converted")
    convert_files(
        spark,
        stage_lines_as_files(load_table(spark, data_dir, "flow_csv_lines")),
        output,
    )
    return get_data_lines(read_line_table(spark, f"{output}/tsv")).select("line_text")


CONVERT_DELIMITER_SQL = f"""
SELECT array_to_string({sql.split_csv_fields()}, chr(9)) AS line_text FROM flow_csv_lines WHERE line_no <> 1
"""


def sink_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the label frequency table to a single CSV file with a header and read it back."""
    label_counts = frequency(load_table(spark, data_dir, "flows"), "label")
    path = f"{output or new_scratch_path(spark, 'report')}/freq_label"
    write_table(label_counts, path, single_file=True, null_marker=NULL_MARKER)
    return read_table(spark, path, schema=label_counts.schema, null_marker=NULL_MARKER)


SINK_CSV_SQL = "SELECT label, count(*) AS flow_count FROM flows GROUP BY label"


def sink_tsv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the core columns of the quality-filtered flows to TSV files with headers and read them back."""
    filtered_flows = quality_filter(load_table(spark, data_dir, "flows")).select(
        "flow_id", *CORE_COLUMNS
    )
    path = f"{output or new_scratch_path(spark, 'report')}/filtered"
    write_table(filtered_flows, path, TAB)
    return read_table(spark, path, TAB, filtered_flows.schema)


SINK_TSV_SQL = f"""
SELECT flow_id, {", ".join(CORE_COLUMNS[:-1])}, nullif(label, '') AS label FROM flows WHERE {sql.QUALITY_FLOW_PREDICATE}
"""


def sink_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the port frequency table as aligned text and read the lines back with their positions."""
    flows = load_table(spark, data_dir, "flows").withColumn(
        "destination_port", as_text(F.col("destination_port"))
    )
    path = f"{output or new_scratch_path(spark, 'report')}/freq_port"
    port_counts = frequency(flows, "destination_port", TieBreak.TEXT_DESCENDING)
    write_formatted(
        port_counts, path, COUNT_LINE_FORMAT, "flow_count", "destination_port"
    )
    return read_line_table(spark, path).selectExpr(
        "line_id AS place", "line_text AS report_line"
    )


SINK_TEXT_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, port DESC) AS place, printf('%7d %s', count(*), port) AS report_line
FROM (SELECT coalesce(destination_port::VARCHAR, '') AS port FROM flows) GROUP BY port
"""
