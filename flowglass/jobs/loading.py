"""Ingestion jobs that convert delivered text files to the formats used by downstream analyses."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.functions.text import COMMA, TAB, field_at
from flowglass.operators import ingest
from flowglass.operators.frequency import count_values
from flowglass.operators.joins import join_lookup
from flowglass.operators.lines import (
    convert_to_tsv,
    get_data_lines,
    drop_repeated_headers,
    get_non_blank_data_lines,
    with_fields,
)
from flowglass.sources.filesystem import require_source_outside_output
from flowglass.sources.lines import read_line_table, write_compacted, write_per_file
from flowglass.sources.tables import store_table
from flowglass.workspace import run_concurrently, snapshot

DELIMITERS = {"csv": COMMA, "tsv": TAB}
GZIP_SUFFIX = ".gz"


def write_typed_tables(
    lines: DataFrame, output: str, delimiter: str = COMMA
) -> tuple[DataFrame, DataFrame]:
    """Overwrite and return two Parquet tables: ``flows`` for lines matching the schema, ``quarantine`` for the rest."""
    lineage_columns = ["line_id", "file_id", "line_no"]
    validated = ingest.validate_lines(get_non_blank_data_lines(lines), delimiter)
    invalid_lines = validated.filter("status != 'ok'").select(
        *lineage_columns, "line_text", "status", "bad_field"
    )
    flows, quarantine = run_concurrently(
        lines.sparkSession,
        partial(
            store_table,
            ingest.typed_flows(validated, lineage_columns),
            f"{output}/flows",
        ),
        partial(store_table, invalid_lines, f"{output}/quarantine"),
    )
    return flows, quarantine


def load_typed(
    spark: SparkSession, source: str, output: str, delimiter: str = COMMA
) -> None:
    """Load flow files with headers into the typed ``flows`` table and route invalid lines to ``quarantine``."""
    require_source_outside_output(spark, source, output)
    write_typed_tables(read_line_table(spark, source), output, delimiter)


def convert_files(
    spark: SparkSession, source: str, output: str, delimiter: str = COMMA
) -> None:
    """Convert each delimited file, line by line, to an unquoted TSV file in the ``tsv`` directory."""
    require_source_outside_output(spark, source, output)
    write_per_file(
        convert_to_tsv(read_line_table(spark, source), delimiter), f"{output}/tsv"
    )


def infer_types(spark: SparkSession, source: str, delimiter: str = COMMA) -> DataFrame:
    """Infer column types from a full scan of flow files with headers, ignoring repeated header rows."""
    return ingest.infer_column_types(
        get_data_lines(drop_repeated_headers(read_line_table(spark, source))), delimiter
    )


def export_delivery_files(
    tables: Mapping[str, DataFrame], file_metadata: DataFrame, output: str
) -> dict[str, str]:
    """Write ``{format: line table}`` as files with headers, gzipping those named ``*.gz``; return paths by format."""
    gzip_file_ids = snapshot(
        file_metadata.filter(F.col("file_name").endswith(GZIP_SUFFIX)).select("file_id")
    )

    def write_files(
        file_format: str, subdir: str, join_type: str, compression: str
    ) -> None:
        lines = join_lookup(tables[file_format], gzip_file_ids, ["file_id"], join_type)
        write_compacted(
            lines,
            f"{output}/{file_format}/{subdir}",
            DELIMITERS[file_format],
            compression,
        )

    run_concurrently(
        file_metadata.sparkSession,
        *(
            partial(write_files, file_format, "plain", "left_anti", "none")
            for file_format in tables
        ),
        *(
            partial(write_files, file_format, "gzipped", "left_semi", "gzip")
            for file_format in tables
        ),
    )
    return {file_format: f"{output}/{file_format}" for file_format in tables}


def count_labels_by_format(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union the ``{format: path}`` inputs and count lines and distinct ports per format, compression and label."""

    def read_format(file_format: str) -> DataFrame:
        lines = get_non_blank_data_lines(read_line_table(spark, paths[file_format]))
        return with_fields(lines, DELIMITERS[file_format]).select(
            F.lit(file_format).alias("file_format"),
            F.col("path").endswith(GZIP_SUFFIX).alias("gzipped"),
            field_at(F.col("fields"), -1).alias("label"),
            field_at(F.col("fields"), 1).alias("port"),
        )

    flows = reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(read_format, fmt) for fmt in paths)),
    )
    per_label = count_values(flows, *flows.columns).groupBy(
        "file_format", "gzipped", "label"
    )
    return per_label.agg(
        F.sum("flow_count").alias("flow_count"), F.count("*").alias("distinct_ports")
    )
