"""Readers and writers for CSV and TSV files with a header row."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowglass.functions.text import COMMA, TAB
from flowglass.operators.lines import with_fields
from flowglass.sources.lines import read_data_lines, read_header

NULL_MARKER = r"\N"


def read_header_names(
    spark: SparkSession, path: str, delimiter: str = COMMA
) -> list[str]:
    """Read the column names from the first file's header, preserving whitespace and duplicates."""
    return next(
        csv.reader([read_header(spark, path).replace("\r", "")], delimiter=delimiter)
    )


def read_raw_table(spark: SparkSession, path: str, delimiter: str = COMMA) -> DataFrame:
    """Read raw files as string columns named exactly as in the header. Empty or missing fields become null.

    Unlike :func:`read_table`, this does not treat a stray carriage return as a line break or fail on overlong lines.
    """
    column_names = read_header_names(spark, path, delimiter)
    lines = with_fields(
        read_data_lines(spark, path), delimiter, first=len(column_names)
    )
    return lines.selectExpr(
        *(f"nullif(get(fields, {index}), '')" for index in range(len(column_names)))
    ).toDF(*column_names)


def read_table(
    spark: SparkSession,
    path: str,
    delimiter: str = COMMA,
    schema: StructType | str | None = None,
    infer: bool = False,
    null_marker: str = "",
) -> DataFrame:
    """Read well-formed delimited files with a header row, detecting compression from the file extension.

    Empty fields and ``null_marker`` values become null. A ``schema`` is applied by position. Without one,
    columns are named exactly as in the header and read as strings, unless ``infer`` enables schema
    inference, which costs an extra pass over the data.
    """
    reader = spark.read.options(
        header=True, sep=delimiter, escape='"', recursiveFileLookup=True
    )
    reader = reader.options(
        positiveInf="Infinity", negativeInf="-Infinity", nullValue=null_marker
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.csv(path, inferSchema=infer).toDF(
        *read_header_names(spark, path, delimiter)
    )


def write_table(
    df: DataFrame,
    path: str,
    delimiter: str = COMMA,
    header: bool = True,
    single_file: bool = False,
    compression: str = "none",
    null_marker: str = "",
) -> None:
    """Overwrite ``path`` with ``df`` as delimited files, preserving row order and leading and trailing whitespace.

    By default, nulls and empty strings are both written as empty fields. To distinguish them, pass the writer and
    reader a ``null_marker`` that does not occur as a value; empty strings are then written as two quotes.
    Tab-separated values are quoted only when needed to round-trip. ``single_file`` coalesces to one partition and
    is meant for small reports.
    """
    (df.coalesce(1) if single_file else df).write.csv(
        path,
        mode="overwrite",
        compression=compression,
        sep=delimiter,
        header=header,
        escape='"',
        escapeQuotes=delimiter != TAB,
        nullValue=null_marker,
        emptyValue='""' if null_marker else "",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
