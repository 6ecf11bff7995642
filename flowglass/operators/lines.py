"""Filter, split and clean DataFrames of raw text lines."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowglass.functions import text
from flowglass.functions.text import COMMA, TAB
from flowglass.operators.columns import with_expensive_columns
from flowglass.operators.joins import join_lookup
from flowglass.operators.ordering import get_top_k_per_group
from flowglass.schema import DATA_COLUMNS, COLUMN_POSITIONS
from flowglass.workspace import snapshot

LINE_ORDER = ("file_id", "line_no", "line_id")
PREVIEW_LINES = 5


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file."""
    return lines.filter("line_no = 1")


def get_data_lines(lines: DataFrame) -> DataFrame:
    """Return all lines except the first of each file."""
    return lines.filter("line_no != 1")


def get_non_blank_data_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that contain non-whitespace characters."""
    return drop_blank_lines(get_data_lines(lines))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop empty and whitespace-only lines."""
    return lines.filter(~text.is_blank(F.col("line_text")))


def drop_repeated_headers(lines: DataFrame) -> DataFrame:
    """Drop data lines that duplicate their file's header, ignoring a trailing carriage return.

    There are few distinct headers. Only lines matching one of them are compared with their own file's
    header, which avoids shuffling most of the data.
    """
    normalized = lines.withColumn("_text", text.strip_trailing_cr(F.col("line_text")))
    headers = get_header_lines(normalized)
    distinct_headers = snapshot(headers.select("_text").distinct())
    unmatched_lines = join_lookup(
        get_data_lines(normalized), distinct_headers, ["_text"], "left_anti"
    )
    candidates = join_lookup(
        get_data_lines(normalized), distinct_headers, ["_text"], "left_semi"
    )
    unmatched_candidates = join_lookup(
        candidates,
        headers.select("file_id", "_text"),
        ["file_id", "_text"],
        "left_anti",
    )
    return (
        headers.unionByName(unmatched_lines)
        .unionByName(unmatched_candidates)
        .drop("_text")
    )


def with_fields(
    lines: DataFrame, delimiter: str = COMMA, first: int | None = None
) -> DataFrame:
    """Add the ``fields`` array column; see :func:`flowglass.functions.text.split_fields`."""
    return with_expensive_columns(
        lines, fields=text.split_fields(F.col("line_text"), delimiter, first)
    )


def with_columns_at(
    lines: DataFrame, positions: Mapping[str, int], delimiter: str = COMMA
) -> DataFrame:
    """Add string columns from a 1-based ``{name: position}`` mapping. Missing fields become empty strings."""
    split_lines = with_fields(lines, delimiter, first=max(positions.values()))
    field_exprs = (
        f"coalesce(get(fields, {position - 1}), '') AS {name}"
        for name, position in positions.items()
    )
    return split_lines.selectExpr(*lines.columns, *field_exprs)


def with_flow_columns(
    lines: DataFrame, delimiter: str = COMMA, columns: Sequence[str] = DATA_COLUMNS
) -> DataFrame:
    """Add flow columns as strings, extracted by their position in the 79-column schema."""
    return with_columns_at(
        lines, {name: COLUMN_POSITIONS[name] for name in columns}, delimiter
    )


def convert_to_tsv(lines: DataFrame, delimiter: str = COMMA) -> DataFrame:
    """Convert each line to unquoted, tab-separated fields and add ``field_count``."""
    tsv_columns = {
        "line_text": F.array_join("fields", TAB),
        "field_count": F.size("fields"),
    }
    return with_fields(lines, delimiter).withColumns(tsv_columns).drop("fields")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Add ``cleaned_text`` with whitespace collapsed, and the field counts before and after cleaning."""
    cleaned = lines.withColumn(
        "cleaned_text", text.collapse_white_space(F.col("line_text"))
    )
    return cleaned.withColumns(
        {
            "fields_before": text.count_tab_fields(F.col("line_text")),
            "fields_after": text.count_tab_fields(F.col("cleaned_text")),
        }
    )


def clean_fields(lines: DataFrame) -> DataFrame:
    """Add ``cleaned_text`` with each tab-separated field normalized, and a count of ``changed_fields``."""
    before = text.remove_carriage_returns(F.col("line_text"))
    after = F.col("cleaned_text")
    changed_flags = F.zip_with(
        F.split(before, TAB), F.split(after, TAB), lambda old, new: old != new
    )
    changed_count = F.when(before == after, 0).otherwise(
        F.size(F.array_remove(changed_flags, False))
    )
    cleaned = lines.withColumn("cleaned_text", text.tidy_tab_fields(F.col("line_text")))
    return cleaned.withColumn("changed_fields", changed_count)


def extract_ports_and_labels(lines: DataFrame) -> DataFrame:
    """Extract and normalize the first and last tab-separated fields as ``port`` and ``label``."""

    def extract_field(index: int) -> Column:
        return text.normalize_whitespace(
            text.remove_carriage_returns(F.substring_index("line_text", TAB, index))
        )

    return lines.select(
        extract_field(1).alias("port"), extract_field(-1).alias("label")
    )


def preview_cleaned_lines(
    lines: DataFrame,
    clean_fn: Callable[[Column], Column] = text.collapse_white_space,
    limit: int = PREVIEW_LINES,
) -> DataFrame:
    """Return the first ``limit`` lines in file and line order, with ``cleaned_text`` added."""
    return preview(lines, limit).withColumn(
        "cleaned_text", clean_fn(F.col("line_text"))
    )


def preview(
    df: DataFrame, limit: int = PREVIEW_LINES, order_by: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, since a DataFrame has no inherent row order."""
    return df.orderBy(*order_by).limit(limit)


def drop_port_zero_lines(lines: DataFrame, delimiter: str = COMMA) -> DataFrame:
    """Drop lines whose raw text starts with ``0`` followed by the delimiter, ignoring leading whitespace."""
    return lines.filter(~F.col("line_text").rlike(rf"\A\s*0\Q{delimiter}\E"))


def flag_preview_lines(lines: DataFrame, limit: int = PREVIEW_LINES) -> DataFrame:
    """Add ``in_preview``, which is true for the first ``limit`` lines of each file."""
    preview_lines = get_top_k_per_group(
        lines.select(*LINE_ORDER), ["line_no", "line_id"], limit, by=["file_id"]
    )
    flagged = join_lookup(
        lines,
        preview_lines.select("line_id", F.lit(True).alias("in_preview")),
        ["line_id"],
        "left",
    )
    return flagged.fillna({"in_preview": False})
