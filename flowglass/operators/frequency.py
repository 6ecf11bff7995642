"""Frequency tables, top-k values and column extracts."""

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowglass.functions.text import as_text
from flowglass.operators.ordering import (
    repeat_rows_in_order,
    get_top_k_per_group,
    with_row_number,
)

# Frequency report line format: the count, right-aligned in 7 characters, then the value.
COUNT_LINE_FORMAT = "%7d %s"


class TieBreak(Enum):
    """Sort order for values with equal counts, which determines the values included in a top-k result.

    Strings are compared by code point. Null sorts as the smallest value.
    """

    ASCENDING = "ascending"
    TEXT_ASCENDING = "text_ascending"
    TEXT_DESCENDING = "text_descending"


def build_frequency_order(
    value_col: str,
    tie_break: TieBreak = TieBreak.ASCENDING,
    count_col: str = "flow_count",
) -> list[Column]:
    """Return the sort expressions for a frequency table: count descending, then the tie-breaker."""
    key = (
        F.col(value_col)
        if tie_break is TieBreak.ASCENDING
        else F.col(value_col).cast("string")
    )
    return [
        F.desc(count_col),
        key.desc() if tie_break is TieBreak.TEXT_DESCENDING else key.asc(),
    ]


def count_values(
    df: DataFrame, *columns: str | Column, weight: str | None = None
) -> DataFrame:
    """Return ``flow_count`` per value, including null. For pre-aggregated rows, pass the count column as ``weight``."""
    return df.groupBy(*columns).agg(
        (F.sum(weight) if weight else F.count("*")).alias("flow_count")
    )


def frequency(
    df: DataFrame,
    column: str,
    tie_break: TieBreak = TieBreak.ASCENDING,
    weight: str | None = None,
) -> DataFrame:
    """Return a column's frequency table, sorted by descending count."""
    return count_values(df, column, weight=weight).orderBy(
        *build_frequency_order(column, tie_break)
    )


def get_top_values(
    df: DataFrame,
    column: str,
    k: int = 10,
    tie_break: TieBreak = TieBreak.ASCENDING,
    weight: str | None = None,
) -> DataFrame:
    """Return the ``k`` most frequent values with their ``flow_count``, ordered by rank (``place``)."""
    return get_top_k_per_group(
        count_values(df, column, weight=weight),
        build_frequency_order(column, tie_break),
        k,
    ).orderBy("place")


def build_frequency_reports(
    df: DataFrame,
    reports: Mapping[str, str],
    tie_break: TieBreak,
    weight: str | None = None,
) -> DataFrame:
    """Build frequency tables for several string columns, given as ``{report: column}``, in a single pass.

    Each row has ``report``, ``field_value``, ``flow_count`` and its rank (``place``) within the report.
    """
    aliased = df.select(
        *([weight] if weight else []),
        *(F.col(column).alias(name) for name, column in reports.items())
    )
    unpivoted = aliased.unpivot(
        [weight] if weight else [], list(reports), "report", "field_value"
    )
    counts = count_values(unpivoted, "report", "field_value", weight=weight)
    return with_row_number(
        counts, build_frequency_order("field_value", tie_break), by=["report"]
    )


def select_report(reports: DataFrame, name: str, limit: int | None = None) -> DataFrame:
    """Return one report from :func:`build_frequency_reports` in rank order, optionally only its top ``limit`` rows."""
    report = reports.filter(F.col("report") == name)
    return (report.filter(F.col("place") <= limit) if limit else report).orderBy(
        "place"
    )


def get_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct value combinations of the columns, including nulls."""
    return df.select(*columns).distinct()


def sort_as_text(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Cast the columns to strings, sort by code point and add a ``place`` row number, keeping duplicates."""
    counts = count_values(
        df, *(as_text(F.col(name)).alias(name) for name in columns), weight=weight
    )
    return repeat_rows_in_order(counts, columns, "flow_count")
