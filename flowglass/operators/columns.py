"""Rename, select and reshape columns."""

import itertools
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.functions.numbers import finite_or_null
from flowglass.functions.text import normalize_whitespace
from flowglass.functions.wide import array_of, quoted

NON_ALPHANUMERIC_PATTERN = "[^A-Za-z0-9]+"
DEFAULT_COLUMN_NAME = "column"


def normalize_column_names(names: Sequence[str], snake_case: bool = True) -> list[str]:
    """Return trimmed, unique names, in snake_case by default. Duplicates get the first unused suffix from ``_2``."""
    normalized = [
        (
            re.sub(NON_ALPHANUMERIC_PATTERN, "_", raw).strip("_").lower()
            if snake_case
            else raw.strip()
        )
        for raw in names
    ]
    unique_names = []
    for name in (name or DEFAULT_COLUMN_NAME for name in normalized):
        candidates = (f"{name}_{suffix}" for suffix in itertools.count(2))
        unique_names.append(
            next(
                candidate
                for candidate in candidates
                if candidate not in unique_names + normalized
            )
            if name in unique_names
            else name
        )
    return unique_names


def normalize_headers(df: DataFrame, snake_case: bool = True) -> DataFrame:
    """Rename all columns using :func:`normalize_column_names`."""
    return df.toDF(*normalize_column_names(df.columns, snake_case))


def select_typed(df: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Select and cast columns given as ``{alias: (column, type)}``. Values that fail the cast become null."""
    return df.select(
        *(
            F.col(quoted(source)).try_cast(dtype).alias(name)
            for name, (source, dtype) in columns.items()
        )
    )


def select_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Select columns by 1-based position. Negative positions count from the end."""
    names = df.columns
    if not all(0 < abs(position) <= len(names) for position in positions):
        raise ValueError(
            f"Positions {list(positions)} do not fit a table of {len(names)} columns"
        )
    return df.select(
        *(
            quoted(names[position - 1 if position > 0 else position])
            for position in positions
        )
    )


def select_matching(
    df: DataFrame, pattern: str = "destination", keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep``, followed by the columns whose names contain a case-insensitive match for the regex."""
    matching_columns = [
        name
        for name in df.columns
        if name not in keep and re.search(pattern, name, re.IGNORECASE)
    ]
    return df.select(*map(quoted, [*keep, *matching_columns]))


def normalize_column_whitespace(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Trim the given columns (all string columns by default) and collapse internal whitespace to one space."""
    target_columns = (
        [name for name, dtype in df.dtypes if dtype == "string"]
        if columns is None
        else columns
    )
    return df.withColumns(
        {name: normalize_whitespace(F.col(quoted(name))) for name in target_columns}
    )


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter term that references it. Spark does
    not inline through generators, so a single-row generator acts as an optimization barrier.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def build_index_range(
    spark: SparkSession, count: int, name: str = "index"
) -> DataFrame:
    """Return the indices 0 to ``count - 1``, used to keep per-column reports complete even for an empty table."""
    return spark.range(count, numPartitions=1).selectExpr(f"int(id) AS {name}")


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and measure: ``keep``, the ``measure`` index and a finite or null ``value``.

    A single aggregate over the long format compiles to a small loop, whereas hundreds of per-column aggregates
    would generate code too large for the JVM to optimize.
    """
    melted = df.select(
        *keep, F.posexplode(array_of(measures)).alias("measure", "value")
    )
    return melted.withColumn("value", finite_or_null(F.col("value")))
