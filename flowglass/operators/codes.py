"""Profile the structure of ID-like codes such as ``ABC-123-XYZ``.

Every profile takes the output of :func:`count_codes`, so each distinct code is parsed only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowglass.functions import text
from flowglass.operators.frequency import count_values

# An affix is considered common if its row count exceeds this threshold.
RARE_AFFIX_MAX_ROWS = 5


def count_codes(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Return the ``record_count`` per ``code``. Nulls are treated as empty strings."""
    counts = count_values(df, text.as_text(F.col(column)).alias("code"), weight=weight)
    return counts.withColumnRenamed("flow_count", "record_count")


def find_common_affixes(
    codes: DataFrame, separator: str = "-", threshold: int = RARE_AFFIX_MAX_ROWS
) -> DataFrame:
    """Return the prefixes and suffixes found in more than ``threshold`` records, labelled by ``affix_kind``."""
    code = F.col("code")
    affixes = codes.select(
        "record_count",
        text.prefix(code, separator).alias("prefix"),
        text.suffix(code, separator).alias("suffix"),
    )
    return (
        affixes.unpivot("record_count", ["prefix", "suffix"], "affix_kind", "affix")
        .groupBy("affix_kind", "affix")
        .agg(F.sum("record_count").alias("record_count"))
        .filter(F.col("record_count") > threshold)
    )


def find_case_duplicates(codes: DataFrame) -> DataFrame:
    """Return the lowercased codes that occur more than once. ``spellings`` counts their case variants."""
    return (
        codes.groupBy(text.lower_case(F.col("code")).alias("code_lower"))
        .agg(
            F.sum("record_count").alias("record_count"), F.count("*").alias("spellings")
        )
        .filter("record_count > 1")
    )


def compute_length_distribution(codes: DataFrame) -> DataFrame:
    """Return the ``record_count`` for each non-empty length bucket."""
    buckets = codes.groupBy(text.length_bucket(F.col("code")).alias("bucket"))
    return buckets.agg(F.sum("record_count").alias("record_count"))
