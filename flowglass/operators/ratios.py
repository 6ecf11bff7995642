"""Ratios of bytes sent to bytes received."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowglass.functions.numbers import RATIO_BUCKETS, ratio_bucket, safe_ratio
from flowglass.operators.frequency import count_values
from flowglass.schema import BACKWARD_BYTES, FORWARD_BYTES

BUCKET_COLUMNS = {bucket: f"{bucket.lower()}_count" for bucket in RATIO_BUCKETS}


def with_ratio(
    df: DataFrame,
    numerator_col: str = FORWARD_BYTES,
    denominator_col: str = BACKWARD_BYTES,
) -> DataFrame:
    """Add each row's ``ratio`` and its ``bucket``."""
    ratios = df.withColumn(
        "ratio", safe_ratio(F.col(numerator_col), F.col(denominator_col))
    )
    return ratios.withColumn("bucket", ratio_bucket(F.col("ratio")))


def count_by_bucket(ratios: DataFrame) -> DataFrame:
    """Return the ``flow_count`` of each non-empty bucket."""
    return count_values(ratios, "bucket")


def build_ratio_profile(ratios: DataFrame, by: str) -> DataFrame:
    """Compute each group's row count, mean, minimum and maximum ratio, and count per bucket.

    The mean is a mean of ratios, not a ratio of sums.
    """
    return ratios.groupBy(by).agg(
        F.count("*").alias("flow_count"),
        F.avg("ratio").alias("ratio_mean"),
        F.min("ratio").alias("ratio_min"),
        F.max("ratio").alias("ratio_max"),
        *(
            F.count_if(F.col("bucket") == bucket).alias(name)
            for bucket, name in BUCKET_COLUMNS.items()
        ),
    )


def count_buckets_from_profile(profile: DataFrame) -> DataFrame:
    """Derive the :func:`count_by_bucket` result from :func:`build_ratio_profile` output, without rescanning the rows."""
    wide_counts = profile.select(
        *(F.col(name).alias(bucket) for bucket, name in BUCKET_COLUMNS.items())
    )
    counts = wide_counts.unpivot([], list(RATIO_BUCKETS), "bucket", "rows").filter(
        "rows > 0"
    )
    return count_values(counts, "bucket", weight="rows")
