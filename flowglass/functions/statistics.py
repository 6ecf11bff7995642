"""Aggregate expressions for means, standard deviations and correlations.

The *moments* of a measure called ``x`` are the columns ``x_mean``, ``x_std`` (population), ``x_min``
and ``x_max``. Together with a row count they are mergeable, so a job can pre-aggregate rows and
roll up the partial aggregates later.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MOMENTS = ("mean", "std", "min", "max")

# A value is an outlier if it is more than this many standard deviations above the mean.
OUTLIER_Z = 3.0
# For unrounded statistics: the tolerance prevents floating-point error from flagging a z-score of exactly 3.
STRICT_OUTLIER_Z = OUTLIER_Z + 1e-9


def has_multiple_values(value: Column) -> Column:
    """Return true if a group has at least two distinct values. Rounding error makes variance unreliable for this."""
    return F.min(value) < F.max(value)


def moments(value: Column, measure: str) -> list[Column]:
    """Compute the moments of a column. Constant values give a standard deviation of exactly 0."""
    return _alias_moments(
        measure, F.avg(value), F.stddev_pop(value), F.min(value), F.max(value)
    )


def merge_moments(measure: str, count_col: str) -> list[Column]:
    """Merge the pre-aggregated moments in a group, weighting each row by ``count_col``."""
    count = F.col(count_col).cast("double")
    mean = F.col(f"{measure}_mean")
    stddev = F.col(f"{measure}_std")
    grand_mean = F.sum(count * mean) / F.sum(count)
    # Computes sum(count * (mean - grand_mean)^2) in one pass, without subtracting two large sums of squares.
    ss_between = F.count(count) * (
        F.covar_pop(count * mean, mean) - grand_mean * F.covar_pop(count, mean)
    )
    variance = (
        F.sum(count * stddev * stddev) + F.greatest(ss_between, F.lit(0.0))
    ) / F.sum(count)
    return _alias_moments(
        measure,
        grand_mean,
        F.sqrt(variance),
        F.min(f"{measure}_min"),
        F.max(f"{measure}_max"),
    )


def _alias_moments(
    measure: str, mean: Column, stddev: Column, low: Column, high: Column
) -> list[Column]:
    is_constant = low == high
    values = (
        F.when(is_constant, low).otherwise(mean),
        F.when(is_constant, 0.0).otherwise(stddev),
        low,
        high,
    )
    return [
        value.alias(f"{measure}_{moment}") for moment, value in zip(MOMENTS, values)
    ]


def to_sample_stddev(population_stddev: Column, count: Column) -> Column:
    """Convert a population standard deviation to a sample standard deviation. Return null for a single value."""
    return F.when(count > 1, population_stddev * F.sqrt(count / (count - 1)))


def z_score(value: Column, measure: str) -> Column:
    """Compute a value's z-score from the moments of ``measure``. Return null if the measure is constant."""
    return F.try_divide(value - F.col(f"{measure}_mean"), F.col(f"{measure}_std"))


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs. Return null where Spark's ``corr`` would raise."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y), _clamp_correlation(correlation)
    )


def point_biserial_correlation(measure: str, count_col: str, flag_col: str) -> Column:
    """Compute the Pearson correlation of a measure with a 0/1 ``flag_col``, from one row of moments per flag value."""
    count = F.col(count_col).cast("double")
    is_flagged = F.col(flag_col) == 1
    mean = F.col(f"{measure}_mean")
    stddev = F.col(f"{measure}_std")
    mean_diff = F.max(F.when(is_flagged, mean)) - F.max(F.when(~is_flagged, mean))
    weight = (
        F.max(F.when(is_flagged, count))
        * F.max(F.when(~is_flagged, count))
        / F.sum(count)
    )
    ss_total = F.sum(count * stddev * stddev) + weight * mean_diff * mean_diff
    return _clamp_correlation(
        F.try_divide(mean_diff * F.sqrt(weight), F.sqrt(ss_total))
    )


def _clamp_correlation(correlation: Column) -> Column:
    return F.when(F.abs(correlation) <= 1, correlation).when(
        ~F.isnan(correlation), F.signum(correlation)
    )
