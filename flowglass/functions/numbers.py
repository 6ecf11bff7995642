"""Numeric parsing for dirty strings, and safe arithmetic that never raises.

Spark's casts accept formats that are not valid sensor output (``1d``, ``0x1p3``, ``inf``), so strings are
validated against a regex before casting.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+"
FLOAT_PATTERN = rf"(?:{DECIMAL_PATTERN}|NaN|-?Infinity)"

# A byte ratio is LO below the first bound, MID below the second and HI otherwise.
RATIO_BOUNDS = (0.5, 2.0)
RATIO_BUCKETS = ("ZERO", "LO", "MID", "HI")


def is_finite(number: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(number.cast("double")) < math.inf


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    return F.when(is_finite(number), number.cast("double"))


def finite_or_zero(number: Column) -> Column:
    """Cast to double, replacing null, NaN and infinities with 0."""
    return F.coalesce(finite_or_null(number), F.lit(0.0))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(rf"\A *+{INTEGER} *+\z"), text.try_cast("bigint"))


def parse_float(text: Column) -> Column:
    """Parse a decimal number, ``NaN`` or ``[-]Infinity``, allowing surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(rf"\A *+{FLOAT_PATTERN} *+\z"), text.try_cast("double"))


def parse_decimal(text: Column, padding: str = " ") -> Column:
    """Parse a decimal number, allowing surrounding ``padding`` (a single-character regex). Return null if invalid."""
    return F.when(
        text.rlike(rf"\A{padding}*+{DECIMAL_PATTERN}{padding}*+\z"),
        text.try_cast("double"),
    )


def leading_number(text: Column) -> Column:
    """Parse a finite numeric prefix, defaulting to 0: ``40ms`` gives 40, ``n/a`` and ``NaN`` give 0."""
    numeric_prefix = F.regexp_extract(text, rf"\A\s*+({DECIMAL_PATTERN})", 1)
    return finite_or_zero(F.nullif(numeric_prefix, F.lit("")).try_cast("double"))


def is_string_type(value: Column) -> Column:
    """Return true for a string column. Spark constant-folds this check, so numeric filters are still pushed down."""
    return F.typeof(value).startswith("string")


def coerce_to_double(value: Column) -> Column:
    """Coerce a value to a finite double, using the numeric prefix of strings and 0 for invalid values."""
    return F.when(
        is_string_type(value), leading_number(value.cast("string"))
    ).otherwise(finite_or_zero(value))


def matches_numeric_condition(
    value: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Apply a predicate to a number or decimal string, ignoring surrounding whitespace. Other strings parse to null."""
    parsed = parse_decimal(value.cast("string"), padding=r"\s")
    return F.when(is_string_type(value), predicate(parsed)).otherwise(predicate(value))


def floor_divide(number: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def signed_log(number: Column) -> Column:
    """Compute sign(x) * ln(1 + |x|), a monotonic log transform that also handles zero and negative values."""
    return F.when(number == 0, 0.0).otherwise(F.signum(number) * F.log1p(F.abs(number)))


def decimal_exponent(number: Column) -> Column:
    """Return the integer k such that 10^k <= number < 10^(k+1), for a positive double."""
    estimate = F.floor(F.log10(number))
    return estimate - (number < F.pow(F.lit(10.0), estimate)).cast("int")


def power_of_ten_below(number: Column) -> Column:
    """Round a positive integer down to a power of ten. Return 0 for 0."""
    num_digits = F.length(number.cast("string"))
    return F.when(number == 0, 0).otherwise(
        F.pow(F.lit(10.0), num_digits - 1).cast("bigint")
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two values after applying :func:`coerce_to_double`, treating a zero denominator as 1."""
    denominator = coerce_to_double(denominator)
    return coerce_to_double(numerator) / F.when(denominator == 0, 1.0).otherwise(
        denominator
    )


def ratio_bucket(ratio: Column, bounds: tuple[float, float] = RATIO_BOUNDS) -> Column:
    """Bucket a ratio as ZERO, LO, MID or HI. Negative ratios are LO."""
    low, high = bounds
    return (
        F.when(ratio == 0, "ZERO")
        .when(ratio < low, "LO")
        .when(ratio < high, "MID")
        .otherwise("HI")
    )
