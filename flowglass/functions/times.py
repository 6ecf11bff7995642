"""UTC dates and time buckets, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowglass.functions.numbers import floor_divide

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def time_bucket(instant: Column, interval_micros: int) -> Column:
    """Return the number of whole intervals between the Unix epoch and a timestamp."""
    return floor_divide(F.unix_micros(instant), interval_micros)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, MICROS_PER_DAY).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(time_bucket(instant, MICROS_PER_HOUR) * MICROS_PER_HOUR)
