"""Column expressions for classifying and validating individual flows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowglass.functions.numbers import (
    decimal_exponent,
    is_finite,
    is_string_type,
    parse_integer,
)
from flowglass.schema import BENIGN, MAX_PORT, TCP_FLAGS


def is_malicious(label: Column, benign: str = BENIGN) -> Column:
    """Return 0 if the label exactly matches ``benign``, 1 for any other label, and null for a null label."""
    return (label != benign).cast("int")


def is_valid_port(port: Column) -> Column:
    """Return true if the port is within the valid TCP/UDP range."""
    return port.between(0, MAX_PORT)


def is_valid_flow(label: Column, port: Column, duration: Column) -> Column:
    """Return true if the flow has a non-null label, a non-null duration and a valid port.

    Negative durations are allowed. String ports and durations must parse as integers.
    """
    parsed_port = parse_integer(port.cast("string"))
    parsed_duration = parse_integer(duration.cast("string"))
    has_duration = F.when(
        is_string_type(duration), parsed_duration.isNotNull()
    ).otherwise(duration.isNotNull())
    has_port = F.when(
        is_string_type(port), parsed_port.isNotNull() & is_valid_port(parsed_port)
    )
    return (
        label.isNotNull()
        & has_duration
        & has_port.otherwise(port.isNotNull() & is_valid_port(port))
    )


def tcp_flag_pattern() -> Column:
    """Encode the TCP flags, FIN to ECE, as one character each: ``1`` if set, ``0`` if unset, ``?`` if null."""
    flag_exprs = (
        f"CASE WHEN {flag} > 0 THEN '1' WHEN {flag} IS NULL THEN '?' ELSE '0' END"
        for flag in TCP_FLAGS
    )
    return F.expr(f"concat({', '.join(flag_exprs)})")


def rate_band(rate: Column) -> Column:
    """Bucket a rate by order of magnitude (e.g. ``1e3``), or label it missing, non-finite, negative or below 1."""
    return (
        F.when(rate.isNull(), "missing")
        .when(~is_finite(rate), "not_finite")
        .when(rate < 0, "negative")
        .when(rate < 1, "below_1")
        .otherwise(F.concat(F.lit("1e"), decimal_exponent(rate).cast("string")))
    )
