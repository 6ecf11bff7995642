"""Edge-case tests for column expressions. The malformed text is synthetic."""

import csv
import io
import math
import random
import statistics
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from flowglass.functions import flows, numbers, text, times
from flowglass.functions.statistics import merge_moments, moments, pearson


def evaluate_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.coalesce(1).select(function(F.col("value"))).collect()]


def assert_function_cases(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


@pytest.mark.parametrize("delimiter", [",", "|", ";"])
def test_split_fields_round_trips_csv_writer_output(spark, delimiter):
    rng = random.Random(3)
    fields = [
        "".join(rng.choices('a ",|;\\$é', k=rng.randrange(5))) for _ in range(1500)
    ]
    rows = [rng.choices(fields, k=rng.randrange(1, 6)) for _ in range(500)]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(rows)
    lines = buffer.getvalue().split("\n")[:-1]
    assert (
        evaluate_column_function(
            spark, lambda line: text.split_fields(line, delimiter), lines
        )
        == rows
    )


def test_split_fields_handles_very_long_and_malformed_lines(spark):
    lines = ["," * 50_000, '"' + 'ab""' * 50_000 + '",x', '"unclosed,a', 'a"b,c']
    assert evaluate_column_function(
        spark, lambda line: F.size(text.split_fields(line)), lines
    ) == [50_001, 2, 2, 2]


def test_tsv_split_ignores_quoting_and_strips_one_trailing_carriage_return(spark):
    assert_function_cases(
        spark,
        lambda line: text.split_fields(line, "\t"),
        {'"a\tb"\r\r': ['"a', 'b"\r'], "": [""]},
    )


def test_collapse_white_space_realigns_but_drops_empty_fields(spark):
    cases = {
        " a\t b \r": "a\tb",
        "a\t\tb": "a\tb",
        "a  b": "a\tb",
        "a b": "a b",
        " \t": "",
    }
    cases["\u00a0a \r b"] = "\u00a0a\tb"
    assert_function_cases(spark, text.collapse_white_space, cases)


def test_tidy_tab_fields_preserves_all_tabs(spark):
    assert_function_cases(
        spark,
        text.tidy_tab_fields,
        {" a  b \t\t \x0b\tc\r": "a b\t\t\tc", "\t \t": "\t\t", "a\u00a0": "a\u00a0"},
    )


def test_length_bucket_counts_code_points(spark):
    buckets = {0: "EMPTY", 4: "SHORT", 5: "MEDIUM", 10: "MEDIUM", 11: "LONG"}
    cases = {None: "EMPTY"} | {
        "\U0001f600" * length: name for length, name in buckets.items()
    }
    assert_function_cases(spark, text.length_bucket, cases)


def test_lower_case_uses_full_unicode_case_mapping(spark):
    assert_function_cases(
        spark,
        text.lower_case,
        {code: code.lower() for code in ["İI", "ΟΔΟΣ", "ÉẞK", "AB-1"]},
    )


def test_parse_integer_accepts_only_64_bit_integers_with_optional_padding(spark):
    rejected = ["", "1.0", "1e3", "1\t", "1\n", "9223372036854775808", "٣"]
    assert_function_cases(
        spark,
        numbers.parse_integer,
        {" +9 ": 9, "007": 7, str(-(2**63)): -(2**63)} | dict.fromkeys(rejected),
    )


def test_parse_float_rejects_java_specific_formats(spark):
    rejected = ["1d", "0x1p3", "inf", "+Infinity", "nan", ".", "1e"]
    assert_function_cases(
        spark,
        numbers.parse_float,
        {"5.": 5.0, " -.5e1": -5.0, "-Infinity": -math.inf} | dict.fromkeys(rejected),
    )


def test_leading_number_falls_back_to_zero(spark):
    invalid_inputs = ["x", "", "Infinity", "NaN", "1e999", None]
    assert_function_cases(
        spark,
        numbers.leading_number,
        {"12ab": 12, "1e3": 1000, " -1.5e": -1.5} | dict.fromkeys(invalid_inputs, 0),
    )


def test_ratio_buckets(spark):
    cases = {(0, 0): "ZERO", (-1, 4): "LO", (1, 2): "MID", (2, 1): "HI", (12, 0): "HI"}
    cases |= {(None, 3): "ZERO", (1, None): "MID"}
    assert_function_cases(
        spark,
        lambda pair: numbers.ratio_bucket(numbers.safe_ratio(pair[0], pair[1])),
        cases,
        "array<bigint>",
    )


def test_rate_bands_are_exact_at_powers_of_ten(spark):
    cases = {
        None: "missing",
        -math.inf: "not_finite",
        -1.0: "negative",
        -0.0: "below_1",
    }
    for exponent in range(1, 20):
        cases |= {
            10.0**exponent: f"1e{exponent}",
            math.nextafter(10.0**exponent, 0): f"1e{exponent - 1}",
        }
    assert_function_cases(spark, flows.rate_band, cases, "double")


def test_power_of_ten_below(spark):
    assert_function_cases(
        spark,
        numbers.power_of_ten_below,
        {0: 0, 9: 1, 10: 10, 10**18 - 1: 10**17, 2**63 - 1: 10**18},
        "bigint",
    )


def test_benign_label_requires_exact_match(spark):
    assert_function_cases(
        spark,
        flows.is_malicious,
        {"BENIGN": 0, "benign": 1, "BENIGN ": 1, "": 1, None: None},
    )


def test_utc_day_truncates_timestamp_to_utc_date(spark):
    cases = {
        datetime(2024, 5, 6, 23, 59, 59, 999999, UTC): date(2024, 5, 6),
        datetime(2024, 5, 7, tzinfo=UTC): date(2024, 5, 7),
        datetime(1969, 12, 31, 23, tzinfo=UTC): date(1969, 12, 31),
    }
    assert_function_cases(spark, times.utc_day, cases, "timestamp")


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = spark.range(1000, numPartitions=7).selectExpr("id", "0.1D AS x")
    row = df.agg(*moments(F.col("x"), "x"), pearson(F.col("x"), F.col("id"))).first()
    assert tuple(row) == (0.1, 0.0, 0.1, 0.1, None)


def test_merge_moments_is_numerically_stable_with_large_mean(spark):
    df = spark.range(300).selectExpr("int(sqrt(id)) AS part", "1e9D + id % 7 AS x")
    partial_moments_df = df.groupBy("part").agg(
        F.count("*").alias("n"), *moments(F.col("x"), "x")
    )
    merged = partial_moments_df.agg(*merge_moments("x", "n")).first()
    assert merged.x_std == pytest.approx(
        statistics.pstdev(number % 7 for number in range(300)), rel=1e-6
    )
