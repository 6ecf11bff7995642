"""Unit tests for operators, using small inputs with hand-computed expected results."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from flowglass.operators import (
    clusters,
    codes,
    columns,
    outcomes,
    quality,
    ratios,
    signals,
    traffic,
)
from flowglass.operators.frequency import TieBreak, frequency, get_top_values
from flowglass.schema import FORWARD_BYTES
from flowglass.sources.delimited import read_raw_table
from flowglass.sources.lines import stage_lines_as_files
from flowglass.sources.tables import load_table
from tests.builders import make_flows_df
from tests.comparison import assert_same_rows
from tests.recording import recording


def values(df, column):
    return [row[column] for row in df.collect()]


def test_normalizes_column_names_to_unique_snake_case():
    raw_names = [" Flow Bytes/s", " Fwd Header Length", "FWD  header length ", "?", ""]
    expected = [
        "flow_bytes_s",
        "fwd_header_length",
        "fwd_header_length_2",
        "column",
        "column_2",
    ]
    assert columns.normalize_column_names(raw_names) == expected
    assert columns.normalize_column_names([" Label ", "Label"], snake_case=False) == [
        "Label",
        "Label_2",
    ]
    assert columns.normalize_column_names(["a", "a", "a_2", "a"]) == [
        "a",
        "a_3",
        "a_2",
        "a_4",
    ]


def test_selects_columns_by_position_pattern_and_type(spark):
    df = spark.createDataFrame([("80", "x", "y")], ["a.Destination", "b`", "c"])
    assert columns.select_positions(df, [-1, 2, 2]).collect() == [("y", "x", "x")]
    assert columns.select_matching(df, "DESTINATION", keep=["c"]).columns == [
        "c",
        "a.Destination",
    ]
    assert columns.select_typed(
        df, {"p": ("a.Destination", "long"), "q": ("b`", "long")}
    ).collect() == [(80, None)]
    with pytest.raises(ValueError, match="3 columns"):
        columns.select_positions(df, [4])


def test_normalizes_whitespace_only_in_string_columns(spark):
    df = spark.createDataFrame(
        [("\ta  b ", "", None, 1)], "a string, b string, c string, d int"
    )
    assert columns.normalize_column_whitespace(df).collect() == [("a b", "", None, 1)]


@pytest.mark.parametrize(
    ("ties", "order"),
    [
        (TieBreak.ASCENDING, [7, 9, 10, 80]),
        (TieBreak.TEXT_ASCENDING, [7, 10, 80, 9]),
        (TieBreak.TEXT_DESCENDING, [7, 9, 80, 10]),
    ],
)
def test_tie_break_determines_sort_order_and_top_values(spark, ties, order):
    df = spark.createDataFrame([(9,), (10,), (80,), (7,), (7,)], "port int")
    assert values(frequency(df, "port", ties), "port") == order
    assert values(get_top_values(df, "port", 2, ties), "port") == order[:2]


def test_valid_flows_allow_boundary_ports_and_negative_durations(spark):
    ports = (-1, 0, 65535, 65536, None)
    flows_df = make_flows_df(
        spark, *({"destination_port": port, "flow_duration": -1} for port in ports)
    )
    assert values(quality.filter_valid_flows(flows_df), "destination_port") == [
        0,
        65535,
    ]


def test_each_quality_rule_rejects_rows_independently(spark):
    valid_rows = [
        {"flow_duration": 10**9},
        {"destination_port": 10**6},
        {FORWARD_BYTES: 10**8},
        {"label": None},
    ]
    invalid_rows = [
        {"total_fwd_packets": None},
        {FORWARD_BYTES: -1},
        {"destination_port": 10**6 + 1},
        {"label": "laTESt"},
    ]
    assert values(
        quality.quality_filter(make_flows_df(spark, *valid_rows, *invalid_rows)),
        "flow_id",
    ) == [1, 2, 3, 4]


def test_nan_fails_non_negative_and_limit_checks(spark):
    df = spark.createDataFrame([(math.nan,)], "x double")
    assert df.select(
        quality.non_negative(["x"]), quality.all_within_limits({"x": 1e8})
    ).collect() == [(False, False)]


def test_rules_reject_non_numeric_strings_and_measures_parse_numeric_prefix(spark):
    raw_values = [
        "12.5",
        " 7\t",
        "-3",
        "1e3",
        "1,204",
        "40ms",
        "n/a",
        "NaN",
        "-",
        "",
        None,
    ]
    df = spark.createDataFrame(
        [(text, "2 packets", "all") for text in raw_values],
        "x string, y string, label string",
    )
    assert values(df.filter(quality.non_negative(["x"])), "x") == [
        "12.5",
        " 7\t",
        "1e3",
    ]
    assert values(df.filter(quality.all_within_limits({"x": 100})), "x") == [
        "12.5",
        " 7\t",
        "-3",
    ]
    assert values(ratios.with_ratio(df, "x", "y"), "ratio") == [
        6.25,
        3.5,
        -1.5,
        500,
        0.5,
        20,
        0,
        0,
        0,
        0,
        0,
    ]
    assert values(ratios.with_ratio(df, "y", "x"), "ratio")[4:] == [
        2,
        0.05,
        2,
        2,
        2,
        2,
        2,
    ]
    [summary] = signals.signals(
        df, signals.build_zero_filled_measures({"x": "x"})
    ).collect()
    assert (summary.flow_count, summary.x_mean, summary.x_min) == (
        11,
        pytest.approx(1057.5 / 11),
        -3,
    )
    ports_df = spark.createDataFrame(
        [("80", " -1"), ("80", "1.5"), ("n/a", "1"), ("65536", "1")],
        "port string, time string",
    )
    assert quality.filter_valid_flows(ports_df, "port", "port", "time").collect() == [
        ("80", " -1")
    ]


def test_table_operators_run_on_raw_files(spark, data_dir):
    raw_df = columns.normalize_headers(
        read_raw_table(
            spark, stage_lines_as_files(load_table(spark, data_dir, "flow_csv_lines"))
        )
    )
    valid_df = ratios.with_ratio(quality.quality_filter(raw_df))
    bucket_stats = signals.signals(
        valid_df,
        signals.build_zero_filled_measures(signals.TRAFFIC_MEASURES),
        by=["bucket"],
    ).collect()
    assert (
        len(bucket_stats) == 4
        and 0.8 < sum(row.flow_count for row in bucket_stats) / raw_df.count() < 1
    )
    assert all(math.isfinite(value) for row in bucket_stats for value in row[1:])


def test_duplicate_detection_compares_values_not_hashes(spark):
    flows_df = make_flows_df(
        spark,
        {"flow_bytes_s": 0.0, "flow_packets_s": math.nan},
        {
            "flow_bytes_s": -0.0,
            "flow_packets_s": -math.nan,
            "label": "Flood",
            "file_id": 2,
        },
        {"idle_max": None, "idle_min": 0},
        {"idle_max": 0, "idle_min": None},
        {"idle_max": 2**60},
        {"idle_max": 2**60 + 1},
    )
    assert quality.find_duplicate_flows(flows_df).collect() == [(1, 2, 2, 2)]


def test_common_affixes_require_six_rows_and_case_duplicates_require_two(spark):
    df = spark.createDataFrame(
        [(code,) for code in ["a-x"] * 6 + ["b-y"] * 5 + ["Ab", "aB", "d"]],
        "code string",
    )
    counts_df = codes.count_codes(df, "code")
    assert sorted(codes.find_common_affixes(counts_df).collect()) == [
        ("prefix", "a", 6),
        ("suffix", "x", 6),
    ]
    assert sorted(codes.find_case_duplicates(counts_df).collect()) == [
        ("a-x", 6, 1),
        ("ab", 2, 2),
        ("b-y", 5, 1),
    ]


def test_outlier_flag_is_strict_and_one_sided(spark):
    groups = {
        "exactly_3": [0] * 9 + [10],
        "beyond": [0] * 10 + [11],
        "constant": [5] * 4,
        "low": [0] * 20 + [-99],
    }
    df = spark.createDataFrame(
        [(label, x) for label, xs in groups.items() for x in xs], "label string, x int"
    )
    flagged_df = signals.flag_outliers(
        signals.round_signals(signals.signals(df, {"x": F.col("x")}), ["x"]), "x"
    )
    assert values(flagged_df.filter("outlier_flag = 'YES'"), "label") == ["beyond"]
    assert values(signals.find_outlier_rows(df, "x"), "x") == [11]


def test_sigma_clipping_stops_at_max_clips(spark):
    df = spark.createDataFrame(
        [("a", x) for x in [0.0] * 50 + [1e3, 1e6, 1e9]], "label string, x double"
    )
    limited_df = signals.compute_sigma_clipped_signals(df, "x", max_clips=2)
    assert limited_df.select("clips", "kept_count", "x_max").collect() == [(2, 51, 1e3)]
    assert signals.compute_sigma_clipped_signals(df, "x").select(
        "clips", "kept_count", "x_max"
    ).collect() == [(3, 50, 0.0)]


def test_sample_stddev_and_class_correlation_are_null_for_single_flow(spark):
    flows_df = quality.flag_malicious(make_flows_df(spark, {}))
    assert traffic.class_summary(flows_df).collect() == [(0, 1, 1.0, None, 1, 1)]
    assert traffic.correlation(flows_df, "flow_duration", "is_malicious").collect() == [
        (None,)
    ]


def test_exact_vs_substring_filtering_and_direct_vs_token_outcomes(spark):
    rows = [(3, "A", 10), (3, "A", 20), (3, "B", 30), (38, "A", 40), (7, "B", 50)]
    edges_df = spark.createDataFrame(rows, "entity bigint, token string, payload int")
    assert sorted(values(clusters.filter_significant_edges(edges_df), "payload")) == [
        10,
        20,
        30,
    ]
    assert sorted(values(clusters.filter_edges_by_substring(edges_df), "payload")) == [
        10,
        20,
        30,
        40,
    ]
    assert outcomes.aggregate_direct_outcomes(edges_df, "payload").collect() == [
        (3, 3, 3, 20.0, 20.0)
    ]
    links_df, payloads_df = outcomes.count_links_and_outcomes(edges_df, "payload")
    token_outcomes_df = outcomes.aggregate_token_outcomes(
        clusters.filter_significant_links(links_df), payloads_df
    )
    assert token_outcomes_df.collect() == [(3, 3, 8, 27.5, 25.0)]


def test_substring_keys_match_anywhere_in_long_token(spark):
    min_int64 = -(2**63)
    rows = (
        [(min_int64, None)] * 3
        + [(12, "")] * 3
        + [(5, "9" * 5000 + f"{min_int64}0012"), (121, "x12"), (None, "1 2")]
    )
    matched_df = clusters.filter_edges_by_substring(
        spark.createDataFrame(rows, "entity bigint, token string")
    )
    assert dict(matched_df.select("entity", "matched_keys").collect()) == {
        min_int64: 1,
        12: 1,
        5: 2,
        121: 1,
    }


def test_median_search_matches_brute_force_join(spark):
    rng = random.Random(9)
    rows = [
        (rng.randrange(25), rng.choice(["a", "a", "b", "c", None]), rng.randrange(60))
        for _ in range(120)
    ]
    edges_df = spark.createDataFrame(
        [*rows, (99, "none", None)], "entity int, token string, payload int"
    )
    result_df = outcomes.aggregate_token_outcomes(
        *outcomes.count_links_and_outcomes(edges_df, "payload"), fanout=3
    )
    payloads_by_entity = {}
    for entity, token, _ in rows:
        payloads_by_entity.setdefault(entity, []).extend(
            payload for _, other_token, payload in rows if other_token == token
        )
    expected = [
        (entity, len(xs), statistics.mean(xs), statistics.median(xs))
        for entity, xs in payloads_by_entity.items()
    ]
    assert_same_rows(
        result_df.drop("cluster_size").collect(), [*expected, (99, 0, None, None)]
    )


@pytest.mark.parametrize("edges", [10**9, 2 * 10**11])
def test_pair_counts_beyond_64_bits_do_not_overflow(spark, edges):
    links_df = spark.createDataFrame(
        [(1, "a", edges), (1, "b", edges)],
        "entity int, token string, edge_count bigint",
    )
    rows = [("a", 10.0, 25 * 10**8), ("b", 20.0, 10**9), ("b", 40.0, 15 * 10**8)]
    payloads_df = spark.createDataFrame(
        rows, "token string, outcome double, rows bigint"
    )
    assert_same_rows(
        outcomes.aggregate_token_outcomes(links_df, payloads_df, fanout=2).collect(),
        [(1, 2 * edges, 5 * 10**9 * edges, 21.0, 15.0)],
    )


def test_median_sorts_only_significant_entities(spark, tmp_path):
    edges_df = spark.range(1000).selectExpr(
        "IF(id < 4, -1, id) AS entity", "id AS payload"
    )
    with recording(spark, tmp_path) as recorded:
        assert outcomes.aggregate_direct_outcomes(edges_df, "payload").collect() == [
            (-1, 4, 4, 1.5, 1.5)
        ]
    assert recorded.rows_from("Exchange", "rangepartitioning") == 4
