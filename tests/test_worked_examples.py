"""Test catalog queries on small synthetic inputs against hand-computed expected results."""

import math
from datetime import date, timedelta

import pytest

from flowglass.plans import catalog
from flowglass.schema import FORWARD_BYTES, TCP_FLAGS
from tests.builders import (
    START_TIME,
    make_flow_line,
    flows,
    make_line_rows,
    write_data_dir,
    read_output_lines,
    read_part_files,
)
from tests.comparison import assert_same_rows

MONDAY = date(2024, 5, 6)
THURSDAY = date(2024, 5, 9)
THREE_DAYS_LATER = START_TIME + timedelta(days=3)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given tables, writing under ``output`` if provided."""

    def run_query(name, *output, **tables):
        input_dir = write_data_dir(tmp_path / f"data-{name}", tables)
        return catalog()[name](spark, input_dir, *map(str, output))

    return run_query


def make_flow_rows(columns: str, *rows: tuple) -> list[dict]:
    return flows(*(dict(zip(columns.split(), row, strict=True)) for row in rows))


def make_capture_file_rows(columns: str, *rows: tuple) -> list[dict]:
    defaults = {
        "file_name": "a.csv",
        "stored_in": "flow_csv_lines",
        "delivered_at": START_TIME,
    }
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_data_card_check(run):
    files = dict.fromkeys(range(1, 7), ["a,b", "1,2", " ", "3,4"])
    data_cards = make_capture_file_rows(
        "file_id stated_rows stated_columns",
        (1, 2, 2),
        (2, 3, None),
        (3, 4, 2),
        (4, 1, 3),
        (5, None, None),
        (9, 1, 2),
    )
    result = (
        run(
            "data_card_check",
            flow_csv_lines=make_line_rows(files),
            capture_files=data_cards,
        )
        .orderBy("file_id")
        .collect()
    )
    assert [row.status for row in result] == [
        "ok",
        "ok",
        "row_mismatch",
        "column_mismatch",
        "ok",
        "no_card",
        "no_data",
    ]
    assert (result[0][:3], result[-1][:3]) == ((1, 2, 2), (9, 0, None))


def test_mixed_format_scan(run):
    result_df = run(
        "mixed_format_scan",
        flow_csv_lines=make_line_rows(
            {1: ["p,l", '80,"A,B"', '81,"A,B"', '81,"A,B"\r'], 2: ["p,l", "80,C", ""]}
        ),
        flow_tsv_lines=make_line_rows({3: ["p\tl", '80\t"A,B"']}),
        capture_files=make_capture_file_rows(
            "file_id file_name", (1, "a.csv.gz"), (3, "c.tsv")
        ),
    )
    assert_same_rows(
        result_df.collect(),
        [
            ("csv", True, "A,B", 3, 2),
            ("csv", False, "C", 1, 1),
            ("tsv", False, '"A,B"', 1, 1),
        ],
    )


def test_header_normalization(run):
    result_df = run(
        "header_normalization",
        flow_csv_lines=make_line_rows(
            {7: ["\ufeff Flow Bytes/s,FLOW bytes s ,?\r", "x"]}
        ),
    )
    assert sorted(result_df.collect()) == [
        (7, 1, " Flow Bytes/s", "Flow Bytes/s", "flow_bytes_s"),
        (7, 2, "FLOW bytes s ", "FLOW bytes s", "flow_bytes_s_2"),
        (7, 3, "?", "?", "column"),
    ]


def test_lines_without_port_zero(run):
    files = {
        1: ["0,h", "0,a", " \t0,b", "00,c", "0 ,d", "0", "80,0,", "", "9,f"],
        2: ["h", "1,g"],
    }
    result = (
        run("lines_without_port_zero", flow_csv_lines=make_line_rows(files))
        .orderBy("line_id")
        .collect()
    )
    assert [row.line_text for row in result] == [
        "00,c",
        "0 ,d",
        "0",
        "80,0,",
        "",
        "9,f",
        "1,g",
    ]
    assert [row.line_text for row in result if not row.in_preview] == ["9,f"]


def test_quality_rule_audit(run):
    valid_record = {
        "protocol_type": "tcp",
        "service": "web",
        "flag": "DONE",
        "duration": 1,
        "src_bytes": 0,
        "dst_bytes": 10**8,
    }
    row_overrides = [
        {},
        {"flag": ""},
        {"duration": -1},
        {"duration": None},
        {"src_bytes": 10**8 + 1, "flag": "SELFTEST"},
    ]
    records = [
        valid_record | overrides | {"record_id": record_id}
        for record_id, overrides in enumerate(row_overrides)
    ]
    assert run("quality_rule_audit", service_records=records).collect() == [
        ("valid_key", 5, 1, 1),
        ("non_negative", 5, 2, 1),
        ("reasonable_range", 5, 2, 0),
        ("not_test", 5, 1, 0),
        ("all_rules", 5, 4, 2),
    ]


def test_missing_value_profile(run):
    flow_rows = make_flow_rows(
        "flow_bytes_s label",
        (None, " \t"),
        (math.nan, ""),
        (-math.inf, None),
        (math.inf, "NaN"),
        (0, "\u00a0"),
    )
    result = run("missing_value_profile", flows=flow_rows).collect()
    assert len(result) == 79 and {row.total_rows for row in result} == {5}
    assert sorted(row for row in result if any(row[2:])) == [
        ("flow_bytes_s", 5, 1, 0, 1, 2),
        ("label", 5, 1, 2, 0, 0),
    ]


def test_flow_consistency_audit(run):
    # Two packets and two bytes over two seconds give expected rates of 1 packet/s and 1 byte/s.
    valid_flow = {"flow_duration": 2_000_000}
    row_overrides = [
        {"flow_bytes_s": 1.0009},
        {"flow_bytes_s": 1.0011},
        {"flow_packets_s": math.nan, "fwd_header_length_2": 2},
        {"flow_duration": -1, "min_packet_length": 2},
        {"flow_duration": 0, "max_packet_length": None},
    ]
    result_df = run(
        "flow_consistency_audit",
        flows=flows(*(valid_flow | overrides for overrides in row_overrides)),
    ).drop("file_id")
    expected = [
        (2, "byte_rate"),
        (3, "header_copy"),
        (3, "packet_rate"),
        (4, "length_order"),
        (4, "negative_duration"),
    ]
    assert sorted(result_df.collect()) == expected


def test_exclude_matching_and_table_shape(run):
    flow_rows = make_flow_rows("destination_port", (0,), (10,), (None,), (0,))
    assert sorted(run("exclude_matching", flows=flow_rows).collect()) == [
        (2, 10),
        (3, None),
    ]
    assert run("table_shape", flows=flow_rows).collect() == [(4, 79)]


def test_cluster_degrees_histogram_and_overlap(run):
    edges = [
        (1, "A"),
        (1, "A"),
        (1, "B"),
        (2, "A"),
        (2, "B"),
        (2, "C"),
        *[(99, "A")] * 4,
        (7, "C"),
        (7, "C"),
    ]
    flow_rows = make_flow_rows("flow_duration label", *edges)
    assert sorted(run("cluster_size_histogram", flows=flow_rows).collect()) == [
        (3, 2),
        (4, 1),
    ]
    assert sorted(run("cluster_node_degrees", flows=flow_rows).collect()) == [
        *[("entity", "1", 3, 2), ("entity", "2", 3, 3), ("entity", "99", 4, 1)],
        *[("token", "A", 7, 3), ("token", "B", 2, 2), ("token", "C", 1, 1)],
    ]
    assert_same_rows(
        run("label_overlap", flows=flow_rows).collect(),
        [("A", "B", 2, 2 / 3), ("A", "C", 1, 1 / 3), ("B", "C", 1, 0.5)],
    )


def test_label_can_be_top_token_in_clusters_but_not_overall(run):
    # Thirty labels have four flows each, all with unique durations. Two extra flows rank L00 first overall.
    unclustered_rows = [
        (100 + 4 * label + i, f"L{label:02}") for label in range(30) for i in range(4)
    ]
    flow_rows = make_flow_rows(
        "flow_duration label",
        *unclustered_rows,
        *[(1, "Beacon")] * 3,
        (1, "L00"),
        (1, "L00"),
    )
    stats_by_token = {
        row.token: row[1:]
        for row in run("top_tokens_comparison", flows=flow_rows).collect()
    }
    assert len(stats_by_token) == 31 and stats_by_token["Beacon"] == (
        1,
        3,
        None,
        None,
        True,
    )
    assert (stats_by_token["L00"], stats_by_token["L29"]) == (
        (2, 2, 1, 6, False),
        (None, None, 2, 4, False),
    )
    assert run("top_tokens_diff", flows=flow_rows).collect() == [("Beacon",)]


def test_traffic_subtotals(run):
    flow_rows = make_flow_rows(
        "file_id flow_duration label",
        (1, 2, "BENIGN"),
        (2, 4, "BENIGN"),
        (1, 6, "Flood"),
        (1, 9, None),
    )
    result_df = run(
        "traffic_subtotals",
        flows=flow_rows,
        capture_files=make_capture_file_rows("file_id sensor", (1, "north")),
    )
    benign = (2, 3.0, math.sqrt(2), 2, 4)
    malicious = (1, 6.0, None, 6, 6)
    expected = [
        (0, None, None, None, 3, 4.0, 2.0, 2, 6),
        *[(1, 0, None, None, *benign), (2, 0, MONDAY, None, *benign)],
        *[
            (3, 0, MONDAY, "north", 1, 2.0, None, 2, 2),
            (3, 0, MONDAY, None, 1, 4.0, None, 4, 4),
        ],
        *[
            (1, 1, None, None, *malicious),
            (2, 1, MONDAY, None, *malicious),
            (3, 1, MONDAY, "north", *malicious),
        ],
    ]
    assert_same_rows(result_df.collect(), expected)


def test_daily_port_shift(run):
    monday_rows = [(START_TIME, port) for port in range(1, 22)]
    flow_rows = make_flow_rows(
        "captured_at destination_port",
        *monday_rows,
        *((THREE_DAYS_LATER, port) for port in (21, 21, 20, 500)),
    )
    result = sorted(run("daily_port_shift", flows=flow_rows).collect())
    assert result[:20] == [
        (MONDAY, port, 1, port, None, None, None) for port in range(1, 21)
    ]
    assert result[20:] == [
        (THURSDAY, 20, 1, 2, 20, 1, False),
        (THURSDAY, 21, 2, 1, 21, 1, True),
        (THURSDAY, 500, 1, 3, None, 0, True),
    ]


def test_port_attack_profile_and_top_ports_per_label(run):
    rows = [
        (22, "Probe", 1),
        (22, "Flood", 2),
        (22, "BENIGN", 3),
        (22, "BENIGN", 6),
        (80, "BENIGN", 5),
        (70000, "Flood", 1),
    ]
    flow_rows = make_flow_rows(
        "destination_port label flow_duration", *rows, (53, "BENIGN", 7)
    )
    expected_profile = [
        (22, 4, 2, 0.5, 2, "Flood", 3.0),
        (53, 1, 0, 0.0, 0, None, 7.0),
        (80, 1, 0, 0.0, 0, None, 5.0),
    ]
    assert (
        sorted(run("port_attack_profile", flows=flow_rows).collect())
        == expected_profile
    )
    assert sorted(run("top_ports_per_label", flows=flow_rows).collect()) == [
        *[
            ("BENIGN", 22, 2, 1, 0.5),
            ("BENIGN", 53, 1, 2, 0.25),
            ("BENIGN", 80, 1, 3, 0.25),
        ],
        *[("Flood", 22, 1, 1, 1.0), ("Probe", 22, 1, 1, 1.0)],
    ]


def test_tcp_flag_patterns(run):
    syn_only = dict.fromkeys(TCP_FLAGS, 0) | {"syn_flag_count": 3}
    flow_rows = flows(
        syn_only | {"label": "Probe"},
        syn_only,
        {"ece_flag_count": None},
        {"ece_flag_count": None},
    )
    expected = [
        ("Probe", "01000000", 1, 1.0, 2.0),
        ("BENIGN", "01000000", 1, 1 / 3, 2 / 3),
        ("BENIGN", "1111111?", 2, 2 / 3, 4 / 3),
    ]
    assert_same_rows(run("tcp_flag_patterns", flows=flow_rows).collect(), expected)


def test_duration_threshold_sweep(run):
    rows = [
        (9, "Flood"),
        (5, "Flood"),
        (5, "BENIGN"),
        *[(-1, "BENIGN")] * 3,
        (None, "Flood"),
        (7, None),
    ]
    result_df = run(
        "duration_threshold_sweep", flows=make_flow_rows("flow_duration label", *rows)
    )
    assert sorted(result_df.collect()) == [
        (-1, 2, 4, 1.0, 1.0),
        (5, 2, 1, 1.0, 0.25),
        (9, 1, 0, 0.5, 0.0),
    ]


def test_payload_duration_regression(run):
    points = [
        ("rising", 0, 0),
        ("rising", 1, 4),
        ("rising", 2, 2),
        ("rising", -1, 9),
        ("flat", 1, 5),
        ("flat", 2, 5),
        ("one", 1, 5),
    ]
    flow_rows = make_flow_rows(
        f"label flow_duration {FORWARD_BYTES}",
        *((label, x * 10**6, y) for label, x, y in points),
    )
    expected = [
        ("rising", 3, 1.0, 1.0, 0.25),
        ("flat", 2, 0.0, 5.0, None),
        ("one", 1, None, None, None),
    ]
    assert_same_rows(
        run("payload_duration_regression", flows=flow_rows).collect(), expected
    )


def test_service_family_ratios(run):
    rows = [
        (1, "Web-1", 6, 0),
        (1, "Web-1", 6, 0),
        (2, "WEB-2-x", 1, 4),
        (3, "web", 2, 4),
        (4, None, None, 3),
        (5, "-a", 4, 2),
    ]
    records = [
        dict(zip(("record_id", "service", "src_bytes", "dst_bytes"), row))
        for row in rows
    ]
    expected = [("", 2, 1.0, 1, 0, 0, 1), ("web", 3, 2.25, 0, 1, 1, 1)]
    assert (
        sorted(run("service_family_ratios", service_records=records).collect())
        == expected
    )


def test_all_measure_signals_and_class_correlation(run):
    flow_rows = make_flow_rows(
        "label idle_mean",
        ("BENIGN", 1),
        ("BENIGN", 3),
        ("BENIGN", math.inf),
        ("Flood", 3),
        ("Flood", 5),
    )
    signals = {
        row[:2]: row[2:]
        for row in run("all_measure_signals", flows=flow_rows).collect()
    }
    assert len(signals) == 2 * 78 and signals["BENIGN", "idle_mean"] == (
        2,
        2.0,
        1.0,
        1.0,
        3.0,
        1.0,
    )
    assert signals["Flood", "idle_max"] == (2, 1.0, 0.0, 1.0, 1.0, None)
    correlations = {
        row.measure_name: row[1:]
        for row in run("measure_class_correlation", flows=flow_rows).collect()
    }
    assert (correlations["idle_mean"], correlations["idle_max"]) == (
        (4, pytest.approx(math.sqrt(0.5))),
        (5, None),
    )


def test_csv_and_text_sinks_count_every_flow(run, tmp_path):
    flow_rows = make_flow_rows(
        "destination_port label", (None, None), (None, ""), (9, ""), (80, 'a,"b"')
    )
    assert_same_rows(
        run("sink_csv", tmp_path, flows=flow_rows).collect(),
        [("", 2), (None, 1), ('a,"b"', 1)],
    )
    assert read_part_files(tmp_path / "freq_label") == [
        ["label,flow_count", '"",2', r"\N,1", '"a,""b""",1']
    ]
    run("sink_text", tmp_path, flows=flow_rows)
    assert read_output_lines(tmp_path / "freq_port") == [
        "      2 ",
        "      1 9",
        "      1 80",
    ]


def test_filter_clean_and_convert_write_expected_files(run, tmp_path):
    valid_line = make_flow_line("\t", destination_port=" 12.5") + "\r"
    whitespace_line = " 1 \t\ta  b\r"
    lines = make_line_rows(
        {
            1: [
                " Port\t Label",
                valid_line,
                make_flow_line("\t", label="laTESt"),
                whitespace_line,
            ]
        }
    )
    run("quality_filter", tmp_path, flow_tsv_lines=lines)
    assert read_part_files(tmp_path / "filtered") == [[" Port\t Label", valid_line]]
    run("clean_fields", tmp_path, flow_tsv_lines=lines)
    [[header, first_line, _, last_line]] = read_part_files(tmp_path / "cleaned")
    assert (header, first_line, last_line) == (
        "Port\tLabel",
        make_flow_line("\t", destination_port="12.5"),
        "1\t\ta b",
    )
    run(
        "csv_to_tsv",
        tmp_path,
        flow_csv_lines=make_line_rows(
            {2: ["c", '""'], 1: [" a,b\r", 'x""y,"1,""2"""', ""]}
        )[::-1],
    )
    assert read_part_files(tmp_path / "tsv") == [
        [" a\tb", 'x""y\t1,"2"', ""],
        ["c", ""],
    ]
