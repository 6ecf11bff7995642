"""End-to-end CLI tests for the file-to-file jobs. The malformed lines are synthetic."""

import gzip
import logging

import pytest
from pyspark.errors import AnalysisException

from flowglass.cli import main
from flowglass.plans import cleaning, clusters, frequencies
from tests.builders import (
    HEADER_NAMES,
    make_flow_line,
    read_output_lines,
    read_part_files,
)
from tests.recording import recording

pytestmark = pytest.mark.usefixtures("spark")

CSV_HEADER = ",".join(HEADER_NAMES)
TSV_HEADER = "\t".join(HEADER_NAMES)


def run_job(command, work_dir, filename, lines, *options):
    content = "".join(f"{line}\n" for line in lines).encode()
    (work_dir / filename).write_bytes(
        gzip.compress(content) if filename.endswith(".gz") else content
    )
    main([command, str(work_dir / filename), str(work_dir / "out"), *options])
    return work_dir / "out"


def test_summary_logs_load_stats_and_rerun_overwrites_output(tmp_path, caplog):
    run_job(
        "summarize", tmp_path, "old.csv", [CSV_HEADER, make_flow_line(label="Stale")]
    )
    valid_lines = [
        make_flow_line(),
        make_flow_line(flow_duration=3),
        make_flow_line(destination_port=9, flow_duration=8, label='"Z, 2"'),
    ]
    with caplog.at_level(logging.INFO, "flowglass"):
        out = run_job(
            "summarize",
            tmp_path,
            "new.csv",
            [CSV_HEADER, *valid_lines, make_flow_line(destination_port=65536), "1,2"],
        )
    assert read_part_files(out / "freq_label") == [
        ["label,flow_count", "BENIGN,2", '"Z, 2",1']
    ]
    assert read_part_files(out / "top_ports") == [
        ["destination_port,flow_count,port_rank", "80,2,1", "9,1,2"]
    ]
    assert read_output_lines(out / "flow_summary", headed=True) == [
        "0,2,2.0,1.4142135623730951,1,3",
        "1,1,8.0,,8,8",
    ]
    assert (
        "Loaded 5 rows and 79 columns" in caplog.text
        and "malicious: 0.9607" in caplog.text
    )


def test_summary_resolves_reordered_columns_by_name(tmp_path):
    lines = [
        "Id, Label, Flow Duration , Destination Port",
        "1,BENIGN,5,443",
        "2,Flood,7,22",
        "3,Flood,9,22",
    ]
    column_options = [
        "--label-column",
        "label",
        "--duration-column",
        "Flow Duration",
        "--port-column",
    ]
    out = run_job(
        "summarize", tmp_path, "a.csv", lines, *column_options, "Destination Port"
    )
    assert read_output_lines(out / "top_ports", headed=True) == ["22,2,1", "443,1,2"]
    assert read_output_lines(out / "flow_summary", headed=True) == [
        "0,1,5.0,,5,5",
        "1,2,8.0,1.4142135623730951,7,9",
    ]
    with pytest.raises(ValueError, match="no column 'Port'"):
        run_job("summarize", tmp_path, "a.csv", lines, *column_options, "Port")


@pytest.mark.parametrize(
    ("command", "delimiter", "passes"),
    [
        ("summarize", ",", 1),
        ("clusters", ",", 1),
        ("explore", ",", 2),
        ("signals", "\t", 3),
    ],
)
def test_raw_input_scan_count(spark, tmp_path, command, delimiter, passes):
    lines = [
        delimiter.join(HEADER_NAMES),
        *(make_flow_line(delimiter, flow_duration=n % 50) for n in range(2000)),
    ]
    with recording(spark, tmp_path) as recorded:
        run_job(command, tmp_path, "raw.txt", lines)
    assert recorded.rows_from("Scan", "raw.txt") / len(lines) == pytest.approx(
        passes, abs=0.02
    )


def test_preview_reads_across_files_until_row_limit(tmp_path):
    (tmp_path / "in").mkdir()
    files = {
        "a.csv": ["h", "0,a", "1,b"],
        "b.csv": [],
        "c.csv": ["h", " ", *(f"{port},c" for port in range(9))],
    }
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))
    main(["explore", str(tmp_path / "in"), str(tmp_path / "out")])
    assert read_output_lines(tmp_path / "out" / "preview") == [
        "1,b",
        "1,c",
        "2,c",
        "3,c",
        "4,c",
    ]


def test_explore_gzipped_file_with_custom_delimiter(tmp_path):
    header = ";".join(HEADER_NAMES)
    ports = [0, 9, 53, 53, 10, 80, 7, 0]
    data = [
        make_flow_line(";", destination_port=port, flow_duration=n)
        for n, port in enumerate(ports)
    ]
    options = ["--delimiter", ";", "--sample-size", "3", "--top-ports", "3"]
    out = run_job("explore", tmp_path, "a.csv.gz", [header, *data], *options)
    counts = ("2 53", "2 0", "1 9", "1 80", "1 7", "1 10")
    assert read_output_lines(out / "freq_dst_port") == [
        f"      {line}" for line in counts
    ]
    assert read_output_lines(out / "top_dst_port") == [
        "      2 53",
        "      2 0",
        "      1 9",
    ]
    assert read_output_lines(out / "freq_total_bwd_pkts") == ["      8 1"]
    assert read_output_lines(out / "port_packet_pairs") == [
        "0;1",
        "10;1",
        "53;1",
        "7;1",
        "80;1",
        "9;1",
    ]
    assert read_output_lines(out / "matching_header") == [header]
    assert read_output_lines(out / "preview") == data[1:6]
    [[sample_header, *sampled_lines]] = read_part_files(out / "sample")
    assert (
        sample_header == header
        and len(set(sampled_lines) & set(data)) == len(sampled_lines) == 3
    )


def test_cluster_discovery_writes_every_stage(tmp_path):
    rows = [
        (7, "B", 50),
        (3, "A", 10),
        (38, "A", 40),
        (3, "B", 30),
        (3, "A", 20),
        (7, "B", "n/a"),
    ]
    data = [
        make_flow_line(flow_duration=entity, label=token, total_length_of_fwd_packets=x)
        for entity, token, x in rows
    ]
    out = run_job("clusters", tmp_path, "a.csv", [CSV_HEADER, *data, "80,7"])
    assert read_output_lines(out / "edges") == [
        "3\tA",
        "3\tA",
        "3\tB",
        "38\tA",
        "7\tB",
        "7\tB",
    ]
    assert read_output_lines(out / "edges_thresholded") == ["3\tA", "3\tA", "3\tB"]
    assert read_output_lines(out / "entity_counts", headed=True) == [
        "3\t3",
        "7\t2",
        "38\t1",
    ]
    assert read_output_lines(out / "significant_entities") == ["3"]
    assert read_output_lines(out / "cluster_sizes", headed=True) == ["3\t3"]
    assert read_output_lines(out / "cluster_size_histogram") == [
        "cluster_size\tcluster_count",
        "3\t1",
    ]
    assert read_output_lines(out / "node_degrees", headed=True) == [
        "entity\t3\t3\t2",
        "token\tA\t2\t1",
        "token\tB\t1\t1",
    ]
    assert read_output_lines(out / "top_tokens_clusters") == ["      2 A", "      1 B"]
    assert read_output_lines(out / "top_tokens_overall") == ["      3 B", "      3 A"]
    assert read_output_lines(out / "top_tokens_only_in_clusters") == []
    assert read_output_lines(out / "cluster_outcomes", headed=True) == [
        "3\t3\t8\t27.5\t25.0"
    ]


def test_cluster_discovery_with_custom_fields_and_substring_matching(tmp_path):
    data = ["a,ab,1", "a,ab,2", "b,cabc,3", "xab,z,4", "a,ba,6", "c,a,7"]
    field_options = [
        "--entity-field",
        "2",
        "--token-field",
        "1",
        "--outcome-field",
        "-1",
        "--min-fields",
        "3",
    ]
    out = run_job(
        "clusters",
        tmp_path,
        "a.csv",
        ["token,entity,x", *data],
        *field_options,
        "--min-edges",
        "2",
        "--substring",
    )
    assert read_output_lines(out / "edges_thresholded") == [
        "ab\ta",
        "ab\ta",
        "cabc\tb",
        "z\txab",
    ]
    assert read_output_lines(out / "cluster_sizes", headed=True) == [
        "ab\t2",
        "z\t1",
        "cabc\t1",
    ]
    assert (
        read_output_lines(out / "cluster_outcomes", headed=True)[0]
        == "ab\t2\t6\t3.0\t2.0"
    )


def test_realign_splits_label_on_double_space(tmp_path):
    out = run_job(
        "signals",
        tmp_path,
        "a.tsv",
        [TSV_HEADER, make_flow_line("\t", label="Slow  Drip")],
        "--realign",
    )
    assert read_output_lines(out / "freq_label", headed=True) == ["Drip\t1"]


def test_signal_discovery_uses_cleaned_raw_and_filtered_lines(tmp_path):
    data = [
        make_flow_line(
            "\t",
            label=" Slow  Drip",
            flow_bytes_s="0.25kb",
            total_length_of_fwd_packets=0,
        )
        + "\r",
        make_flow_line(
            "\t", label="Slow Drip", flow_bytes_s="NaN", destination_port=" 443"
        ),
        make_flow_line(
            "\t",
            label="Load Test",
            total_length_of_fwd_packets=12,
            total_length_of_bwd_packets=0,
        ),
    ]
    out = run_job("signals", tmp_path, "a.tsv", [TSV_HEADER, *data])
    assert read_output_lines(out / "sample_before") == [TSV_HEADER, *data]
    assert read_output_lines(out / "sample_after") == read_output_lines(out / "cleaned")
    assert read_output_lines(out / "top_labels") == [
        "label\tflow_count",
        "Slow Drip\t2",
        "Load Test\t1",
    ]
    assert read_output_lines(out / "port_label_pairs", headed=True) == [
        "443\tSlow Drip",
        "80\tLoad Test",
        "80\tSlow Drip",
    ]
    assert read_output_lines(out / "filtered") == [TSV_HEADER, *data[:2]]
    assert sorted(read_output_lines(out / "ratio_buckets", headed=True)) == [
        "HI\t1",
        "MID\t1",
        "ZERO\t1",
    ]
    assert read_output_lines(out / "ratio_summary")[1].split() == [
        "1",
        "3",
        "4.333",
        "0.000",
        "12.000",
    ]
    assert read_output_lines(out / "code_lengths", headed=True) == ["SHORT\t3"]
    assert read_output_lines(out / "signals_ranked", headed=True) == [
        " Slow  Drip\t1\t1.000\t0.000\t1.0\t1.0\t0.250\t0.000\t0.3\t0.3",
        "Slow Drip\t1\t1.000\t0.000\t1.0\t1.0\t0.000\t0.000\t0.0\t0.0",
    ]
    assert {
        line.split("\t")[-1] for line in read_output_lines(out / "signals_outliers")
    } == {"outlier_flag", "NO"}


def test_load_is_idempotent(spark, tmp_path):
    data = [
        make_flow_line(flow_bytes_s=" -Infinity", idle_min=" ", label=""),
        make_flow_line(idle_min="1.5"),
        '1,"2\r',
    ]
    for _ in range(2):
        out = run_job("load", tmp_path, "a.csv", [CSV_HEADER, *data, " "])
    [flow] = (
        spark.read.parquet(str(out / "flows"))
        .drop("line_id", "file_id", "line_no")
        .collect()
    )
    assert len(flow) == 79
    assert (flow.flow_bytes_s, flow.idle_max, flow.idle_min, flow.label) == (
        float("-inf"),
        1,
        None,
        None,
    )
    quarantine_df = spark.read.parquet(str(out / "quarantine")).select(
        "status", "bad_field", "line_text"
    )
    assert sorted(quarantine_df.collect()) == [
        ("bad_number", 78, data[1]),
        ("field_count", None, data[2]),
    ]


def test_convert_unquotes_fields_and_preserves_values(tmp_path):
    out = run_job(
        "convert", tmp_path, "a.csv", [" a,b\r", '"1,204","say ""hi"""', "", " 007,,"]
    )
    assert read_output_lines(out / "tsv") == [
        " a\tb",
        '1,204\tsay "hi"',
        "",
        " 007\t\t",
    ]


def test_type_inference_ignores_a_repeated_header(tmp_path):
    out = run_job(
        "infer-types",
        tmp_path,
        "a.csv",
        [CSV_HEADER, make_flow_line(flow_duration="1e3"), CSV_HEADER],
    )
    assert read_output_lines(out / "column_types")[1:3] == [
        "1,bigint,0,1,0,0",
        "2,double,0,0,1,0",
    ]


@pytest.mark.parametrize("command", ["summarize", "explore", "clusters", "signals"])
def test_missing_input_fails_before_anything_is_written(tmp_path, command):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        main([command, str(tmp_path / "missing.csv"), str(tmp_path / "out")])
    assert not (tmp_path / "out").exists()


def test_job_rejects_input_inside_output_directory(tmp_path):
    (tmp_path / "cleaned").mkdir()
    (tmp_path / "cleaned" / "a.tsv").write_text(TSV_HEADER)
    with pytest.raises(ValueError, match="must not lie in the output"):
        main(["signals", str(tmp_path / "cleaned"), tmp_path.as_uri()])
    assert (tmp_path / "cleaned" / "a.tsv").read_text() == TSV_HEADER


def test_named_queries_can_be_listed_and_stored(spark, data_dir, tmp_path, capsys):
    main(["list"])
    assert "class_summary" in capsys.readouterr().out
    main(["query", "ratio_summary", data_dir, "--output", str(tmp_path)])
    report = read_output_lines(tmp_path / "ratio_summary", headed=True)
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(report)


def test_sorted_outputs_preserve_order_across_part_files(
    spark, data_dir, tmp_path, as_if_large
):
    extract_rows = (
        frequencies.sorted_port_label_extract(spark, data_dir, str(tmp_path))
        .orderBy("place")
        .collect()
    )
    pairs = [f"{row.port_text}\t{row.label}" for row in extract_rows]
    assert read_output_lines(tmp_path / "port_label_pairs", headed=True) == pairs

    clusters.thresholded_edges(spark, data_dir, str(tmp_path))
    entities = [
        line.split("\t")[1]
        for line in read_output_lines(tmp_path / "edges_thresholded", headed=True)
    ]
    assert len(read_part_files(tmp_path / "edges_thresholded")) > 1
    assert entities == sorted(entities, key=lambda entity: float(entity or "-inf"))

    cleaned_df = cleaning.clean_lines(spark, data_dir, str(tmp_path))
    raw_df = spark.read.parquet(f"{data_dir}/flow_tsv_lines.parquet")
    sorted_df = raw_df.join(cleaned_df, "line_id").orderBy("file_id", "line_no")
    assert read_output_lines(tmp_path / "cleaned") == [
        row.cleaned_text for row in sorted_df.collect()
    ]
