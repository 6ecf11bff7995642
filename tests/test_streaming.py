"""Test streaming queries across micro-batches and restarts against batch SQL over the full input."""

import os
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from flowglass.plans import streams
from flowglass.sources import stored_table
from flowglass.sources.lines import stream_data_lines
from flowglass.sources.tables import load_table, stream_table
from flowglass.streaming import incidents, records, summaries
from tests.builders import (
    HEADER_NAMES,
    START_TIME,
    add_parquet_file,
    make_edge_case_flows,
    make_edge_case_connection_records,
    make_edge_case_tables,
    make_flow_line,
    flows,
)
from tests.comparison import assert_matches_sql
from tests.failures import fail_at_commit
from tests.recording import recording


@pytest.mark.parametrize(
    ("job", "statement", "table", "after"),
    [
        (summaries.label_signals, streams.STREAM_LABEL_SIGNALS_SQL, "table", True),
        (summaries.attack_windows, streams.STREAM_ATTACK_WINDOWS_SQL, "table", False),
        (
            summaries.hourly_top_ports,
            streams.STREAM_HOURLY_TOP_PORTS_SQL,
            "table",
            True,
        ),
        (incidents.attack_episodes, streams.STREAM_ATTACK_EPISODES_SQL, "table", True),
        (
            incidents.thresholded_edges,
            streams.STREAM_THRESHOLDED_EDGES_SQL,
            "table",
            True,
        ),
        (
            incidents.thresholded_edges,
            streams.STREAM_THRESHOLDED_EDGES_SQL,
            "pending",
            True,
        ),
    ],
    ids=[
        "signals",
        "windows",
        "top_ports",
        "episodes",
        "edges_between_commits",
        "edges_after_commits",
    ],
)
def test_output_is_exactly_once_after_mid_batch_failure(
    spark, tmp_path, job, statement, table, after
):
    def run_stream():
        return job(
            stream_table(spark, str(tmp_path), "flows", files_per_batch=1),
            str(tmp_path / "out"),
        ).result()

    rows = make_edge_case_flows() + flows(
        *({"flow_id": 9000 + n, "flow_duration": 777} for n in range(3))
    )
    add_parquet_file(tmp_path, "flows", rows[0::3])
    run_stream()
    add_parquet_file(tmp_path, "flows", rows[1::3])
    with fail_at_commit(table, after), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_stream()
    add_parquet_file(tmp_path, "flows", rows[2::3])
    assert_matches_sql(run_stream(), statement, str(tmp_path))


def test_edges_are_buffered_until_entity_has_three(spark, tmp_path):
    output_counts = []
    for row in flows(*[{"flow_duration": None}] * 4):
        add_parquet_file(tmp_path, "flows", [row])
        output_counts.append(
            streams.stream_thresholded_edges(
                spark, str(tmp_path), str(tmp_path / "out")
            ).count()
        )
    assert output_counts == [0, 0, 3, 4]


def test_late_flow_merges_two_episodes(spark, tmp_path):
    def ingest_flows(*offsets):
        add_parquet_file(
            tmp_path,
            "flows",
            flows(
                *(
                    {"label": "Flood", "captured_at": START_TIME + offset}
                    for offset in offsets
                )
            ),
        )
        episodes_df = streams.stream_attack_episodes(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return [row.flow_count for row in episodes_df.orderBy("first_seen").collect()]

    assert ingest_flows(
        timedelta(0), timedelta(minutes=10), timedelta(minutes=15, microseconds=1)
    ) == [1, 1, 1]
    assert ingest_flows(timedelta(minutes=5)) == [3, 1]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (incidents.thresholded_edges, streams.STREAM_THRESHOLDED_EDGES_SQL),
        (incidents.attack_episodes, streams.STREAM_ATTACK_EPISODES_SQL),
    ],
    ids=["edges", "episodes"],
)
def test_rows_written_scale_with_batch_size(
    spark, tmp_path, monkeypatch, job, statement
):
    def ingest_days(days):
        for day in days:
            common_fields = {
                "label": "Flood",
                "captured_at": START_TIME + timedelta(days=day),
            }
            flow_ids = range(40 * day, 40 * day + 40)
            row_overrides = (
                {
                    "flow_id": n,
                    "destination_port": n,
                    "flow_duration": n if n % 4 else n % 160,
                }
                for n in flow_ids
            )
            add_parquet_file(
                tmp_path,
                "flows",
                flows(*(common_fields | overrides for overrides in row_overrides)),
            )
        return job(
            stream_table(spark, str(tmp_path), "flows", files_per_batch=1),
            str(tmp_path / "out"),
        ).result()

    monkeypatch.setattr(stored_table, "APPENDS_PER_COMPACTION", 3)
    ingest_days(range(12))
    with recording(spark, tmp_path) as recorded:
        result_df = ingest_days([12])
    assert 40 <= recorded.rows_written() <= 80
    assert_matches_sql(result_df, statement, str(tmp_path))


def test_episode_extends_across_midnight_in_both_directions(spark, tmp_path):
    for minutes in ([22], [18], [27, 2000], [13], [32, 8]):
        row_overrides = (
            {"label": "Flood", "captured_at": START_TIME + timedelta(minutes=minute)}
            for minute in minutes
        )
        add_parquet_file(tmp_path, "flows", flows(*row_overrides))
        episodes_df = streams.stream_attack_episodes(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert [row.flow_count for row in episodes_df.orderBy("first_seen").collect()] == [
        6,
        1,
    ]


def test_label_counts_resume_after_failure_and_ingest_each_file_once(spark, tmp_path):
    def ingest_files(*file_ids):
        lines = make_edge_case_tables()["flow_csv_lines"]
        add_parquet_file(
            tmp_path,
            "flow_csv_lines",
            [line for line in lines if line["file_id"] in file_ids],
        )
        return streams.stream_csv_label_counts(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    assert ingest_files().collect() == []
    ingest_files(101, 104)
    with fail_at_commit("table", after=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        ingest_files(100)
    ingest_files(102, 103)
    assert_matches_sql(
        ingest_files(), streams.STREAM_CSV_LABEL_COUNTS_SQL, str(tmp_path)
    )


def test_alert_baseline_is_unchanged_by_new_data(spark, tmp_path):
    for rates in ([1.0, 3.0], [1000.0]):
        add_parquet_file(
            tmp_path, "flows", flows(*({"flow_packets_s": rate} for rate in rates))
        )
        alerts_df = streams.stream_rate_alerts(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert alerts_df.collect() == [(1, 80, 1000.0, 998.0)]


def test_deduplicates_redelivered_records_after_restart(spark, tmp_path):
    rows = make_edge_case_connection_records()
    for batch in (rows[:200], rows[150:]):
        add_parquet_file(tmp_path, "service_records", batch)
        stream_df = stream_table(spark, str(tmp_path), "service_records")
        result_df = records.passing_records(stream_df, str(tmp_path / "out")).result()
    assert "urgent" in result_df.columns
    result_df = result_df.select(
        "record_id", "logged_at", "service", "src_bytes", "dst_bytes", "label"
    )
    assert_matches_sql(result_df, streams.STREAM_QUALITY_FILTER_SQL, str(tmp_path))


def test_alerts_are_emitted_exactly_once(spark, tmp_path):
    def run_stream():
        stream_df = stream_table(spark, str(tmp_path), "flows")
        return incidents.rate_alerts(
            stream_df, str(tmp_path / "baseline"), str(tmp_path / "out")
        ).result()

    add_parquet_file(
        tmp_path,
        "flows",
        flows(
            {"flow_packets_s": 1.0}, {"flow_packets_s": 3.0}, {"destination_port": 22}
        ),
    )
    incidents.store_rate_baseline(
        load_table(spark, str(tmp_path), "flows"), str(tmp_path / "baseline")
    )
    rates = [(80, 5.0), (80, 6.0), (80, float("inf")), (22, 99.0), (23, 99.0)]
    add_parquet_file(
        tmp_path,
        "flows",
        flows(
            *(
                {"destination_port": port, "flow_packets_s": rate}
                for port, rate in rates
            )
        ),
    )
    with fail_at_commit("table", after=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_stream()
    assert run_stream().collect() == [(2, 80, 6.0, 4.0)]


def test_running_stream_ingests_files_of_any_age_and_tolerates_malformed_lines(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_file(name, mtime, *lines):
        (tmp_path / name).write_text("\n".join([",".join(HEADER_NAMES), *lines]))
        os.utime(tmp_path / name, (mtime, mtime))
        (tmp_path / name).rename(landing_dir / name)
        stream_job.query.processAllAvailable()
        return sorted(stream_job.read().collect())

    stream_job = summaries.label_counts(
        stream_data_lines(spark, str(landing_dir)),
        str(tmp_path / "out"),
        "100 milliseconds",
    )
    try:
        # The oversized line and the line with an unclosed quote are synthetic cases.
        assert ingest_file(
            "a.csv", time.time(), make_flow_line(), "," * 30_000, '"unclosed'
        ) == [("BENIGN", 1, 0)]
        old_mtime = START_TIME.timestamp()
        assert ingest_file(
            "b.csv", old_mtime, make_flow_line(), make_flow_line(label="Flood")
        ) == [("BENIGN", 2, 0), ("Flood", 1, 1)]
    finally:
        stream_job.query.stop()


def test_scoring_reuses_saved_model_after_restart(spark, tmp_path):
    def score_flows(rows):
        add_parquet_file(tmp_path, "flows", rows)
        return sorted(
            streams.stream_flow_scoring(
                spark, str(tmp_path), str(tmp_path / "out")
            ).collect()
        )

    training_rows = flows(
        *(
            {"label": "Flood" if n > 20 else "BENIGN", "flow_duration": n}
            for n in range(40)
        )
    )
    earlier_day = START_TIME - timedelta(days=2)
    before_restart = score_flows(training_rows)
    overrides = {"captured_at": earlier_day, "label": "X"}
    after_restart = score_flows(
        [{**row, **overrides, "flow_id": row["flow_id"] + 100} for row in training_rows]
    )
    assert after_restart[:40] == before_restart and all(
        row.in_training for row in before_restart
    )
    assert [(row.in_training, row.score) for row in after_restart[40:]] == [
        (False, row.score) for row in before_restart
    ]
