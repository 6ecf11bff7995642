"""Tests for incremental table loads with replayed, out-of-order and interrupted batches."""

import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from flowglass.jobs.daily_signals import DailySignalsTable
from flowglass.jobs.deliveries import DeliveredFlowsTable
from flowglass.plans import loading
from flowglass.sources import stored_table
from flowglass.sources.stored_table import Batch, StoredTable
from tests.builders import (
    START_TIME,
    add_parquet_file,
    make_arrow_table,
    make_edge_case_capture_files,
    make_edge_case_flows,
    make_flows_df,
    flows,
)
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.failures import Stopped, fail_at_commit
from tests.recording import recording

EARLY, LATE = "north/08:00", "north/09:00"


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    partition_key = F.col("id") % 2
    table.merge(
        Batch("first"),
        spark.range(4),
        partition_key,
        lambda existing_df, new_df: existing_df.union(new_df),
    )
    odd_partition_files = table.read(["1"]).inputFiles()
    table.merge(
        Batch("second"),
        spark.range(1),
        partition_key,
        lambda existing_df, new_df: existing_df.limit(0),
    )
    assert sorted(row.id for row in table.read().collect()) == [1, 3]
    assert table.read().inputFiles() == odd_partition_files
    assert [folder.rsplit("/", 1)[1] for folder in table.superseded_folders()] == [
        "part=0"
    ]


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer, second_writer = (
        StoredTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    first_writer.append(Batch("a"), spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(Batch("b"), spark.range(5))
    assert StoredTable(spark, str(tmp_path), "id bigint").read().count() == 1


def test_appends_are_compacted_into_few_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "APPENDS_PER_COMPACTION", 3)
    for batch_id in range(13):
        table = StoredTable(spark, str(tmp_path), "id bigint")
        table.append(Batch("a", batch_id), spark.range(batch_id, batch_id + 1))
    assert table.partitions == ["9", "12", "13"] and sorted(
        row.id for row in table.read().collect()
    ) == list(range(13))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that ingests a named batch and returns the stored flow IDs. LATE redelivers an EARLY file."""
    capture_files = [(9, "resent", 0), (2, "kept", 0), (3, "resent", 1)]
    capture_files = [
        {"file_id": key, "file_name": name, "delivered_at": START_TIME + timedelta(day)}
        for key, name, day in capture_files
    ]
    capture_files_df = spark.createDataFrame(
        make_arrow_table("capture_files", capture_files)
    )
    batches = {EARLY: [(1, 9), (2, 9), (3, 2)], LATE: [(4, 3)], None: []}

    def ingest_batch(name):
        batch_df = make_flows_df(
            spark,
            *(
                {"flow_id": flow_id, "file_id": file_id}
                for flow_id, file_id in batches[name]
            )
        )
        stored_rows = (
            DeliveredFlowsTable(spark, str(tmp_path))
            .catch_up(batch_df, capture_files_df)
            .collect()
        )
        assert {row.idle_min for row in stored_rows} == {1}
        return sorted(row.flow_id for row in stored_rows)

    return ingest_batch


@pytest.mark.parametrize("order", [(EARLY, LATE, EARLY), (LATE, LATE, EARLY)])
def test_upsert_keeps_latest_delivery_regardless_of_arrival_order(deliver, order):
    assert list(map(deliver, order))[-1] == [3, 4]


@pytest.mark.parametrize(
    ("table", "meanwhile"), [("flows", [1, 2, 3]), ("ledger", [3, 4])]
)
def test_interrupted_delivery_leaves_table_consistent_and_can_be_retried(
    deliver, table, meanwhile
):
    deliver(EARLY)
    with fail_at_commit(table), pytest.raises(Stopped):
        deliver(LATE)
    assert deliver(None) == meanwhile
    assert deliver(LATE) == [3, 4]


@pytest.mark.parametrize("query", [loading.delivery_upsert, loading.signal_table_merge])
def test_incremental_load_ingests_only_new_data(spark, tmp_path, query):
    def append_and_load(rows):
        add_parquet_file(tmp_path, "flows", rows)
        return query(spark, str(tmp_path), str(tmp_path / "out"))

    add_parquet_file(tmp_path, "capture_files", make_edge_case_capture_files())
    append_and_load(
        [row for row in make_edge_case_flows() if row["file_id"] in (1, 2, 4, 99)]
    )
    # Add files for already merged days, another file missing from capture_files, and new rows for two merged files.
    new_rows = flows(
        *({"flow_id": 9000 + file_id, "file_id": file_id} for file_id in (98, 99, 1))
    )
    result_df = append_and_load(
        [row for row in make_edge_case_flows() if row["file_id"] in (3, 5, 6)]
        + new_rows
    )
    assert_matches_sql(result_df, get_reference_sql(query), str(tmp_path))

    with recording(spark, tmp_path) as recorded:
        result_df = append_and_load([])
    scans = [
        node["metadata"]
        for node in recorded.nodes()
        if "flows.parquet" in node["metadata"].get("Location", "")
    ]
    assert recorded.rows_written() == 0
    assert scans and {scan["ReadSchema"] for scan in scans} <= {
        "struct<file_id:bigint>",
        "struct<flow_id:bigint,file_id:bigint>",
    }
    assert_matches_sql(result_df, get_reference_sql(query), str(tmp_path))


def test_daily_signals_reject_merged_file_with_deleted_flows(spark, tmp_path):
    empty_capture_files_df = spark.createDataFrame(
        make_arrow_table("capture_files", [])
    )
    DailySignalsTable(spark, str(tmp_path)).catch_up(
        make_flows_df(spark, {}, {}), empty_capture_files_df
    )
    with pytest.raises(ValueError, match="has changed other than by growing"):
        DailySignalsTable(spark, str(tmp_path)).catch_up(
            make_flows_df(spark, {}), empty_capture_files_df
        )


@pytest.mark.parametrize("stopped_table", ["journal", "signals"])
def test_daily_signals_merge_late_arriving_flows_exactly_once(
    spark, tmp_path, stopped_table
):
    def ingest_batch(batch_df):
        return DailySignalsTable(spark, str(tmp_path)).catch_up(
            batch_df, spark.createDataFrame(make_arrow_table("capture_files", []))
        )

    second_batch_df = make_flows_df(
        spark,
        {"flow_duration": None},
        {"flow_duration": 7, "captured_at": START_TIME + timedelta(days=1)},
    )
    second_batch_df = second_batch_df.withColumn("file_id", F.col("file_id") + 1)
    ingest_batch(make_flows_df(spark, {"flow_duration": 1}, {"flow_duration": 5}))
    with fail_at_commit(stopped_table), pytest.raises(Stopped):
        ingest_batch(second_batch_df)
    ingest_batch(second_batch_df)
    signals_df = ingest_batch(second_batch_df).orderBy("capture_day")
    assert signals_df.select(
        "flow_count", "duration_mean", "duration_std", "duration_min"
    ).collect() == [
        (3, 2.0, pytest.approx(statistics.pstdev([1, 5, 0])), 0.0),
        (1, 7.0, 0.0, 7.0),
    ]
