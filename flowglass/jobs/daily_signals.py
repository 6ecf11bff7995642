"""Incrementally update daily per-label signals by merging each batch, without reprocessing older flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.functions.statistics import MOMENTS
from flowglass.functions.times import utc_day
from flowglass.jobs.deliveries import file_range_metrics, get_flows_for_files
from flowglass.operators.signals import (
    TRAFFIC_MEASURES,
    merge_signals,
    signals,
    build_zero_filled_measures,
)
from flowglass.sources.stored_table import Batch, StoredTable
from flowglass.workspace import snapshot

KEY_COLUMNS = ("capture_day", "label")
SCHEMA = "capture_day date, label string, flow_count bigint, " + ", ".join(
    f"{measure}_{moment} double" for measure in TRAFFIC_MEASURES for moment in MOMENTS
)
JOURNAL_SCHEMA = f"{SCHEMA}, file_id bigint, last_flow_id bigint, batch bigint"
SOURCE = "deliveries"
UNANNOUNCED = "unannounced"


class DailySignalsTable:
    """Duration and byte-rate signals per UTC capture day and label, stored under ``path`` and partitioned by day.

    New flows are first aggregated per file into a write-ahead journal, which records batch numbers and each file's
    high-water mark. Batches are then merged into the table, so a failure between the two steps loses no data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, f"{path}/signals", SCHEMA)
        self.journal = StoredTable(spark, f"{path}/journal", JOURNAL_SCHEMA)

    def catch_up(self, flows: DataFrame, file_metadata: DataFrame) -> DataFrame:
        """Merge new flows, one batch per UTC delivery day and then those without file metadata; return the table.

        ``flows`` may contain any subset of files, but each must be complete. Only ids are read for merged files.
        Merged files are append-only, with increasing flow ids. Other changes raise, as flows cannot be retracted.
        """
        self._summarize_new_flows(flows, file_metadata)

        def merge_batch(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return merge_signals(
                existing.unionByName(updates.select(existing.columns)),
                TRAFFIC_MEASURES,
                KEY_COLUMNS,
            )

        for batch_number in range(
            self.table.last_number(SOURCE) + 1, self.journal.last_number(SOURCE) + 1
        ):
            batch_signals = self.journal.read().filter(F.col("batch") == batch_number)
            self.table.merge(
                Batch(SOURCE, batch_number),
                batch_signals,
                F.col("capture_day"),
                merge_batch,
            )
        return self.table.read()

    def _summarize_new_flows(self, flows: DataFrame, file_metadata: DataFrame) -> None:
        incoming = flows.groupBy("file_id").agg(
            F.count("*").alias("offered"), F.max("flow_id").alias("last_flow_id")
        )
        processed = (
            self.journal.read()
            .groupBy("file_id")
            .agg(F.sum("flow_count"), F.max("last_flow_id"))
        )
        files = incoming.join(
            processed.toDF("file_id", "taken", "taken_through"), "file_id", "left"
        ).fillna({"taken": 0})
        files = files.filter("offered != taken").join(
            file_metadata.select("file_id", "delivered_at"), "file_id", "left"
        )
        files = files.withColumn(
            "day",
            F.coalesce(
                utc_day(F.col("delivered_at")).cast("string"), F.lit(UNANNOUNCED)
            ),
        )
        files = snapshot(
            files,
            days=F.collect_set("day"),
            added=F.expr("sum(offered - taken)"),
            **file_range_metrics(),
        )
        if not files.rows:
            return
        days = sorted(files.metrics["days"])
        last_batch_number = self.journal.last_number(SOURCE)
        new_flows = get_flows_for_files(flows, files).filter(
            "taken = 0 OR flow_id > taken_through"
        )
        new_flows = new_flows.withColumn("capture_day", utc_day(F.col("captured_at")))
        new_flows = new_flows.withColumn(
            "batch", last_batch_number + F.array_position(F.lit(days), F.col("day"))
        )
        entries = signals(
            new_flows,
            build_zero_filled_measures(TRAFFIC_MEASURES),
            [*KEY_COLUMNS, "file_id", "last_flow_id", "batch"],
        )
        entries = snapshot(entries, added=F.sum("flow_count"))
        if entries.metrics["added"] != files.metrics["added"]:
            raise ValueError(
                "A file that was merged has changed other than by growing at its end."
            )
        self.journal.append(Batch(SOURCE, last_batch_number + len(days)), entries.frame)
