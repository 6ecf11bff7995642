"""Incrementally load files into a stored flow table, replacing the earlier delivery when a file is resent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.functions.times import utc_day
from flowglass.operators.frequency import count_values
from flowglass.operators.joins import join_lookup
from flowglass.schema import FLOW_SCHEMA
from flowglass.sources.filesystem import scratch_folder
from flowglass.sources.stored_table import Batch, StoredTable
from flowglass.workspace import Snapshot, get_shared_folder, snapshot

DELIVERY_COLUMNS = ("file_id", "file_name", "delivered_at")
LEDGER_SCHEMA = "file_id bigint, file_name string, delivered_at timestamp, batch int, flow_count bigint"
STORED_SCHEMA = f"{FLOW_SCHEMA}, file_name string, delivered_at timestamp, batch int"
SOURCE = "deliveries"


def file_range_metrics() -> dict[str, Column]:
    """Return the min and max ``file_id`` snapshot metrics required by :func:`get_flows_for_files`."""
    return {"lowest_file": F.min("file_id"), "highest_file": F.max("file_id")}


def get_flows_for_files(flows: DataFrame, files: Snapshot) -> DataFrame:
    """Join flows to the given files on ``file_id``. A range filter on the join key lets the scan skip older flows."""
    in_range = F.col("file_id").between(
        files.metrics["lowest_file"], files.metrics["highest_file"]
    )
    return join_lookup(flows.filter(in_range), files, ["file_id"])


def _find_superseded_deliveries(ledger: DataFrame, batch_number: int) -> DataFrame:
    """Return all but the latest delivery of each file name in a batch. On a tie, the higher file id is the latest."""
    sort_key = F.struct("delivered_at", "file_id", "batch")
    latest = ledger.groupBy("file_name").agg(
        F.max(sort_key).alias("latest"), F.max("batch").alias("last_batch")
    )
    candidates = ledger.join(
        latest.filter(F.col("last_batch") == batch_number), "file_name"
    )
    return candidates.filter(sort_key != F.col("latest")).select("file_id", "batch")


class DeliveredFlowsTable:
    """Flows from the latest delivery of each file name, stored under ``path``.

    Flows are partitioned by ingestion batch. A ledger with one row per delivery identifies new deliveries
    and partitions containing superseded flows, so only those are read and written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.flows = StoredTable(spark, f"{path}/flows", STORED_SCHEMA)
        self.ledger = StoredTable(spark, f"{path}/ledger", LEDGER_SCHEMA)

    def catch_up(self, flows: DataFrame, file_metadata: DataFrame) -> DataFrame:
        """Apply deliveries that are new or have gained rows, one batch per UTC delivery day, and return the table.

        Calls are idempotent, and ``flows`` may contain any subset of files in any order. For files already applied,
        only ``file_id`` is read. Flows without file metadata are excluded.
        """
        spark = flows.sparkSession
        self._complete_ledger()
        incoming = count_values(flows, "file_id").join(
            file_metadata.select(*DELIVERY_COLUMNS), "file_id"
        )
        applied = (
            self.ledger.read()
            .groupBy("file_id")
            .agg(F.max("flow_count").alias("applied"))
        )
        pending = (
            incoming.join(applied, "file_id", "left")
            .filter("flow_count > coalesce(applied, 0)")
            .drop("applied")
        )
        pending = pending.withColumn("day", F.unix_date(utc_day(F.col("delivered_at"))))
        pending = snapshot(pending, days=F.collect_set("day"), **file_range_metrics())
        if pending.rows:
            # Partition the backlog by day in one pass, so each batch reads only its own rows.
            with scratch_folder(spark, get_shared_folder(spark)) as tmp_dir:
                backlog = get_flows_for_files(flows, pending).drop("flow_count")
                backlog.write.partitionBy("day").option(
                    "parquet.enable.dictionary", False
                ).parquet(f"{tmp_dir}/backlog")
                backlog = spark.read.schema(backlog.schema).parquet(
                    f"{tmp_dir}/backlog"
                )
                for day in sorted(pending.metrics["days"]):
                    self._apply(
                        *(
                            df.filter(F.col("day") == day).drop("day")
                            for df in (pending.frame, backlog)
                        )
                    )
        return self.flows.read()

    def _apply(self, deliveries: DataFrame, new_flows: DataFrame) -> None:
        batch = Batch(SOURCE, self.flows.last_number(SOURCE) + 1)
        deliveries, new_flows = (
            df.withColumn("batch", F.lit(batch.number))
            for df in (deliveries, new_flows)
        )
        superseded = _find_superseded_deliveries(
            self.ledger.read().unionByName(deliveries), batch.number
        )
        superseded = snapshot(
            superseded, batches=F.collect_set(F.col("batch").cast("string"))
        )
        affected_partitions = superseded.metrics["batches"]
        candidates = self.flows.read(affected_partitions).unionByName(new_flows)
        current_flows = join_lookup(
            candidates, superseded, ["file_id", "batch"], "left_anti"
        )
        self.flows.commit(batch, current_flows, F.col("batch"), affected_partitions)
        self.ledger.append(batch, deliveries)

    def _complete_ledger(self) -> None:
        """Backfill the last batch's ledger entries if a run failed between the flow commit and the ledger commit."""
        batch = Batch(SOURCE, self.flows.last_number(SOURCE))
        if not self.ledger.has_finished(batch):
            self.ledger.append(
                batch,
                count_values(
                    self.flows.read([str(batch.number)]), *DELIVERY_COLUMNS, "batch"
                ),
            )
