"""Start streaming queries that incrementally update a table.

These queries do not set a watermark: files arrive days late, and late flows must still be counted. State is
therefore kept per result key, and never per flow unless the job performs deduplication.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowglass.operators.joins import join_null_safe
from flowglass.session import temporary_settings
from flowglass.sources.stored_table import Batch, StoredTable
from flowglass.workspace import is_local

# Defaults for state that could exceed executor memory. Session settings take precedence.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RunningStream(NamedTuple):
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output."""
        self.query.awaitTermination()
        return self.read()


def update_table(
    stream: DataFrame,
    output: str,
    schema: str,
    update_fn: Callable[[StoredTable, Batch, DataFrame], None],
    interval: str | None = None,
    large_state: bool = False,
) -> RunningStream:
    """Start a query that calls ``update_fn`` with each micro-batch and the stored table under ``output``.

    Without a trigger ``interval`` such as ``"1 minute"``, the query processes all available data and stops.
    Restarting with the same ``output`` resumes from the checkpoint. This may replay the last
    micro-batch, which is ignored by any stored table that has already committed it.
    """
    spark = stream.sparkSession

    def open_table() -> StoredTable:
        return StoredTable(spark, f"{output}/table", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = open_table()
        batch = Batch("stream", batch_id)
        if table.has_finished(batch):
            # The batch is already committed, but Spark only commits its state store if the rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        update_fn(table, batch, batch_df)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return RunningStream(
        _start_query(spark, writer, output, interval, large_state),
        lambda: open_table().read(),
    )


def upsert_rows(
    aggregates: DataFrame,
    output: str,
    key_columns: Sequence[str],
    partition_expr: Column,
    interval: str | None = None,
) -> RunningStream:
    """Upsert each micro-batch of a streaming aggregation into a stored table, matching on ``key_columns``."""

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return join_null_safe(
            existing, updates.select(*key_columns), key_columns, "left_anti"
        ).unionByName(updates)

    def process_batch(table: StoredTable, batch: Batch, updates: DataFrame) -> None:
        table.merge(batch, updates, partition_expr, upsert)

    return update_table(
        aggregates, output, aggregates.schema.toDDL(), process_batch, interval
    )


def append_rows(
    stream: DataFrame,
    output: str,
    interval: str | None = None,
    large_state: bool = False,
) -> RunningStream:
    """Append every row exactly once using Spark's Parquet sink."""
    spark = stream.sparkSession
    path = f"{output}/table"
    query = _start_query(
        spark,
        stream.writeStream.format("parquet").option("path", path),
        output,
        interval,
        large_state,
    )
    return RunningStream(query, lambda: spark.read.schema(stream.schema).parquet(path))


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    interval: str | None,
    large_state: bool,
) -> StreamingQuery:
    settings = {
        key: spark.conf.get(key, value)
        for key, value in ROCKSDB_STATE_STORE_SETTINGS.items()
        if large_state
    }
    if is_local(spark):
        # Spark never coalesces state partitions, and in local mode more partitions than cores only add overhead.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # The query copies the session settings when it starts.
    with temporary_settings(spark, settings):
        return writer.option("checkpointLocation", f"{output}/progress").start()
