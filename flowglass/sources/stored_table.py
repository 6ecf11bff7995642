"""A Parquet table with atomic, idempotent batch commits.

Overwriting Parquet partitions in place loses rows if a job fails midway. Instead, a batch writes the
partitions it changes to a new folder, then publishes one small commit file that records the current
folder of every partition and the committed batches. A batch is not visible until that file exists.
A table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.sources import filesystem
from flowglass.workspace import snapshot

PARTITION = "part"
APPENDS_PER_COMPACTION = 16


class Batch(NamedTuple):
    """A batch identifier: a source name and a number that increases with each batch from that source."""

    source: str
    number: int = 0


def to_partition_name(value: Column) -> Column:
    """Convert a number, date or non-empty string to a partition name."""
    return F.coalesce(value.cast("string"), F.lit("none"))


def hash_bucket(columns: Sequence[str], buckets: int) -> Column:
    """Hash the key columns evenly into buckets. The bucket count must stay fixed for the lifetime of a table."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets))


class StoredTable:
    """The table at ``path``, as of its latest commit. ``schema`` is a DDL string."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._state = {"version": 0, "folders": {}, "finished": {}}
        if version := self._latest_version():
            self._state = json.loads(
                filesystem.read_text(spark, self._commit_path(version))
            )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not filesystem.is_file(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    @property
    def partitions(self) -> list[str]:
        """The names of the non-empty partitions."""
        return list(self._state["folders"])

    def last_number(self, source: str) -> int:
        """Return the latest committed batch number for a source, or -1 if there is none."""
        return self._state["finished"].get(source, -1)

    def has_finished(self, batch: Batch) -> bool:
        """Return True if the batch has already been committed."""
        return self.last_number(batch.source) >= batch.number

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        folders = [
            f"{self.path}/{folder}"
            for name, folder in self._state["folders"].items()
            if partitions is None or name in partitions
        ]
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def commit(
        self,
        batch: Batch,
        rows: DataFrame,
        partition_expr: Column,
        replaced: Collection[str] = (),
    ) -> None:
        """Atomically drop the ``replaced`` partitions and overwrite the partitions present in ``rows``."""
        if self.has_finished(batch):
            return
        version = self._state["version"] + 1
        folder = f"data/{version:010d}-{uuid.uuid4().hex}"
        output_df = rows.withColumn(PARTITION, to_partition_name(partition_expr))
        output_df.write.partitionBy(PARTITION).parquet(f"{self.path}/{folder}")
        retained_folders = {
            name: path
            for name, path in self._state["folders"].items()
            if name not in replaced
        }
        state = {
            "version": version,
            "folders": retained_folders | self._partitions_in(folder),
            "finished": self._state["finished"] | {batch.source: batch.number},
        }
        filesystem.publish_text(
            self.spark, self._commit_path(version), json.dumps(state)
        )
        self._state = state

    def append(
        self,
        batch: Batch,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append a batch's rows as a new partition. Only valid for append-only tables.

        Every 16th append is compacted with the previous 15, every 256th with the previous 255, and so on, applying
        ``compact`` if given. Partition count and write amplification therefore grow only logarithmically.
        """
        version, compaction_span = self._state["version"] + 1, 1
        while version % (compaction_span * APPENDS_PER_COMPACTION) == 0:
            compaction_span *= APPENDS_PER_COMPACTION
        partitions_to_compact = [
            name for name in self.partitions if int(name) > version - compaction_span
        ]
        if partitions_to_compact and not self.has_finished(batch):
            rows = self.read(partitions_to_compact).unionByName(rows)
            rows = compact(rows) if compact else rows
        self.commit(batch, rows, F.lit(version), partitions_to_compact)

    def merge(
        self,
        batch: Batch,
        changes: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by ``changes`` with ``merge_fn(existing rows, changes)``."""
        if self.has_finished(batch):
            return
        affected_partitions = []
        if self._state["folders"]:
            changes_snapshot = snapshot(
                changes, touched=F.collect_set(to_partition_name(partition_expr))
            )
            changes = changes_snapshot.frame
            affected_partitions = changes_snapshot.metrics["touched"]
        self.rewrite(
            batch,
            merge_fn(self.read(affected_partitions), changes),
            partition_expr,
            affected_partitions,
        )

    def rewrite(
        self,
        batch: Batch,
        rows: DataFrame,
        partition_expr: Column,
        replaced: Collection[str],
    ) -> None:
        """Call :meth:`commit` with a rebalance hint to avoid small files and split large partitions across tasks."""
        output_df = rows.withColumn(PARTITION, to_partition_name(partition_expr))
        self.commit(
            batch, output_df.hint("rebalance", PARTITION), F.col(PARTITION), replaced
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced data folders, which a retention job can delete while no batch is running."""
        active_folders = set(self._state["folders"].values())
        return [
            f"{self.path}/{folder}"
            for version in filesystem.list_names(self.spark, f"{self.path}/data")
            for folder in self._partitions_in(f"data/{version}").values()
            if folder not in active_folders
        ]

    def _partitions_in(self, folder: str) -> dict[str, str]:
        names = filesystem.list_names(self.spark, f"{self.path}/{folder}")
        prefix = f"{PARTITION}="
        return {
            unquote(name.removeprefix(prefix)): f"{folder}/{name}"
            for name in names
            if name.startswith(prefix)
        }
