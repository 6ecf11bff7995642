"""Checkpoints and scratch storage for intermediate results that must survive executor loss.

All data is stored in the shared folder configured by ``spark.checkpoint.dir``.
"""

import atexit
import json
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import cache
from typing import Any
from urllib.parse import urlparse

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from flowglass.functions.wide import quoted
from flowglass.sources.tables import store_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.flowglass.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024**2
# Below this size, a shuffle takes longer than processing the data in a single task.
SINGLE_TASK_MAX_BYTES = 4 * 1024**2
MIN_REPARTITION_ROWS = 5_000
MAX_CONCURRENT_ACTIONS = 8

# Matches a size estimate of 10^1000 bytes or more.
_OVERSIZED_ESTIMATE_PATTERN = re.compile(r"E\+\d{4}")
_folder_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return True if Spark is running in local mode, in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder for the life of the process.
    """
    context = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = context.getCheckpointDir()
        if current_dir and (
            not configured_dir or urlparse(configured_dir).path in current_dir
        ):
            return current_dir
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        context.setCheckpointDir(configured_dir or _create_temp_folder())
        return context.getCheckpointDir()


def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="flowglass-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder.

    A checkpoint inherits the size estimate of its plan, and joins multiply estimates. In a loop, the
    estimate grows until query planning stalls. Once it is too large, the rows are also written to
    Parquet and read back, which resets the estimate to the actual size.
    """
    spark = df.sparkSession
    get_shared_folder(spark)
    checkpointed_df = df.checkpoint()
    if _OVERSIZED_ESTIMATE_PATTERN.search(
        df._jdf.queryExecution().optimizedPlan().stats().simpleString()
    ):
        return store_table(checkpointed_df, new_scratch_path(spark, "step"))
    return checkpointed_df


@cache
def _max_heap_bytes(context: SparkContext) -> int:
    return context._jvm.Runtime.getRuntime().maxMemory()


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        """True if the measured size is within the session's ``spark.flowglass.broadcastBytes``.

        The default threshold is lower on small heaps, since building a broadcast needs several times its size in memory.
        """
        spark = self.frame.sparkSession
        default_threshold = min(
            DEFAULT_BROADCAST_BYTES, _max_heap_bytes(spark.sparkContext) // 32
        )
        return self.size_bytes <= int(
            spark.conf.get(BROADCAST_SETTING, str(default_threshold))
        )

    def spread(self, key: str) -> DataFrame:
        """Repartition a small result, which has few partitions, across all cores before a step that multiplies rows."""
        cores = self.frame.sparkSession.sparkContext.defaultParallelism
        needs_repartition = (
            self.rows > MIN_REPARTITION_ROWS
            and self.size_bytes < 4 * cores * SINGLE_TASK_MAX_BYTES
        )
        return self.frame.repartition(cores, key) if needs_repartition else self.frame

    def renamed(self, *columns: str) -> "Snapshot":
        """Return a copy of this snapshot with its columns renamed."""
        return replace(self, frame=self.frame.toDF(*columns))


def snapshot(df: DataFrame, **metrics: Column) -> Snapshot:
    """Checkpoint ``df`` and compute its size and the given aggregates in the same pass.

    A result of only a few megabytes is coalesced to one partition, so downstream steps need no shuffle.
    """
    row_size_sql = " + ".join(
        _value_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    observed_df = df.observe(
        "snapshot",
        F.expr("count(1) AS _rows"),
        F.expr(f"coalesce(sum(16L + {row_size_sql}), 0) AS _bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    checkpointed_df = checkpoint(observed_df)
    # Read the metrics from the executed plan. Once an Observation object has been used, Spark 4.1 can no longer
    # serialize the MLlib models of that session.
    metric_values = json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply("snapshot").json()
    )
    result = Snapshot(
        checkpointed_df,
        metric_values.pop("_rows"),
        metric_values.pop("_bytes"),
        metric_values,
    )
    fits_single_task = (
        result.size_bytes <= SINGLE_TASK_MAX_BYTES and result.fits_broadcast
    )
    return (
        replace(result, frame=checkpointed_df.coalesce(1))
        if fits_single_task
        else result
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so it can be reused without recomputation."""
    return snapshot(df).frame


def _value_size_sql(column: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates the in-memory size of one value in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({column}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8 * coalesce(array_size({column}), 0)"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"24 + 8 * coalesce(octet_length(CAST({column} AS STRING)), 0)"
    return "8"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
