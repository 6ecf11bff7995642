"""Capture executed plans and metrics from the Spark event log, including checkpoints, writes and streams."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}


class SparkEventLog:
    def __init__(self):
        self.events: list[dict] = []

    def nodes(self) -> Iterator[dict]:
        """Yield every node of every logged physical plan."""
        stack = [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ]
        while stack:
            yield (node := stack.pop())
            stack += node["children"]

    def steps(self) -> set[str]:
        return {node["nodeName"].strip() for node in self.nodes()}

    def rows_from(self, operator_prefix: str, substring: str = "") -> int:
        """Count the output rows of nodes matching ``operator_prefix`` whose description contains ``substring``."""
        accumulator_ids = {
            metric["accumulatorId"]
            for node in self.nodes()
            if node["nodeName"].startswith(operator_prefix)
            and substring in f"{node['simpleString']} {node['metadata']}"
            for metric in node["metrics"]
            if metric["name"] in ("number of output rows", "shuffle records written")
        }
        updates = (
            update
            for task in self._tasks()
            for update in task["Task Info"]["Accumulables"]
        )
        return sum(
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        )

    def rows_written(self) -> int:
        return sum(
            task["Task Metrics"]["Output Metrics"]["Records Written"]
            for task in self._tasks()
        )

    def _tasks(self) -> list[dict]:
        return [
            event
            for event in self.events
            if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event
        ]


@contextmanager
def recording(spark, scratch: Path) -> Iterator[SparkEventLog]:
    """Log Spark events to a new directory under ``scratch``. The yielded log is only populated on context exit."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_dir = scratch / f"events-{len(list(scratch.glob('events-*')))}"
    log_dir.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        yield (event_log := SparkEventLog())
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "log").open(encoding="utf-8") as log_file:
        event_log.events += map(json.loads, log_file)
