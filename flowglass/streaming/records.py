"""Append-only, row-level streaming jobs. For ``output`` and ``interval`` see :mod:`flowglass.streaming.runner`."""

from pyspark.sql import DataFrame

from flowglass.detection.first_day import FirstDayDetector
from flowglass.operators.quality import RECORD_RULES, quality_filter
from flowglass.streaming.runner import RunningStream, append_rows


def passing_records(
    records: DataFrame, output: str, interval: str | None = None
) -> RunningStream:
    """Write connection records that pass the quality rules, deduplicated by ID no matter how late a duplicate arrives.

    The deduplication state is kept in RocksDB on the executors' disks and saved with the checkpoint.
    """
    valid_records = quality_filter(records, RECORD_RULES).dropDuplicates(["record_id"])
    return append_rows(valid_records, output, interval, large_state=True)


def flow_scores(
    flows: DataFrame, model_path: str, output: str, interval: str | None = None
) -> RunningStream:
    """Score each incoming flow with the detector saved at ``model_path`` and write the scores."""
    scored = FirstDayDetector.load(flows.sparkSession, model_path).score(flows)
    return append_rows(
        scored.select("flow_id", "in_training", "score"), output, interval
    )
