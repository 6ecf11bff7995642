"""Summary tables that are updated incrementally as flows arrive.

Spark maintains the running aggregates, with partial aggregation before the shuffle, and emits only the rows that a
micro-batch changed. For ``output`` and ``interval`` see :func:`flowglass.streaming.runner.update_table`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowglass.functions.statistics import STRICT_OUTLIER_Z
from flowglass.functions.times import utc_day, utc_hour
from flowglass.operators import signals
from flowglass.operators.frequency import count_values
from flowglass.operators.ingest import parse_key_fields
from flowglass.operators.lines import with_flow_columns
from flowglass.operators.ports import (
    PORT_COLUMN,
    filter_timestamped_port_flows,
    with_port_rank,
)
from flowglass.operators.quality import (
    flag_malicious,
    filter_labelled_flows,
    quality_filter,
    filter_valid_flows,
)
from flowglass.sources.stored_table import Batch, StoredTable, hash_bucket
from flowglass.streaming.runner import RunningStream, update_table, upsert_rows

LABEL_BUCKETS = 4
TOP_PORTS_SCHEMA = (
    "hour_start timestamp, port_rank int, destination_port bigint, flow_count bigint"
)


def label_counts(
    lines: DataFrame, output: str, interval: str | None = None
) -> RunningStream:
    """Count the valid flows per label in a stream of 79-column CSV lines. Malformed lines are skipped."""
    counts = flag_malicious(
        count_values(
            filter_valid_flows(parse_key_fields(with_flow_columns(lines))), "label"
        )
    )
    return upsert_rows(
        counts, output, ["label"], hash_bucket(["label"], LABEL_BUCKETS), interval
    )


def label_signals(
    flows: DataFrame, output: str, interval: str | None = None
) -> RunningStream:
    """Maintain per-label byte-rate statistics and outlier flags for flows that pass the quality rules."""
    label_stats = signals.signals(
        quality_filter(flows),
        signals.build_zero_filled_measures(signals.BYTE_RATE_MEASURES),
    )
    flagged = signals.flag_outliers(label_stats, z=STRICT_OUTLIER_Z)
    return upsert_rows(
        flagged, output, ["label"], hash_bucket(["label"], LABEL_BUCKETS), interval
    )


def attack_windows(
    flows: DataFrame,
    output: str,
    interval: str | None = None,
    length: str = "10 minutes",
    slide: str = "5 minutes",
) -> RunningStream:
    """Maintain the labelled flow count and malicious share over sliding windows of capture time."""
    windows = filter_labelled_flows(flows).groupBy(
        F.window("captured_at", length, slide)
    )
    counts = windows.agg(
        F.count("*").alias("flow_count"), F.sum("is_malicious").alias("malicious_count")
    )
    shares = counts.selectExpr(
        "window.start AS window_start",
        "flow_count",
        "malicious_count",
        "malicious_count / flow_count AS malicious_share",
    )
    return upsert_rows(
        shares, output, ["window_start"], utc_day(F.col("window_start")), interval
    )


def hourly_top_ports(
    flows: DataFrame, output: str, interval: str | None = None, k: int = 10
) -> RunningStream:
    """Maintain the top ``k`` ports by flow count for each capture hour.

    Counts only increase, so only an hour's previous top ports and the updated ports need to be reranked.
    """
    counts = count_values(
        filter_timestamped_port_flows(flows),
        utc_hour(F.col("captured_at")).alias("hour_start"),
        PORT_COLUMN,
    )

    def rerank_ports(existing: DataFrame, updates: DataFrame) -> DataFrame:
        candidates = (
            existing.drop("port_rank").unionByName(updates).repartition("hour_start")
        )
        latest_counts = candidates.groupBy("hour_start", PORT_COLUMN).agg(
            F.max("flow_count").alias("flow_count")
        )
        return (
            with_port_rank(latest_counts, "hour_start")
            .filter(F.col("port_rank") <= k)
            .select(*existing.columns)
        )

    def process_batch(table: StoredTable, batch: Batch, updates: DataFrame) -> None:
        table.merge(batch, updates, utc_day(F.col("hour_start")), rerank_ports)

    return update_table(
        counts, output, TOP_PORTS_SCHEMA, process_batch, interval, large_state=True
    )
