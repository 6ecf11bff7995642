"""Streaming jobs that derive attack episodes, clusters and alerts from incoming flows.

A batch can be heavily skewed toward one attack or one duration. Keyed state would send all those rows through
one task, so these jobs pre-aggregate each batch and keep their state in stored tables.
For ``output`` and ``interval`` see :func:`flowglass.streaming.runner.update_table`.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowglass.functions.numbers import floor_divide, is_finite
from flowglass.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE
from flowglass.operators import episodes
from flowglass.operators.clusters import MIN_CLUSTER_EDGES, build_edge_list
from flowglass.operators.joins import join_lookup
from flowglass.operators.ports import PORT_COLUMN
from flowglass.operators.signals import find_baseline_outliers, signals
from flowglass.schema import BENIGN
from flowglass.sources import filesystem
from flowglass.sources.stored_table import Batch, StoredTable
from flowglass.streaming.runner import RunningStream, update_table
from flowglass.workspace import materialize, snapshot

EDGE_SCHEMA = "flow_id bigint, entity bigint, token string"
RATE_COLUMN = "flow_packets_s"
ALERT_SCHEMA = (
    f"flow_id bigint, {PORT_COLUMN} bigint, {RATE_COLUMN} double, z_score double"
)


def attack_episodes(
    flows: DataFrame,
    output: str,
    interval: str | None = None,
    max_gap_minutes: int = episodes.MAX_GAP_MINUTES,
    period_hours: int = 24,
) -> RunningStream:
    """Maintain the attack episode table. A late flow may bridge two stored episodes, which are then merged.

    Episodes are partitioned by their start and end periods, and a batch rewrites only the partitions its flows can
    affect. ``period_hours`` must stay fixed for the lifetime of a table; use short periods for frequent batches.
    """

    def to_period(timestamp_col: str, gap_offset: int = 0) -> Column:
        shifted_micros = (
            F.unix_micros(timestamp_col)
            + gap_offset * max_gap_minutes * MICROS_PER_MINUTE
        )
        return floor_divide(shifted_micros, period_hours * MICROS_PER_HOUR)

    def find_affected_partitions(
        partitions: list[str], fragments: DataFrame
    ) -> list[str]:
        periods = fragments.select(
            F.explode(
                F.sequence(to_period("first_seen", -1), to_period("last_seen", 1))
            )
        )
        periods = [period for (period,) in periods.distinct().collect()]
        bounds = {name: tuple(map(int, name.split("_"))) for name in partitions}
        return [
            name
            for name, (start, end) in bounds.items()
            if any(start <= period <= end for period in periods)
        ]

    def process_batch(table: StoredTable, batch: Batch, batch_df: DataFrame) -> None:
        fragments = episodes.build_episode_fragments(batch_df, max_gap_minutes)
        affected_partitions = []
        if table.partitions:
            fragments = materialize(fragments)
            affected_partitions = find_affected_partitions(table.partitions, fragments)
        merged = episodes.merge_episodes(
            table.read(affected_partitions).unionByName(fragments), max_gap_minutes
        )
        table.rewrite(
            batch,
            merged,
            F.concat_ws("_", to_period("first_seen"), to_period("last_seen")),
            affected_partitions,
        )

    projected_flows = flows.select("captured_at", *episodes.EPISODE_KEY)
    return update_table(
        projected_flows, output, episodes.EPISODE_SCHEMA, process_batch, interval
    )


def thresholded_edges(
    flows: DataFrame,
    output: str,
    interval: str | None = None,
    min_edges: int = MIN_CLUSTER_EDGES,
) -> RunningStream:
    """Emit each duration-to-label edge as soon as its duration has at least ``min_edges`` edges.

    Each batch buffers below-threshold edges in a second table, ``pending``, and adds a marker row (null ``flow_id``)
    for each entity that reaches the threshold. The marker supersedes the entity's buffered edges, which a later
    compaction drops. ``pending`` is committed after the output, so a batch replayed after a failure sees the same state.
    """

    def drop_superseded(state: DataFrame) -> DataFrame:
        markers = snapshot(state.filter("flow_id IS NULL"))
        return join_lookup(state, markers, ["entity"], "left_anti").unionByName(
            markers.frame
        )

    def process_batch(
        output_table: StoredTable, batch: Batch, edges: DataFrame
    ) -> None:
        pending_table = StoredTable(
            flows.sparkSession, f"{output}/pending", EDGE_SCHEMA
        )
        if pending_table.has_finished(batch):
            return
        candidates = edges.withColumn("is_new", F.lit(True))
        if pending_table.partitions:
            prior_state = join_lookup(
                pending_table.read(),
                edges.select("entity").distinct(),
                ["entity"],
                "left_semi",
            )
            candidates = candidates.unionByName(
                materialize(prior_state).withColumn("is_new", F.lit(False))
            )
        entity_stats = candidates.groupBy("entity").agg(
            F.expr("count(1) AS edges"), F.expr("bool_or(flow_id IS NULL) AS marked")
        )
        significant_entities = snapshot(
            entity_stats.filter(F.col("marked") | (F.col("edges") >= min_edges))
        )
        edges_to_emit = join_lookup(
            candidates, significant_entities, ["entity"]
        ).filter("is_new OR NOT marked")
        output_table.append(batch, edges_to_emit.select(edges.columns))
        edges_to_buffer = join_lookup(
            edges, significant_entities, ["entity"], "left_anti"
        )
        new_markers = significant_entities.frame.filter("NOT marked").select("entity")
        pending_table.append(
            batch,
            edges_to_buffer.unionByName(new_markers, allowMissingColumns=True),
            drop_superseded,
        )

    return update_table(
        build_edge_list(flows, keep=["flow_id"]),
        output,
        EDGE_SCHEMA,
        process_batch,
        interval,
    )


def _filter_valid_port_and_rate(flows: DataFrame) -> DataFrame:
    return flows.filter(F.col(PORT_COLUMN).isNotNull() & is_finite(F.col(RATE_COLUMN)))


def store_rate_baseline(flows: DataFrame, path: str) -> None:
    """Write per-port packet-rate statistics for benign flows, excluding ports with zero variance.

    An existing baseline at ``path`` is not overwritten, so all alerts are measured against the same one.
    """
    if filesystem.list_names(flows.sparkSession, path):
        return
    benign = _filter_valid_port_and_rate(flows).filter(F.col("label") == BENIGN)
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    signals(benign, {RATE_COLUMN: F.col(RATE_COLUMN)}, [PORT_COLUMN]).filter(
        F.col(f"{RATE_COLUMN}_std") > 0
    ).write.parquet(staging_path)
    filesystem.publish_atomically(flows.sparkSession, staging_path, path)


def rate_alerts(
    flows: DataFrame, baseline_path: str, output: str, interval: str | None = None
) -> RunningStream:
    """Write an alert for each flow whose packet rate is over three standard deviations above its port's baseline."""
    baseline = snapshot(flows.sparkSession.read.parquet(baseline_path))

    def process_batch(table: StoredTable, batch: Batch, batch_df: DataFrame) -> None:
        table.append(
            batch,
            find_baseline_outliers(batch_df, baseline, RATE_COLUMN, [PORT_COLUMN]),
        )

    rates = _filter_valid_port_and_rate(flows).select(
        "flow_id", PORT_COLUMN, RATE_COLUMN
    )
    return update_table(rates, output, ALERT_SCHEMA, process_batch, interval)
