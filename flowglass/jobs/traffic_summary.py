"""Validate flow CSV files and publish label counts, the top ports and a duration summary per class."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.functions.flows import is_valid_flow
from flowglass.functions.statistics import point_biserial_correlation
from flowglass.operators.columns import normalize_column_names
from flowglass.operators.frequency import frequency
from flowglass.operators.ingest import parse_key_fields
from flowglass.operators.lines import with_columns_at
from flowglass.operators.ports import NUM_TOP_PORTS, get_top_ports
from flowglass.operators.quality import flag_malicious
from flowglass.operators.signals import merge_signals
from flowglass.operators.traffic import to_duration_summary, compute_duration_moments
from flowglass.schema import COLUMN_POSITIONS
from flowglass.sources.delimited import read_header_names, write_table
from flowglass.sources.filesystem import require_source_outside_output
from flowglass.sources.lines import read_data_lines
from flowglass.workspace import run_concurrently, snapshot

log = logging.getLogger(__name__)


class TrafficSummary(NamedTuple):
    """Input metadata, the three published tables, and the correlation between duration and ``is_malicious``."""

    loaded_rows: int
    column_names: list[str]
    freq_label: DataFrame
    top_ports: DataFrame
    flow_summary: DataFrame
    correlation: float | None


def run(
    spark: SparkSession,
    source: str,
    output: str,
    top_ports: int = NUM_TOP_PORTS,
    label_column: str | None = None,
    port_column: str | None = None,
    duration_column: str | None = None,
) -> TrafficSummary:
    """Overwrite ``freq_label``, ``top_ports`` and ``flow_summary``, each as a single CSV file with a header.

    Label, port and duration are read by position from the 79-column schema. For other schemas, pass the column names
    from the first file's header; matching ignores case and surrounding whitespace.

    The input is scanned once and aggregated into duration moments per label and port, from which all results derive.
    """
    require_source_outside_output(spark, source, output)
    column_names = normalize_column_names(
        read_header_names(spark, source), snake_case=False
    )
    overrides = {
        "label": label_column,
        "destination_port": port_column,
        "flow_duration": duration_column,
    }
    positions = {
        field: (
            COLUMN_POSITIONS[field]
            if name is None
            else _find_column_position(name, column_names)
        )
        for field, name in overrides.items()
    }
    flows = parse_key_fields(with_columns_at(read_data_lines(spark, source), positions))
    is_valid = is_valid_flow(
        F.col("label"), F.col("destination_port"), F.col("flow_duration")
    ).alias("valid")
    moments_snapshot = snapshot(
        compute_duration_moments(flows, is_valid, "label", "destination_port"),
        rows=F.sum("flow_count"),
    )
    valid_moments = moments_snapshot.frame.filter("valid")
    class_moments = merge_signals(
        flag_malicious(valid_moments), ["duration"], ["is_malicious"]
    )
    tables = {
        "freq_label": frequency(valid_moments, "label", weight="flow_count"),
        "top_ports": get_top_ports(valid_moments, top_ports, weight="flow_count"),
        "flow_summary": to_duration_summary(class_moments).orderBy("is_malicious"),
    }
    correlation, *_ = run_concurrently(
        spark,
        lambda: class_moments.agg(
            point_biserial_correlation("duration", "flow_count", "is_malicious")
        ).first()[0],
        *(
            lambda name=name: write_table(
                tables[name], f"{output}/{name}", single_file=True
            )
            for name in tables
        ),
    )
    summary = TrafficSummary(
        moments_snapshot.metrics["rows"] or 0,
        column_names,
        **tables,
        correlation=correlation,
    )
    log.info(
        "Loaded %d rows and %d columns from %s",
        summary.loaded_rows,
        len(column_names),
        source,
    )
    log.info("Correlation of flow duration with being malicious: %s", correlation)
    return summary


def _find_column_position(target_name: str, column_names: list[str]) -> int:
    for position, name in enumerate(column_names, start=1):
        if name.casefold() == target_name.strip().casefold():
            return position
    raise ValueError(
        f"The header has no column {target_name!r}, only: {', '.join(column_names)}"
    )
