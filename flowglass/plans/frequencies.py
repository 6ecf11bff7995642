"""Frequency tables, top-N rankings, extracts and samples of the flow table."""

from pyspark.sql import DataFrame, SparkSession

from flowglass.functions.text import TAB
from flowglass.operators import sampling
from flowglass.operators.frequency import (
    TieBreak,
    get_distinct_values,
    frequency,
    sort_as_text,
    get_top_values,
)
from flowglass.operators.lines import (
    get_non_blank_data_lines,
    extract_ports_and_labels,
    with_flow_columns,
)
from flowglass.plans import sql
from flowglass.schema import DATA_COLUMNS
from flowglass.sources.delimited import write_table
from flowglass.sources.tables import load_table
from flowglass.workspace import new_scratch_path

_PORT_AND_PACKET_COLUMNS = ("destination_port", "total_fwd_packets")


def freq_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows by destination port, most frequent first."""
    return frequency(load_table(spark, data_dir, "flows"), "destination_port")


FREQ_PORT_SQL = (
    "SELECT destination_port, count(*) AS flow_count FROM flows GROUP BY ALL"
)


def freq_fwd_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows by forward packet count, most frequent first."""
    return frequency(
        load_table(spark, data_dir, "flows"),
        "total_fwd_packets",
        TieBreak.TEXT_DESCENDING,
    )


FREQ_FWD_PACKETS_SQL = (
    "SELECT total_fwd_packets, count(*) AS flow_count FROM flows GROUP BY ALL"
)


def freq_bwd_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows by backward packet count, most frequent first."""
    return frequency(
        load_table(spark, data_dir, "flows"),
        "total_backward_packets",
        TieBreak.TEXT_DESCENDING,
    )


FREQ_BWD_PACKETS_SQL = (
    "SELECT total_backward_packets, count(*) AS flow_count FROM flows GROUP BY ALL"
)


def freq_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows by label, most frequent first."""
    return frequency(load_table(spark, data_dir, "flows"), "label")


FREQ_LABEL_SQL = "SELECT label, count(*) AS flow_count FROM flows GROUP BY ALL"


def top_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent destination ports, without filtering out invalid ones."""
    return get_top_values(
        load_table(spark, data_dir, "flows"),
        "destination_port",
        10,
        TieBreak.TEXT_DESCENDING,
    )


TOP_PORTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY flow_count DESC, destination_port::VARCHAR DESC NULLS LAST)::INTEGER AS place
FROM ({FREQ_PORT_SQL}) QUALIFY place <= 10
"""


def top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent labels."""
    return get_top_values(load_table(spark, data_dir, "flows"), "label", 10)


TOP_LABELS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY flow_count DESC, label NULLS FIRST)::INTEGER AS place
FROM ({FREQ_LABEL_SQL}) QUALIFY place <= 10
"""


def distinct_port_packet_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (destination port, forward packet count) pairs."""
    return get_distinct_values(
        load_table(spark, data_dir, "flows"), _PORT_AND_PACKET_COLUMNS
    )


DISTINCT_PORT_PACKET_PAIRS_SQL = (
    "SELECT DISTINCT destination_port, total_fwd_packets FROM flows"
)


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (destination port, forward packet count) pairs as raw CSV strings."""
    lines = get_non_blank_data_lines(load_table(spark, data_dir, "flow_csv_lines"))
    return get_distinct_values(
        with_flow_columns(lines, columns=_PORT_AND_PACKET_COLUMNS),
        _PORT_AND_PACKET_COLUMNS,
    )


DISTINCT_PAIRS_SQL = f"""
SELECT DISTINCT f[1] AS destination_port, coalesce(f[3], '') AS total_fwd_packets
FROM (SELECT {sql.split_csv_fields()} AS f FROM flow_csv_lines WHERE {sql.NON_BLANK_DATA_LINE_PREDICATE})
"""


def sorted_port_label_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each flow's port and label in global lexicographic order, and write them to TSV in that order."""
    pairs = load_table(spark, data_dir, "flows").selectExpr(
        "destination_port AS port_text", "label"
    )
    sorted_pairs = sort_as_text(pairs, pairs.columns)
    write_table(
        sorted_pairs.drop("place"),
        f"{output or new_scratch_path(spark, 'extract')}/port_label_pairs",
        TAB,
    )
    return sorted_pairs


SORTED_PORT_LABEL_EXTRACT_SQL = """
SELECT row_number() OVER (ORDER BY port_text, label) AS place, *
FROM (SELECT coalesce(destination_port::VARCHAR, '') AS port_text, coalesce(label, '') AS label FROM flows)
"""


def skinny_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized port and label of each TSV data line in global lexicographic order."""
    pairs = extract_ports_and_labels(
        get_non_blank_data_lines(load_table(spark, data_dir, "flow_tsv_lines"))
    )
    return sort_as_text(pairs, pairs.columns)


SKINNY_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY port, label) AS place, *
FROM (
    SELECT {sql.normalize_whitespace("f[1]")} AS port, {sql.normalize_whitespace("f[-1]")} AS label
    FROM (
        SELECT string_split(replace(line_text, chr(13), ''), chr(9)) AS f FROM flow_tsv_lines WHERE {sql.NON_BLANK_DATA_LINE_PREDICATE}))
"""


def exact_size_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a reproducible uniform sample of 1,000 flows, and write it to one CSV file with all data columns."""
    sample = sampling.sample_exact(load_table(spark, data_dir, "flows"), "flow_id")
    write_table(
        sample.selectExpr(*DATA_COLUMNS),
        f"{output or new_scratch_path(spark, 'sample')}/sample",
        single_file=True,
    )
    return sample.select(
        "flow_id", "file_id", "destination_port", "flow_duration", "label"
    )


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 1,000 raw CSV data lines."""
    return sampling.sample_exact(
        get_non_blank_data_lines(load_table(spark, data_dir, "flow_csv_lines")),
        "line_id",
    )


def sample_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of up to 100 flows per label, since a uniform sample misses rare attacks."""
    flows = load_table(spark, data_dir, "flows").select(
        "flow_id", "label", "destination_port", "flow_duration"
    )
    return sampling.sample_per_group(
        flows, ["label"], "flow_id", 100
    ).withColumnRenamed("group_rows", "label_flows")
