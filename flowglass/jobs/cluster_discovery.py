"""Find significant clusters in flow CSV files and aggregate an outcome field per cluster."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.functions.numbers import finite_or_null, parse_decimal
from flowglass.functions.text import TAB, field_at
from flowglass.operators import clusters
from flowglass.operators.columns import with_expensive_columns
from flowglass.operators.frequency import (
    COUNT_LINE_FORMAT,
    TieBreak,
    build_frequency_order,
)
from flowglass.operators.joins import join_lookup
from flowglass.operators.lines import with_fields
from flowglass.operators.ordering import repeat_rows_in_order
from flowglass.operators.outcomes import (
    count_links_and_outcomes,
    aggregate_token_outcomes,
)
from flowglass.schema import FIELD_COUNT, FORWARD_BYTES, COLUMN_POSITIONS
from flowglass.sources.delimited import write_table
from flowglass.sources.filesystem import require_source_outside_output
from flowglass.sources.lines import read_data_lines, write_formatted, write_lines
from flowglass.workspace import materialize, run_concurrently, snapshot


def run(
    spark: SparkSession,
    source: str,
    output: str,
    entity_field: int = COLUMN_POSITIONS["flow_duration"],
    token_field: int = COLUMN_POSITIONS["label"],
    outcome_field: int = COLUMN_POSITIONS[FORWARD_BYTES],
    min_edges: int = clusters.MIN_CLUSTER_EDGES,
    min_fields: int = FIELD_COUNT,
    substring: bool = False,
) -> DataFrame:
    """Overwrite the directories listed below under ``output`` and return the cluster outcomes.

    Each line with at least ``min_fields`` fields is an edge between its entity and token, compared as strings.
    With ``substring``, an edge is also retained if its text contains a significant entity as a substring.

    ``edges``, ``edges_thresholded``: all edges and the edges of significant entities, sorted by entity.
    ``entity_counts``, ``significant_entities``, ``cluster_sizes``: entities ranked by edge count.
    ``cluster_size_histogram``, ``node_degrees``: cluster counts by size, and node degrees of the filtered edges.
    ``top_tokens_clusters``, ``top_tokens_overall``, ``top_tokens_only_in_clusters``: the top 30 tokens.
    ``cluster_outcomes``: count, mean and median outcome of the lines that share a token with an edge.
    """
    require_source_outside_output(spark, source, output)
    fields = F.col("fields")
    lines = with_fields(read_data_lines(spark, source)).filter(
        F.size(fields) >= min_fields
    )
    edges = with_expensive_columns(
        lines, number=parse_decimal(field_at(fields, outcome_field))
    ).select(
        field_at(fields, entity_field).alias("entity"),
        field_at(fields, token_field).alias("token"),
        finite_or_null(F.col("number")).alias("outcome"),
    )
    links, outcomes = count_links_and_outcomes(edges, "outcome")
    sizes = snapshot(clusters.cluster_sizes(links, 1, "edge_count"))
    significant = snapshot(sizes.frame.filter(F.col("cluster_size") >= min_edges))
    if substring:
        filtered = snapshot(clusters.filter_links_by_substring(links, min_edges))
        filtered_sizes = clusters.cluster_sizes(filtered.frame, 1, "edge_count")
    else:
        filtered, filtered_sizes = (
            snapshot(join_lookup(links, significant, ["entity"], "left_semi")),
            significant.frame,
        )

    def write_outcomes() -> DataFrame:
        summary = materialize(aggregate_token_outcomes(filtered, outcomes))
        write_table(summary.orderBy("entity"), f"{output}/cluster_outcomes", TAB)
        return summary

    tables = {
        "entity_counts": _order_by_size_desc(sizes.frame).withColumnRenamed(
            "cluster_size", "edge_count"
        ),
        "cluster_sizes": _order_by_size_desc(filtered_sizes),
        "cluster_size_histogram": clusters.size_histogram(filtered_sizes).orderBy(
            "cluster_size"
        ),
        "node_degrees": clusters.node_degrees(filtered.frame).orderBy(
            F.desc("edge_count"), "side", "node"
        ),
    }
    return run_concurrently(
        spark,
        write_outcomes,
        partial(_publish_edges, links, f"{output}/edges"),
        partial(_publish_edges, filtered.frame, f"{output}/edges_thresholded"),
        partial(_publish_top_tokens, links, filtered.frame, output),
        partial(
            write_lines,
            _order_by_size_desc(significant.frame).select("entity"),
            f"{output}/significant_entities",
        ),
        *(
            partial(write_table, table, f"{output}/{name}", TAB)
            for name, table in tables.items()
        ),
    )[0]


def _publish_edges(links: DataFrame, path: str) -> None:
    write_formatted(
        repeat_rows_in_order(links, ["entity", "token"], "edge_count"),
        path,
        "%s\t%s",
        "entity",
        "token",
    )


def _order_by_size_desc(sizes: DataFrame) -> DataFrame:
    return sizes.orderBy(
        *build_frequency_order("entity", TieBreak.TEXT_DESCENDING, "cluster_size")
    )


def _publish_top_tokens(links: DataFrame, kept: DataFrame, output: str) -> None:
    top_tokens = {
        "clusters": materialize(clusters.get_top_tokens(kept)),
        "overall": materialize(clusters.get_top_tokens(links)),
    }
    for scope, tokens in top_tokens.items():
        write_formatted(
            tokens,
            f"{output}/top_tokens_{scope}",
            COUNT_LINE_FORMAT,
            "flow_count",
            "token",
        )
    cluster_only = clusters.compare_top_tokens(
        top_tokens["clusters"], top_tokens["overall"]
    ).filter("only_in_clusters")
    write_lines(
        cluster_only.select("token").orderBy("token"),
        f"{output}/top_tokens_only_in_clusters",
    )
