"""Queries on clusters of flows with the same duration and their associated labels."""

from pyspark.sql import DataFrame, SparkSession

from flowglass.functions.text import TAB
from flowglass.operators import clusters, outcomes
from flowglass.operators.frequency import TieBreak, frequency
from flowglass.plans import sql
from flowglass.schema import FORWARD_BYTES
from flowglass.sources.delimited import write_table
from flowglass.sources.tables import load_table
from flowglass.workspace import materialize, new_scratch_path


def _load_edges(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return clusters.build_edge_list(
        load_table(spark, data_dir, "flows"), keep=extra_cols
    )


def edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per flow, from its duration to its label."""
    return _load_edges(spark, data_dir, "flow_id")


EDGE_LIST_SQL = "SELECT flow_id, flow_duration AS entity, label AS token FROM flows"


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges per duration, sorted by descending count."""
    return frequency(_load_edges(spark, data_dir), "entity", TieBreak.TEXT_DESCENDING)


ENTITY_COUNTS_SQL = (
    "SELECT flow_duration AS entity, count(*) AS flow_count FROM flows GROUP BY ALL"
)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each cluster, defined as a duration shared by at least three flows."""
    return clusters.cluster_sizes(_load_edges(spark, data_dir))


CLUSTER_SIZES_SQL = (
    f"SELECT DISTINCT entity, cluster_size FROM {sql.SIGNIFICANT_EDGES_SUBQUERY}"
)


def significant_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the durations that form a cluster."""
    return cluster_sizes(spark, data_dir).select("entity")


SIGNIFICANT_ENTITIES_SQL = (
    f"SELECT DISTINCT entity FROM {sql.SIGNIFICANT_EDGES_SUBQUERY}"
)


def cluster_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clusters of each size."""
    return clusters.size_histogram(cluster_sizes(spark, data_dir))


CLUSTER_SIZE_HISTOGRAM_SQL = f"SELECT cluster_size, count(*) AS cluster_count FROM ({CLUSTER_SIZES_SQL}) GROUP BY ALL"


def threshold_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster network as a weighted edge list for graph visualization."""
    return clusters.build_cluster_links(_load_edges(spark, data_dir))


THRESHOLD_EDGES_SQL = f"SELECT entity, token, count(*) AS edge_count FROM {sql.SIGNIFICANT_EDGES_SUBQUERY} GROUP BY ALL"


def thresholded_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the edges that belong to a cluster, and write them as TSV sorted by duration."""
    significant_edges = clusters.filter_significant_edges(edge_list(spark, data_dir))
    # Also sort by flow_id so the edges of a heavily skewed duration can be split across several files.
    write_table(
        significant_edges.orderBy("entity", "flow_id"),
        f"{output or new_scratch_path(spark, 'edges')}/edges_thresholded",
        TAB,
    )
    return significant_edges


THRESHOLDED_EDGES_SQL = (
    f"SELECT flow_id, entity, token, cluster_size FROM {sql.SIGNIFICANT_EDGES_SUBQUERY}"
)


def thresholded_edges_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges whose text contains any cluster's duration as a substring, with the distinct match count."""
    return clusters.filter_edges_by_substring(edge_list(spark, data_dir))


THRESHOLDED_EDGES_SUBSTRING_SQL = f"""
SELECT flow_id, flow_duration AS entity, label AS token, count(*) AS matched_keys
FROM flows JOIN ({SIGNIFICANT_ENTITIES_SQL}) keys
    ON contains(concat(flow_duration, chr(9), label), keys.entity::VARCHAR)
GROUP BY flow_id, flow_duration, label
"""


def cluster_node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges and neighbours of each duration and label in the cluster network to identify hubs."""
    return clusters.node_degrees(threshold_edges(spark, data_dir))


CLUSTER_NODE_DEGREES_SQL = f"""
WITH kept AS {sql.SIGNIFICANT_EDGES_SUBQUERY}
SELECT 'entity' AS side, entity::VARCHAR AS node, count(*) AS edge_count, count(DISTINCT [token]) AS neighbour_count
FROM kept GROUP BY entity
UNION ALL SELECT 'token', token, count(*), count(DISTINCT [entity]) FROM kept GROUP BY token
"""


def _build_top_tokens_sql(edges_subquery: str) -> str:
    return f"""
SELECT token, count(*) AS flow_count,
    row_number() OVER (ORDER BY count(*) DESC, token DESC NULLS LAST)::INTEGER AS place
FROM {edges_subquery} GROUP BY token QUALIFY place <= 30
"""


def top_tokens_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent labels within clusters."""
    return clusters.get_top_tokens(threshold_edges(spark, data_dir))


TOP_TOKENS_CLUSTERS_SQL = _build_top_tokens_sql(sql.SIGNIFICANT_EDGES_SUBQUERY)


def top_tokens_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent labels across all edges."""
    return clusters.get_top_tokens(
        _load_edges(spark, data_dir).selectExpr("token", "1 AS edge_count")
    )


TOP_TOKENS_OVERALL_SQL = _build_top_tokens_sql(f"({EDGE_LIST_SQL})")


def top_tokens_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 30 most frequent labels within clusters with the 30 most frequent overall."""
    links = materialize(clusters.count_edges(_load_edges(spark, data_dir)))
    cluster_links = clusters.filter_significant_links(links)
    return clusters.compare_top_tokens(
        clusters.get_top_tokens(cluster_links), clusters.get_top_tokens(links)
    )


TOP_TOKENS_COMPARISON_SQL = f"""
WITH inside AS ({TOP_TOKENS_CLUSTERS_SQL}), overall AS ({TOP_TOKENS_OVERALL_SQL})
SELECT coalesce(inside.token, overall.token) AS token,
    inside.place AS cluster_place, inside.flow_count AS cluster_flows,
    overall.place AS overall_place, overall.flow_count AS overall_flows, overall.place IS NULL AS only_in_clusters
FROM inside FULL JOIN overall ON inside.token IS NOT DISTINCT FROM overall.token
"""


def top_tokens_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that rank in the top 30 within clusters but not overall."""
    return (
        top_tokens_comparison(spark, data_dir)
        .filter("only_in_clusters")
        .select("token")
    )


TOP_TOKENS_DIFF_SQL = f"""
SELECT token FROM ({TOP_TOKENS_CLUSTERS_SQL}) EXCEPT SELECT token FROM ({TOP_TOKENS_OVERALL_SQL})
"""


def label_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared cluster count and Jaccard similarity of each pair of overlapping labels."""
    overlap = clusters.compute_token_overlap(
        clusters.build_cluster_network(_load_edges(spark, data_dir))
    )
    return overlap.toDF("label_a", "label_b", "shared_durations", "jaccard")


LABEL_OVERLAP_SQL = f"""
WITH links AS (
    SELECT entity, token, count(*) OVER (PARTITION BY token) AS durations
    FROM {sql.SIGNIFICANT_EDGES_SUBQUERY} WHERE entity IS NOT NULL GROUP BY entity, token)
SELECT a.token AS label_a, b.token AS label_b, count(*) AS shared_durations,
    count(*) / (a.durations + b.durations - count(*)) AS jaccard
FROM links a JOIN links b ON a.entity = b.entity AND a.token < b.token
GROUP BY a.token, b.token, a.durations, b.durations
"""


def cluster_outcomes_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and exact median forward payload of the flows in each cluster."""
    return outcomes.aggregate_direct_outcomes(
        _load_edges(spark, data_dir, FORWARD_BYTES), FORWARD_BYTES
    )


CLUSTER_OUTCOMES_DIRECT_SQL = f"""
SELECT entity, cluster_size, count(outcome) AS outcome_count, avg(outcome) AS outcome_mean,
    median(outcome::DOUBLE) AS outcome_median
FROM {sql.SIGNIFICANT_EDGES_SUBQUERY} GROUP BY ALL
"""


def _load_cluster_links_and_payloads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    links, payloads = outcomes.count_links_and_outcomes(
        _load_edges(spark, data_dir, FORWARD_BYTES), FORWARD_BYTES
    )
    return clusters.filter_significant_links(links), payloads


def join_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cluster edges to all flows on label, returning a pair count and payload sum per distinct edge."""
    return outcomes.join_outcomes(*_load_cluster_links_and_payloads(spark, data_dir))


JOIN_OUTCOMES_SQL = f"""
SELECT links.*, (edge_count::HUGEINT * payloads)::DECIMAL(38, 0) AS pair_count, edge_count * payload_sum AS outcome_sum
FROM ({THRESHOLD_EDGES_SQL}) links JOIN (
    SELECT label, count(total_length_of_fwd_packets) AS payloads,
        sum(total_length_of_fwd_packets::DOUBLE) AS payload_sum
    FROM flows GROUP BY label) ON token IS NOT DISTINCT FROM label
"""


def cluster_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and exact median payload of the flows joined to each cluster's edges on label."""
    return outcomes.aggregate_token_outcomes(
        *_load_cluster_links_and_payloads(spark, data_dir)
    )


CLUSTER_OUTCOMES_SQL = sql.aggregate_joined_outcomes(
    "(SELECT flow_duration AS entity, label AS token, total_length_of_fwd_packets::DOUBLE AS outcome FROM flows)"
)
