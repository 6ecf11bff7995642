"""Graph analysis of the duration-to-label and duration-to-port networks."""

from pyspark.sql import DataFrame, SparkSession

from flowglass.operators import graph
from flowglass.operators.clusters import build_cluster_network, build_edge_list
from flowglass.operators.communities import detect_communities
from flowglass.sources.tables import load_table

_PORT_SIDE_NAMES = {"entity": "duration", "token": "port"}


def _load_label_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_cluster_network(build_edge_list(load_table(spark, data_dir, "flows")))


def _load_port_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        build_edge_list(load_table(spark, data_dir, "flows"), token="destination_port")
        .dropna()
        .distinct()
    )


def cluster_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the cluster network, each identified by its smallest duration."""
    return graph.find_connected_components(_load_label_links(spark, data_dir))


def cluster_hub_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank centrality for each duration and label in the cluster network."""
    return graph.compute_pagerank(_load_label_links(spark, data_dir))


def duration_port_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree of each duration and port in the full graph and in its k-core (k = 3)."""
    return graph.compute_k_core(_load_port_links(spark, data_dir)).replace(
        _PORT_SIDE_NAMES, subset=["side"]
    )


def duration_port_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each duration and port to a densely connected community, identified by a central port."""
    return detect_communities(_load_port_links(spark, data_dir)).replace(
        _PORT_SIDE_NAMES, subset=["side"]
    )
