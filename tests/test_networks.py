"""Validate graph operators against single-machine reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from flowglass.operators import graph
from flowglass.operators.communities import detect_communities
from flowglass.plans import networks
from flowglass.plans.clusters import THRESHOLD_EDGES_SQL
from tests.comparison import table_to_rows, run_sql


def make_edges_df(spark, edges):
    return spark.createDataFrame(
        edges, "entity bigint, token bigint, edge_count bigint"
    )


def build_adjacency(edges, sides=("entity", "token")):
    adjacency = defaultdict(dict)
    for entity, token, weight in edges:
        left = (sides[0], entity)
        right = (sides[1], token)
        adjacency[left][right] = adjacency[right][left] = weight
    return dict(adjacency)


def expected_components(edges):
    adjacency, rows = build_adjacency(edges), []
    unvisited = set(adjacency)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited & adjacency[node].keys()
            unvisited -= discovered
            component.extend(discovered)
        component_id = min(value for side, value in component if side == "entity")
        rows += [
            (side, str(value), component_id, len(component))
            for side, value in component
        ]
    return sorted(rows)


def expected_hub_scores(edges):
    adjacency = build_adjacency(edges)
    weights = np.array(
        [[adjacency[node].get(other, 0) for other in adjacency] for node in adjacency],
        dtype=float,
    )
    size = len(weights)
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * weights / weights.sum(axis=0), np.full(size, 0.15 / size)
    )
    return {
        (side, str(value)): score for (side, value), score in zip(adjacency, scores)
    }


def expected_core(edges, sides=("entity", "token")):
    adjacency = build_adjacency(edges, sides)
    core = set(adjacency)
    while low_degree_nodes := {
        node for node in core if len(adjacency[node].keys() & core) < 3
    }:
        core -= low_degree_nodes
    return sorted(
        (*node, len(neighbours), len(neighbours.keys() & core) * (node in core))
        for node, neighbours in adjacency.items()
    )


def modularity(adjacency, community):
    total_degree = sum(map(len, adjacency.values()))
    internal_degree = sum(
        community[node] == community[other]
        for node in adjacency
        for other in adjacency[node]
    )
    volumes = Counter(community[node] for node in adjacency for _ in adjacency[node])
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


@pytest.fixture(scope="module")
def label_links(data_dir):
    return [
        edge
        for edge in table_to_rows(run_sql(THRESHOLD_EDGES_SQL, data_dir))
        if None not in edge
    ]


@pytest.fixture(scope="module")
def port_links(data_dir):
    edges = table_to_rows(
        run_sql(
            "SELECT DISTINCT flow_duration, destination_port, 1 FROM flows", data_dir
        )
    )
    return [edge for edge in edges if None not in edge]


@pytest.fixture(scope="module")
def chain_and_star():
    """Return an edge list with a shuffled, unevenly weighted 120-edge chain, a star and an isolated edge."""
    rng = random.Random(2)
    entities = rng.sample(range(-30, 30), 60)
    chain = [
        (entity, n + step, rng.choice([1, 1, 900]))
        for n, entity in enumerate(entities)
        for step in (0, 1)
    ]
    return chain + [(entity, 500, 3) for entity in range(100, 130)] + [(200, 200, 1)]


def test_connected_components_on_sample_graph(spark, data_dir, label_links):
    assert sorted(
        networks.cluster_components(spark, data_dir).collect()
    ) == expected_components(label_links)


def test_connected_components_on_long_chain(spark, chain_and_star, as_if_large):
    result_df = graph.find_connected_components(make_edges_df(spark, chain_and_star))
    assert sorted(result_df.collect()) == expected_components(chain_and_star)


def test_pagerank_on_sample_graph(spark, data_dir, label_links):
    scores = {
        (side, node): score
        for side, node, score in networks.cluster_hub_scores(spark, data_dir).collect()
    }
    assert scores == pytest.approx(expected_hub_scores(label_links), rel=0.001)


def test_pagerank_on_slowly_mixing_graph(spark, chain_and_star, as_if_large):
    rows = graph.compute_pagerank(make_edges_df(spark, chain_and_star)).collect()
    scores = {(side, node): score for side, node, score in rows}
    assert scores == pytest.approx(expected_hub_scores(chain_and_star), rel=0.001)


def test_k_core_on_sample_graph(spark, data_dir, port_links):
    result_df = networks.duration_port_core(spark, data_dir)
    assert sorted(result_df.collect()) == expected_core(
        port_links, ("duration", "port")
    )


def test_k_core_iteratively_prunes_low_degree_nodes(spark, as_if_large):
    core_edges = [(entity, token, 1) for entity in range(3) for token in range(3)]
    peripheral_edges = [
        (entity, entity - step, 1) for entity in range(3, 9) for step in range(3)
    ]
    result_df = graph.compute_k_core(
        make_edges_df(spark, core_edges + peripheral_edges)
    )
    assert sorted(result_df.collect()) == expected_core(core_edges + peripheral_edges)


def test_communities_on_sample_graph_have_high_modularity(spark, data_dir, port_links):
    rows = networks.duration_port_communities(spark, data_dir).collect()
    adjacency = build_adjacency(port_links, ("duration", "port"))
    community_sizes = Counter(row.community for row in rows)
    assert sorted(row[:3] for row in rows) == sorted(
        (*node, len(neighbours)) for node, neighbours in adjacency.items()
    )
    assert all(row.community_nodes == community_sizes[row.community] for row in rows)
    assert (
        modularity(adjacency, {(row.side, row.node): row.community for row in rows})
        > 0.85
    )


def test_communities_recover_planted_blocks(spark, as_if_large):
    rng = random.Random(4)
    block_edges = [
        (offset + entity, offset + token, 1)
        for offset in range(0, 400, 100)
        for entity in range(20)
        for token in range(6)
    ]
    bridges = [(100 * block, 100 * block + 100, 1) for block in range(3)]
    rows = detect_communities(
        make_edges_df(
            spark, [edge for edge in block_edges if rng.random() < 0.7] + bridges
        )
    ).collect()
    assert (
        len({row.community for row in rows})
        == len({(row.node // 100, row.community) for row in rows})
        == 4
    )
