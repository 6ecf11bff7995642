"""Bipartite graph algorithms: connected components, PageRank and k-core.

The input is a table of links, the distinct non-null (``entity``, ``token``) pairs. The output has one row
per node, identified by ``side`` and ``node``. Each iteration aggregates before shuffling, uses
:func:`flowglass.operators.joins.join_lookup` to handle skew from high-degree nodes, and is checkpointed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowglass.operators.joins import join_lookup
from flowglass.workspace import Snapshot, materialize, run_concurrently, snapshot

SIDES = ("entity", "token")
DAMPING = 0.85


def _union_nodes(entities: DataFrame, tokens: DataFrame, *columns: str) -> DataFrame:
    """Union entities and tokens into one node table, casting node IDs to strings."""
    entity_nodes = entities.selectExpr(
        "'entity' AS side", "string(entity) AS node", *columns
    )
    return entity_nodes.union(
        tokens.selectExpr("'token' AS side", "string(token) AS node", *columns)
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each node's ``component``, identified by its minimum entity, and its size as ``component_nodes``.

    Each token is mapped to an anchor, its minimum entity, and entities are reduced to edges between anchors.
    The contracted graph has at most as many nodes as there are tokens.
    """
    links = materialize(links.select(*SIDES))
    tokens = snapshot(links.groupBy("token").agg(F.min("entity").alias("anchor")))
    anchored_links = join_lookup(links, tokens, ["token"])
    entities = snapshot(
        anchored_links.groupBy("entity").agg(F.min("anchor").alias("low"))
    )
    edges = (
        join_lookup(anchored_links, entities, ["entity"])
        .selectExpr("anchor AS high", "low")
        .filter("high != low")
    )
    roots = find_min_reachable_nodes(edges.distinct()).toDF("anchor", "root")
    nodes = _union_nodes(
        entities.frame.withColumnRenamed("low", "anchor"), tokens.frame, "anchor"
    )
    nodes = join_lookup(nodes, roots, ["anchor"], "left")
    nodes = nodes.select(
        "side", "node", F.coalesce("root", "anchor").alias("component")
    )
    component_sizes = nodes.groupBy("component").agg(
        F.count("*").alias("component_nodes")
    )
    return join_lookup(nodes, component_sizes, ["component"])


def find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Reduce (``high``, ``low``) edges to one edge from each non-root node to its minimum reachable node.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which collapse even long paths in a logarithmic number of iterations.
    """
    while True:
        edges = materialize(edges)
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        nodes = symmetric_edges.groupBy("node").agg(
            F.expr("least(node, min(neighbour)) AS smallest"),
            F.expr("min(neighbour) < node AND count(1) > 1 AS unsettled"),
        )
        nodes = snapshot(
            nodes.withColumnRenamed("node", "low"), unsettled=F.count_if("unsettled")
        )
        if not nodes.metrics["unsettled"]:
            return edges
        large_star_edges = (
            join_lookup(edges, nodes, ["low"])
            .selectExpr("high", "smallest AS low")
            .distinct()
        )
        min_neighbours = large_star_edges.groupBy("high").agg(
            F.min("low").alias("smallest")
        )
        joined = join_lookup(large_star_edges, min_neighbours, ["high"])
        edges = joined.selectExpr(
            "IF(low = smallest, high, low) AS high", "smallest AS low"
        ).distinct()


def compute_pagerank(
    links: DataFrame, damping: float = DAMPING, tolerance: float = 0.001
) -> DataFrame:
    """Compute each node's PageRank as ``hub_score``, weighted by ``edge_count``, to a relative ``tolerance``.

    Each iteration propagates scores from tokens to entities and back. The iteration matrix has eigenvalues
    between 0 and damping squared, so Chebyshev acceleration needs a quarter as many iterations as power
    iteration. The error bound is guaranteed once every token's residual is at most ``tolerance`` times
    the score it would receive if all token scores were 0.
    """
    links = materialize(links)
    token_degrees = links.groupBy("token").agg(F.sum("edge_count").alias("degree"))
    tokens = snapshot(token_degrees.selectExpr("*", "1D AS score", "1D AS earlier"))
    relaxation = 2 / (2 - damping**2)
    spectral_radius = damping**2 / (2 - damping**2)
    momentum = 1.0
    next_momentum = 2 / (2 - spectral_radius**2)
    while True:
        scored_links = _with_entity_scores(links, tokens, damping)
        token_scores = scored_links.groupBy("token", "degree", "score", "earlier").agg(
            (
                1
                - damping
                + damping * F.expr("sum(entity_score * edge_count / entity_degree)")
            ).alias("received"),
            (
                (1 - damping)
                * (1 + damping * F.expr("sum(edge_count / entity_degree)"))
            ).alias("floor"),
        )
        residual = F.col("received") - F.col("score")
        extrapolated = F.col("earlier") + momentum * (
            F.col("score") + relaxation * residual - F.col("earlier")
        )
        updates = {
            "score": extrapolated,
            "earlier": F.col("score"),
            "error": F.abs(residual) / F.col("floor"),
        }
        tokens = snapshot(
            token_scores.withColumns(updates), error=F.zeroifnull(F.max("error"))
        )
        if tokens.metrics["error"] <= tolerance:
            break
        momentum = next_momentum
        next_momentum = 4 / (4 - spectral_radius**2 * next_momentum)
    entities = snapshot(
        scored_links.groupBy("entity").agg(F.max("entity_score").alias("received"))
    )
    return _union_nodes(
        entities.frame,
        tokens.frame,
        f"received / {entities.rows + tokens.rows} AS hub_score",
    )


def _with_entity_scores(
    links: DataFrame, tokens: Snapshot, damping: float
) -> DataFrame:
    """Join the token columns to each link and add its entity's weighted degree and score."""
    joined = join_lookup(links, tokens, ["token"])
    aggs = {
        "entity_degree": F.sum("edge_count"),
        "inflow": F.sum(F.expr("edge_count * score / degree")),
    }
    if tokens.fits_broadcast:
        # An entity has at most one link per token, so its window partition also fits in a single task.
        joined = joined.withColumns(
            {name: agg.over(Window.partitionBy("entity")) for name, agg in aggs.items()}
        )
    else:
        entities = joined.groupBy("entity").agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        joined = join_lookup(joined, entities, ["entity"])
    return joined.withColumn("entity_score", 1 - damping + damping * F.col("inflow"))


def compute_k_core(links: DataFrame, min_neighbours: int = 3) -> DataFrame:
    """Return each node's degree (``neighbour_count``) and k-core degree (``core_neighbours``, 0 outside the core).

    The k-core is found by iteratively removing nodes whose degree is below ``min_neighbours``.
    ``entity`` and ``token`` must have the same type, which is preserved in ``node``.
    """

    def compute_degrees(edges: DataFrame, output_col: str) -> DataFrame:
        endpoints = edges.unpivot([], list(SIDES), "side", "node")
        return endpoints.groupBy("side", "node").agg(F.count("*").alias(output_col))

    def prune_to_core(core: Snapshot) -> DataFrame:
        while True:
            remaining_links = core.frame
            for side in SIDES:
                candidates = (
                    remaining_links.groupBy(side)
                    .count()
                    .filter(F.col("count") >= min_neighbours)
                )
                candidates = snapshot(candidates, links=F.zeroifnull(F.sum("count")))
                remaining_links = join_lookup(
                    remaining_links, candidates, [side], "left_semi"
                )
            if candidates.metrics["links"] == core.rows:
                return core.frame
            core = snapshot(remaining_links)

    graph = snapshot(links.select(*SIDES))
    degrees, core = run_concurrently(
        links.sparkSession,
        lambda: materialize(compute_degrees(graph.frame, "neighbour_count")),
        lambda: prune_to_core(graph),
    )
    return degrees.join(
        compute_degrees(core, "core_neighbours"), ["side", "node"], "left"
    ).fillna({"core_neighbours": 0})
