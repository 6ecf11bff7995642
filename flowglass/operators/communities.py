"""Community detection on a bipartite graph by modularity optimization.

As in the Louvain method, each node is first assigned to its best neighbouring community, and whole
communities are then merged. A final pass reassigns nodes among the merged communities. The two sides
are updated alternately, so adjacent nodes never move at the same time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowglass.operators.graph import SIDES
from flowglass.operators.joins import join_lookup
from flowglass.workspace import Snapshot, materialize, snapshot


def detect_communities(links: DataFrame) -> DataFrame:
    """Return one row per ``side`` and ``node`` with its ``neighbour_count``, ``community`` and ``community_nodes``.

    ``links`` holds distinct pairs of an integer ``entity`` and ``token``. Each community is identified by
    its seed token. Merging continues until no merge would increase the modularity.
    """
    links = snapshot(links.select("entity", "token"))
    degrees = {
        side: snapshot(
            links.frame.groupBy(side).agg(F.count("*").alias("neighbour_count"))
        )
        for side in SIDES
    }

    def assign_both_sides(tokens: DataFrame) -> tuple[Snapshot, Snapshot]:
        entities = _assign_communities(
            links, "entity", degrees["entity"], "token", snapshot(tokens)
        )
        return entities, _assign_communities(
            links, "token", degrees["token"], "entity", entities
        )

    entities, tokens = assign_both_sides(
        degrees["token"].frame.withColumn("community", F.col("token"))
    )
    entities, tokens = assign_both_sides(_merge_communities(links, entities, tokens))
    nodes = entities.frame.selectExpr(
        "'entity' AS side", "entity AS node", "neighbour_count", "community"
    )
    nodes = nodes.union(
        tokens.frame.selectExpr("'token'", "token", "neighbour_count", "community")
    )
    sizes = nodes.groupBy("community").agg(F.count("*").alias("community_nodes"))
    return join_lookup(nodes, sizes, ["community"])


def _assign_communities(
    links: Snapshot, side: str, degrees: Snapshot, other_side: str, neighbours: Snapshot
) -> Snapshot:
    """Assign each node on one side to the community that maximizes its observed minus expected link count."""
    volumes = neighbours.frame.groupBy("community").agg(
        F.sum("neighbour_count").alias("volume")
    )
    candidates = (
        join_lookup(links.frame, neighbours, [other_side])
        .groupBy(side, "community")
        .count()
    )
    candidates = join_lookup(
        join_lookup(candidates, volumes, ["community"]), degrees, [side]
    )
    gain = F.col("count") - F.col("neighbour_count") * (F.col("volume") / links.rows)
    best_community = F.max_by("community", F.struct(gain, "community")).alias(
        "community"
    )
    return snapshot(candidates.groupBy(side, "neighbour_count").agg(best_community))


def _merge_communities(
    links: Snapshot, entities: Snapshot, tokens: Snapshot
) -> DataFrame:
    """Merge communities using only community-level link counts, and return the relabelled tokens."""
    labelled_links = join_lookup(links.frame, entities, ["entity"]).selectExpr(
        "entity", "token", "community AS partner"
    )
    community_links = join_lookup(labelled_links, tokens, ["token"]).selectExpr(
        "stack(2, community, partner, partner, community) AS (community, partner)",
        "1 AS links",
    )
    assignments = tokens.frame
    while True:
        community_links = materialize(
            community_links.groupBy("community", "partner").agg(
                F.sum("links").alias("links")
            )
        )
        merges = snapshot(_find_merge_targets(community_links, links.rows))
        if not merges.rows:
            return assignments
        assignments = materialize(
            _relabel_communities(assignments, merges, "community")
        )
        community_links = _relabel_communities(
            _relabel_communities(community_links, merges, "community"),
            merges,
            "partner",
        )


def _find_merge_targets(community_links: DataFrame, link_count: int) -> DataFrame:
    """Map each ``community`` to the ``target`` with the best positive gain, if it is larger and not itself moving."""
    volumes = snapshot(
        community_links.groupBy("community").agg(F.sum("links").alias("volume"))
    )
    pairs = join_lookup(community_links, volumes, ["community"])
    pairs = join_lookup(
        pairs, volumes.renamed("partner", "partner_volume"), ["partner"]
    )
    gain = (
        F.col("links") - F.col("volume") * (F.col("partner_volume") / (2 * link_count))
    ) / link_count
    candidate = F.struct(gain.alias("gain"), "partner_volume", "partner")
    best = (
        pairs.filter("community != partner")
        .groupBy("community", "volume")
        .agg(F.max(candidate).alias("best"))
    )
    proposals = best.filter(
        "best.gain > 0 AND array(volume, community) < array(best.partner_volume, best.partner)"
    )
    proposals = materialize(proposals.selectExpr("community", "best.partner AS target"))
    return join_lookup(
        proposals, proposals.selectExpr("community AS target"), ["target"], "left_anti"
    )


def _relabel_communities(df: DataFrame, merges: Snapshot, column: str) -> DataFrame:
    joined = join_lookup(df, merges.renamed(column, "target"), [column], "left")
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)
