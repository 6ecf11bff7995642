"""Cluster analysis on an edge list.

Each row is an *edge* from an ``entity`` to a ``token``, by default from a flow's duration to its label.
An entity with at least ``min_edges`` edges is *significant*, and its edges form its *cluster*. Most operators use
*links*, the deduplicated edges with their ``edge_count``. Null is treated as a regular value in both columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowglass.functions.text import as_text
from flowglass.operators.frequency import TieBreak, get_top_values
from flowglass.operators.joins import join_lookup, join_null_safe
from flowglass.workspace import materialize, run_concurrently, snapshot

MIN_CLUSTER_EDGES = 3
TOP_TOKENS = 30

_MAX_INTEGER_LENGTH = len(str(-(2**63)))


def build_edge_list(
    df: DataFrame,
    entity: str = "flow_duration",
    token: str = "label",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one edge per input row, including duplicates."""
    return df.select(*keep, F.col(entity).alias("entity"), F.col(token).alias("token"))


def count_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges with their ``edge_count``."""
    return edges.groupBy("entity", "token").agg(F.count("*").alias("edge_count"))


def cluster_sizes(
    edges: DataFrame, min_edges: int = MIN_CLUSTER_EDGES, weight: str | None = None
) -> DataFrame:
    """Return each significant entity's ``cluster_size``. For links, pass the count column as ``weight``."""
    size = F.sum(weight) if weight else F.count("*")
    return (
        edges.groupBy("entity")
        .agg(size.alias("cluster_size"))
        .filter(F.col("cluster_size") >= min_edges)
    )


def size_histogram(sizes: DataFrame) -> DataFrame:
    """Count the clusters of each size."""
    return sizes.groupBy("cluster_size").agg(F.count("*").alias("cluster_count"))


def filter_significant_edges(
    edges: DataFrame, min_edges: int = MIN_CLUSTER_EDGES
) -> DataFrame:
    """Keep the edges of significant entities and add their ``cluster_size``."""
    return join_lookup(edges, cluster_sizes(edges, min_edges), ["entity"])


def filter_significant_links(
    links: DataFrame, min_edges: int = MIN_CLUSTER_EDGES
) -> DataFrame:
    """Keep the links of significant entities."""
    return join_lookup(
        links, cluster_sizes(links, min_edges, "edge_count"), ["entity"], "left_semi"
    )


def build_cluster_links(
    edges: DataFrame, min_edges: int = MIN_CLUSTER_EDGES
) -> DataFrame:
    """Build the links of significant entities in a single pass over the edges."""
    return filter_significant_links(materialize(count_edges(edges)), min_edges)


def build_cluster_network(
    edges: DataFrame, min_edges: int = MIN_CLUSTER_EDGES
) -> DataFrame:
    """Build the cluster links with non-null endpoints. Edges with a null token still count towards ``min_edges``."""
    return build_cluster_links(edges.filter("entity IS NOT NULL"), min_edges).filter(
        "token IS NOT NULL"
    )


def filter_edges_by_substring(
    edges: DataFrame, min_edges: int = MIN_CLUSTER_EDGES
) -> DataFrame:
    """Keep the edges whose entity or token contains a significant integer entity as a substring.

    ``matched_keys`` counts the distinct entities matched. To avoid comparing every value with every key,
    this extracts the integer substrings of each distinct entity and token and joins on those.
    """
    entities = snapshot(cluster_sizes(edges, min_edges=1))
    keys = snapshot(
        entities.frame.filter(F.col("cluster_size") >= min_edges).selectExpr(
            "string(entity) AS key"
        )
    )

    def find_matching_keys(values: DataFrame, column: str) -> DataFrame:
        return join_lookup(
            _explode_integer_substrings(values, column), keys, ["key"], "left_semi"
        )

    def collect_entity_keys() -> DataFrame:
        # A 64-bit integer has at most 210 substrings, which bounds the size of the collected set.
        matches = find_matching_keys(entities.spread("entity"), "entity")
        return matches.groupBy("entity").agg(
            F.collect_set(F.col("key").cast("bigint")).alias("entity_keys")
        )

    def count_token_keys() -> DataFrame:
        matches = find_matching_keys(edges.select("token").distinct(), "token")
        return matches.groupBy("token").agg(F.count_distinct("key").alias("token_keys"))

    entity_matches, token_matches = run_concurrently(
        edges.sparkSession,
        lambda: snapshot(collect_entity_keys()),
        lambda: snapshot(count_token_keys()),
    )
    joined = join_lookup(
        join_lookup(edges, entity_matches, ["entity"], "left"),
        token_matches,
        ["token"],
        "left",
    )
    keys_not_in_token = F.filter(
        "entity_keys", lambda key: ~as_text(F.col("token")).contains(key.cast("string"))
    )
    entity_only_keys = F.when(
        F.col("token_keys").isNull(), F.col("entity_keys")
    ).otherwise(keys_not_in_token)
    match_count = F.zeroifnull("token_keys") + F.zeroifnull(
        F.array_size(entity_only_keys)
    )
    matched_edges = joined.filter("entity_keys IS NOT NULL OR token_keys IS NOT NULL")
    return matched_edges.select(*edges.columns, match_count.alias("matched_keys"))


def _explode_integer_substrings(values: DataFrame, column: str) -> DataFrame:
    """Explode each value into one row per candidate integer substring, stored in ``key``."""
    lookahead_pattern = F.lit(rf"(?=(-?[0-9]{{1,{_MAX_INTEGER_LENGTH}}}))")
    longest_matches = F.array_distinct(
        F.regexp_extract_all(F.col(column).cast("string"), lookahead_pattern)
    )
    return (
        values.select(column, F.explode(longest_matches).alias("digits"))
        .select(
            column,
            "digits",
            F.explode(F.sequence(F.lit(1), F.length("digits"))).alias("length"),
        )
        .select(column, F.left("digits", "length").alias("key"))
    )


def filter_links_by_substring(
    links: DataFrame, min_edges: int = MIN_CLUSTER_EDGES
) -> DataFrame:
    """Keep the links whose entity or token contains a significant entity. Both must be non-null strings.

    Each distinct string is exploded into substrings whose lengths match those of the significant entities.
    """
    significant_entities = cluster_sizes(links, min_edges, "edge_count").selectExpr(
        "entity AS key"
    )
    keys = snapshot(significant_entities, lengths=F.collect_set(F.length("key")))
    substrings = (
        links.selectExpr("explode(array(entity, token)) AS text")
        .distinct()
        .withColumn(
            "width", F.explode(F.lit(keys.metrics["lengths"]).cast("array<int>"))
        )
        .filter("width <= length(text)")
        .withColumn("start", F.expr("explode(sequence(1, length(text) - width + 1))"))
        .selectExpr("text", "substring(text, start, width) AS key")
    )
    matches = snapshot(
        join_lookup(substrings, keys, ["key"], "left_semi")
        .selectExpr("text", "true AS hit")
        .distinct()
    )
    flagged_links = join_lookup(
        links, matches.renamed("entity", "in_entity"), ["entity"], "left"
    )
    flagged_links = join_lookup(
        flagged_links, matches.renamed("token", "in_token"), ["token"], "left"
    )
    return flagged_links.filter("in_entity OR in_token").select(*links.columns)


def node_degrees(links: DataFrame) -> DataFrame:
    """Count the edges and distinct neighbours per ``side`` and ``node``, with nodes cast to strings."""
    endpoints = links.selectExpr(
        "edge_count", "string(entity) AS entity", "string(token) AS token"
    )
    return (
        endpoints.unpivot("edge_count", ["entity", "token"], "side", "node")
        .groupBy("side", "node")
        .agg(
            F.sum("edge_count").alias("edge_count"),
            F.count("*").alias("neighbour_count"),
        )
    )


def get_top_tokens(links: DataFrame, k: int = TOP_TOKENS) -> DataFrame:
    """Return the top ``k`` tokens by edge count, breaking ties in descending string order."""
    return get_top_values(
        links, "token", k, TieBreak.TEXT_DESCENDING, weight="edge_count"
    )


def compare_top_tokens(
    cluster_tokens: DataFrame, overall_tokens: DataFrame
) -> DataFrame:
    """Full outer join two :func:`get_top_tokens` results and flag the tokens that are ``only_in_clusters``."""
    joined = join_null_safe(
        cluster_tokens.selectExpr(
            "token", "place AS cluster_place", "flow_count AS cluster_flows"
        ),
        overall_tokens.selectExpr(
            "token", "place AS overall_place", "flow_count AS overall_flows"
        ),
        ["token"],
        "full",
    )
    return joined.withColumn("only_in_clusters", F.col("overall_place").isNull())


def compute_token_overlap(links: DataFrame, num_salts: int = 16) -> DataFrame:
    """Compute ``shared_entities`` and the Jaccard index for each token pair that shares an integer entity.

    Each token's entities are packed into 64-bit bitmaps and intersected with a bitwise AND, which avoids
    producing a row per shared entity. The join is salted into ``num_salts`` buckets, so that a skewed
    entity shared by many tokens is spread across several tasks.
    """
    bit_mask = F.expr("shiftleft(1L, int(entity & 63))")
    word_index = F.shiftright("entity", 6).alias("word")
    packed = snapshot(
        links.groupBy("token", word_index).agg(F.bit_or(bit_mask).alias("bits"))
    )
    entity_counts = packed.frame.groupBy("token").agg(
        F.sum(F.bit_count("bits")).alias("entities")
    )
    bitmaps = join_lookup(packed.frame, entity_counts, ["token"])
    num_partitions = links.sparkSession.sparkContext.defaultParallelism

    def build_join_side(suffix: str, salt: Column) -> DataFrame:
        renamed = (
            F.col(column).alias(f"{column}_{suffix}")
            for column in ("token", "bits", "entities")
        )
        salted = bitmaps.select("word", salt.alias("slice"), *renamed)
        # Repartition small inputs, which Spark would otherwise join in one task regardless of output size.
        return (
            salted.repartition(num_partitions, "word", "slice")
            if packed.fits_broadcast
            else salted
        )

    token_salt = F.pmod(F.hash("token"), F.lit(num_salts))
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    return (
        build_join_side("a", token_salt)
        .join(build_join_side("b", all_salts).hint("merge"), ["word", "slice"])
        .filter("token_a < token_b AND (bits_a & bits_b) != 0")
        .groupBy("token_a", "token_b", F.expr("entities_a + entities_b AS both"))
        .agg(F.expr("sum(bit_count(bits_a & bits_b)) AS shared_entities"))
        .selectExpr(
            "token_a",
            "token_b",
            "shared_entities",
            "shared_entities / (both - shared_entities) AS jaccard",
        )
    )
