"""Per-cluster statistics for a numeric outcome, such as forward payload.

A cluster's outcomes come either from its own rows or from all rows that share a token with one of its
edges, counted once per edge. The latter is a many-to-many join that is quadratic in the number of rows.
To avoid materializing it, edges and outcomes are counted separately and the counts are multiplied.
Pair counts use 38-digit decimals because a few billion rows are enough to overflow a 64-bit integer.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowglass.functions.numbers import floor_divide
from flowglass.operators.clusters import MIN_CLUSTER_EDGES, cluster_sizes
from flowglass.operators.joins import join_lookup, join_null_safe
from flowglass.operators.ordering import compute_exact_medians, with_row_number
from flowglass.workspace import Snapshot, materialize, run_concurrently, snapshot

# Buckets per link in each search step. Small inputs benefit from fewer steps, large inputs from cheaper ones.
WIDE_FANOUT, NARROW_FANOUT = 128, 12
SMALL_INPUT_LINKS_PER_CORE = 2_000

_PAIR_COUNT_EXPR = "CAST(edge_count AS DECIMAL(38, 0)) * {rows}"


def aggregate_direct_outcomes(
    edges: DataFrame, outcome_col: str, min_edges: int = MIN_CLUSTER_EDGES
) -> DataFrame:
    """Compute each significant entity's cluster size and the count, mean and exact median of its own outcomes."""
    significant_clusters = cluster_sizes(edges, min_edges)
    counts = join_lookup(
        edges.groupBy("entity", outcome_col).count(),
        significant_clusters,
        ["entity"],
        "left_semi",
    )
    return compute_exact_medians(
        counts, ["entity"], outcome_col, "outcome", "count"
    ).withColumnRenamed("row_count", "cluster_size")


def count_links_and_outcomes(
    edges: DataFrame, outcome_col: str
) -> tuple[DataFrame, DataFrame]:
    """Count the edges per link and the ``rows`` per ``token`` and non-null ``outcome`` in a single pass."""
    values = edges.select(
        "entity", "token", F.col(outcome_col).cast("double").alias("outcome")
    )
    grouped = values.groupingSets(
        [["entity", "token"], ["token", "outcome"]], *values.columns
    )
    counts = materialize(
        grouped.agg(
            F.count("*").alias("rows"), (F.grouping("outcome") == 1).alias("is_link")
        )
    )
    return (
        counts.filter("is_link").selectExpr("entity", "token", "rows AS edge_count"),
        counts.filter("outcome IS NOT NULL").select("token", "outcome", "rows"),
    )


def join_outcomes(links: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join per-token outcome totals to each link, adding ``pair_count`` and ``outcome_sum``."""
    token_totals = outcomes.groupBy("token").agg(
        F.expr("sum(rows) AS _rows"), F.expr("sum(rows * outcome) AS _sum")
    )
    return join_lookup(links, token_totals, ["token"], "left").selectExpr(
        *links.columns,
        _PAIR_COUNT_EXPR.format(rows="coalesce(_rows, 0)") + " AS pair_count",
        "edge_count * _sum AS outcome_sum",
    )


def aggregate_token_outcomes(
    links: DataFrame | Snapshot, outcomes: DataFrame, fanout: int | None = None
) -> DataFrame:
    """Compute each entity's cluster size and the count, mean and exact median of outcomes joined by token.

    ``outcomes`` comes from :func:`count_links_and_outcomes`.
    """
    links_snapshot = links if isinstance(links, Snapshot) else snapshot(links)
    links = links_snapshot.spread("entity")
    num_cores = links.sparkSession.sparkContext.defaultParallelism
    fanout = fanout or (
        WIDE_FANOUT
        if links_snapshot.rows < num_cores * SMALL_INPUT_LINKS_PER_CORE
        else NARROW_FANOUT
    )

    def summarize() -> DataFrame:
        per_entity = join_outcomes(links, outcomes).groupBy("entity")
        return per_entity.agg(
            F.sum("edge_count").alias("cluster_size"),
            F.sum("pair_count").alias("outcome_count"),
            F.try_divide(F.sum("outcome_sum"), F.sum("pair_count")).alias(
                "outcome_mean"
            ),
        )

    summary, medians = run_concurrently(
        links.sparkSession,
        lambda: materialize(summarize()),
        lambda: _compute_joined_medians(links, outcomes, fanout),
    )
    return join_null_safe(summary, medians, ["entity"], "left")


def _compute_joined_medians(
    links: DataFrame, outcomes: DataFrame, fanout: int
) -> DataFrame:
    """Compute the medians of all entities at once with a k-ary search.

    The distinct outcomes are ranked. Each step splits an entity's rank range into at most ``fanout``
    buckets, counts its edge-outcome pairs per bucket, and keeps the one or two buckets containing the median.
    The cost is O(number of links * log(number of outcomes)).
    """
    ranks = with_row_number(outcomes.select("outcome").distinct(), ["outcome"])
    ranks = snapshot(ranks.selectExpr("outcome", "place - 1 AS rank"))
    num_steps = max(1, math.ceil(math.log(max(ranks.rows, 1), fanout)))
    num_buckets = math.floor(ranks.rows ** (1 / num_steps)) + 1
    ranked_outcomes = join_lookup(outcomes, ranks, ["outcome"])

    def count_bucket_rows(width: int) -> Snapshot:
        range_id = floor_divide(F.col("rank"), width * num_buckets)
        bucket_id = floor_divide(F.col("rank"), width)
        grouped = ranked_outcomes.groupBy(
            "token", range_id.alias("span"), bucket_id.alias("part")
        )
        return snapshot(grouped.agg(F.sum("rows").alias("rows")))

    widths = [num_buckets**step for step in reversed(range(num_steps))]
    levels = run_concurrently(
        links.sparkSession,
        *(lambda width=width: count_bucket_rows(width) for width in widths),
    )
    search_ranges = _narrow_search_ranges(
        links.selectExpr("*", "0L AS span", "0L AS below", "bigint(NULL) AS total"),
        levels[0],
    )
    for level in levels[1:]:
        search_ranges = _narrow_search_ranges(
            join_lookup(links, search_ranges, ["entity"]), level
        )
    middle_values = join_lookup(
        search_ranges.selectExpr("entity", "span AS rank"), ranks, ["rank"]
    )
    return middle_values.groupBy("entity").agg(F.avg("outcome").alias("outcome_median"))


def _narrow_search_ranges(search_state: DataFrame, level: Snapshot) -> DataFrame:
    """Narrow each entity's search range to the buckets containing its median.

    ``search_state`` holds links with their entity's range (``span``), pair count ``below`` it and ``total`` pair count.
    """
    bucket_counts = (
        join_lookup(search_state, level, ["token", "span"])
        .groupBy("entity", "span", "below", "total", "part")
        .agg(F.sum(F.expr(_PAIR_COUNT_EXPR.format(rows="rows"))).alias("pairs"))
    )
    running_window = Window.partitionBy("entity", "span").orderBy("part")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucket_counts.select(
            "entity",
            "part",
            "pairs",
            (F.col("below") + F.sum("pairs").over(running_window)).alias("through"),
            F.coalesce("total", F.sum("pairs").over(full_window)).alias("total"),
        )
        .filter("2 * (through - pairs) <= total AND total <= 2 * through")
        .selectExpr("entity", "part AS span", "through - pairs AS below", "total")
    )
