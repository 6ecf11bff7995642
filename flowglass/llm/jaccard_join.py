"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping built on it.

The join is size-aware, following Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018).
Small sets enumerate the two-element subsets of their prefix, and one shared subset yields a candidate pair. Large sets
scan the posting lists of their prefix tokens and count matches. A cost model picks the size boundary between the two.

Posting lists are never expanded into pairs. Similar sets are partitioned into bounded-size blocks, posting lists
reference blocks instead of sets, and each task compares one pair of blocks. Candidates are verified against their full
sets of 64-bit shingle hashes.

Grouping only needs a spanning forest of the similarity graph. Each block is therefore compared with itself first, which
takes linear time and resolves even very large near-duplicate groups. Cross-block comparisons then cover only the sets
that are still in different components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowglass.llm.arrays import (
    lengths_to_offsets,
    flatten,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from flowglass.llm.documents import select_keyed_texts, filter_by_keys
from flowglass.llm.shingle_sets import SUBSET_SIZE, SimilarityConfig, shingle_sets
from flowglass.operators.graph import find_min_reachable_nodes
from flowglass.operators.joins import join_lookup
from flowglass.operators.ordering import get_top_k_per_group
from flowglass.workspace import Snapshot, materialize, snapshot

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_SETS = 512
BLOCK_SHINGLES = 1_000_000
LONG_LIST = 32
GUESTS_PER_BLOCK = 8
# Shuffling one signature costs about as much as scanning this many posting list entries within a task.
SIGNATURE_COST = 100

# Match weight of a shared subset, large enough that one alone qualifies a candidate pair.
_ENOUGH_MATCHES = 2**30
_LINKS = "set_id long, other_id long, jaccard double"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    boundary: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) per row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. Text is split on
    ASCII whitespace and A-Z is lowercased. A text shorter than one shingle forms a single shingle; a text with no words
    matches nothing. Rows with the same id are separate documents, and null ids are ignored when picking a component id.
    ``boundary`` overrides the minimum size of a large set; it does not affect the result.
    """
    members = _assign_components(
        select_keyed_texts(docs, id_col, text_col),
        _build_similarity_config(shingle_words, threshold),
        boundary,
    )
    component_ids = (
        members.filter("size > 0")
        .groupBy("component")
        .agg(F.min("doc_id").alias("name"), F.count("*").alias("n"))
    )
    labelled = join_lookup(
        members, component_ids.filter("n > 1").drop("n"), ["component"], "left"
    )
    return labelled.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(name, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each group of :func:`find_near_duplicate_groups`.

    Null ids sort last. Exactly one row is kept on a tie. Rows with no words belong to no group and are all kept.
    """
    members = _assign_components(
        select_keyed_texts(docs, id_col, text_col),
        _build_similarity_config(shingle_words, threshold),
        None,
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_null"), "doc_id", "text_key")
    key_counts = materialize(
        members.filter("size > 0").groupBy("component", sort_key.alias("rank")).count()
    )
    groups = key_counts.groupBy("component").agg(
        F.min("rank").alias("best"), F.sum("count").alias("rows")
    )
    duplicates = join_lookup(key_counts, groups.filter("rows > 1"), ["component"])
    deduplicated = filter_by_keys(
        docs,
        duplicates.filter("rank != best OR count > 1").select("rank.*"),
        "left_anti",
        id_col,
        text_col,
    )
    tied_keys = snapshot(
        duplicates.filter("rank = best AND count > 1").select("rank.*")
    )
    if not tied_keys.rows:
        return deduplicated
    return deduplicated.union(
        filter_by_keys(
            docs, tied_keys.frame, "left_semi", id_col, text_col
        ).dropDuplicates([id_col, text_col])
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    boundary: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from each document to its text's representative.

    A text's ``representative`` is its smallest document id. Pairs have ``left_id``, ``right_id`` (>= ``left_id``) and
    ``jaccard``; the mapping has ``doc_id`` and ``representative`` for each row. The number of pairs is quadratic in the
    size of a near-duplicate group, so use :func:`find_near_duplicate_groups` if only the groups are needed.
    """
    similarity = _build_similarity_config(shingle_words, threshold)
    texts = select_keyed_texts(docs, id_col, text_col)
    sets = shingle_sets(texts, similarity)
    index = _CandidateIndex(sets, similarity, boundary)
    empty_roots = snapshot(
        sets.select("set_id", F.col("set_id").alias("root")).limit(0)
    )
    links = index.scan_lists(empty_roots, spanning=False)
    doc_keys = materialize(texts.select("doc_id", "text_key"))
    representatives = snapshot(
        doc_keys.groupBy("text_key").agg(F.min("doc_id").alias("representative"))
    )
    id_lookup = sets.join(representatives.frame, "text_key").select(
        "set_id", "representative"
    )
    links = links.join(id_lookup.toDF("set_id", "one"), "set_id").join(
        id_lookup.toDF("other_id", "other"), "other_id"
    )
    pairs = links.selectExpr("sort_array(array(one, other)) AS ids", "jaccard")
    pairs = pairs.selectExpr("ids[0] AS left_id", "ids[1] AS right_id", "jaccard")
    return pairs, join_lookup(doc_keys, representatives, ["text_key"]).drop("text_key")


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the cheapest set size at which to switch from subset enumeration to posting list scans.

    Costs are aggregated by size class, with four classes per power of two, so at most 128 rows are collected.
    Posting list lengths are capped at the length that a single task scans.
    """
    scan_cost = f"aggregate(frequencies, 0D, (cost, length) -> cost + {SIGNATURE_COST} + least(length, {BLOCK_SETS}))"
    size_classes = sets.groupBy(F.floor(4 * F.log2("size"))).agg(
        F.max("size").alias("largest"),
        F.expr(
            f"sum({SIGNATURE_COST}D * subset_source * (subset_source - 1) / 2 - {scan_cost}) AS extra_cost"
        ),
    )
    size_classes = sorted(
        (row.largest, row.extra_cost) for row in size_classes.collect()
    )
    boundaries = [1, *(max_size + 1 for max_size, _ in size_classes)]
    return boundaries[
        np.argmin(np.cumsum([0, *(extra_cost for _, extra_cost in size_classes)]))
    ]


def _build_similarity_config(shingle_words: int, threshold: float) -> SimilarityConfig:
    if shingle_words < 1 or not 0.001 <= threshold <= 1:
        raise ValueError(
            "A shingle has at least one word, and the threshold lies between 0.001 and 1."
        )
    return SimilarityConfig(shingle_words, Fraction(threshold).limit_denominator(10**6))


def _assign_components(
    texts: DataFrame, similarity: SimilarityConfig, boundary: int | None
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, set ``size`` and ``component`` (the id of its root set)."""
    sets = shingle_sets(texts, similarity)
    index = _CandidateIndex(sets, similarity, boundary)
    roots = _find_component_roots(index.link_within_blocks())
    new_links = snapshot(
        index.scan_lists(roots, spanning=True).select("set_id", "other_id")
    )
    if new_links.rows:
        roots = _find_component_roots(new_links.frame.union(roots.frame))
    components = _with_component(
        sets.select("text_key", "set_id", "size"), roots, "set_id", "component"
    )
    doc_keys = materialize(texts.select("doc_id", "text_key"))
    return materialize(join_lookup(doc_keys, components.drop("set_id"), ["text_key"]))


def _find_component_roots(links: DataFrame) -> Snapshot:
    """Map each linked set to its root, the smallest set id in its component. Roots themselves are omitted."""
    edges = links.selectExpr(
        "greatest(set_id, other_id) AS high", "least(set_id, other_id) AS low"
    )
    return snapshot(find_min_reachable_nodes(edges.distinct()))


def _with_component(
    rows: DataFrame, roots: Snapshot, key_col: str, name: str
) -> DataFrame:
    return join_lookup(
        rows, roots.renamed(key_col, name), [key_col], "left"
    ).withColumn(name, F.coalesce(name, key_col))


def _signatures(similarity: SimilarityConfig, boundary: int) -> Column:
    """Return a set's inverted index keys: subsets as negative hashes, and single tokens unchanged.

    A small set is also indexed by its tokens if it could match a large set, or match on a single shared shingle.
    """
    subsets = F.expr(
        """flatten(transform(slice(prefix, 1, subset_source), (token, place) ->
            transform(slice(prefix, 1, place), earlier -> xxhash64(earlier, token) | shiftleft(1L, 63))))"""
    )
    needs_tokens = (F.col("size") >= similarity.least_overlap(boundary)) | (
        F.col("matches_needed") < SUBSET_SIZE
    )
    return F.concat(
        F.when(F.col("size") < boundary, subsets).otherwise(F.array()),
        F.when(needs_tokens, F.col("prefix")).otherwise(F.array()),
    )


def _assign_blocks(members: DataFrame, *group_cols: str) -> DataFrame:
    """Add a ``block`` column that hash-partitions each group into enough blocks to keep them small."""
    num_blocks = F.ceil(
        F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)
    )
    large_groups = (
        members.groupBy(*group_cols)
        .agg(num_blocks.alias("blocks"))
        .filter("blocks > 1")
    )
    members = join_lookup(members, large_groups, group_cols, "left")
    return members.withColumn(
        "block", F.xxhash64(*group_cols, F.pmod(F.hash("set_id"), "blocks"))
    )


class _CandidateIndex:
    """Inverted index over the sets that could have a match.

    The *hub* of a posting list is the member with the lowest fraction of unique shingles. Sets are grouped into
    *families* by the hub of their longest posting list. A set's ``tolerance`` is the maximum number of unique shingles
    a matching set can have. Filtering on it prunes pages that share a template but have too much unique text to match.
    """

    def __init__(
        self, sets: DataFrame, similarity: SimilarityConfig, boundary: int | None
    ):
        sets = sets.filter("subset_source > 0")
        signatures = _signatures(
            similarity, boundary or choose_size_boundary(sets)
        ).alias("signatures")
        self.similarity = similarity
        self.sets = sets.select(
            "set_id", "size", "unique", "matches_needed", signatures, "shingles"
        )

        numerator, denominator = similarity.threshold.as_integer_ratio()
        tolerance = (
            f"(size - unique) * {denominator} DIV {numerator} - size AS tolerance"
        )
        entries = self.sets.selectExpr(
            "set_id", "size", "unique", tolerance, "explode(signatures) AS signature"
        )
        list_stats = entries.groupBy("signature").agg(
            F.count("*").alias("length"),
            F.min("unique").alias("least_unique"),
            F.expr("min(struct(unique / size, set_id)).set_id AS hub"),
        )
        entries = join_lookup(entries, list_stats.filter("length > 1"), ["signature"])
        self.entries = materialize(
            entries.filter("least_unique <= tolerance").drop("least_unique")
        )
        longest_list = F.max(F.struct("length", "signature", "hub"))
        self.families = materialize(
            self.entries.groupBy("set_id", "size").agg(longest_list["hub"].alias("hub"))
        )

    def link_within_blocks(self) -> DataFrame:
        """Return a spanning forest of the links within each block.

        The top hubs of a block's long posting lists are replicated into it to connect it to other blocks.
        """
        members = materialize(
            _assign_blocks(self.families, "hub").select("set_id", "block")
        )
        hub_counts = (
            self.entries.filter(F.col("length") > LONG_LIST)
            .join(members, "set_id")
            .groupBy("block", "hub")
            .count()
        )
        top_hubs = get_top_k_per_group(
            hub_counts, [F.desc("count"), "hub"], GUESTS_PER_BLOCK, ["block"]
        )
        top_hubs = materialize(top_hubs.selectExpr("hub AS set_id", "block"))
        top_hubs = join_lookup(
            top_hubs,
            self.sets.join(top_hubs.select("set_id").distinct(), "set_id"),
            ["set_id"],
        )
        block_sets = members.join(self.sets, "set_id").unionByName(top_hubs)
        return self._compare(
            block_sets.selectExpr("*", "set_id AS component", "block AS other_block"),
            spanning=True,
        )

    def scan_lists(self, roots: Snapshot, spanning: bool) -> DataFrame:
        """Return all links between sets not yet connected in ``roots``, or only a spanning forest if ``spanning``."""

        def with_hub_flag(df: DataFrame) -> DataFrame:
            return _with_component(df, roots, "hub", "main").withColumn(
                "with_hub", F.expr("component = main")
            )

        members = materialize(
            with_hub_flag(_with_component(self.families, roots, "set_id", "component"))
        )
        members = materialize(
            _assign_blocks(members, "hub", "with_hub").select(
                "set_id", "component", "block"
            )
        )
        entries = with_hub_flag(self.entries.join(members, "set_id"))
        unresolved_lists = entries.filter("NOT with_hub").select("signature").distinct()
        entries = materialize(
            join_lookup(entries, unresolved_lists, ["signature"]).drop(
                "size", "length", "hub", "main"
            )
        )
        # Sets in the same component as a list's hub only need to probe blocks with a member outside that component.
        block_stats = entries.groupBy(
            "signature", F.col("block").alias("other_block")
        ).agg(
            F.min("unique").alias("least_unique"),
            F.expr(
                "IF(min(component) = max(component), min(component), NULL) AS sole_component"
            ),
            F.expr(
                "explode(IF(bool_and(with_hub), array(false), array(false, true))) AS with_hub"
            ),
        )
        candidates = join_lookup(entries, block_stats, ["signature", "with_hub"])
        candidates = candidates.filter(
            "least_unique <= tolerance AND NOT component <=> sole_component"
        )
        match_counts = candidates.groupBy(
            "set_id", "component", "block", "other_block"
        ).agg(F.expr(f"sum(IF(signature < 0, {_ENOUGH_MATCHES}, 1)) AS matches"))
        return self._compare(
            match_counts.join(self.sets, "set_id").filter("matches >= matches_needed"),
            spanning,
        )

    def _compare(self, visits: DataFrame, spanning: bool) -> DataFrame:
        """Group candidate sets by unordered (``block``, ``other_block``) pair and compare the two sides."""
        similarity = self.similarity

        def compare(rows: pa.Table) -> pa.Table:
            return _compare_blocks(rows, similarity, spanning)

        block_pair = {
            "low": F.least("block", "other_block"),
            "high": F.greatest("block", "other_block"),
        }
        return (
            visits.withColumns(block_pair)
            .groupBy(*block_pair)
            .applyInArrow(compare, _LINKS)
        )


def _compare_blocks(
    rows: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> pa.Table:
    """Scan posting lists for candidate pairs across two blocks, or within one block, and verify them."""
    ids, sizes, unique_counts, min_matches, components, blocks = (
        rows[name].to_numpy().copy()
        for name in ("set_id", "size", "unique", "matches_needed", "component", "block")
    )
    low_block = rows["low"][0].as_py()
    high_block = rows["high"][0].as_py()
    signatures, signature_offsets = flatten(rows["signatures"])
    order = np.argsort(signatures)
    sorted_signatures = signatures[order]
    posting_rows = parent_indices(np.diff(signature_offsets))[order]
    shingles, shingle_offsets = flatten(rows["shingles"])
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    last_seen_row = np.full(len(codes), -1, np.int32)

    links = []
    for row in np.flatnonzero(blocks == low_block):
        is_eligible = (
            ids > ids[row] if low_block == high_block else blocks == high_block
        ) & (components != components[row])
        is_eligible &= similarity.links(
            np.minimum(sizes - unique_counts, sizes[row] - unique_counts[row]),
            sizes,
            sizes[row],
        )
        if not is_eligible.any():
            continue
        row_signatures = signatures[slice(*signature_offsets[row : row + 2])]
        starts = np.searchsorted(sorted_signatures, row_signatures)
        stops = np.searchsorted(sorted_signatures, row_signatures, "right")
        weights = np.repeat(
            np.where(row_signatures < 0, _ENOUGH_MATCHES, 1), stops - starts
        )
        match_counts = np.bincount(
            posting_rows[concat_ranges(starts, stops - starts)], weights, len(rows)
        )
        candidates = np.flatnonzero(
            is_eligible & (match_counts >= np.maximum(min_matches, min_matches[row]))
        )

        last_seen_row[codes[slice(*shingle_offsets[row : row + 2])]] = row
        overlaps = segment_sums(
            last_seen_row[
                codes[concat_ranges(shingle_offsets[candidates], sizes[candidates])]
            ]
            == row,
            lengths_to_offsets(sizes[candidates]),
        )
        is_similar = similarity.links(overlaps, sizes[candidates], sizes[row])
        for other, overlap in zip(candidates[is_similar], overlaps[is_similar]):
            if components[other] != components[row]:
                links.append(
                    (
                        ids[row],
                        ids[other],
                        overlap / (sizes[row] + sizes[other] - overlap),
                    )
                )
                if spanning:
                    components[components == components[other]] = components[row]
    link_type = pa.struct(
        {"set_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(links, link_type))
