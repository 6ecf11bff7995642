"""Approximate nearest neighbour search by Euclidean distance, using a forest of random projection trees.

The trees are built on a bounded sample, then every vector is assigned to one leaf per tree. A query probes leaves in
the order given by a single priority queue, and the candidates are reranked by exact distance. The number of leaves to
probe is calibrated against brute force at build time, so unclustered data increases runtime instead of lowering recall.

Leaves are concatenated and partitioned into equal-sized *cells*, each reranked by one task. Many small leaves therefore
share a task, while a skewed leaf, such as one holding a heavily duplicated vector, is split across several.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowglass.functions.wide import quoted
from flowglass.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from flowglass.llm.documents import as_id_column, materialize_to_parquet
from flowglass.llm.projection_forest import ProjectionForest, build_forest
from flowglass.operators.joins import join_lookup
from flowglass.workspace import snapshot

NEIGHBOURS = 10
TREES = 4
TARGET_RECALL = 0.98
# Limits on the vectors and total elements sampled to build the trees, and on the queries used to measure recall.
SAMPLE_ROWS = 2**15
SAMPLE_VALUES = 2**23
CALIBRATION_ROWS = 256
# Size of one rerank task: the number of indexed vector elements and the number of queries.
CELL_VALUES = 2**19
BLOCK_QUERIES = 4096

_LEAST_SAMPLE_PER_LEAF = 16
_STEP_VALUES = 2**21
_FOUND = "query_id long, vec_id long, distance double"


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``rows`` (``vec_id``, ``vector``, ``leaves``) and the ``recall`` measured at ``visits`` probed leaves."""

    rows: DataFrame
    forest: ProjectionForest
    leaf_sizes: np.ndarray
    visits: int
    recall: float

    @property
    def dimensions(self) -> int:
        return self.forest.normals.shape[2]


def select_valid_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for the rows that are valid as candidates or queries.

    A row is dropped if its id is null, or its vector is null, empty, all zeros or has a null or non-finite element.
    Rows are deduplicated by id, keeping the vector that sorts first.
    """
    return _deduplicate_by_id(_filter_valid_rows(vectors, id_col, vector_col))


def _filter_valid_rows(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = vectors.select(as_id_column(id_col), F.col(quoted(vector_col))).toDF(
        "vec_id", "vector"
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('Infinity'), false))"
    return rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def build_index(
    vectors: DataFrame,
    trees: int = TREES,
    target_recall: float = TARGET_RECALL,
    k: int = NEIGHBOURS,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Build an index calibrated to reach ``target_recall`` on the ``k`` nearest neighbours.

    Only valid vectors (see :func:`select_valid_vectors`) with the most common dimensionality are indexed.
    """
    valid_rows = _filter_valid_rows(vectors, id_col, vector_col)
    length_counts = valid_rows.groupBy(F.size("vector").alias("length")).count()
    dimensions, num_vectors = length_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    valid_rows = valid_rows.filter(F.size("vector") == dimensions)
    sample_key = F.xxhash64(F.lit(seed), "vec_id").alias("draw")
    sample_rows = min(sample_rows, math.ceil(SAMPLE_VALUES / dimensions))
    sampled_ids = (
        valid_rows.select("vec_id", sample_key)
        .distinct()
        .orderBy("draw")
        .limit(sample_rows)
    )
    sample = (
        _deduplicate_by_id(valid_rows.join(F.broadcast(sampled_ids), "vec_id"))
        .select("*", sample_key)
        .toArrow()
        .sort_by("draw")
    )
    leaves_per_tree = max(
        1, min(2 * math.sqrt(num_vectors), len(sample) / _LEAST_SAMPLE_PER_LEAF)
    )
    forest = build_forest(
        _to_matrix(sample, dimensions), trees, int(math.log2(leaves_per_tree)), seed
    )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves_of(_to_matrix(batch, dimensions))
            yield batch.append_column(
                "leaves",
                to_list_array(leaves.ravel(), trees * np.arange(len(batch) + 1)),
            )

    with_leaves = _deduplicate_by_id(valid_rows).mapInArrow(
        assign_leaves, f"{valid_rows.schema.toDDL()}, leaves array<long>"
    )
    rows = materialize_to_parquet(with_leaves, "vector-index")
    leaf_counts = (
        rows.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().toArrow()
    )
    leaf_sizes = np.zeros(forest.offsets.size, np.int64)
    leaf_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    return _calibrate_index(
        VectorIndex(rows, forest, leaf_sizes, 1, 1.0),
        sample[:CALIBRATION_ROWS],
        k,
        target_recall,
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``k`` per valid query as ``query_id``, ``rank``, ``vec_id`` and ``distance``.

    The row with the query's own id is excluded. Each query gets ``k`` rows, or all rows if there are fewer. Distances
    are exact in double precision, and ties go to the smaller id. A query whose dimensionality does not match the index
    returns no rows.
    """
    dimensions = index.dimensions
    leaf_offsets = lengths_to_offsets(index.leaf_sizes)
    rows_per_cell = max(1, CELL_VALUES // dimensions)
    queries = select_valid_vectors(queries, id_col, vector_col).filter(
        F.size("vector") == dimensions
    )
    probes = materialize_to_parquet(
        _build_probes(index, queries, k, rows_per_cell), "probes"
    )
    block_counts = snapshot(
        probes.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks"))
    )
    probes = join_lookup(probes, block_counts, ["cell"]).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks")
    )

    layout = pa.table(
        {
            "leaf": np.arange(len(index.leaf_sizes)),
            "first": leaf_offsets[:-1],
            "size": index.leaf_sizes,
        }
    )
    candidates = index.rows.select(
        "vec_id", "vector", F.explode("leaves").alias("leaf")
    )
    # Safe to broadcast: the sample size limit also bounds the number of leaves.
    candidates = candidates.join(
        F.broadcast(queries.sparkSession.createDataFrame(layout)), "leaf"
    ).selectExpr(
        f"(first + pmod(xxhash64(vec_id), size)) DIV {rows_per_cell} AS cell",
        "leaf",
        "vec_id",
        "vector",
    )
    candidates = join_lookup(candidates, block_counts, ["cell"]).withColumn(
        "block", F.expr("explode(sequence(0L, blocks - 1))")
    )

    def rerank(probe_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _rerank(probe_table, candidate_table.sort_by("leaf"), dimensions, k)

    cogrouped = probes.groupBy("cell", "block").cogroup(
        candidates.drop("blocks").groupBy("cell", "block")
    )
    return _rank_top_k(cogrouped.applyInArrow(rerank, _FOUND), k)


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    return flatten(rows["vector"])[0].astype(np.float64).reshape(len(rows), dimensions)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest distinct candidates per query.

    Duplicates found in several trees share a dense rank, and Spark applies the rank limit before the shuffle.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _calibrate_index(
    index: VectorIndex, queries: pa.Table, k: int, target_recall: float
) -> VectorIndex:
    """Choose how many leaves to probe for ``target_recall``, using exact neighbours computed in a single scan."""
    dimensions = index.dimensions
    ids = queries["vec_id"].to_numpy()
    vectors = _to_matrix(queries, dimensions)

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = _TopKNeighbours(ids, vectors, k)
        for batch in batches:
            top_k.consider(
                np.arange(len(ids)),
                batch["vec_id"].to_numpy(),
                _to_matrix(batch, dimensions),
            )
        yield from top_k.table().to_batches()

    ground_truth = _rank_top_k(
        index.rows.drop("leaves").mapInArrow(find_exact_neighbours, _FOUND), k
    )
    # Safe to broadcast and collect: at most k rows per calibration query.
    ground_truth = (
        index.rows.join(F.broadcast(ground_truth), "vec_id")
        .select("query_id", "leaves")
        .collect()
    )
    if not ground_truth:
        return index
    leaf_ranks = {
        query_id: np.argsort(list(index.forest.visit(vector)))
        for query_id, vector in zip(ids, vectors)
    }
    probes_needed = np.array(
        [leaf_ranks[query_id][leaves].min() + 1 for query_id, leaves in ground_truth]
    )
    num_probes = int(np.quantile(probes_needed, target_recall, method="higher"))
    return replace(
        index, visits=num_probes, recall=float(np.mean(probes_needed <= num_probes))
    )


def _build_probes(
    index: VectorIndex, queries: DataFrame, k: int, rows_per_cell: int
) -> DataFrame:
    """Return one row per query and ``cell``, for every cell that overlaps the ``leaves`` the query probes."""
    forest = index.forest
    leaf_sizes = index.leaf_sizes
    num_probes = index.visits
    leaf_offsets = lengths_to_offsets(index.leaf_sizes)

    def select_leaves(query: np.ndarray) -> np.ndarray:
        leaves = []
        candidates_per_tree = [0] * len(forest.offsets)
        for leaf in forest.visit(query):
            leaves.append(leaf)
            candidates_per_tree[leaf // forest.leaves_per_tree] += leaf_sizes.item(leaf)
            if len(leaves) >= num_probes and max(candidates_per_tree) > k:
                break
        return np.sort(np.compress(leaf_sizes[leaves] > 0, leaves))

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        ):
            leaves_by_query = [
                select_leaves(query)
                for query in _to_matrix(chunk, forest.normals.shape[2])
            ]
            leaves = np.concatenate(leaves_by_query)
            first_cells = leaf_offsets[leaves] // rows_per_cell
            cell_counts = (
                (leaf_offsets[leaves + 1] - 1) // rows_per_cell - first_cells + 1
            )
            query_idx = np.repeat(
                parent_indices(np.array(list(map(len, leaves_by_query)))), cell_counts
            )
            cells = concat_ranges(first_cells, cell_counts)
            offsets = run_offsets(query_idx, cells)
            probes = chunk.take(query_idx[offsets[:-1]]).append_column(
                "cell", pa.array(cells[offsets[:-1]])
            )
            yield probes.append_column(
                "leaves", to_list_array(np.repeat(leaves, cell_counts), offsets)
            )

    return queries.mapInArrow(
        generate_probes, f"{queries.schema.toDDL()}, cell long, leaves array<long>"
    )


def _rerank(
    probes: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> pa.Table:
    top_k = _TopKNeighbours(
        probes["vec_id"].to_numpy(), _to_matrix(probes, dimensions), k
    )
    probed_leaves, offsets = flatten(probes["leaves"])
    query_indices = parent_indices(np.diff(offsets))
    leaves = candidates["leaf"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    vectors = _to_matrix(candidates, dimensions)
    for start, stop in pairwise(run_offsets(leaves)):
        top_k.consider(
            query_indices[probed_leaves == leaves[start]],
            ids[start:stop],
            vectors[start:stop],
        )
    return top_k.table()


class _TopKNeighbours:
    """Tracks the exact ``k`` nearest neighbours seen so far for each query in a batch."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.ids = np.zeros((len(queries), k), np.int64)
        self.distances = np.full((len(queries), k), np.nan)

    def consider(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Update the top ``k`` of the queries at ``query_indices`` with new candidates.

        Most candidates are pruned using distances estimated by a matrix product, with a tolerance for rounding error.
        Exact distances are computed for the rest.
        """
        sq_norms = np.square(vectors).sum(axis=1)
        batch_size = max(1, _STEP_VALUES // len(ids))
        for batch in (
            query_indices[start : start + batch_size]
            for start in range(0, len(query_indices), batch_size)
        ):
            sq_norm_sums = (
                np.square(self.queries[batch]).sum(axis=1)[:, None] + sq_norms
            )
            approx_sq_dists = sq_norm_sums - 2 * self.queries[batch] @ vectors.T
            kth = min(self.k, len(ids) - 1)
            cutoff = np.fmin(
                np.partition(approx_sq_dists + 1e-9 * sq_norm_sums, kth)[:, kth],
                np.square(self.distances[batch, -1]),
            )
            query_idx, vector_idx = np.nonzero(
                ~(approx_sq_dists - 1e-9 * sq_norm_sums > cutoff[:, None])
                & (self.query_ids[batch, None] != ids)
            )
            chunks = np.array_split(
                np.arange(len(vector_idx)),
                1 + len(vector_idx) * vectors.shape[1] // _STEP_VALUES,
            )
            exact_sq_dists = [
                np.square(
                    self.queries[batch[query_idx[chunk]]] - vectors[vector_idx[chunk]]
                ).sum(axis=1)
                for chunk in chunks
            ]
            self._keep_best(
                batch[query_idx],
                ids[vector_idx],
                np.sqrt(np.concatenate(exact_sq_dists)),
            )

    def _keep_best(
        self, query: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        updated_queries = np.unique(query)
        query = np.append(query, np.repeat(updated_queries, self.k))
        ids = np.append(ids, self.ids[updated_queries])
        distances = np.append(distances, self.distances[updated_queries])
        order = np.lexsort((ids, distances, query))
        order = order[run_offsets(query[order], ids[order], distances[order])[:-1]]
        top_k_idx = order[run_offsets(query[order])[:-1, None] + np.arange(self.k)]
        self.ids[updated_queries], self.distances[updated_queries] = (
            ids[top_k_idx],
            distances[top_k_idx],
        )

    def table(self) -> pa.Table:
        valid_idx = np.nonzero(~np.isnan(self.distances))
        columns = [
            self.query_ids[valid_idx[0]],
            self.ids[valid_idx],
            self.distances[valid_idx],
        ]
        return pa.table(columns, ["query_id", "vec_id", "distance"])
