"""Test nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pandas as pd
import pytest

from flowglass.llm import neighbours, queries
from flowglass.llm.neighbours import build_index, search
from tests.llm.corpora import frame

SCHEMA = "vec_id long, embedding array<double>"


def recall(results, vectors: np.ndarray, k: int = 10) -> float:
    """Return recall@k, asserting that each query has ``k`` correctly ranked rows with exact distances."""
    hits = []
    for query_id, rows in pd.DataFrame(
        results, columns=["query_id", "place", "vec_id", "distance"]
    ).groupby("query_id"):
        rows = rows.sort_values("place")
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert list(rows.place) == list(range(1, k + 1)) and rows.equals(
            rows.sort_values(["distance", "vec_id"])
        )
        assert rows.distance.to_numpy() == pytest.approx(
            distances[rows.vec_id], rel=1e-12
        )
        hits += list(np.isin(np.argsort(distances, kind="stable")[:k], rows.vec_id))
    return np.mean(hits)


def test_recall_on_sample_embeddings(spark, data_dir):
    vectors = np.stack(
        pd.read_parquet(f"{data_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    ).astype(float)
    results = queries.nearest_neighbours(spark, data_dir).collect()
    assert {row.query_id for row in results} == set(
        range(0, len(vectors), 100)
    ) and recall(results, vectors) >= 0.9


def test_search_visits_few_leaves_on_clustered_data_with_many_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_VALUES", 16 * 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 25)
    rng = np.random.default_rng(0)
    vectors = (
        1e6
        + rng.normal(0, 5, (40, 16))[rng.integers(40, size=6000)]
        + rng.normal(size=(6000, 16))
    )
    vectors[::3] = vectors[0]
    embeddings_df = frame(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_index(embeddings_df)
    assert index.leaf_sizes.sum() == neighbours.TREES * len(vectors)
    assert index.recall >= 0.98 and index.visits < len(index.leaf_sizes) / 10
    results = search(index, embeddings_df.where("vec_id % 50 = 0")).collect()
    assert len(results) == 1200 and recall(results, vectors) >= 0.95
    assert sorted(row.vec_id for row in results if row.query_id == 150) == list(
        range(0, 30, 3)
    )


def test_search_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(0, [1, 1]), (3, [1, 2]), (2, [2, 1]), (2, [2, 1]), (1, [4, 5])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 1, 1],
    ]
    df = frame(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 1])], SCHEMA
    ).selectExpr("*", "1 AS vector")
    result_df = search(build_index(df), df.where("vec_id = 0 OR vec_id >= 10"))
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 5.0),
    ]
