"""Test the corpus queries against their reference SQL and on edge-case and empty tables."""

import pytest

from flowglass.llm import queries
from flowglass.llm.__main__ import main
from tests.comparison import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.llm.corpora import make_edge_case_documents

WITH_SQL = [
    queries.benchmark_decontamination,
    queries.substring_dedup,
    queries.ngram_jaccard_join,
]
ROW_WISE_QUERIES = [
    queries.sentencepiece_round_trip,
    queries.language_id,
    queries.toxicity_scores,
    queries.token_counts,
    queries.quality_scores,
    queries.personal_data,
]


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


@pytest.mark.parametrize("query", WITH_SQL)
def test_large_table_code_path_matches_sql_on_edge_cases(
    spark, awkward_corpus, as_if_large, query
):
    assert_matches_sql(
        query(spark, awkward_corpus), get_reference_sql(query), awkward_corpus
    )


@pytest.mark.parametrize("query", ROW_WISE_QUERIES)
def test_returns_one_result_per_edge_case_row(spark, awkward_corpus, query):
    result = query(spark, awkward_corpus).toArrow()
    assert_same_rows(
        zip(result["doc_id"].to_pylist()),
        [row[:1] for row in make_edge_case_documents()],
    )
    assert not [
        name
        for name in result.column_names[1:]
        if result[name].null_count and name not in ("held_out", "piece_ids")
    ]
    assert all(0 <= score <= 1 for score in result.to_pydict().get("score", []))


@pytest.mark.parametrize(
    "query", [*WITH_SQL, *ROW_WISE_QUERIES, queries.nearest_neighbours]
)
def test_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_cli_writes_parquet_output(spark, awkward_corpus, tmp_path):
    main(["token_counts", awkward_corpus, str(tmp_path / "counts")])
    assert spark.read.parquet(str(tmp_path / "counts")).count() == len(
        make_edge_case_documents()
    )
