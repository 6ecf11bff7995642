"""Test the corpus pipeline stages on constructed cases. The toxic text and PII here are synthetic."""

import pytest

import corpus_pipeline
from flowglass.llm.queries import read
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    replace_random_words,
    frame,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_only_targeted_content(spark, data_dir, sample_documents):
    known_clean = sample_documents.query(
        "toxic == 0 and quality == 1 and lang == 'en' and 1500 < n_chars < 4000"
    ).text
    # Reverse the word order so the texts do not overlap with the corpus or the benchmark.
    texts = [
        " ".join(reversed(text.split()))
        for text in known_clean[~known_clean.str.contains("[0-9]")][:5]
    ]
    benchmark_excerpt = " ".join(
        read(spark, data_dir, "benchmark").first().text.split()[:12]
    )
    texts_by_id = {
        1: texts[0],
        2: f"{texts[1]} you stupid worthless idiot, pathetic moron",
        3: texts[0],
        4: replace_random_words(texts[0], 1, 1),
        5: f"{texts[2]} {benchmark_excerpt.upper()}",
        6: f"{texts[3]} ann@mail.example.org",
        7: texts[4],
    }
    docs, remaining_ids = (
        frame(
            spark,
            [
                (doc_id, text, "en", "s", len(text))
                for doc_id, text in texts_by_id.items()
            ],
            DOCUMENT_SCHEMA,
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == frame(spark, [], DOCUMENT_SCHEMA).dtypes
        docs = spark.createDataFrame(stage(spark, docs, data_dir).toArrow())
        remaining_ids.append(sorted(row.doc_id for row in docs.collect()))
    assert remaining_ids == [
        [1, 3, 4, 5, 6, 7],
        [1, 5, 6, 7],
        [1, 6, 7],
        [1, 6, 7],
        [1, 6, 7],
    ]
    expected = [
        (text, len(text), True) for text in (texts[0], f"{texts[3]} [EMAIL]", texts[4])
    ]
    assert_same_rows(docs.select("text", "n_chars", "round_trip").collect(), expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_extra_columns_and_null_text_rows(
    spark, awkward_corpus, as_if_large, name, stage
):
    docs = with_conflicting_columns(
        read(spark, awkward_corpus, "documents"), "toxic", "item_id", "passage"
    )
    result = stage(spark, docs, awkward_corpus).toArrow()
    assert result.column_names[: len(docs.columns)] == docs.columns
    assert {
        value
        for column in result.columns[5 : len(docs.columns)]
        for value in column.to_pylist()
    } == {"extra"}
    assert result["text"].null_count == sum(
        row[1] is None for row in make_edge_case_documents()
    )


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert result.collect() == [] and "piece_ids" in result.columns
