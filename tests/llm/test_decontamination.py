"""Test positional index matching against a brute-force phrase search."""

import random

import pytest

from flowglass.llm import decontamination, words
from flowglass.llm.decontamination import (
    build_index,
    measure_contamination,
    drop_contaminated,
    find_phrases,
    extract_item_phrases,
)
from flowglass.session import temporary_settings
from flowglass.workspace import BROADCAST_SETTING
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_benchmark,
    make_edge_case_documents,
    frame,
    make_random_text,
    with_conflicting_columns,
)
from tests.recording import recording


def make_phrases_df(spark, items, window=10):
    return extract_item_phrases(
        frame(spark, items, "item_id long, text string"), window
    )


def matched_word_positions(tokens: list[str], phrase: list[str], slop: int) -> set[int]:
    positions = set()
    for start in (
        position for position, word in enumerate(tokens) if word == phrase[0]
    ):
        num_matched = 0
        for position in range(start, min(start + len(phrase) + slop, len(tokens))):
            num_matched += tokens[position] == phrase[num_matched]
            if num_matched == len(phrase):
                positions.update(range(start, position + 1))
                break
    return positions


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_equal_brute_force_over_many_shards_and_blocks(
    spark, monkeypatch, as_if_large, slop
):
    monkeypatch.setattr(words, "CHUNK_BYTES", 300)
    monkeypatch.setattr(decontamination, "BLOCK_PHRASES", 8)
    monkeypatch.setattr(decontamination, "STEP_CANDIDATES", 20)
    rng = random.Random(slop)
    docs = [
        (i, make_random_text(i, rng.randrange(60), vocabulary=4)) for i in range(40)
    ]
    items = [
        (i, make_random_text(100 + i, length, vocabulary=4))
        for i, length in enumerate([1, 3, 4, 9, 12, 14])
    ]
    matches = find_phrases(
        build_index(frame(spark, docs)), make_phrases_df(spark, items, window=4), slop
    ).collect()
    expected = {
        (doc_id, str(item_id), position)
        for doc_id, text in docs
        for item_id, item in items
        for start in range(max(len(item.split()) - 3, 1))
        for position in matched_word_positions(
            text.split(), item.split()[start : start + 4], slop
        )
    }
    assert {
        (row.doc_id, row.item_id, position)
        for row in matches
        for position in range(row.start, row.end)
    } == expected


def test_phrase_match_ignores_case_and_punctuation_and_does_not_span_documents(
    spark, tmp_path
):
    docs_df = frame(
        spark,
        [
            (1, "so red green"),
            (2, "blue sky"),
            (3, "RED, green; (blue)!"),
            (4, "red pale green blue"),
        ],
    )
    index_df = build_index(docs_df.coalesce(1), str(tmp_path / "index"))
    phrases_df = make_phrases_df(spark, [(10, "red green blue"), (9, "green blue")])
    assert sorted(measure_contamination(index_df, phrases_df).collect()) == [
        (1, 3, 0, []),
        (2, 2, 0, []),
        (3, 3, 3, ["10", "9"]),
        (4, 4, 2, ["9"]),
    ]
    with_slop_df = measure_contamination(
        spark.read.parquet(str(tmp_path / "index")), phrases_df, slop=1
    )
    assert sorted(with_slop_df.select("doc_id", "n_hit").collect()) == [
        (1, 0),
        (2, 0),
        (3, 3),
        (4, 4),
    ]


def test_contamination_at_end_of_long_text_drops_only_affected_row(spark):
    leaked_text = make_random_text(1, 10)
    long_text = make_random_text(2, 700_000)
    rows = [
        (1, f"{long_text} {leaked_text}"),
        (1, "same id"),
        (None, leaked_text),
        (None, None),
        (2, leaked_text.rpartition(" ")[0]),
        (2, ""),
    ]
    docs_df = with_conflicting_columns(frame(spark, rows), "term", "place")
    clean_df = drop_contaminated(docs_df, make_phrases_df(spark, [(1, leaked_text)]))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text").collect(), [rows[1], *rows[3:]])


def find_matches_with_shuffle_join(spark, index_df, phrases_df, slop=0) -> list:
    """Collect matches using the shuffle join fallback for phrases that are too large to broadcast."""
    with temporary_settings(spark, {BROADCAST_SETTING: "-1"}):
        return find_phrases(index_df, phrases_df, slop).collect()


@pytest.fixture
def small_shards(spark, monkeypatch):
    """Limit shards to a few texts and split each shard across several Arrow batches."""
    monkeypatch.setattr(words, "CHUNK_BYTES", 300)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        yield


def test_shuffles_only_shards_spanning_file_splits(spark, tmp_path, small_shards):
    docs = [
        (doc_id, f"red green blue {make_random_text(doc_id, 50, vocabulary=40)}")
        for doc_id in range(200)
    ]
    index_df = build_index(frame(spark, docs).coalesce(1))
    phrases_df = make_phrases_df(spark, [(1, "red green blue")])

    def count_shuffled_shards(stored_index_df) -> int:
        with recording(spark, tmp_path) as metrics:
            result = measure_contamination(stored_index_df, phrases_df).collect()
        assert sorted(result) == [(doc_id, 53, 3, ["1"]) for doc_id in range(200)]
        assert metrics.rows_from("SortMergeJoin", "place") == len(docs)
        return metrics.rows_from("Exchange", "hashpartitioning(to_shard")

    assert count_shuffled_shards(index_df) == 0
    shards = index_df.toArrow()["shard"].to_pylist()
    mid_shard_offset = shards.index(shards[len(shards) * 2 // 3]) + 30
    index_df.write.option("maxRecordsPerFile", mid_shard_offset).parquet(
        str(tmp_path / "cut")
    )
    assert count_shuffled_shards(spark.read.parquet(str(tmp_path / "cut"))) == 1


@pytest.mark.parametrize("slop", [0, 2])
def test_edge_case_matches_are_independent_of_index_layout(spark, small_shards, slop):
    docs = [row[:2] for row in make_edge_case_documents()] + [
        (None, make_random_text(seed, 50, vocabulary=4)) for seed in range(30)
    ]
    index_df = build_index(frame(spark, docs).coalesce(2))
    unmatchable = [
        ("a", None),
        ("b", []),
        ("c", [""]),
        ("d", ["w1", None]),
        ("e", ["w1", ""]),
    ]
    phrases_df = make_phrases_df(
        spark,
        [*make_edge_case_benchmark(), (14, make_random_text(99, 8, vocabulary=4))],
        window=4,
    )
    phrases_df = phrases_df.union(
        frame(spark, unmatchable, "item_id string, terms array<string>")
    )
    expected = find_matches_with_shuffle_join(spark, index_df, phrases_df, slop)
    assert {row.item_id for row in expected} == {"9", "10", "13", "14", None}
    split_postings_df = index_df.filter("term != 'w1'").union(
        index_df.filter("term = 'w1'")
    )
    interleaved_df = index_df.coalesce(1).sortWithinPartitions("term")
    for layout_df in (
        index_df,
        split_postings_df,
        interleaved_df,
        index_df.repartition(3),
    ):
        assert_same_rows(find_phrases(layout_df, phrases_df, slop).collect(), expected)


def test_phrases_too_large_to_broadcast_are_never_collected(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(decontamination, "_match_in_place", None, raising=False)
    index_df = build_index(frame(spark, [(1, "red green")]))
    assert measure_contamination(
        index_df, make_phrases_df(spark, [(7, "green")])
    ).collect() == [(1, 2, 1, ["7"])]


def test_benchmark_without_words_produces_no_matches(spark):
    index_df = build_index(frame(spark, [(1, "red green"), (1, None), (None, "")]))
    result_df = measure_contamination(
        index_df, make_phrases_df(spark, [(1, None), (2, "?!")])
    )
    assert_same_rows(
        result_df.drop("items").collect(), [(1, 2, 0), (1, 0, 0), (None, 0, 0)]
    )
