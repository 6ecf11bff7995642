"""Test substring deduplication against a brute-force index of all word windows."""

import random

import pytest

from flowglass.llm import packing, words
from flowglass.llm.substring_dedup import remove_duplicate_substrings
from tests.comparison import assert_same_rows
from tests.failures import losing_shuffle_output
from tests.llm.corpora import (
    make_edge_case_documents,
    frame,
    make_random_text,
    split_on_whitespace,
    with_conflicting_columns,
)


def brute_force_dedup(rows, window):
    def get_ngrams(text):
        tokens = split_on_whitespace(text)
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_ngrams(text), doc_id))
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(removed_positions), " ".join(
            word
            for position, word in enumerate(split_on_whitespace(text))
            if position not in removed_positions
        )


@pytest.mark.parametrize("window", [1, 5])
def test_chunked_multi_stage_dedup_matches_brute_force_despite_lost_shuffle_output(
    spark, monkeypatch, window
):
    monkeypatch.setattr(words, "CHUNK_BYTES", 500)
    monkeypatch.setattr(packing, "FAN_OUT", 4)
    rng = random.Random(window)
    rows = [
        (rng.randrange(60), make_random_text(seed, rng.randrange(80), vocabulary=5))
        for seed in range(90)
    ]
    rows += [row[:2] for row in make_edge_case_documents()]
    with losing_shuffle_output(spark, times=6):
        result = remove_duplicate_substrings(frame(spark, rows), window).collect()
    actual = [
        (row.doc_id, row.n_removed, " ".join(split_on_whitespace(row.kept_text)))
        for row in result
    ]
    assert_same_rows(actual, brute_force_dedup(rows, window))


def test_merges_removed_intervals_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d . e f g"), (2, "x\n\na b c d e f g  y\tz a b c"), (3, "g y z")]
    result = remove_duplicate_substrings(
        with_conflicting_columns(frame(spark, rows), "removed"), window=3
    ).orderBy("doc_id")
    assert result.select("n_words", "removed", "kept_text", "hashes").collect() == [
        (8, [], "a b c d . e f g", "extra"),
        (13, [(1, 8), (10, 13)], "x\n\ny\tz ", "extra"),
        (3, [(0, 3)], "", "extra"),
    ]


def test_fully_removes_very_long_and_very_frequent_duplicates(spark):
    long_text = make_random_text(1, 700_000)
    common_text = make_random_text(2, 20)
    rows = [
        (0, long_text),
        (1, f"new {long_text}"),
        *(
            (doc_id, make_random_text(doc_id, 20) if doc_id % 3 else common_text)
            for doc_id in range(3, 900)
        ),
    ]
    result = (
        remove_duplicate_substrings(frame(spark, rows))
        .filter("n_removed > 0")
        .select("doc_id", "n_removed", "kept_text")
    )
    assert sorted(result.collect()) == [
        (1, 700_000, "new "),
        *((doc_id, 20, "") for doc_id in range(6, 900, 3)),
    ]
