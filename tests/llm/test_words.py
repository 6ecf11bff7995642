"""Test the vectorized text, array and packing utilities against simple reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowglass.llm.arrays import merge_intervals, slices_by_weight
from flowglass.llm.packing import PACKED, BucketLayout, build_records, unpack_records
from flowglass.llm.words import NOT_ALPHANUMERIC, rolling_hashes, split_words
from tests.llm.corpora import ascii_lower, split_on_whitespace

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb \n\x00.é😀", max_size=40), max_size=6
)


def to_word_lists(words) -> list[list[str]]:
    codes, vocabulary = words.encode()
    tokens = [vocabulary[code].as_py().decode() for code in codes]
    return [tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_split_words_matches_regex_reference(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert to_word_lists(split_words(sliced)) == [
        split_on_whitespace(text) for text in texts
    ]
    lowercase_words = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]
    assert (
        to_word_lists(split_words(sliced, NOT_ALPHANUMERIC, lower=True))
        == lowercase_words
    )
    assert to_word_lists(split_words(sliced, alone=b".")) == [
        re.findall(r"\.|[^ \n.]+", text or "") for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("a\x00", min_size=1, max_size=26), min_size=2, max_size=40))
def test_word_and_window_hashes_are_consistent_and_do_not_collide(tokens):
    words = split_words(pa.array([" ".join(tokens * 2)]))
    window_hashes = rolling_hashes(words.hashes(), words.windows(2)[0], 2)
    for values, hashes in (
        (tokens * 2, words.hashes()),
        (list(zip(tokens * 2, (tokens * 2)[1:])), window_hashes),
    ):
        assert (
            len(set(values))
            == len(set(hashes))
            == len(set(zip(values, hashes, strict=True)))
        )


def test_merges_intervals_only_within_each_group():
    merged = merge_intervals(
        *np.array(
            [(1, 5, 6), (0, 0, 9), (0, 2, 3), (0, 9, 10), (0, 11, 12), (1, 0, 4)]
        ).T
    )
    assert np.column_stack(merged).tolist() == [
        [0, 0, 10],
        [0, 11, 12],
        [1, 0, 4],
        [1, 5, 6],
    ]


def test_slices_by_weight_isolates_oversized_element():
    assert list(slices_by_weight(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@pytest.mark.parametrize("fan_out", [100, 7, 3])
def test_packed_records_are_shuffled_to_correct_bucket_for_any_fan_out(spark, fan_out):
    record_dtype = np.dtype([("bucket", "u4"), ("value", "i8")])
    layout = BucketLayout(23, fan_out)
    batches = np.arange(-500, 500).reshape(10, -1)
    packed_tables = [
        layout.pack(build_records(record_dtype, bucket=batch % 23, value=batch), i)
        for i, batch in enumerate(batches)
    ]
    assert max(map(len, packed_tables)) <= fan_out

    def unpack_bucket(key, table):
        values = unpack_records(table, record_dtype)["value"]
        return pa.table(
            {"lane": pa.repeat(key[0], len(values)), "value": values.copy()}
        )

    grouped = layout.group(
        spark.createDataFrame(pa.concat_tables(packed_tables), PACKED), record_dtype
    )
    actual = grouped.applyInArrow(unpack_bucket, "lane long, value long").collect()
    assert sorted(actual) == sorted((value % 23, value) for value in range(-500, 500))
