"""Test the size-aware Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from flowglass.llm import jaccard_join, packing
from flowglass.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    replace_random_words,
    frame,
    make_random_text,
    split_on_whitespace,
    with_conflicting_columns,
    words,
)
from tests.recording import recording


def shingles(text, width):
    tokens = split_on_whitespace(ascii_lower(text))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_similar_pairs(rows, width, threshold):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    for left_id, right_id in combinations(sorted(shingle_sets), 2):
        jaccard = Fraction(
            len(shingle_sets[left_id] & shingle_sets[right_id]),
            len(shingle_sets[left_id] | shingle_sets[right_id]) or 1,
        )
        if jaccard >= Fraction(str(threshold)):
            yield left_id, right_id, float(jaccard)


def brute_force_clusters(rows, width, threshold):
    components = {doc_id: doc_id for doc_id, _ in rows}
    for left_id, right_id, _ in brute_force_similar_pairs(rows, width, threshold):
        low, high = sorted((components[left_id], components[right_id]))
        if low != high:
            components = {
                doc_id: low if component_id == high else component_id
                for doc_id, component_id in components.items()
            }
    return [
        (doc_id, len(shingles(text, width)), components[doc_id])
        for doc_id, text in rows
    ]


def make_overlapping_texts() -> list[tuple[int, str]]:
    """Generate distinct texts: tiny sets over few words, chains, near duplicates, near misses and shared boilerplate."""
    rng = random.Random(0)
    chain = words(1, 200)
    base = make_random_text(2, 120)
    texts = {
        make_random_text(seed, rng.randrange(1, 12), vocabulary=4)
        for seed in range(150)
    }
    texts |= {
        " ".join(chain[start : start + 40 + start % 3]) for start in range(0, 150, 2)
    }
    texts |= {replace_random_words(base, seed, 1 + seed % 9) for seed in range(70)}
    texts |= {
        f"{make_random_text(3, 60)} {make_random_text(seed, seed % 12 + 1, vocabulary=9)}"
        for seed in range(40)
    }
    # Add text/prefix pairs whose similarity is exactly at the thresholds for two-word and three-word shingles.
    texts |= {
        make_random_text(seed, count)
        for seed, counts in {4: (101, 81), 5: (202, 182)}.items()
        for count in counts
    }
    return list(enumerate(rng.sample(sorted(texts), len(texts))))


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"),
    [(2, 0.8, 1), (2, 0.8, 41), (1, 0.5, 3), (3, 0.9, 10**6)],
)
def test_pairs_equal_brute_force_for_any_size_boundary(
    spark, monkeypatch, width, threshold, boundary
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    rows = make_overlapping_texts()
    pairs_df, membership_df = find_similar_pairs(
        frame(spark, [*rows, (999, rows[0][1])]), width, threshold, boundary
    )
    assert_same_rows(
        pairs_df.collect(), brute_force_similar_pairs(rows, width, threshold)
    )
    assert membership_df.filter("doc_id != representative").collect() == [(999, 0)]


def test_groups_equal_brute_force_on_large_table_code_paths(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    monkeypatch.setattr(packing, "FAN_OUT", 4)
    rows = make_overlapping_texts()
    assert_same_rows(
        find_near_duplicate_groups(frame(spark, rows), 2, 0.8).collect(),
        brute_force_clusters(rows, 2, 0.8),
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    tokens = words(1, 10)
    long_text = make_random_text(2, 100_000, vocabulary=10**9)
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:9])),
        (3, " ".join([*tokens[:8], "other"])),
    ]
    rows += [
        (4, long_text),
        (5, replace_random_words(long_text, 5, 100)),
        (6, f"{long_text} {make_random_text(3, 12_000, vocabulary=10**9)}"),
    ]
    assert_same_rows(
        find_near_duplicate_groups(frame(spark, rows), 1, 0.9).collect(),
        brute_force_clusters(rows, 1, 0.9),
    )
    assert [
        component_id for *_, component_id in brute_force_clusters(rows, 1, 0.9)
    ] == [1, 1, 3, 4, 4, 6]


@pytest.mark.parametrize(
    ("text", "groups"),
    [
        (
            lambda doc_id: (
                replace_random_words(make_random_text(1, 150), doc_id, 1)
                if doc_id % 3
                else make_random_text(1, 150)
            ),
            1,
        ),
        (
            lambda doc_id: " ".join(words(1, 190)[doc_id % 40 :][:150])
            + f" own{doc_id}",
            1,
        ),
        (
            lambda doc_id: f"{make_random_text(1, 130)} {make_random_text(10 + doc_id, 20)}",
            4000,
        ),
    ],
    ids=["near_copies", "near_copies_without_a_centre", "one_template"],
)
def test_large_group_avoids_pairwise_block_comparisons(spark, tmp_path, text, groups):
    with recording(spark, tmp_path) as metrics:
        result = find_near_duplicate_groups(
            frame(spark, [(doc_id, text(doc_id)) for doc_id in range(4000)])
        ).collect()
    assert len({row.component_id for row in result}) == groups
    assert metrics.rows_from("Exchange", "hashpartitioning(low") < 1.1 * len(result)


def test_size_boundary_depends_on_estimated_cost(spark):
    def compute_boundary(frequency):
        rows = [
            (size, size // 10 + 2, [frequency] * (size // 10 + 2))
            for size in (10, 40, 80, 400)
        ]
        return choose_size_boundary(
            frame(spark, rows, "size long, subset_source long, frequencies array<long>")
        )

    assert (compute_boundary(2), compute_boundary(500)) == (11, 81)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (make_random_text(seed, 100) for seed in range(3))
    expected = [
        (1, text_a),
        (1, text_b),
        (None, text_c),
        (7, None),
        (7, None),
        (8, ""),
        (9, replace_random_words(text_a, 9, 10)),
    ]
    duplicates = [
        (1, text_a),
        (2, text_a.upper()),
        (None, text_a),
        (3, replace_random_words(text_b, 3, 1)),
        (None, text_c),
    ]
    docs_df = with_conflicting_columns(frame(spark, expected + duplicates), "component")
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df.select("doc_id", "text").collect(), expected)
