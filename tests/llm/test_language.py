"""Test language identification against a per-text reference implementation. All texts and weights are synthetic."""

import math
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flowglass.llm import language
from flowglass.llm.language import FEATURE_BITS, LanguageModel, OneVsOneClassifier
from tests.llm.corpora import EDGE_CASE_TEXTS, frame


def make_random_chars(seed: int, length: int) -> str:
    return "".join(random.Random(seed).choices("abcdefgHIJéÖя  .,\n7", k=length))


def make_random_vote(classes: list[str], seed: int) -> OneVsOneClassifier:
    shape = (2**FEATURE_BITS, math.comb(len(classes), 2))
    return OneVsOneClassifier(
        classes, np.random.default_rng(seed).standard_normal(shape, np.float32)
    )


@pytest.fixture(scope="module")
def model() -> LanguageModel:
    codes_by_family = {
        "a": ["a1", "a2", "a3"],
        "b": ["b1"],
        "c": ["c1", "c2"],
        "d": ["d1", "d2", "d3", "d4"],
    }
    classifiers_by_family = {
        family: make_random_vote(codes, len(codes))
        for family, codes in codes_by_family.items()
    }
    return LanguageModel(
        make_random_vote(list(codes_by_family), 0), classifiers_by_family
    )


def reference_feature_vector(normalized_text: bytes) -> tuple[np.ndarray, np.ndarray]:
    padded = b" " + normalized_text + b"   "
    ngrams = [
        padded[start : start + width]
        for start in range(len(normalized_text) + 1)
        for width in range(1, 5)
    ]
    counts = Counter(
        int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 32 - FEATURE_BITS
        for ngram in ngrams
    )
    indices = sorted(counts)
    return np.array(indices), np.sqrt(
        [counts[index] / len(ngrams) for index in indices], dtype=np.float32
    )


def reference_vote(
    classifier: OneVsOneClassifier, indices: np.ndarray, values: np.ndarray
) -> tuple[str, float]:
    margins = {label: [math.inf] for label in classifier.choices}
    for (first, second), margin in zip(
        combinations(classifier.choices, 2),
        (values @ classifier.weights[indices]).tolist(),
    ):
        margins[first].append(margin)
        margins[second].append(-margin)
    winner = max(
        margins,
        key=lambda label: (
            sum(margin > 0 for margin in margins[label]),
            min(margins[label]),
        ),
    )
    return winner, 1 / (1 + math.exp(-4 * min(margins[winner])))


def reference_prediction(
    model: LanguageModel, text: str | None
) -> tuple[str, str, float]:
    if not any(map(str.isalpha, text or "")):
        return "und", "und", 0.0
    lowered = "".join(character.lower()[0] for character in text).encode()
    vector = reference_feature_vector(
        b" ".join(re.findall(rb"[a-z\x80-\xff]+", lowered))
    )
    family, family_score = reference_vote(model.between, *vector)
    code, code_score = reference_vote(model.within[family], *vector)
    return family, code, family_score * code_score


def test_batch_predictions_match_per_text_reference(spark, model):
    texts = [
        make_random_chars(seed, length)
        for seed, length in enumerate([*range(150), 3_000, 20_000])
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *texts[:70],
        *EDGE_CASE_TEXTS,
        *texts[70:],
        "a" * 8_190,
        "a" * 8_191,
        None,
    ]
    docs_df = frame(
        spark, [([1, 1, None][i % 3], text) for i, text in enumerate(texts)]
    ).coalesce(1)
    actual = language.identify_language(docs_df, model).collect()
    assert [row[:2] for row in actual] == docs_df.collect()
    expected = [reference_prediction(model, text) for text in texts]
    assert [(row.language_family, row.language) for row in actual] == [
        result[:2] for result in expected
    ]
    assert [row.language_score for row in actual] == pytest.approx(
        [result[2] for result in expected], rel=1e-9
    )


def test_handles_ties_untrained_models_and_empty_batches():
    tied_classifier = OneVsOneClassifier(
        ["a", "b", "c"], np.zeros((2**FEATURE_BITS, 3), np.float32)
    )
    tied_model = LanguageModel(
        tied_classifier, dict.fromkeys(tied_classifier.choices, tied_classifier)
    )
    untrained_model = LanguageModel(make_random_vote([], 0), {})
    texts = pa.array(["some words", None])
    assert [tuple(row.values()) for row in tied_model.identify(texts).to_pylist()] == [
        ("a", "a", 0.25),
        ("und", "und", 0),
    ]
    assert [
        tuple(row.values()) for row in untrained_model.identify(texts).to_pylist()
    ] == [("und", "und", 0)] * 2
    assert tied_model.identify(texts[:0]) == tied_model.identify(texts)[:0]


def test_texts_are_classified_in_bounded_batches(model, monkeypatch):
    original_decide = OneVsOneClassifier.decide
    batch_sizes = []

    def record_batch_size(classifier, vectors):
        batch_sizes.append(len(vectors))
        return original_decide(classifier, vectors)

    monkeypatch.setattr(OneVsOneClassifier, "decide", record_batch_size)
    model.identify(pa.array([make_random_chars(seed, 50) for seed in range(1000)]))
    assert len(batch_sizes) < 100 and max(batch_sizes) < 100


def test_vectorizing_short_text_avoids_dense_allocation():
    tracemalloc.start()
    try:
        language._vectorize(b"a few plain words")
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2**FEATURE_BITS
