"""Test PII detection and redaction. All addresses, numbers, keys and passwords here are synthetic."""

import hashlib
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowglass.llm import pii, queries
from flowglass.llm.boosting import fit_boosted_trees
from flowglass.llm.pii_candidates import (
    BASE_PII_KINDS,
    PREFILTER_PATTERN,
    find_base_spans,
    find_candidate_spans,
)
from flowglass.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, with_conflicting_columns

TEXT_FRAGMENTS = [
    *"a1.@ -+()0é",
    "25",
    "256",
    "4111 1111 1111 1111",
    "1.2.",
    "x.y",
    "+49 30 ",
    " dot ",
    "(at)",
    "٣",
]


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    def to_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(digits):
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(to_digits(value)) <= 19
            and passes_luhn(to_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(to_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return queries.read(spark, data_dir, "documents")


@pytest.fixture(scope="module")
def model(documents):
    return pii.fit_pii_model(generate_synthetic_examples(documents))


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert list(find_base_spans(text)) == reference_base_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not (
        reference_base_spans(text) or find_candidate_spans(text)
    )


def test_finds_base_spans_in_sample_documents_and_no_spans_in_clean_ones(
    spark, data_dir, sample_documents
):
    rows = queries.personal_data(spark, data_dir).orderBy("doc_id").collect()
    for row, text in zip(rows, sample_documents.text, strict=True):
        base_spans = [":".join(map(str, span)) for span in reference_base_spans(text)]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_PII_KINDS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans
        assert bool(row.spans) == bool(
            base_spans or re.search(r'[0-9]{16}|(?i:token) = "', text)
        )


def test_recall_and_false_positive_rate_on_held_out_examples(documents, model):
    texts, labels = zip(*generate_synthetic_examples(documents, 2000, seed=1))
    predictions = model.detect(pa.array(texts))
    covered = [
        any(start <= gold.start and gold.end <= end for _, start, end, _ in spans)
        for spans, gold_spans in zip(predictions, labels)
        for gold in gold_spans
    ]
    false_positives = [
        any(not is_base for *_, is_base in spans)
        for spans, gold_spans in zip(predictions, labels)
        if not gold_spans
    ]
    assert np.mean(covered) > 0.97 and np.mean(false_positives) < 0.03


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("😀 write to ann.lee@mail.example.org, please", "😀 write to [EMAIL], please"),
        ("or to ann [at] example [dot] org today", "or to [EMAIL] today"),
        ("paid with 4111 1111 1111 1112 today", "paid with [CARD] today"),
        ("see invoice 4111111111111112 today", None),
        (
            "from 10.0.0.7 4111111111111112 +1 (555) 010-0199 on",
            "from [IP] [CARD] [PHONE] on",
        ),
        ("call 555-010-0199 or use 078-05-1120.", "call [PHONE] or use [NATIONAL_ID]."),
        (
            'set token = "00ff00ff11ee22dd33cc44bb55aa66997788abcd" now',
            'set token = "[SECRET]" now',
        ),
        ("fixed in commit 00ff00ff11ee22dd33cc44bb55aa66997788abcd now", None),
        ("on 2024-05-06 at 12:30:45, under Version 2.0.", None),
    ],
)
def test_redaction_depends_on_format_and_context(model, text, redacted):
    assert model.redact(pa.array([text])).to_pylist() == [redacted]


def test_redaction_leaves_non_pii_text_unchanged(spark, model):
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, "word " * 1_000_000 + "a@b.example"] * 2
    ]
    docs = with_conflicting_columns(frame(spark, rows), "pii")
    expected = [text and text.replace("a@b.example", "[EMAIL]") for _, text in rows]
    assert [row.text for row in pii.redact_pii(docs, model).collect()] == expected
    assert (
        pii.find_pii(docs, model).selectExpr("inline(pii)").collect()
        == [("email", 5_000_000, 5_000_011, True)] * 2
    )


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "a",
        "a.",
        "1.",
        "1 ",
        "+1",
        "+1(",
        "@",
        "a@",
        "-",
        "a:",
        "=",
        "AB12",
        " at ",
    ],
)
def test_patterns_avoid_quadratic_backtracking_on_repetitive_input(unit):
    text = unit * 100_000 + " @ 1"
    start_time = time.process_time()
    assert (
        list(find_base_spans(text)) is not None
        and find_candidate_spans(text) is not None
    )
    assert time.process_time() - start_time < 5


def test_detects_only_base_spans_without_training_examples():
    assert pii.fit_pii_model([]).detect(pa.array(["a@b.example 555-010-0199"])) == [
        [("email", 0, 11, True)]
    ]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(20, size=(3000, 4))
    labels = (features[:, 0] > 6) ^ (features[:, 2] > 11)
    assert (
        np.mean(
            (
                fit_boosted_trees(features[:2000], labels[:2000]).probability(
                    features[2000:]
                )
                > 0.5
            )
            == labels[2000:]
        )
        > 0.99
    )
