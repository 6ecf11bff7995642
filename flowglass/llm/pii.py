"""Detect and redact personally identifiable information (PII).

High-recall patterns generate overlapping candidate spans, and boosted trees score each one from its format and context.
Candidates are filtered by per-kind thresholds calibrated on held-out examples. Base spans, which are identified by
format alone, are always kept. Inference does not require a shuffle.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowglass.functions.wide import quoted
from flowglass.llm.boosting import NUM_BINS, BoostedTrees, fit_boosted_trees
from flowglass.llm.documents import chunked_arrow_udf, as_text_column
from flowglass.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
    get_context_words,
    extract_span_features,
)
from flowglass.llm.pii_examples import Example

# A cue word must precede at least this many candidates, with at least this fraction sharing one label.
MIN_CUE_COUNT = 20
MIN_CUE_PRECISION = 0.9
# Every fourth example is held out from tree training to calibrate the thresholds.
CALIBRATION_STRIDE = 4
# Cost of missed PII relative to an unnecessary redaction.
FALSE_NEGATIVE_COST = 2.0

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "is_base": pa.bool_()}
)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, is_base: boolean>>"


@dataclass(frozen=True)
class PiiModel:
    """PII detector consisting of context cues, boosted trees and a probability threshold for each kind."""

    cues: dict[str, str | None]
    trees: BoostedTrees
    thresholds: dict[str, float]

    def detect(self, texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
        """Return the PII spans of each text, scoring all candidates in a single batch."""
        row_indices = np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
        )
        candidates = [
            (text, find_candidate_spans(text))
            for text in texts.take(row_indices).to_pylist()
        ]
        features = _build_feature_matrix(
            ((text, span) for text, spans in candidates for span in spans), self.cues
        )
        probabilities = iter(self.trees.probability(features))
        spans_by_row = [[] for _ in range(len(texts))]
        for row_idx, (text, spans) in zip(row_indices, candidates):
            scored = [(next(probabilities), span) for span in spans]
            accepted = [
                (probability, span)
                for probability, span in scored
                if probability >= self.thresholds[span.kind]
            ]
            spans_by_row[row_idx] = _select_spans(text, accepted)
        return spans_by_row

    def find(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.detect(texts), pa.list_(_SPAN_ARROW_TYPE))

    def redact(self, texts: pa.Array) -> pa.Array:
        """Return the redacted texts, with null for texts without PII to avoid sending them back to the JVM."""
        pairs = zip(texts, self.detect(texts))
        return pa.array(
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in pairs
            ],
            pa.string(),
        )


def fit_pii_model(examples: Sequence[Example]) -> PiiModel:
    """Train on texts with labelled PII spans, annotated manually or produced by ``generate_synthetic_examples``.

    A candidate is positive only if it exactly matches a labelled span. A kind with no examples is never selected.
    """
    candidates = [
        (text, span, example_idx)
        for example_idx, (text, _) in enumerate(examples)
        for span in find_candidate_spans(text)
    ]
    cues = _learn_cues(
        (text, span, examples[example_idx][1]) for text, span, example_idx in candidates
    )
    features = _build_feature_matrix(
        ((text, span) for text, span, _ in candidates), cues
    )
    labels = np.array(
        [span in examples[example_idx][1] for _, span, example_idx in candidates], bool
    )
    is_held_out = np.array(
        [example_idx % CALIBRATION_STRIDE == 0 for _, _, example_idx in candidates],
        bool,
    )
    trees = fit_boosted_trees(features[~is_held_out], labels[~is_held_out])

    kinds = np.array([span.kind for _, span, _ in candidates], str)
    probabilities = trees.probability(features)
    calibration_masks = {kind: is_held_out & (kinds == kind) for kind in PII_KINDS}
    return PiiModel(
        cues,
        trees,
        {
            kind: _choose_threshold(probabilities[mask], labels[mask])
            for kind, mask in calibration_masks.items()
        },
    )


def find_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Add a ``pii`` column of spans with fields ``kind``, ``start``, ``end`` (code points, exclusive) and ``is_base``.

    Spans are sorted by kind, in ``PII_KINDS`` order, and then by start. Spans of different kinds may overlap.
    Null or empty text yields an empty array.
    """
    return docs.withColumn(
        "pii", chunked_arrow_udf(model.find, _SPANS_SCHEMA)(as_text_column(text_col))
    )


def redact_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Nulls and texts without PII are unchanged.

    Overlapping spans are merged into one placeholder, which uses the kind of the earliest span.
    """
    redacted = chunked_arrow_udf(model.redact, "string")(as_text_column(text_col))
    return docs.withColumn(text_col, F.coalesce(redacted, F.col(quoted(text_col))))


def _learn_cues(
    candidates: Iterable[tuple[str, Span, Sequence[Span]]],
) -> dict[str, str | None]:
    """Learn which context words reliably predict one label from (text, candidate, true spans) tuples."""
    kind_counts_by_word = defaultdict(Counter)
    for text, span, true_spans in candidates:
        kind = next(
            (
                true_span.kind
                for true_span in true_spans
                if true_span.start < span.end and span.start < true_span.end
            ),
            None,
        )
        for word in get_context_words(text, span):
            kind_counts_by_word[word][kind] += 1
    top_kinds = {
        word: counts.most_common(1)[0]
        for word, counts in kind_counts_by_word.items()
        if counts.total() >= MIN_CUE_COUNT
    }
    return {
        word: kind
        for word, (kind, count) in top_kinds.items()
        if count >= MIN_CUE_PRECISION * kind_counts_by_word[word].total()
    }


def _build_feature_matrix(
    spans: Iterable[tuple[str, Span]], cues: dict[str, str | None]
) -> np.ndarray:
    num_features = len(extract_span_features("", Span(PII_KINDS[0], 0, 0), cues))
    rows = (
        np.minimum(extract_span_features(text, span, cues), NUM_BINS - 1)
        for text, span in spans
    )
    return np.fromiter(rows, np.dtype((np.uint8, num_features)))


def _choose_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold minimizing the cost of false negatives and false positives. Ties go to the closest to 0.5."""
    if not labels.any():
        return np.inf
    thresholds = np.array(
        sorted(np.arange(1, 100) / 100, key=lambda threshold: abs(threshold - 0.5))
    )
    predictions = probabilities >= thresholds[:, None]
    return float(
        thresholds[
            np.argmin(
                FALSE_NEGATIVE_COST * (labels & ~predictions).sum(axis=1)
                + (~labels & predictions).sum(axis=1)
            )
        ]
    )


def _select_spans(
    text: str, accepted: list[tuple[float, Span]]
) -> list[tuple[str, int, int, bool]]:
    """Select all base spans, then accepted spans by descending probability, skipping those already fully covered."""
    selected = []
    is_covered = np.zeros(len(text), bool)
    ranked = [(span, True) for span in find_base_spans(text)] + [
        (span, False) for _, span in sorted(accepted, reverse=True)
    ]
    for span, is_base in ranked:
        if is_base or not is_covered[span.start : span.end].all():
            is_covered[span.start : span.end] = True
            selected.append((*span, is_base))
    return sorted(selected, key=lambda span: (PII_KINDS.index(span[0]), *span[1:]))


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
