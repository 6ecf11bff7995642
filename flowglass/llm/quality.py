"""Score document quality with attention-based multiple-instance learning.

Each document is a bag of passages with a single label. Passages are encoded and weighted by gated attention, and their
weighted mean is scored, following Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning"
(2018). The attention weights also show which passages drove the score, without requiring passage-level labels.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowglass.functions.wide import quoted
from flowglass.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    run_start_mask,
    splitmix64,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from flowglass.llm.documents import (
    chunked_arrow_udf,
    as_text_column,
    with_struct_fields,
)
from flowglass.llm.training import (
    Adam,
    SampleLimits,
    batches,
    draw_labelled_sample,
    log_odds,
    sigmoid,
)
from flowglass.llm.words import (
    chunk_slices,
    rolling_hashes,
    split_words,
    to_utf8_buffer,
)

PASSAGE_WORDS = 64
WORD_BUCKETS = 64
PHRASE_WORDS = 4
ENCODING_SIZE = 32
ATTENTION_SIZE = 16
TRAINING_STEPS = 1500
BATCH_SIZE = 64

# All unlisted bytes, such as control characters, share one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"|/\\<>[]{}=_",
    b"#$%&*+@^`~",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, class_bytes in enumerate(_BYTE_CLASSES)
            if byte in class_bytes
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_LENGTH_TO_CLASS = np.digitize(np.arange(33), [2, 4, 7, 11, 17, 32])


class Activations(NamedTuple):
    """Forward pass activations. ``pooled`` and ``score`` have one row per document; the rest have one per passage."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Feature standardization parameters and the weights of the encoder, attention and output layers."""

    centre: np.ndarray
    spread: np.ndarray
    layers: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, bounds: np.ndarray) -> Activations:
        layers = self.layers
        doc_idx = parent_indices(np.diff(bounds))
        inputs = ((features - self.centre) / self.spread).clip(-8, 8)
        encoded = np.tanh(inputs @ layers["encoder"] + layers["encoder_bias"])
        content = np.tanh(encoded @ layers["content"])
        gate = sigmoid(encoded @ layers["gate"])
        attention_scores = (content * gate) @ layers["attention"]
        attention_scores = np.exp(
            attention_scores
            - np.maximum.reduceat(attention_scores, bounds[:-1])[doc_idx]
        )
        weights = (
            attention_scores / np.add.reduceat(attention_scores, bounds[:-1])[doc_idx]
        )
        pooled = np.add.reduceat(weights[:, None] * encoded, bounds[:-1])
        score = sigmoid(pooled @ layers["output"] + layers["output_bias"])
        return Activations(inputs, encoded, content, gate, weights, pooled, score)

    def backpropagate(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean log loss with respect to each layer."""
        layers = self.layers
        doc_idx = parent_indices(np.diff(bounds))
        inputs, encoded, content, gate, weights, pooled, score = self.forward(
            features, bounds
        )
        errors = (score - labels) / len(labels)
        weighted_errors = errors[doc_idx] * weights
        grad_attention_scores = weighted_errors * (
            (encoded - pooled[doc_idx]) @ layers["output"]
        )
        grad_product = np.outer(grad_attention_scores, layers["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(weighted_errors, layers["output"])
            + grad_content @ layers["content"].T
            + grad_gate @ layers["gate"].T
        )
        grad_encoded *= 1 - encoded**2
        return {
            "encoder": inputs.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": grad_attention_scores @ (content * gate),
            "output": errors @ pooled,
            "output_bias": errors.sum(keepdims=True),
        }

    def score(self, texts: pa.Array) -> pa.Array:
        features, bounds = extract_passage_features(texts)
        result = self.forward(features, bounds)
        return to_struct_array(
            quality_score=result.score,
            passage_weights=to_list_array(result.weights, bounds),
        )


def fit_quality_model(
    docs: DataFrame,
    label_col: str = "quality",
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
    text_col: str = "text",
) -> QualityModel:
    """Train on a sample of the rows labelled 0 or 1, capped by ``limits``. With no such rows, every text scores 0.1."""
    docs = docs.filter(F.col(quoted(label_col)).cast("int").isin(0, 1))
    return train(draw_labelled_sample(docs, label_col, limits, text_col), seed)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``quality_score`` (the probability of label 1) and ``passage_weights`` (attention weights) without a shuffle.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. A text with no words is one empty passage.
    """
    score_udf = chunked_arrow_udf(
        model.score, "quality_score double, passage_weights array<double>"
    )
    return with_struct_fields(docs, score_udf(as_text_column(text_col)))


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets delimiting each text.

    Features are the relative frequencies of hashed words, byte classes and word lengths; the fractions of words that repeat
    the previous word, an earlier word in the passage, or an earlier phrase in the text; and the log passage and text lengths.
    """
    words = split_words(texts)
    offsets = to_utf8_buffer(texts)[1]
    passage_counts = (-(-words.counts // PASSAGE_WORDS)).clip(min=1)
    bounds = lengths_to_offsets(passage_counts)
    doc_idx = parent_indices(passage_counts)
    position_in_doc = concat_ranges(np.zeros_like(passage_counts), passage_counts)
    word_bounds = np.append(
        words.bounds[doc_idx]
        + position_in_doc * words.counts[doc_idx] // passage_counts[doc_idx],
        len(words.starts),
    )
    byte_bounds = np.append(words.starts, 0)[word_bounds]
    byte_bounds[bounds] = offsets
    passage_lengths = np.diff(word_bounds)
    hashes = words.hashes()
    passage_idx = parent_indices(passage_lengths)

    phrase_starts, phrase_counts = words.windows(PHRASE_WORDS)
    is_duplicate_phrase = np.zeros(len(hashes), bool)
    is_duplicate_phrase[phrase_starts] = _is_duplicate_in_group(
        rolling_hashes(hashes, phrase_starts, PHRASE_WORDS),
        parent_indices(phrase_counts),
    )
    repeat_masks = (
        ~run_start_mask(hashes, passage_idx),
        _is_duplicate_in_group(hashes, passage_idx),
        is_duplicate_phrase,
    )
    byte_classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)
    length_classes = _LENGTH_TO_CLASS.take(words.ends - words.starts, mode="clip")
    features = [
        _class_frequencies(
            (hashes % WORD_BUCKETS).astype(np.int64), WORD_BUCKETS, passage_lengths
        ),
        _class_frequencies(byte_classes, len(_BYTE_CLASSES) + 1, np.diff(byte_bounds)),
        _class_frequencies(length_classes, _LENGTH_TO_CLASS[-1] + 1, passage_lengths),
        *(
            segment_sums(is_repeat, word_bounds) / passage_lengths.clip(min=1)
            for is_repeat in repeat_masks
        ),
        np.log1p(passage_lengths),
        np.log1p(words.counts[doc_idx]),
    ]
    return np.column_stack(features).astype(np.float32), bounds


def _class_frequencies(
    classes: np.ndarray, num_classes: int, group_sizes: np.ndarray
) -> np.ndarray:
    flat_indices = np.repeat(num_classes * np.arange(len(group_sizes)), group_sizes)
    flat_indices += classes
    return (
        np.bincount(flat_indices, minlength=num_classes * len(group_sizes)).reshape(
            -1, num_classes
        )
        / group_sizes.clip(min=1)[:, None]
    )


def _is_duplicate_in_group(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Flag hashes already seen in the same group. Relies on Arrow assigning dictionary codes in first-seen order."""
    codes = pa.array(hashes ^ splitmix64(groups)).dictionary_encode().indices.to_numpy()
    return ~run_start_mask(np.maximum.accumulate(codes))


def train(sample: pa.Table, seed: int = 0) -> QualityModel:
    """Fit the network to a sample from :func:`flowglass.llm.training.draw_labelled_sample`."""
    rng = np.random.default_rng(seed)
    labels = sample["label"].to_numpy().astype(np.int64)
    texts = sample["text"].combine_chunks() if len(sample) else pa.array([""])
    feature_chunks = [
        extract_passage_features(texts[chunk]) for chunk in chunk_slices(texts)
    ]
    features = np.vstack([features for features, _ in feature_chunks])
    passage_counts = np.concatenate([np.diff(bounds) for _, bounds in feature_chunks])
    # Leave word frequencies at their small scale so the network relies on them only when they are informative.
    scale = np.concatenate(
        [np.ones(WORD_BUCKETS), features[:, WORD_BUCKETS:].std(axis=0) + 0.02]
    )

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    sample_log_odds = log_odds(labels, np.ones(len(labels)))
    layers = {
        "encoder": init_weights(features.shape[1], ENCODING_SIZE),
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "content": init_weights(ENCODING_SIZE, ATTENTION_SIZE),
        "gate": init_weights(ENCODING_SIZE, ATTENTION_SIZE),
        "attention": init_weights(ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE),
        "output_bias": np.array([sample_log_odds]),
    }
    model = QualityModel(features.mean(axis=0), scale, layers)
    starts = lengths_to_offsets(passage_counts)
    optimizer = Adam(layers, rate=0.01, decay=0.1, steps=TRAINING_STEPS)
    for batch in batches(len(labels), BATCH_SIZE, TRAINING_STEPS, rng):
        rows = concat_ranges(starts[batch], passage_counts[batch])
        optimizer.step(
            model.backpropagate(
                features[rows], lengths_to_offsets(passage_counts[batch]), labels[batch]
            )
        )
    layers["output_bias"] += (
        log_odds(labels, sample["weight"].to_numpy()) - sample_log_odds
    )
    return model
