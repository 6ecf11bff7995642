"""Score toxicity with a convolutional text classifier and per-language rejection thresholds.

The network follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014): hashed word embeddings,
filters of several widths, max pooling over the whole text and a logistic output. It uses k-max pooling so that the
output can distinguish one isolated word from several occurrences.

Each embedding has trainable and static channels. There are no pretrained vectors, so the static channels (the
*evidence*) hold the log-count ratios of the word and its stems in toxic versus clean training texts. They steer pooling
towards relevant words from the first step. Term frequency is scaled sublinearly, so a few labelled texts are enough to
give a word a strong signal. Training uses leave-one-out counts to prevent label leakage through rare words.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowglass.functions.wide import quoted
from flowglass.llm.arrays import splitmix64
from flowglass.llm.documents import chunked_arrow_udf, as_text_column
from flowglass.llm.training import (
    Adam,
    SampleLimits,
    batches,
    draw_labelled_sample,
    log_odds,
    sample_key,
    sigmoid,
)
from flowglass.llm.words import NOT_ALPHANUMERIC, chunk_slices, split_words

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
POOLED_VALUES = 4
STEM_BYTES = (4, 6)
EVIDENCE_SLOTS = 2**20
EMBEDDING_SLOTS = 2**16
EMBEDDING_SIZE = 6
EPOCHS = 3
LEAST_STEPS = 200
BATCH_TEXTS = 32

DEFAULT_THRESHOLD = 0.5
# Minimum number of labelled texts per class (toxic and clean) required to calibrate a language's threshold.
LEAST_CALIBRATION_TEXTS = 20
THRESHOLD_STEPS = 100

_WIDEST = max(FILTER_WIDTHS)
_FILTERS = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
_FORMS = 1 + len(STEM_BYTES)
_CHANNELS = _FORMS + EMBEDDING_SIZE
# All filters are padded to the maximum width; this mask zeroes the weights beyond each filter's actual width.
_IN_WIDTH = (
    np.arange(_WIDEST * _CHANNELS)
    < _CHANNELS * np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)
_PADDING = np.zeros((_WIDEST + POOLED_VALUES - 1, _FORMS), np.int32)
_STRETCH_WORDS = 2**15
_PRIOR_TEXTS = 4.0
# Each doubling of a slot's frequency within one text counts as this many additional texts.
_TEXTS_PER_DOUBLING = 2.0

# The hash slots of a text's words, and the log-count ratio of each slot.
Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights, the length of the ``longest`` training text, and calibrated per-language thresholds."""

    evidence: np.ndarray
    embeddings: np.ndarray
    layers: dict[str, np.ndarray]
    longest: int
    thresholds: dict[str, float] = field(default_factory=dict)

    def embed(self, slots: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        """Build each word's static and trainable channels from the slots and evidence of the word and its stems."""
        trainable = self.embeddings.take(slots.T & (EMBEDDING_SLOTS - 1), axis=0).sum(
            axis=0
        )
        return np.hstack([evidence, trainable])

    def convolve(self, channels: np.ndarray) -> np.ndarray:
        """Compute each filter's response, excluding bias, to the window starting at each word."""
        windows = np.hstack(
            [
                channels[shift : len(channels) - _WIDEST + 1 + shift]
                for shift in range(_WIDEST)
            ]
        )
        return self.layers["filters"] @ windows.T

    def features(self, pooled: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Build the output layer's inputs: pooled activations, plus log length to account for chance activations.

        Length is capped at that of the longest training text, so the score does not extrapolate to unseen lengths.
        """
        activations = (pooled + self.layers["filter_bias"][:, None]).clip(min=0)
        log_lengths = np.log(lengths.clip(64, self.longest) / 256)
        return np.column_stack(
            [activations.reshape(-1, _FILTERS * POOLED_VALUES), log_lengths]
        )

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.predict(
                (slots, self.evidence.take(slots)) for slots in _hash_features(texts)
            )
        )

    def predict(self, examples: Iterable[Example]) -> np.ndarray:
        """Predict the probability that each text is toxic. Long texts are convolved in chunks."""
        pooled, lengths = [], []
        for slots, evidence in examples:
            top_values = np.full((_FILTERS, POOLED_VALUES), -np.inf, np.float32)
            for start in range(0, len(slots) - _WIDEST + 1, _STRETCH_WORDS):
                chunk = slice(start, start + _STRETCH_WORDS + _WIDEST - 1)
                responses = self.convolve(self.embed(slots[chunk], evidence[chunk]))
                top_values[:] = np.partition(
                    np.hstack([top_values, responses]), -POOLED_VALUES
                )[:, -POOLED_VALUES:]
            pooled.append(np.sort(top_values))
            lengths.append(len(slots))
        features = self.features(
            np.reshape(pooled, (-1, _FILTERS, POOLED_VALUES)), np.array(lengths)
        )
        return sigmoid(
            (features * self.layers["output"]).sum(axis=1) + self.layers["output_bias"]
        )


def fit_toxicity_model(
    docs: DataFrame,
    label_col: str = "toxic",
    lang_col: str | None = "lang",
    bound: SampleLimits = SampleLimits(),
    seed: int = 0,
    text_col: str = "text",
) -> ToxicityModel:
    """Train on a sample (limited by ``bound``) of the rows labelled 0 or 1, then calibrate thresholds on all of them.

    If ``lang_col`` is None, a single threshold applies. With no labels or no toxic examples, every text scores low.
    """
    docs = docs.filter(F.col(quoted(label_col)).cast("int").isin(0, 1))
    sample = draw_labelled_sample(docs, label_col, bound, text_col)
    model = train(sample, seed)
    if lang_col is None:
        return model
    scored = docs.select(
        as_text_column(lang_col).alias("lang"),
        F.col(quoted(label_col)).cast("int").alias("label"),
        _score_column(model, text_col).alias("score"),
        sample_key(label_col, text_col).alias("key"),
    )
    # Small enough to broadcast: at most ``bound.rows`` rows.
    sample_scores = pa.table(
        {"key": sample["key"], "left_out": leave_one_out_scores(model, sample)}
    )
    scored = scored.join(
        F.broadcast(docs.sparkSession.createDataFrame(sample_scores)), "key", "left"
    )
    return replace(
        model,
        thresholds=calibrate(
            scored.withColumn("score", F.coalesce("left_out", "score"))
        ),
    )


def leave_one_out_scores(model: ToxicityModel, sample: pa.Table) -> np.ndarray:
    """Score each training text with its own contribution excluded from the log-count ratios.

    In-sample scores are overconfident compared with unseen texts and would make every threshold look equally good.
    """
    return model.predict(map(_SampleCounts(sample).left_out, range(len(sample))))


def calibrate(scored: DataFrame) -> dict[str, float]:
    """Select a threshold for each language with enough labels, using ``lang``, ``label`` and ``score``.

    Picks the threshold closest to 0.5 among those whose F1 is within ``1 / minority class size`` of the best.
    """
    score_bin = F.least(
        F.floor(F.col("score") * THRESHOLD_STEPS), F.lit(THRESHOLD_STEPS - 1)
    )
    counts = scored.filter("lang IS NOT NULL").groupBy("lang", score_bin.alias("step"))
    counts = counts.agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
    candidates = counts.selectExpr(
        "*", f"explode(sequence(1, {THRESHOLD_STEPS - 1})) AS cut"
    ).groupBy("lang", "cut")
    candidates = candidates.agg(
        F.expr(
            "try_divide(2 * sum(IF(step >= cut, toxic, 0)), sum(toxic + IF(step >= cut, texts, 0))) AS f1"
        ),
        F.expr("least(sum(toxic), sum(texts - toxic)) AS support"),
    )
    candidates = candidates.filter(F.col("support") >= LEAST_CALIBRATION_TEXTS)
    near_optimal = candidates.withColumn(
        "best", F.max("f1").over(Window.partitionBy("lang"))
    ).filter("(best - f1) * support < 1")
    nearest_cutoff = F.min_by(
        "cut",
        F.struct(F.abs(F.col("cut") - THRESHOLD_STEPS * DEFAULT_THRESHOLD), "cut"),
    )
    return {
        lang: cutoff / THRESHOLD_STEPS
        for lang, cutoff in near_optimal.groupBy("lang").agg(nearest_cutoff).collect()
    }


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    lang_col: str | None = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Add ``toxicity`` (0 to 1, based only on the text), the language's ``toxicity_threshold`` and ``is_toxic``.

    Null or unknown languages use a threshold of 0.5. Scores at or above the threshold are toxic. No shuffle is needed.
    """
    scored = docs.withColumns(
        {
            "toxicity": _score_column(model, text_col),
            "toxicity_threshold": _threshold_column(model, lang_col),
        }
    )
    return scored.withColumn(
        "is_toxic", F.col("toxicity") >= F.col("toxicity_threshold")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    lang_col: str | None = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` classifies as toxic, leaving the rest unchanged."""
    return docs.filter(
        _score_column(model, text_col) < _threshold_column(model, lang_col)
    )


def _score_column(model: ToxicityModel, text_col: str) -> Column:
    return chunked_arrow_udf(model.score, "double")(as_text_column(text_col))


def _threshold_column(model: ToxicityModel, lang_col: str | None) -> Column:
    if lang_col is None or not model.thresholds:
        return F.lit(DEFAULT_THRESHOLD)
    threshold_map = F.create_map(
        *map(F.lit, chain.from_iterable(model.thresholds.items()))
    )
    return F.coalesce(
        F.try_element_at(threshold_map, as_text_column(lang_col)),
        F.lit(DEFAULT_THRESHOLD),
    )


def _hash_features(texts: pa.Array) -> list[np.ndarray]:
    """Hash each text's words and stems to slots, and append padding (slot 0)."""
    slots_per_text = []
    for chunk in chunk_slices(texts):
        words = split_words(texts[chunk], NOT_ALPHANUMERIC, lower=True)
        hashes = np.column_stack(
            [
                words.hashes(),
                *(splitmix64(words.hashes(length) + length) for length in STEM_BYTES),
            ]
        )
        slots = (hashes % EVIDENCE_SLOTS).astype(np.int32).clip(min=1)
        slots_per_text += [
            np.vstack([slots[start:stop], _PADDING])
            for start, stop in pairwise(words.bounds)
        ]
    return slots_per_text


def _smoothed_log_ratio(
    clean: np.ndarray, toxic: np.ndarray, toxic_fraction: float
) -> np.ndarray:
    """Compute each slot's toxic-to-clean log-count ratio, smoothed with neutral pseudocounts and floored at zero."""
    smoothed_toxic = 1 + toxic.clip(min=0) / (_PRIOR_TEXTS * toxic_fraction)
    smoothed_clean = 1 + clean.clip(min=0) / (_PRIOR_TEXTS * (1 - toxic_fraction))
    return np.log(smoothed_toxic / smoothed_clean).clip(min=0).astype(np.float32)


def _slot_contributions(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct slots and their sublinear term frequency weights, ignoring padding."""
    distinct_slots, frequencies = np.unique(slots[slots > 0], return_counts=True)
    return distinct_slots, 1 + _TEXTS_PER_DOUBLING * np.log2(
        frequencies, dtype=np.float32
    )


class _SampleCounts:
    """Weighted slot counts for the clean and toxic texts in a sample."""

    def __init__(self, sample: pa.Table):
        self.texts = _hash_features(sample["text"].combine_chunks())
        self.labels = sample["label"].to_numpy().astype(np.int64)
        self.counts = np.zeros((2, EVIDENCE_SLOTS), np.float32)
        for (distinct_slots, weights), label in zip(
            map(_slot_contributions, self.texts), self.labels
        ):
            self.counts[label, distinct_slots] += weights
        self.share = (self.counts[1].sum(dtype=np.float64) + 1) / (
            self.counts.sum(dtype=np.float64) + 2
        )
        self._by_slot = np.zeros(EVIDENCE_SLOTS, np.float32)

    def evidence(self) -> np.ndarray:
        """Return the smoothed log-count ratio of every slot."""
        return _smoothed_log_ratio(*self.counts, self.share)

    def left_out(self, row: int) -> Example:
        """Return the example at ``row`` with leave-one-out log-count ratios."""
        distinct_slots, weights = _slot_contributions(self.texts[row])
        other_counts = self.counts.take(distinct_slots, axis=1)
        other_counts[self.labels[row]] -= weights
        self._by_slot[distinct_slots] = _smoothed_log_ratio(*other_counts, self.share)
        return self.texts[row], self._by_slot.take(self.texts[row])


def train(sample: pa.Table, seed: int = 0) -> ToxicityModel:
    """Fit the network to a sample from :func:`flowglass.llm.training.draw_labelled_sample`."""
    rng = np.random.default_rng(seed)
    sample_counts = _SampleCounts(sample)
    texts = sample_counts.texts
    labels = sample_counts.labels

    filters = rng.normal(0, 0.1, _IN_WIDTH.shape)
    filters[:, ::_CHANNELS] += 1 / np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
    sample_log_odds = log_odds(labels, np.ones(len(labels)))
    layers = {
        "filters": (filters * _IN_WIDTH).astype(np.float32),
        "filter_bias": -np.tile(
            np.linspace(0, 3, FILTERS_PER_WIDTH), len(FILTER_WIDTHS)
        ),
        "output": np.zeros(_FILTERS * POOLED_VALUES + 1),
        "output_bias": np.array([sample_log_odds]),
    }
    embeddings = np.zeros((EMBEDDING_SLOTS, EMBEDDING_SIZE), np.float32)
    model = ToxicityModel(
        sample_counts.evidence(), embeddings, layers, max(map(len, texts), default=1)
    )
    optimizer = Adam(
        layers,
        rate=0.01,
        decay=0.05,
        steps=max(LEAST_STEPS, EPOCHS * len(texts) // BATCH_TEXTS),
    )
    for batch in batches(len(texts), BATCH_TEXTS, optimizer.steps, rng):
        gradients, slots, slot_gradients = backpropagate(
            model, list(map(sample_counts.left_out, batch)), labels[batch]
        )
        optimizer.step(gradients)
        for channel, gradient in zip(model.embeddings.T, slot_gradients.T):
            channel -= np.bincount(slots, gradient, EMBEDDING_SLOTS)
    layers["output_bias"] += (
        log_odds(labels, sample["weight"].to_numpy()) - sample_log_odds
    )
    return model


def backpropagate(
    model: ToxicityModel, examples: list[Example], labels: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Compute gradients of a batch's mean log loss for each layer and each embedding slot occurrence.

    Only windows selected by pooling receive a gradient, so each text is first reduced to those windows.
    """
    selected_slots, windows = [], []
    for slots, evidence in examples:
        channels = model.embed(slots, evidence)
        responses = model.convolve(channels)
        top_indices = np.argpartition(responses, -POOLED_VALUES)[:, -POOLED_VALUES:]
        top_indices = np.take_along_axis(
            top_indices, np.argsort(np.take_along_axis(responses, top_indices, 1)), 1
        )
        word_indices = top_indices[..., None] + np.arange(_WIDEST)
        selected_slots.append(slots[word_indices])
        windows.append(channels[word_indices].reshape(_FILTERS, POOLED_VALUES, -1))
    windows = np.array(windows)
    filters = model.layers["filters"]
    pooled = np.einsum("bfkc,fc->bfk", windows, filters)
    features = model.features(pooled, np.array([len(slots) for slots, _ in examples]))
    errors = (
        sigmoid(features @ model.layers["output"] + model.layers["output_bias"])
        - labels
    ) / len(labels)

    pooled_gradients = (np.outer(errors, model.layers["output"]) * (features > 0))[
        :, :-1
    ].reshape(pooled.shape)
    gradients = {
        "filters": np.einsum("bfk,bfkc->fc", pooled_gradients, windows) * _IN_WIDTH,
        "filter_bias": pooled_gradients.sum(axis=(0, 2)),
        "output": errors @ features,
        "output_bias": errors.sum(keepdims=True),
    }
    word_gradients = (pooled_gradients[..., None] * filters[:, None]).reshape(
        -1, _CHANNELS
    )[:, -EMBEDDING_SIZE:]
    return (
        gradients,
        np.ravel(selected_slots) % EMBEDDING_SLOTS,
        np.repeat(word_gradients, _FORMS, axis=0),
    )
