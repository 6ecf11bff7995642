"""Two-stage language identification: predict the language family, then the language within that family.

Each stage takes a vote among one-vs-one linear SVMs over hashed byte n-grams of the full text. A within-family SVM is
trained on only its two languages, so its weights focus on the features that distinguish closely related languages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowglass.llm.arrays import to_struct_array
from flowglass.llm.documents import (
    chunked_arrow_udf,
    as_text_column,
    with_struct_fields,
)
from flowglass.llm.training import SampleLimits, draw_labelled_sample, sigmoid

UNDETERMINED = "und"
# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "bantu": "lg rw sn sw xh zu",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne or pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt ti",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az ba kk ky tk tr tt uz",
}
FEATURE_BITS = 16
SVM_COST = 1.0
EPOCHS = 10

_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_SEGMENT_BYTES = 2**18
# Classify texts in batches to amortize NumPy call overhead while limiting the number of vectors held in memory.
_TEXTS_PER_GROUP = 64
# Maps a margin of 1, the training target for every example, to a score of 0.98.
_MARGIN_SLOPE = 4.0

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of classes in ``choices``. A positive margin is a vote for the pair's first class."""

    choices: list[str]
    weights: np.ndarray

    def decide(self, vectors: Sequence[SparseVector]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted class and confidence for each vector.

        The class with the most votes wins, with ties broken by the largest minimum margin. The confidence is derived
        from the winner's minimum margin.
        """
        classes = np.array(self.choices, object)
        num_classes = len(self.choices)
        if num_classes == 1:
            return classes.repeat(len(vectors)), np.ones(len(vectors))
        pair_margins = np.array(
            [values @ self.weights.take(indices, axis=0) for indices, values in vectors]
        )
        first, second = np.triu_indices(num_classes, 1)
        margins = np.full((len(vectors), num_classes, num_classes), np.inf)
        margins[:, first, second], margins[:, second, first] = (
            pair_margins,
            -pair_margins,
        )
        min_margins = margins.min(axis=2)
        winners = np.lexsort((-min_margins, -(margins > 0).sum(axis=2)))[:, 0]
        return classes[winners], sigmoid(
            _MARGIN_SLOPE * min_margins[np.arange(len(vectors)), winners]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical model with a family classifier (``between``) and one language classifier per family (``within``)."""

    between: OneVsOneClassifier
    within: dict[str, OneVsOneClassifier]

    def identify(self, texts: pa.Array) -> pa.Array:
        normalized = _normalize_texts(texts)
        families, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = [
            row for row, text in enumerate(normalized) if text and self.within
        ]
        for rows in map(list, batched(valid_rows, _TEXTS_PER_GROUP)):
            families[rows], languages[rows], scores[rows] = self._decide(
                [_vectorize(normalized[row]) for row in rows]
            )
        return to_struct_array(
            language_family=pa.array(families, pa.string()),
            language=pa.array(languages, pa.string()),
            language_score=scores,
        )

    def _decide(
        self, vectors: Sequence[SparseVector]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted family, language and score for each vector."""
        families, scores = self.between.decide(vectors)
        languages = np.empty_like(families)
        for family in set(families):
            rows = [
                row for row, row_family in enumerate(families) if row_family == family
            ]
            languages[rows], language_scores = self.within[family].decide(
                [vectors[row] for row in rows]
            )
            scores[rows] *= language_scores
        return families, languages, scores


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
    limits: SampleLimits = SampleLimits(),
    text_col: str = "text",
) -> LanguageModel:
    """Fit a model on a sample of the labelled rows, capped by ``limits``. Texts with no letters are ignored.

    A label such as ``pt-BR`` belongs to the family of ``pt``.
    """
    sample = draw_labelled_sample(docs, label_col, limits, text_col)
    texts = list(_normalize_texts(sample["text"].combine_chunks()))
    vectors = [_vectorize(text) for text in texts if text]
    languages = [
        str(label) for label, text in zip(sample["label"].to_pylist(), texts) if text
    ]
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    family_labels = [
        family_by_code.get(
            language.replace("_", "-").partition("-")[0].lower(), language
        )
        for language in languages
    ]
    classifiers = {}
    for family in sorted(set(family_labels)):
        rows = [
            row for row, row_family in enumerate(family_labels) if row_family == family
        ]
        classifiers[family] = _fit_one_vs_one(
            [vectors[row] for row in rows], [languages[row] for row in rows]
        )
    return LanguageModel(_fit_one_vs_one(vectors, family_labels), classifiers)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``language_family``, ``language`` and ``language_score`` (0 to 1), from the text alone and without a shuffle.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model had no training
    data. Exact ties go to the label that sorts first.
    """
    identify_udf = chunked_arrow_udf(
        model.identify, "language_family string, language string, language_score double"
    )
    return with_struct_fields(docs, identify_udf(as_text_column(text_col)))


def _normalize_texts(texts: pa.Array) -> list[bytes | None]:
    """Lowercase each text and collapse runs of ASCII non-letters to one space. Texts with no letters become None."""
    lowercased = pc.if_else(
        pc.match_substring_regex(texts, r"\p{L}"), pc.utf8_lower(texts), None
    ).cast(pa.binary())
    return [
        text and _collapse_spaces(text.translate(_LETTERS_ONLY_TABLE))
        for text in lowercased.to_pylist()
    ]


def _collapse_spaces(text: bytes) -> bytes:
    """Strip the text and collapse repeated spaces. Avoids ``split``, which would allocate an object per word."""
    padded = np.frombuffer(text.strip() + b" ", np.uint8)
    in_word = padded != ord(" ")
    return padded[:-1][in_word[:-1] | in_word[1:]].tobytes()


def _vectorize(text: bytes) -> SparseVector:
    """Return a unit-norm sparse vector of hashed 1- to 4-grams, weighted by the square root of relative frequency."""
    fourgrams = np.ndarray(len(text) + 1, "<u4", b" " + text + b"   ", strides=(1,))
    num_ngrams = len(_NGRAM_MASKS) * len(fourgrams)
    # A dense count array must be zeroed and scanned, which only pays off from about half as many n-grams as features.
    indices, counts = (
        _count_slots_sparse(fourgrams)
        if 2 * num_ngrams < 2**FEATURE_BITS
        else _count_slots_dense(fourgrams)
    )
    return indices.astype(np.int32), np.sqrt(counts / num_ngrams, dtype=np.float32)


def _hash_ngrams(fourgrams: np.ndarray) -> np.ndarray:
    """Hash the 1- to 4-byte prefixes of each 4-gram to feature indices."""
    hashed = fourgrams.copy() & _NGRAM_MASKS
    hashed *= np.uint32(0x9E3779B1)
    hashed >>= 32 - FEATURE_BITS
    return hashed.ravel()


def _count_slots_sparse(fourgrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct feature indices and their counts. ``np.unique`` takes 1.5x as long on small inputs."""
    indices = _hash_ngrams(fourgrams)
    indices.sort()
    is_boundary = np.ones(len(indices) + 1, bool)
    is_boundary[1:-1] = indices[1:] != indices[:-1]
    (offsets,) = is_boundary.nonzero()
    return indices.take(offsets[:-1]), offsets[1:] - offsets[:-1]


def _count_slots_dense(fourgrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct feature indices and their counts for a long text, processing it in chunks."""
    counts = np.zeros(2**FEATURE_BITS, np.int64)
    for start in range(0, len(fourgrams), _SEGMENT_BYTES):
        np.add.at(counts, _hash_ngrams(fourgrams[start : start + _SEGMENT_BYTES]), 1)
    indices = np.flatnonzero(counts > 0)
    return indices, counts[indices]


def _fit_one_vs_one(
    vectors: Sequence[SparseVector], labels: Sequence[str]
) -> OneVsOneClassifier:
    classes = sorted(set(labels))
    pairs = list(combinations(classes, 2))
    weights = np.zeros((2**FEATURE_BITS, len(pairs)), np.float32)
    for pair_idx, pair in enumerate(pairs):
        examples = [
            (*vector, 1 if label == pair[0] else -1)
            for vector, label in zip(vectors, labels)
            if label in pair
        ]
        weights[:, pair_idx] = _fit_linear_svm(examples)
    return OneVsOneClassifier(classes, weights)


def _fit_linear_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray, int]],
) -> np.ndarray:
    """Fit a hinge-loss linear SVM on unit vectors using dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced, so both classes have the same total cost regardless of their size.
    """
    rng = np.random.default_rng(0)
    signs = [sign for _, _, sign in examples]
    class_costs = {
        sign: SVM_COST * len(signs) / (2 * signs.count(sign)) for sign in (1, -1)
    }
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    for row in np.concatenate([rng.permutation(len(examples)) for _ in range(EPOCHS)]):
        indices, values, sign = examples[row]
        dual = min(
            max(duals[row] + 1 - sign * float(weights.take(indices) @ values), 0.0),
            class_costs[sign],
        )
        if dual != duals[row]:
            weights[indices] += (dual - duals[row]) * sign * values
            duals[row] = dual
    return weights
