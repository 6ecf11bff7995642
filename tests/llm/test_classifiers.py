"""Test language, toxicity and quality classifiers on held-out data. Toxic and low-quality texts are synthetic."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from flowglass.llm import language, quality, queries, toxicity
from flowglass.llm.training import SampleLimits, draw_labelled_sample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    make_random_text,
    with_conflicting_columns,
    write_corpus,
)


def join_scores_to_documents(scores_df, documents):
    return (
        scores_df.toPandas()
        .set_index("doc_id", verify_integrity=True)
        .sort_index()
        .join(documents)
    )


def make_training_sample(texts, labels) -> pa.Table:
    return pa.table({"text": texts, "label": labels, "weight": np.ones(len(labels))})


def make_toxic_text(seed: int, num_words: int = 40) -> str:
    return f"{make_random_text(seed, num_words, 300)} {' and '.join(random.Random(seed).sample(['dolt', 'oaf', 'lout', 'cad'], 3))}"


@pytest.fixture(scope="module")
def toxicity_model():
    texts = [
        make_random_text(i, 45, 300) if i % 4 else make_toxic_text(i)
        for i in range(200)
    ]
    return toxicity.train(
        make_training_sample(texts, [int(i % 4 == 0) for i in range(200)])
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [
        (make_random_text(i, 5), "rare" if i < 10 else "common") for i in range(400)
    ]
    docs_df = frame(
        spark,
        [*rows, *[rows[0]] * 300, ("x" * 999, "rare"), ("unlabelled", None)],
        "text string, kind string",
    )
    limits = SampleLimits(rows=50, text_bytes=10**6, longest_text_bytes=100)
    sample = draw_labelled_sample(docs_df, "kind", limits)
    assert sample.equals(draw_labelled_sample(docs_df.repartition(3), "kind", limits))
    totals = sample.to_pandas().groupby("label").weight.agg(["count", "sum"])
    assert totals.to_dict("index") == {
        "common": {"count": 40, "sum": 390},
        "rare": {"count": 10, "sum": 10},
    }
    assert (
        0
        < sum(
            map(
                len,
                draw_labelled_sample(docs_df, "kind", SampleLimits(50, 200, 100))[
                    "text"
                ].to_pylist(),
            )
        )
        <= 200
    )


def test_language_accuracy_on_held_out_data(spark, data_dir, sample_documents):
    result = join_scores_to_documents(
        queries.language_id(spark, data_dir), sample_documents
    )
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in sample_documents.index
    ]
    test_set = result[result.held_out]
    assert (test_set.lang_pred == test_set.lang).groupby(
        test_set.lang
    ).mean().min() > 0.95 and result.score.between(0, 1).all()


def test_distinguishes_closely_related_languages_within_family(spark):
    marker_words = {
        "da": ["ikke", "hvad"],
        "nb": ["ikke", "hva"],
        "sv-FI": ["inte", "vad"],
        "ru": ["что"],
        "xx": ["qqq"],
    }

    def make_text(lang, seed):
        return " ".join(
            random.Random(seed).choices(
                marker_words[lang] + ["jeg", "det"] * (len(marker_words[lang]) - 1),
                k=30,
            )
        )

    rows = [
        (make_text(lang, seed), lang) for lang in marker_words for seed in range(20)
    ] + [(None, "da"), ("12", "zz")]
    model = language.fit_language_model(frame(spark, rows, "text string, lang string"))
    assert {
        family: classifier.weights.shape[1]
        for family, classifier in model.within.items()
    } == {"germanic": 3, "slavic": 0, "xx": 0}
    texts = [
        *(make_text(lang, 99) for lang in marker_words),
        f"{make_text('da', 1)} {'ЧТО ' * 500_000}",
        None,
        "",
        "12 ?! 😀",
    ]
    docs_df = with_conflicting_columns(
        frame(spark, [(None, text) for text in texts]), "language"
    )
    assert [
        row.language for row in language.identify_language(docs_df, model).collect()
    ] == [*marker_words, "ru", *["und"] * 3]


def test_toxicity_accuracy_on_held_out_data(spark, data_dir, sample_documents):
    result = join_scores_to_documents(
        queries.toxicity_scores(spark, data_dir), sample_documents
    )
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in sample_documents.index
    ]
    assert (result.predicted == (result.score >= 0.5)).all() and result.score.between(
        0, 1
    ).all()
    positive_rate = result[result.held_out].groupby("toxic").predicted.mean()
    assert positive_rate[0] < 0.03 and positive_rate[1] > 0.7


def test_quality_accuracy_on_held_out_data(spark, data_dir, sample_documents):
    result = join_scores_to_documents(
        queries.quality_scores(spark, data_dir), sample_documents
    )
    assert (result.predicted == (result.score >= 0.3)).all() and result.score.between(
        0, 1
    ).all()
    positive_rate = result[result.held_out].groupby("quality").predicted.mean()
    assert positive_rate[0] < 0.1 and positive_rate[1] > 0.97


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, tmp_path_factory, query
):
    def compute_scores(held_out_label, lang):
        documents = [
            (
                doc_id,
                make_toxic_text(doc_id) if doc_id % 3 else make_random_text(doc_id, 9),
                lang,
                lang,
            )
            for doc_id in range(60)
        ]
        labels = [
            (
                int(doc_id % 3 > 0)
                if zlib.crc32(str(doc_id).encode()) % 5
                else held_out_label
            )
            for doc_id in range(60)
        ]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("folds"),
            documents=documents,
            labels=zip(range(60), labels, labels),
        )
        return [
            row.score for row in query(spark, corpus_dir).orderBy("doc_id").collect()
        ]

    assert compute_scores(0, "en") == compute_scores(1, "de")


def test_toxicity_pooling_covers_entire_long_text(toxicity_model, monkeypatch):
    texts = pa.array(
        [
            make_random_text(1, 100_000, 300),
            make_toxic_text(1, 100_000),
            *EDGE_CASE_TEXTS,
        ]
    )
    scores = toxicity_model.score(texts).to_numpy()
    assert list(scores >= 0.5) == [False, True, *[False] * len(EDGE_CASE_TEXTS)]
    monkeypatch.setattr(toxicity, "_STRETCH_WORDS", 10**6)
    assert toxicity_model.score(texts).to_numpy() == pytest.approx(scores, abs=1e-6)


def test_evidence_grows_with_term_frequency_and_leave_one_out_excludes_own_text():
    texts = ["oaf oaf oaf plain", "oaf oaf plain own", "calm words", "more calm words"]
    counts = toxicity._SampleCounts(make_training_sample(texts, [1, 1, 0, 0]))
    feature_indices, leave_one_out_evidence = counts.left_out(1)
    _, oaf, plain, own = counts.evidence()[feature_indices[:4, 0]]
    assert oaf > plain > own > 0
    assert list(leave_one_out_evidence[:, 0] > 0) == [True] * 3 + [False] * (
        len(feature_indices) - 3
    )


def test_calibration_uses_all_rows_with_leave_one_out_scores_for_sampled_rows(
    spark, monkeypatch
):
    rows = [
        (
            (make_random_text(i, 45, 300), 0, "en")
            if i % 4
            else (make_toxic_text(i), 1, "en")
        )
        for i in range(120)
    ]
    docs_df = frame(spark, rows, "text string, toxic int, lang string")
    limits = SampleLimits(rows=80)
    calibration_scores = []
    monkeypatch.setattr(
        toxicity,
        "calibrate",
        lambda scored_df: calibration_scores.extend(
            row.score for row in scored_df.collect()
        ),
    )
    model = toxicity.fit_toxicity_model(docs_df, bound=limits)
    sample = draw_labelled_sample(docs_df, "toxic", limits)
    unsampled_texts = pa.array(
        sorted({text for text, _, _ in rows} - set(sample["text"].to_pylist()))
    )
    leave_one_out_scores = toxicity.leave_one_out_scores(model, sample)
    assert sorted(calibration_scores) == pytest.approx(
        sorted([*leave_one_out_scores, *model.score(unsampled_texts).to_pylist()])
    )


def test_rare_words_leak_label_into_in_sample_score_but_not_leave_one_out_score():
    texts = [
        "quince medlar sloe " * 15,
        *(
            make_random_text(i, 45, 300) if i % 4 else make_toxic_text(i)
            for i in range(1, 200)
        ),
    ]
    sample = make_training_sample(texts, [int(i % 4 == 0) for i in range(200)])
    model = replace(
        toxicity.train(sample[1:]), evidence=toxicity._SampleCounts(sample).evidence()
    )
    in_sample_scores = model.score(pa.array(texts)).to_numpy()
    leave_one_out_scores = toxicity.leave_one_out_scores(model, sample)
    assert (
        in_sample_scores[0] > 0.5 > leave_one_out_scores[0]
        and list(leave_one_out_scores[1:] >= 0.5) == sample["label"].to_pylist()[1:]
    )


def test_each_language_with_enough_labels_gets_its_own_threshold(spark, toxicity_model):
    score_specs = {
        "harsh": (0.705, 0.9, 20),
        "mild": (0.1, 0.305, 20),
        "even": (0.1, 0.9, 20),
        "scarce": (0.7, 0.9, 19),
        None: (0, 1, 20),
    }
    rows = [
        (lang, label, spec[label])
        for lang, spec in score_specs.items()
        for label in [0, 1] * spec[2]
    ]
    thresholds = toxicity.calibrate(
        frame(spark, rows, "lang string, label int, score double")
    )
    assert thresholds == {"harsh": 0.71, "mild": 0.3, "even": 0.5}

    model = replace(toxicity_model, thresholds={"lenient": 1.1})
    rows = [
        (make_toxic_text(1), "lenient"),
        (make_toxic_text(1), "other"),
        (make_toxic_text(1), None),
        (None, None),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, rows, "text string, lang string"), "toxicity"
    )
    assert [
        row.is_toxic for row in toxicity.score_toxicity(docs_df, model).collect()
    ] == [False, True, True, False, False]
    assert (
        toxicity.drop_toxic(docs_df, model).collect()
        == docs_df.where("text IS NULL OR lang = 'lenient'").collect()
    )


def numerical_gradient(loss_fn, weights: np.ndarray, index: int, step: float) -> float:
    original, losses = weights.flat[index], []
    for weights.flat[index] in (original + step, original - step, original):
        losses.append(loss_fn())
    return (losses[0] - losses[1]) / (2 * step)


def assert_gradients(gradients, layers, score_fn, labels, step, tolerance):
    def compute_log_loss():
        return -np.log(np.where(labels, score_fn(), 1 - score_fn())).mean()

    for name, gradient in gradients.items():
        index = np.abs(gradient).argmax()
        assert numerical_gradient(
            compute_log_loss, layers[name], index, step
        ) == pytest.approx(gradient.flat[index], rel=tolerance), name


def test_convolution_gradients_match_numerical_gradients(toxicity_model):
    texts = pa.array([make_toxic_text(1), make_random_text(2, 30, 300)])
    labels = np.array([0, 1])
    examples = [
        (indices, toxicity_model.evidence[indices])
        for indices in toxicity._hash_features(texts)
    ]
    gradients = toxicity.backpropagate(toxicity_model, examples, labels)[0]
    assert_gradients(
        gradients,
        toxicity_model.layers,
        lambda: toxicity_model.score(texts).to_numpy(),
        labels,
        1e-3,
        0.02,
    )


def test_attention_identifies_low_quality_passage_from_document_labels():
    def make_text(seed, bad_passage_index=None, num_passages=6):
        return " ".join(
            (
                "$$$ " * 64
                if i == bad_passage_index
                else make_random_text(seed * 9 + i, 64)
            )
            for i in range(num_passages)
        )

    texts = [make_text(i, None if i % 2 else i % 5) for i in range(100)]
    model = quality.train(make_training_sample(texts, [i % 2 for i in range(100)]))
    good_row, bad_row, long_row, *edge_case_rows = model.score(
        pa.array(
            [
                make_text(200),
                make_text(201, 4),
                make_text(202, None, 5000),
                *EDGE_CASE_TEXTS,
            ]
        )
    ).to_pylist()
    assert (
        good_row["quality_score"] > 0.9 > 0.1 > bad_row["quality_score"]
        and np.argmax(bad_row["passage_weights"]) == 4
    )
    assert len(long_row["passage_weights"]) == 5000 and sum(
        long_row["passage_weights"]
    ) == pytest.approx(1)
    assert all(
        0 <= row["quality_score"] <= 1 and row["passage_weights"] == [1]
        for row in edge_case_rows
    )

    features = quality.extract_passage_features(pa.array(texts[:4]))
    flipped_labels = np.array([1, 0, 1, 0])
    gradients = model.backpropagate(*features, flipped_labels)
    assert_gradients(
        gradients,
        model.layers,
        lambda: model.forward(*features).score,
        flipped_labels,
        1e-4,
        0.01,
    )
