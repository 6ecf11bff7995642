"""Test encoding and token counting against the sentencepiece and tokenizers libraries."""

import string
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from flowglass.llm import queries
from flowglass.llm.piece_encoding import Encoder, decode, encode, encode_and_verify
from flowglass.llm.token_counts import (
    WordPieceCounter,
    count_tokens,
    read_word_pieces,
    to_word_pieces,
)
from flowglass.llm.vocabulary import (
    SPACE_MARKER,
    PieceModel,
    default_model_path,
    load_piece_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    split_on_whitespace,
    with_conflicting_columns,
)

TEXT_STRATEGY = st.text(st.characters(codec="utf-8", exclude_characters=SPACE_MARKER))


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def package():
    return sentencepiece.SentencePieceProcessor(model_file=default_model_path())


def test_sample_documents_match_sentencepiece_ids_and_round_trip(
    spark, data_dir, sample_documents, package
):
    rows = queries.sentencepiece_round_trip(spark, data_dir).orderBy("doc_id").collect()
    assert [row.piece_ids for row in rows] == package.encode(
        list(sample_documents.text)
    )
    assert all(row.round_trip and row.n_pieces == len(row.piece_ids) for row in rows)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("ate =-*\n.é梦😀1") | TEXT_STRATEGY, min_size=1))
def test_encoder_matches_sentencepiece_on_arbitrary_text(encoder, package, texts):
    assert encoder.encode_texts(pa.array(texts)).to_pylist() == package.encode(texts)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("ab", max_size=10),
)
def test_unigram_model_selects_highest_scoring_segmentation(multi_char_scores, text):
    scores = {"a": -3, "b": -4} | multi_char_scores

    def best_score(suffix):
        return max(
            (
                scores[piece] + best_score(suffix[len(piece) :])
                for piece in scores
                if suffix.startswith(piece)
            ),
            default=0,
        )

    unigram = PieceModel(
        {piece: piece_id for piece_id, piece in enumerate(scores)},
        list(scores.values()),
        [],
        False,
        False,
    )
    pieces = [list(scores)[piece_id] for piece_id in Encoder(unigram).segment(text)]
    assert "".join(pieces) == text and sum(map(scores.get, pieces)) == best_score(text)


def test_edge_case_and_very_long_texts_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s></s><unk><0x41>",
        "ab" * 100_000,
        " " * 5000,
        "word " * 1_000_000,
    ]
    docs = with_conflicting_columns(
        frame(spark, [(1, text) for text in texts]), "piece_ids", "round_trip"
    )
    rows = (
        encode_and_verify(docs, model)
        .selectExpr("round_trip", "n_pieces", "piece_ids IS NULL")
        .collect()
    )
    assert len(rows) == len(texts) and all(row.round_trip for row in rows)
    assert rows[:2] == [(True, 0, True), (True, 0, False)]
    assert decode(encode(docs, model), model).filter("NOT decoded <=> text").isEmpty()


def test_decode_skips_special_and_invalid_ids_and_replaces_malformed_utf8(spark, model):
    id_lists = [
        [1, model.ids[" the"], None, -5, 10**6, 0, 2],
        [model.byte_ids[0xC3]],
        [],
        None,
    ]
    decoded_df = decode(
        frame(spark, [(ids,) for ids in id_lists], "piece_ids array<int>"), model
    )
    assert [row.decoded for row in decoded_df.collect()] == ["the", "\ufffd", "", None]


def test_rejects_lossy_model(tmp_path):
    remove_extra_whitespace_spec = b"\x1a\x02\x20\x01"
    (tmp_path / "lossy.model").write_bytes(
        Path(default_model_path()).read_bytes() + remove_extra_whitespace_spec
    )
    with pytest.raises(ValueError, match="not a lossless"):
        load_piece_model(str(tmp_path / "lossy.model"))


def make_wordpiece(pieces) -> WordPiece:
    vocab = {piece: piece_id for piece_id, piece in enumerate(["[UNK]", *pieces])}
    return WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=10**6)


def test_token_counts_match_wordpiece_on_sample_documents(
    spark, data_dir, sample_documents, model
):
    tokenizer = make_wordpiece(to_word_pieces(model))
    punctuation_padding = {ord(char): f" {char} " for char in string.punctuation}
    expected = []
    for doc_id, text in sample_documents.text.items():
        words = split_on_whitespace(text.translate(punctuation_padding))
        ids = [token.id for word in words for token in tokenizer.tokenize(word)]
        expected.append((doc_id, len(words), len(ids), ids.count(0)))
    assert sorted(queries.token_counts(spark, data_dir).collect()) == expected


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.sets(st.from_regex(r"(##)?[abc]{1,4}", fullmatch=True), max_size=25),
    st.text("abc", min_size=1, max_size=9),
)
def test_wordpiece_counter_matches_greedy_tokenizer_for_any_vocabulary(pieces, word):
    assert WordPieceCounter(pieces).count_word(word) == sum(
        token.id > 0 for token in make_wordpiece(pieces).tokenize(word)
    )


def test_unsegmentable_word_counts_as_one_unknown_token(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##do\n##done\n##s\n,\na\n##a\n")
    texts = [None, "", "undones,undo", "undon do", "a" * 1_000_000]
    docs = with_conflicting_columns(
        frame(spark, [(None, text) for text in texts]), "n_tokens"
    )
    counts_df = count_tokens(
        docs, read_word_pieces(str(tmp_path / "vocab.txt"))
    ).select("n_words", "n_tokens", "n_unknown")
    assert counts_df.collect() == [
        (0, 0, 0),
        (0, 0, 0),
        (3, 6, 0),
        (2, 2, 2),
        (1, 1_000_000, 0),
    ]
