"""Count greedy WordPiece tokens without materializing them.

Uses the LinMaxMatch automaton from Song et al., "Fast WordPiece Tokenization" (2021). When the vocabulary trie has no
edge for the next character, a failure link leads to the state for the suffix left after popping the longest matching
pieces. Only the number of popped pieces is stored, so there is no backtracking and no tokens are allocated.
"""

import string
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowglass.llm.arrays import to_struct_array, segment_sums
from flowglass.llm.documents import (
    chunked_arrow_udf,
    as_text_column,
    with_struct_fields,
)
from flowglass.llm.vocabulary import PieceModel, Trie
from flowglass.llm.words import split_words

CONTINUATION_PREFIX = "##"

_WORD_START, _INSIDE_WORD, _STUCK = 0, 1, -1


def read_word_pieces(path: str) -> list[str]:
    """Read a WordPiece vocabulary file with one piece per line."""
    return Path(path).read_text(encoding="utf-8").split("\n")


def to_word_pieces(model: PieceModel) -> list[str]:
    """Convert a SentencePiece vocabulary to WordPiece format.

    Pieces with a leading space are word-initial, and all others are continuations. A single character can be both.
    """
    initial_pieces = {
        piece.removeprefix(" ")
        for piece in model.ids
        if piece.startswith(" ") or len(piece) == 1
    }
    continuation_pieces = {CONTINUATION_PREFIX + piece for piece in model.ids}
    initial_pieces = {
        piece for piece in initial_pieces if not piece.startswith(CONTINUATION_PREFIX)
    }
    return sorted(
        piece
        for piece in initial_pieces | continuation_pieces
        if piece and " " not in piece
    )


def count_tokens(
    docs: DataFrame, word_pieces: Iterable[str], text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` without a shuffle. All are 0 for a null or empty text.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is a separate word. Tokenization is greedy
    longest-match-first from the left, with ``##`` marking continuation pieces. A word that cannot be tokenized counts
    as one unknown token. Matching is case-sensitive, and word length is unlimited.
    """
    count_udf = chunked_arrow_udf(
        WordPieceCounter(word_pieces).count_texts,
        "n_words long, n_tokens long, n_unknown long",
    )
    return with_struct_fields(docs, count_udf(as_text_column(text_col)))


class WordPieceCounter:
    """LinMaxMatch automaton for a vocabulary, built once and serialized to the tasks."""

    def __init__(self, word_pieces: Iterable[str]):
        trie, terminal_states = Trie(roots=2), set()
        for piece in filter(None, word_pieces):
            unprefixed = piece.removeprefix(CONTINUATION_PREFIX) or piece
            terminal_states.add(
                trie.add(
                    unprefixed, _WORD_START if unprefixed == piece else _INSIDE_WORD
                )
            )
        self.children = trie.children
        self.failures = [_STUCK] * len(trie.children)
        self.popped = [0] * len(trie.children)
        for parent, character, state in trie.edges():
            if state in terminal_states:
                self.failures[state], self.popped[state] = _INSIDE_WORD, 1
                continue
            fallback = self.failures[parent]
            popped = self.popped[parent]
            while fallback != _STUCK and character not in self.children[fallback]:
                fallback, popped = (
                    self.failures[fallback],
                    popped + self.popped[fallback],
                )
            if fallback != _STUCK:
                self.failures[state], self.popped[state] = (
                    self.children[fallback][character],
                    popped,
                )

    def count_word(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if it cannot be tokenized."""
        children = self.children
        failures = self.failures
        popped = self.popped
        state, count = _WORD_START, 0
        for character in word:
            while character not in children[state]:
                state, count = failures[state], count + popped[state]
                if state == _STUCK:
                    return 0
            state = children[state][character]
        while state not in (_INSIDE_WORD, _STUCK):
            state, count = failures[state], count + popped[state]
        return count if state == _INSIDE_WORD else 0

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Run each distinct word through the automaton once and sum the counts per text."""
        words = split_words(texts, alone=string.punctuation.encode())
        codes, distinct_words = words.encode()
        piece_counts = np.fromiter(
            map(self.count_word, distinct_words.view(pa.string()).to_pylist()), np.int64
        )[codes]
        unknown_counts = segment_sums(piece_counts == 0, words.bounds)
        return to_struct_array(
            n_words=words.counts,
            n_tokens=segment_sums(piece_counts, words.bounds) + unknown_counts,
            n_unknown=unknown_counts,
        )
