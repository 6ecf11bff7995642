"""Encode text to SentencePiece ids and decode ids back to text. Neither operation requires a shuffle.

An Aho-Corasick automaton built from the pieces scans each text once. At each position, its output links list every
piece ending there, and each match relaxes the best score for that position, as in the Viterbi algorithm.

This is sufficient for unigram models. BPE scores are merge ranks, so maximizing their sum does not reproduce the merge
result. For BPE, a piece may follow another only if applying the merges to their concatenation yields exactly those two
pieces. One lattice path meets this constraint, and it has the ids a language model using this tokenizer was trained on.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowglass.functions.wide import quoted
from flowglass.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    flatten,
    concat_ranges,
)
from flowglass.llm.documents import (
    chunked_arrow_udf,
    as_text_column,
    with_struct_fields,
)
from flowglass.llm.vocabulary import PieceModel, Trie
from flowglass.llm.words import TokenizedTexts, to_binary_array, to_utf8_buffer

# Per-task size limit for each of two caches: ids of short text fragments, and piece-pair compatibility.
CACHE_ENTRIES = 170_000
_MAX_CACHED_BYTES = 32
_NO_PIECE = -1


def encode(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    output_col: str = "piece_ids",
) -> DataFrame:
    """Add a column of piece ids. Empty text yields an empty array and null text yields null.

    Out-of-vocabulary characters fall back to byte pieces. So does U+2581, which SentencePiece itself treats as a space;
    this makes :func:`decode` lossless for any text. Control piece names in the input are encoded as ordinary text.
    """
    ids = chunked_arrow_udf(Encoder(model).encode_texts, "array<int>")(
        as_text_column(text_col)
    )
    return docs.withColumn(output_col, _propagate_null(text_col, ids))


def decode(
    docs: DataFrame,
    model: PieceModel,
    ids_col: str = "piece_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each id array. A null array yields null.

    Null, control and unknown ids are skipped. Byte pieces that form invalid UTF-8 decode to U+FFFD.
    """
    decode_udf = chunked_arrow_udf(Decoder(model).decode_lists, "binary")
    text = F.make_valid_utf8(decode_udf(F.col(quoted(ids_col))).cast("string"))
    return docs.withColumn(output_col, _propagate_null(ids_col, text))


def encode_and_verify(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add ``piece_ids`` (see :func:`encode`), ``n_pieces`` and ``round_trip`` (whether the ids decode to the input).

    Encoding and decoding share one Python worker, whereas chaining :func:`encode` and :func:`decode` uses two per core.
    """
    encoder, decoder = Encoder(model), Decoder(model)

    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        ids = encoder.encode_texts(texts)
        matches_input = pc.equal(
            decoder.decode_lists(ids), texts.fill_null("").cast(pa.binary())
        )
        return to_struct_array(
            piece_ids=ids,
            n_pieces=ids.value_lengths().cast(pa.int64()),
            round_trip=matches_input,
        )

    result = chunked_arrow_udf(
        encode_and_verify_batch,
        "piece_ids array<int>, n_pieces long, round_trip boolean",
    )(as_text_column(text_col))
    return with_struct_fields(docs, result).withColumn(
        "piece_ids", _propagate_null(text_col, F.col("piece_ids"))
    )


def _propagate_null(source_col: str, value: Column) -> Column:
    return F.when(F.col(quoted(source_col)).isNotNull(), value)


class Decoder:
    """Id-to-bytes lookup table for a model, with an extra empty entry for out-of-range ids."""

    def __init__(self, model: PieceModel):
        piece_bytes = [b""] * (len(model.scores) + 1)
        for piece, piece_id in model.ids.items():
            piece_bytes[piece_id] = piece.encode()
        for byte, piece_id in enumerate(model.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self.spellings = pa.array(piece_bytes)
        self.drops_space = model.adds_space

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes."""
        empty_id = len(self.spellings) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        data, offsets = to_utf8_buffer(
            self.spellings.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
        )
        texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        if not self.drops_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )


class Encoder:
    """Aho-Corasick encoder for a model, built once and serialized to the tasks."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.pieces = {piece_id: piece for piece, piece_id in model.ids.items()}
        self.scores = {
            piece: model.scores[piece_id] for piece, piece_id in model.ids.items()
        }
        trie = Trie()
        piece_id_by_state = {
            trie.add(piece): piece_id for piece, piece_id in model.ids.items()
        }
        self.children = trie.children
        self.failures = [0] * len(trie.children)
        # Each state has a linked list (id, length, score, next) of the pieces ending there, longest first.
        self.outputs: list[tuple | None] = [None] * len(trie.children)
        for parent, character, state in trie.edges():
            self.failures[state] = (
                self._step(self.failures[parent], character) if parent else 0
            )
            suffix_output, piece_id = self.outputs[
                self.failures[state]
            ], piece_id_by_state.get(state)
            state_output = piece_id is not None and (
                piece_id,
                len(self.pieces[piece_id]),
                model.scores[piece_id],
                suffix_output,
            )
            self.outputs[state] = state_output or suffix_output
        self.unknown_score = min(self.scores.values()) - 10

        # Two bytes that are never adjacent within a piece or a UTF-8 character are a guaranteed piece boundary.
        self.is_boundary = np.ones((256, 256), bool)
        self.is_boundary[:, 0x80:0xC0] = False
        for pair in {pair for piece in model.ids for pair in pairwise(piece.encode())}:
            self.is_boundary[pair] = False
        self._known_stretches: dict[bytes, tuple[int, ...]] = {}
        self._known_pairs: dict[int, bool] = {}
        self._known_merges: dict[int, list[tuple[str, str, float]]] = {}

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Split the texts at guaranteed piece boundaries and encode each distinct fragment once."""
        if self.model.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = to_utf8_buffer(texts)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self.is_boundary.ravel()[
            np.ndarray(max(len(data) - 1, 0), ">u2", data + bytes(2), strides=(1,))
        ]
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        fragments = TokenizedTexts(
            data,
            split_points[:-1],
            split_points[1:],
            np.searchsorted(split_points, offsets),
        )
        codes, distinct = fragments.encode()
        ids, bounds = flatten(
            pa.array(
                map(self._cached_segment, distinct.to_pylist()), pa.list_(pa.int32())
            )
        )
        lengths = np.diff(bounds)[codes]
        return to_list_array(
            ids[concat_ranges(bounds[codes], lengths)],
            lengths_to_offsets(lengths)[fragments.bounds],
        )

    def _cached_segment(self, fragment: bytes) -> tuple[int, ...]:
        ids = self._known_stretches.get(fragment)
        if ids is None:
            ids = self.segment(fragment.decode())
            if (
                len(fragment) <= _MAX_CACHED_BYTES
                and len(self._known_stretches) < CACHE_ENTRIES
            ):
                self._known_stretches[fragment] = ids
        return ids

    def _step(self, state: int, character: str) -> int:
        while state and character not in self.children[state]:
            state = self.failures[state]
        return self.children[state].get(character, 0)

    def segment(self, text: str) -> tuple[int, ...]:
        """Return the piece ids on the best lattice path, in time linear in the text length."""
        ids = self.model.ids
        is_bpe = self.model.is_bpe
        children = self.children
        outputs = self.outputs
        path_scores = [0.0]
        last_ids = [_NO_PIECE]
        state = 0
        neg_inf = -math.inf
        for character in text:
            state = children[state].get(character) or self._step(
                self.failures[state], character
            )
            best_score = (
                neg_inf if character in ids else path_scores[-1] + self.unknown_score
            )
            best_id = _NO_PIECE
            output = outputs[state]
            while output:
                piece_id, length, score, output = output
                score += path_scores[-length]
                # With BPE exactly one piece is valid here, so stop at the first match. A single character needs no check.
                if score > best_score and (
                    not is_bpe
                    or length == 1
                    or self._may_follow(last_ids[-length], piece_id)
                ):
                    best_score, best_id = score, piece_id
                    if is_bpe:
                        break
            path_scores.append(best_score)
            last_ids.append(best_id)

        reversed_ids, end = [], len(text)
        while end:
            if last_ids[end] == _NO_PIECE:
                reversed_ids.extend(
                    self.model.byte_ids[byte]
                    for byte in reversed(text[end - 1].encode())
                )
                end -= 1
            else:
                reversed_ids.append(last_ids[end])
                end -= len(self.pieces[last_ids[end]])
        return tuple(reversed(reversed_ids))

    def _may_follow(self, left_id: int, right_id: int) -> bool:
        is_compatible = self._known_pairs.get(cache_key := left_id << 24 | right_id)
        if is_compatible is None:
            is_compatible = self._stay_apart(left_id, right_id)
            if len(self._known_pairs) < CACHE_ENTRIES:
                self._known_pairs[cache_key] = is_compatible
        return is_compatible

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Replay the merges of two adjacent pieces and check that no cross-boundary merge takes priority."""
        right_merges = self._merges(right_id)
        if right_merges[-1][0] != self.pieces[right_id]:
            return False
        if left_id == _NO_PIECE:
            return True
        left_merges = self._merges(left_id)
        left_step = 0
        right_step = 0
        neg_inf = -math.inf
        while True:
            (_, left_symbol, left_score), (right_symbol, _, right_score) = (
                left_merges[left_step],
                right_merges[right_step],
            )
            cross_score = self.scores.get(left_symbol + right_symbol, neg_inf)
            if cross_score > left_score and cross_score >= right_score:
                return False
            if left_score == right_score == neg_inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _merges(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return a piece's BPE merge steps as (first symbol, last symbol, next merge score) tuples."""
        if piece_id not in self._known_merges:
            symbols, steps = list(self.pieces[piece_id]), []
            while not steps or steps[-1][2] > -math.inf:
                scores = [
                    *(
                        self.scores.get(left + right, -math.inf)
                        for left, right in pairwise(symbols)
                    ),
                    -math.inf,
                ]
                steps.append((symbols[0], symbols[-1], max(scores)))
                merge_idx = scores.index(max(scores))
                symbols[merge_idx : merge_idx + 2] = [
                    "".join(symbols[merge_idx : merge_idx + 2])
                ]
            self._known_merges[piece_id] = steps
        return self._known_merges[piece_id]
