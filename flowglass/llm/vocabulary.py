"""Load a pretrained tokenizer's vocabulary and index its pieces in a trie."""

import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# Field numbers and enum values in the SentencePiece model protobuf.
_TRAINER_SPEC = 2
_MODEL_TYPE = 3
_UNIGRAM = 1
_BPE = 2
_SPACE_AS_SUFFIX = 24
_NORMALIZER_SPEC = 3
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model. ``ids`` maps text pieces (with plain spaces) to IDs; ``byte_ids`` holds each byte's ID."""

    ids: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    is_bpe: bool
    adds_space: bool


def default_model_path() -> str:
    """Return the path of the default SentencePiece model under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the path of a tokenizer, or set TOKENIZER_DIR to a folder with {DEFAULT_MODEL}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a lossless unigram or BPE model: one with byte fallback and no input normalization."""
    serialized = Path(path or default_model_path()).read_bytes()
    model = _parse_protobuf_fields(serialized)
    trainer, normalizer = (
        _parse_protobuf_fields(model.get(spec, b""))
        for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC)
    )
    processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    normalizes_text = normalizer.get(_CHARACTER_MAP) or normalizer.get(
        _REMOVE_EXTRA_WHITESPACES, True
    )
    is_supported_type = model_type in (_UNIGRAM, _BPE) and not trainer.get(
        _SPACE_AS_SUFFIX
    )
    if (
        normalizes_text
        or not all(map(processor.is_byte, byte_ids))
        or not is_supported_type
    ):
        raise ValueError(f"{path} is not a lossless unigram or BPE model.")
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    ]
    return PieceModel(
        ids={
            processor.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in piece_ids
        },
        scores=list(map(processor.get_score, range(len(processor)))),
        byte_ids=byte_ids,
        is_bpe=model_type == _BPE,
        adds_space=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
    )


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Return the last value of each protobuf field, to read settings that SentencePiece does not expose."""
    fields, stream = {}, iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 0x80 else byte - 0x80 + (read_varint(next(stream)) << 7)

    for byte in stream:
        field_number, wire_type = divmod(read_varint(byte), 8)
        value = {1: 8, 5: 4}.get(wire_type) or read_varint(next(stream))
        fields[field_number] = (
            bytes(next(stream) for _ in range(value)) if wire_type else value
        )
    return fields


class Trie:
    """A trie with states numbered from 0. ``children[state]`` maps each character to the next state."""

    def __init__(self, roots: int = 1):
        self.roots = roots
        self.children: list[dict[str, int]] = [{} for _ in range(roots)]

    def add(self, piece: str, root: int = 0) -> int:
        """Insert a piece under ``root`` and return its terminal state."""
        state = root
        for character in piece:
            if character not in self.children[state]:
                self.children[state][character] = len(self.children)
                self.children.append({})
            state = self.children[state][character]
        return state

    def edges(self) -> Iterator[tuple[int, str, int]]:
        """Yield ``(parent, character, child)`` for every edge in breadth-first order."""
        queue = deque(range(self.roots))
        while queue:
            parent = queue.popleft()
            for character, child in self.children[parent].items():
                queue.append(child)
                yield parent, character, child
