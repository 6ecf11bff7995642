"""Vectorized word tokenization and hashing over UTF-8 bytes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowglass.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    slices_by_weight,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Processing a chunk takes about twenty times its size in memory.
CHUNK_BYTES = 1024**2
# Number of chunks to combine when larger batches produce fewer rows to store or shuffle.
WIDE_CHUNKS = 4
ROLLING_BASE = 0x9E3779B97F4A7C15

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def chunk_slices(values: pa.Array, chunks_per_slice: int = 1) -> Iterator[slice]:
    """Yield slices of whole texts or lists, each with a total length of at most ``chunks_per_slice`` chunks."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slices_by_weight(
        length_fn(values).fill_null(0).to_numpy() + 1, chunks_per_slice * CHUNK_BYTES
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and offsets; the inverse of :func:`to_utf8_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Word spans for a batch: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and a binary array of distinct words."""
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes, reading eight bytes at a time."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = (self.ends - self.starts).clip(max=prefix_bytes)
        hashes = splitmix64(
            blocks[self.starts] & _LOW_BYTES[lengths.clip(max=8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        word_indices = np.repeat(long_words, tail_counts)
        tail_blocks = (
            blocks[self.starts[word_indices] + tail_offsets]
            & _LOW_BYTES[(lengths[word_indices] - tail_offsets).clip(max=8)]
        )
        hashes[long_words] += np.add.reduceat(
            splitmix64(tail_blocks ^ splitmix64(tail_offsets)),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return splitmix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``width`` words within a text, and the count per text."""
        counts = (self.counts - width + 1).clip(min=0)
        return concat_ranges(self.bounds[:-1], counts), counts


def split_words(
    texts: pa.Array,
    separators: bytes = WHITESPACE,
    lower: bool = False,
    alone: bytes = b"",
) -> TokenizedTexts:
    """Split texts on ASCII ``separators``. ``lower`` lowercases A-Z; each byte in ``alone`` becomes its own word."""
    data, offsets = to_utf8_buffer(texts)
    is_word_byte = ~_byte_mask(data, separators)
    is_joinable = ~_byte_mask(data, separators + alone) if alone else is_word_byte
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(is_joinable[1:] & is_joinable[:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
    return TokenizedTexts(
        data.lower() if lower else data, starts, ends, np.searchsorted(starts, offsets)
    )


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths, base: int = ROLLING_BASE
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each word window: the sum of word hash times base^position, modulo 2^64.

    Each hash is the difference of two prefix sums, so it takes constant time for any width. ``base`` must be odd.
    """
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), pow(base, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return splitmix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )
