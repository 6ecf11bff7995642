"""Build the shingle set and prefix of each distinct text for a prefix-filtered similarity join.

Shingles are globally ordered by ascending frequency. If at most ``d`` of a set's shingles can be missing from a
matching set, their first ``c`` shared shingles are among its first ``d + c``: its *prefix*. Shingles unique to one
text sort first and match nothing, so most texts are pruned before any pairwise comparison.

Shingle counts are exact. Texts are hash-partitioned into groups by fingerprint. Each group sends one partial count per
shingle to that shingle's bucket and receives the global count if it exceeds one, so a very common shingle costs one
record per group. For counting, a shingle hash is truncated to a *token*: its bucket plus 32 more bits. Token collisions
only overestimate frequencies, which may add a candidate but cannot cause a false negative.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowglass.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from flowglass.llm.documents import materialize_to_parquet
from flowglass.llm.packing import PACKED, build_records, plan_buckets, unpack_records
from flowglass.llm.words import chunk_slices, rolling_hashes, split_words

SUBSET_SIZE = 2
# The prefix length and the required prefix overlap both grow by one for every this many shingles in a set.
SHINGLES_PER_EXTRA_MATCH = 50

_COUNT_DTYPE = np.dtype(
    [("bucket", "u4"), ("rest", "u4"), ("count", "u4"), ("group", "u4")]
)
_TOTAL_DTYPE = np.dtype([("bucket", "u4"), ("token", "i8"), ("total", "i8")])
_SETS_SCHEMA = """text_key binary, set_id long, size long, unique long, matches_needed long, subset_source long,
    prefix array<long>, frequencies array<long>, shingles array<long>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria for two texts: words per shingle and the minimum Jaccard similarity as an exact fraction."""

    shingle_words: int
    threshold: Fraction

    def least_overlap(self, size):
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, size):
        """Return the maximum size of a set that can match a set of this size."""
        return size * self.threshold.denominator // self.threshold.numerator

    def links(self, overlap, size, other_size):
        """Check whether sets with this overlap and these sizes meet the threshold. Accepts scalars or arrays."""
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )


def shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize one row per distinct ``text_key`` with its ``set_id``, set ``size`` and ``unique`` shingle count.

    Candidate sets also include their ``shingles``, the ``prefix`` tokens shared with other texts, and those tokens'
    ``frequencies``; these arrays are empty for pruned sets. A matching set shares ``matches_needed`` prefix tokens,
    and ``SUBSET_SIZE`` of the first ``subset_source`` tokens unless the total overlap is smaller.
    """
    buckets = plan_buckets(texts)
    groups = texts.select("text_key", "text").mapInArrow(
        _drop_local_duplicates, "text_key binary, text string"
    )
    groups = groups.select(
        F.pmod(F.xxhash64("text_key"), F.lit(buckets.count)).alias("group"),
        "text_key",
        "text",
    )
    groups = groups.repartition("group").groupBy("group")

    def emit_counts(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        group = key[0].as_py()
        tokens = _shingles_to_tokens(
            _hash_shingles(
                _deduplicate_by_text_key(rows)["text"], similarity.shingle_words
            )[0],
            buckets.count,
        )
        tokens.sort()
        offsets = run_offsets(tokens)
        tokens = tokens[offsets[:-1]]
        counts = build_records(
            _COUNT_DTYPE,
            bucket=tokens >> 32,
            rest=tokens,
            count=np.diff(offsets),
            group=group,
        )
        return buckets.pack(counts, group)

    def merge_counts(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        counts = unpack_records(rows, _COUNT_DTYPE)
        counts = counts.take(np.argsort(counts["rest"]))
        offsets = run_offsets(counts["rest"])
        totals = np.repeat(segment_sums(counts["count"], offsets), np.diff(offsets))
        counts = counts.compress(totals > 1)
        totals = totals[totals > 1]
        tokens = bucket << 32 | counts["rest"].astype(np.int64)
        return buckets.pack(
            build_records(
                _TOTAL_DTYPE, bucket=counts["group"], token=tokens, total=totals
            ),
            bucket,
        )

    def build_sets(
        key: tuple[pa.Scalar, ...], rows: pa.Table, packed_totals: pa.Table
    ) -> pa.Table:
        return _describe_sets(
            key[0].as_py(),
            _deduplicate_by_text_key(rows),
            unpack_records(packed_totals, _TOTAL_DTYPE),
            similarity,
            buckets.count,
        )

    totals = buckets.group(
        groups.applyInArrow(emit_counts, PACKED), _COUNT_DTYPE
    ).applyInArrow(merge_counts, PACKED)
    return materialize_to_parquet(
        groups.cogroup(buckets.group(totals, _TOTAL_DTYPE)).applyInArrow(
            build_sets, _SETS_SCHEMA
        ),
        "shingle-sets",
    )


def _deduplicate_by_text_key(rows: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per ``text_key``, sorted by key."""
    keys = pa.table(rows)["text_key"].combine_chunks()
    return (
        pa.table(rows)
        .take(pc.index_in(keys.unique().sort(), keys))
        .combine_chunks()
        .to_batches()[0]
    )


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate within each batch and against the previous one, so a task emits a very common text only once."""
    previous_keys = pa.array([], pa.binary())
    for batch in map(_deduplicate_by_text_key, batches):
        yield batch.filter(pc.invert(pc.is_in(batch["text_key"], previous_keys)))
        previous_keys = batch["text_key"]


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes and their offsets. A short text forms a single shingle."""
    hash_sets = []
    for chunk in chunk_slices(texts):
        words = split_words(texts[chunk], lower=True)
        widths = words.counts.clip(max=width)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        hashes = rolling_hashes(
            words.hashes(),
            concat_ranges(words.bounds[:-1], counts),
            np.repeat(widths, counts),
        )
        for text_hashes in np.split(
            hashes.view(np.int64), lengths_to_offsets(counts)[1:-1]
        ):
            text_hashes.sort()
            hash_sets.append(text_hashes[run_start_mask(text_hashes)])
    return np.concatenate(hash_sets), lengths_to_offsets(
        [len(text_hashes) for text_hashes in hash_sets]
    )


def _shingles_to_tokens(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    return (shingles >> 32) % num_buckets << 32 | shingles & 0xFFFFFFFF


def _describe_sets(
    group: int,
    rows: pa.RecordBatch,
    totals: np.ndarray,
    similarity: SimilarityConfig,
    num_buckets: int,
) -> pa.Table:
    shingles, offsets = _hash_shingles(rows["text"], similarity.shingle_words)
    tokens = _shingles_to_tokens(shingles, num_buckets)
    sizes = np.diff(offsets)
    total_indices = pc.index_in(tokens, pa.array(totals["token"].copy())).fill_null(
        len(totals)
    )
    frequencies = np.append(totals["total"], 1)[total_indices.to_numpy()]
    unique_counts = segment_sums(frequencies == 1, offsets)

    min_overlap = similarity.least_overlap(sizes)
    slack = sizes - min_overlap - unique_counts
    is_candidate = (slack >= 0) & (sizes > 0)
    max_matches = (
        SUBSET_SIZE + similarity.largest_partner(sizes) // SHINGLES_PER_EXTRA_MATCH
    )
    prefix_lengths = (
        np.minimum(slack + max_matches, sizes - unique_counts) * is_candidate
    )
    prefix_indices = np.empty(prefix_lengths.sum(), np.int64)
    prefix_offsets = lengths_to_offsets(prefix_lengths)
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(*offsets[row : row + 2])
        rarest_first = row_slice.start + np.lexsort(
            (tokens[row_slice], frequencies[row_slice])
        )
        prefix_indices[slice(*prefix_offsets[row : row + 2])] = rarest_first[
            unique_counts[row] :
        ][: prefix_lengths[row]]
    return pa.table(
        {
            "text_key": rows["text_key"],
            "set_id": group << 32 | np.arange(len(rows)),
            "size": sizes,
            "unique": unique_counts,
            "matches_needed": np.minimum(
                min_overlap, SUBSET_SIZE + sizes // SHINGLES_PER_EXTRA_MATCH
            ),
            "subset_source": np.minimum(slack + SUBSET_SIZE, prefix_lengths)
            * is_candidate,
            "prefix": to_list_array(tokens[prefix_indices], prefix_offsets),
            "frequencies": to_list_array(frequencies[prefix_indices], prefix_offsets),
            "shingles": to_list_array(
                shingles[np.repeat(is_candidate, sizes)],
                lengths_to_offsets(sizes * is_candidate),
            ),
        }
    )
