"""Remove substrings that already occur in an earlier document.

Each fixed-size sliding window of words gets a Rabin-Karp hash. Spark shuffles equal hashes together, and a window is
marked as a repeat in every document except the one with the smallest id. Repeats are merged into maximal intervals.

A second, independent hash assigns each window to a bucket. Two different windows therefore collide only if they share
both the bucket and the 64-bit hash, which affects about one window in 10^13 regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowglass.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    run_start_mask,
    flatten,
    merge_intervals,
    splitmix64,
    parent_indices,
    run_offsets,
    segment_sums,
)
from flowglass.llm.documents import (
    chunked_arrow_udf,
    as_id_column,
    select_keyed_texts,
    materialize_to_parquet,
    as_text_column,
    temp_column_name,
    with_struct_fields,
)
from flowglass.llm.packing import (
    PACKED,
    BucketLayout,
    build_records,
    plan_buckets,
    unpack_records,
)
from flowglass.llm.words import (
    WIDE_CHUNKS,
    to_binary_array,
    chunk_slices,
    rolling_hashes,
    split_words,
    to_utf8_buffer,
)
from flowglass.session import temporary_settings

WINDOW_WORDS = 13

_BUCKET_HASH_BASE = 0xD1342543DE82EF95
_WINDOW_DTYPE = np.dtype(
    [("bucket", "u4"), ("hash", "i8"), ("doc_id", "i8"), ("is_repeat", "?")]
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, the ``removed`` intervals (zero-based word indices, end exclusive) and
    ``kept_text``, which preserves the spacing of the remaining words. Words are split on ASCII whitespace and compared
    without normalization. Duplicates are detected on the original input, not on the text left after removal.

    Texts shorter than the window are unchanged, and null texts become empty. Repeats within a document or between
    rows with the same id are kept. Rows with a null id are not deduplicated and cause no removals in other rows.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    key_col = temp_column_name()
    hashes_col = temp_column_name()
    repeats = repeated_windows(docs, window, id_col, text_col).toDF(key_col, hashes_col)
    # Distribute rows with a null id by text hash to avoid skewing them into one partition.
    join_key = F.coalesce(as_id_column(id_col), F.xxhash64(as_text_column(text_col)))
    joined = docs.join(
        repeats, (join_key == F.col(key_col)) & as_id_column(id_col).isNotNull(), "left"
    )
    output_schema = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"
    dedup_udf = chunked_arrow_udf(
        partial(_remove_repeated_windows, window), output_schema
    )
    return with_struct_fields(
        joined, dedup_udf(as_text_column(text_col), hashes_col)
    ).drop(key_col, hashes_col)


def repeated_windows(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each ``doc_id`` with repeats and the ``hashes`` of its windows that also occur under a smaller id.

    The result is materialized and the window shuffle files are cleaned up, so the shuffle neither uses disk space
    during the join with the texts nor needs recomputing if an executor is lost during that join.
    """
    texts = (
        select_keyed_texts(docs, id_col, text_col)
        .select("doc_id", "text")
        .filter("doc_id IS NOT NULL")
    )
    buckets = plan_buckets(texts)
    # Sort for determinism: a retried task must form the same chunks to emit the same records.
    packed = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_partition_windows, window, buckets), PACKED
    )

    def emit_repeats(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        repeats = _find_repeats(unpack_records(rows, _WINDOW_DTYPE))
        repeats["bucket"] = splitmix64(repeats["doc_id"]) % buckets.count
        return buckets.pack(repeats, key[0].as_py())

    packed_repeats = buckets.group(packed, _WINDOW_DTYPE).applyInArrow(
        emit_repeats, PACKED
    )
    repeats_by_doc = buckets.group(packed_repeats, _WINDOW_DTYPE).applyInArrow(
        _group_repeats_by_document, "doc_id long, hashes array<long>"
    )
    with temporary_settings(
        docs.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize_to_parquet(repeats_by_doc, "repeated-windows")


def _flag_first_and_repeated(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first record of each (hash, id) pair and for records whose hash has a smaller id."""
    order = np.argsort(hashes)
    counts = np.diff(run_offsets(hashes[order]))
    duplicate_indices = order[np.repeat(counts > 1, counts)]
    duplicate_indices = duplicate_indices[
        np.lexsort((doc_ids[duplicate_indices], hashes[duplicate_indices]))
    ]
    sorted_ids = doc_ids[duplicate_indices]
    offsets = run_offsets(hashes[duplicate_indices])
    is_distinct = np.ones(len(hashes), bool)
    is_repeat = np.zeros(len(hashes), bool)
    is_distinct[duplicate_indices] = run_start_mask(
        hashes[duplicate_indices], sorted_ids
    )
    is_repeat[duplicate_indices] = sorted_ids > np.repeat(
        sorted_ids[offsets[:-1]], np.diff(offsets)
    )
    return is_distinct, is_repeat


def _partition_windows(
    window: int, buckets: BucketLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each window's lowest-id occurrence in a chunk to that window's bucket.

    Occurrences in other documents are known repeats and are bucketed by document id. This avoids skew: a passage
    found in a third of all documents adds one record per chunk to its buckets, not one per document.
    """
    for batch in batches:
        for chunk in chunk_slices(batch["text"], WIDE_CHUNKS):
            words = split_words(batch["text"][chunk])
            ids = batch["doc_id"][chunk].to_numpy()
            word_hashes, (window_starts, counts) = words.hashes(), words.windows(window)
            hashes = rolling_hashes(word_hashes, window_starts, window).view(np.int64)
            doc_ids = np.repeat(ids, counts)
            is_distinct, is_repeat = _flag_first_and_repeated(hashes, doc_ids)
            bucket_ids = np.where(
                is_repeat,
                splitmix64(doc_ids),
                rolling_hashes(word_hashes, window_starts, window, _BUCKET_HASH_BASE),
            )
            bucket_ids %= buckets.count
            records = build_records(
                _WINDOW_DTYPE,
                bucket=bucket_ids,
                hash=hashes,
                doc_id=doc_ids,
                is_repeat=is_repeat,
            )
            yield from buckets.pack(
                records.compress(is_distinct), int(splitmix64(ids)[0])
            ).to_batches()


def _find_repeats(records: np.ndarray) -> np.ndarray:
    is_pending = ~records["is_repeat"]
    records["is_repeat"][is_pending] = _flag_first_and_repeated(
        records["hash"][is_pending], records["doc_id"][is_pending]
    )[1]
    repeats = records.compress(records["is_repeat"])
    return repeats.take(np.argsort(repeats["doc_id"]))


def _group_repeats_by_document(rows: pa.Table) -> pa.Table:
    repeats = unpack_records(rows, _WINDOW_DTYPE)
    repeats = repeats.take(np.lexsort((repeats["hash"], repeats["doc_id"])))
    repeats = repeats.compress(run_start_mask(repeats["doc_id"], repeats["hash"]))
    offsets = run_offsets(repeats["doc_id"])
    return pa.table(
        {
            "doc_id": repeats["doc_id"][offsets[:-1]],
            "hashes": to_list_array(repeats["hash"].copy(), offsets),
        }
    )


def _remove_repeated_windows(
    window: int, texts: pa.Array, repeated: pa.Array
) -> pa.Array:
    """Locate the repeated windows in each text, merge them into intervals and remove those byte ranges."""
    words = split_words(texts)
    text_offsets = to_utf8_buffer(texts)[1]
    window_starts, counts = words.windows(window)
    hashes = rolling_hashes(words.hashes(), window_starts, window).view(np.int64)
    window_offsets = lengths_to_offsets(counts)
    repeated_hashes, repeated_offsets = flatten(repeated)
    is_repeat = np.zeros(len(hashes), bool)
    for row in np.flatnonzero(np.diff(repeated_offsets)):
        row_slice = slice(*window_offsets[row : row + 2])
        is_repeat[row_slice] = np.isin(
            hashes[row_slice], repeated_hashes[slice(*repeated_offsets[row : row + 2])]
        )
    rows, starts, ends = merge_intervals(
        parent_indices(counts)[is_repeat],
        window_starts[is_repeat],
        window_starts[is_repeat] + window,
    )
    interval_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    # Remove each interval's trailing whitespace as well.
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_offsets[rows + 1]
    )
    kept_bytes = b"".join(
        words.data[start:end]
        for start, end in zip([0, *byte_ends], [*byte_starts, len(words.data)])
    )
    return to_struct_array(
        n_words=words.counts,
        n_removed=segment_sums(ends - starts, interval_offsets),
        removed=to_list_array(
            to_struct_array(
                start=starts - words.bounds[rows], end=ends - words.bounds[rows]
            ),
            interval_offsets,
        ),
        kept_text=to_binary_array(
            kept_bytes,
            text_offsets
            - lengths_to_offsets(byte_ends - byte_starts)[interval_offsets],
        ).view(pa.string()),
    )
