"""Detect benchmark contamination in a training corpus with a positional inverted index.

The index is a Parquet table with one row per ``shard`` and ``term``. A shard holds a few megabytes of whole documents,
so posting lists stay short even for the most frequent terms, and a phrase is always matched within one task.

Words are runs of ASCII alphanumeric and non-ASCII characters. Only A-Z is lowercased.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowglass.functions.wide import quoted
from flowglass.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    merge_intervals,
    parent_indices,
    slices_by_weight,
    concat_ranges,
    run_offsets,
)
from flowglass.llm.documents import (
    limit_arrow_batch_size,
    select_keyed_texts,
    filter_by_keys,
    materialize_to_parquet,
    as_text_column,
)
from flowglass.llm.words import (
    NOT_ALPHANUMERIC,
    WIDE_CHUNKS,
    to_binary_array,
    chunk_slices,
    split_words,
    to_utf8_buffer,
)
from flowglass.operators.joins import join_lookup
from flowglass.workspace import Snapshot, snapshot

WINDOW_WORDS = 10
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Approximate per-task limits: phrases matched against a shard, and candidate occurrences checked at a time.
BLOCK_PHRASES = 100_000
STEP_CANDIDATES = 250_000

# Sentinel term that precedes each document in a shard. Its index row also stores the shard's document metadata.
_BOUNDARY = ""
_DOCUMENTS = "array<struct<doc_id: long, text_key: binary, n_words: long>>"
_INDEX = (
    f"shard long, term string, frequency long, positions binary, documents {_DOCUMENTS}"
)
_MATCHES = "shard long, place long, doc_id long, text_key binary, item_id string, start long, end long"


def build_index(
    docs: DataFrame,
    path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build the inverted index without a shuffle, write it as Parquet and return the stored table.

    Writes to ``path``, which must not exist yet, or by default to the shared scratch directory. The index is reusable
    across benchmarks. Rows with no words, a null id or a duplicate id are indexed like any other document.
    """
    postings = select_keyed_texts(docs, id_col, text_col).mapInArrow(
        _build_index_shards, _INDEX
    )
    if path is None:
        return materialize_to_parquet(postings, "postings")
    postings.write.parquet(path)
    return docs.sparkSession.read.schema(_INDEX).parquet(path)


def extract_item_phrases(
    items: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each item's distinct n-grams of ``window`` words, as ``item_id`` (string) and ``terms``.

    An item shorter than the window yields a single phrase, and an item with no words yields none.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    lowercase_text = F.translate(
        as_text_column(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)
    tokenized_df = items.select(F.col(quoted(id_col)).cast("string"), words).toDF(
        "item_id", "words"
    )
    ngrams_expr = f"transform(sequence(1, greatest(size(words) - {window - 1}, 1)), first -> slice(words, first, {window}))"
    return (
        tokenized_df.where("size(words) > 0")
        .selectExpr("item_id", f"explode({ngrams_expr}) AS terms")
        .distinct()
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return phrase matches: ``doc_id``, ``item_id``, ``start`` and ``end`` (0-based word positions, end exclusive).

    Terms must appear in order, with at most ``slop`` other words between them in total. Overlapping or adjacent
    matches of the same item are merged. ``shard`` and ``place`` identify the document's entry in the index.

    If the phrases' measured size allows a broadcast, they are matched map-side. Postings are then shuffled only for
    shards that span several tasks: at most one per file split for an index written by :func:`build_index`.
    """
    phrases = snapshot(phrases.select("item_id", "terms"))
    if phrases.rows > BLOCK_PHRASES or not phrases.fits_broadcast:
        return _match_by_shuffle(index, phrases, slop)

    postings = join_lookup(
        index,
        phrases.frame.select(_explode_required_terms().alias("term")).distinct(),
        ["term"],
        "left_semi",
    )
    matches = materialize_to_parquet(
        _match_in_place(postings, phrases, slop), "matches"
    )
    split_shards = snapshot(matches.where("place IS NULL").select("shard").distinct())
    if not split_shards.rows:
        return matches
    complete_shard_matches = join_lookup(matches, split_shards, ["shard"], "left_anti")
    split_shard_postings = materialize_to_parquet(
        join_lookup(postings, split_shards, ["shard"], "left_semi"), "cut-shards"
    )
    return complete_shard_matches.unionByName(
        _match_by_shuffle(split_shard_postings, phrases, slop)
    )


def measure_contamination(
    index: DataFrame, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match) and ``items`` per indexed document.

    ``items`` holds the matching item ids, sorted lexicographically. An item with a null id counts toward ``n_hit``
    but is not listed.
    """
    covered_words_expr = """aggregate(
        sort_array(collect_set(struct(start, end))), named_struct('words', 0L, 'reach', 0L),
        (so_far, span) -> named_struct(
            'words', so_far.words + greatest(span.end - greatest(span.start, so_far.reach), 0),
            'reach', greatest(span.end, so_far.reach))
    ).words"""
    matches_by_doc = find_phrases(index, phrases, slop).groupBy("shard", "place")
    hits = matches_by_doc.agg(
        F.expr(covered_words_expr).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )
    doc_metadata = index.selectExpr(
        "shard", "posexplode(documents) AS (place, document)"
    )
    doc_metadata = doc_metadata.selectExpr(
        "shard", "bigint(place) AS place", "document.doc_id", "document.n_words"
    )
    # Hits grow with the corpus. Hint a sort-merge join so Spark does not broadcast them based on compressed file sizes.
    return doc_metadata.join(hits.hint("merge"), ["shard", "place"], "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(items, array()) AS items",
    )


def drop_contaminated(
    docs: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that match no phrase, unchanged. Each row is checked on its own text, regardless of its id."""
    matches = find_phrases(build_index(docs, None, id_col, text_col), phrases, slop)
    return filter_by_keys(
        docs,
        matches.select("doc_id", "text_key").distinct(),
        "left_anti",
        id_col,
        text_col,
    )


def _build_index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shards = (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], WIDE_CHUNKS)
    )
    for shard_id, docs in enumerate(shards, TaskContext.get().partitionId() << 32):
        words = split_words(docs["text"], NOT_ALPHANUMERIC, lower=True)
        term_ids, terms = words.encode()
        term_ids = np.insert(term_ids.astype(np.int64), words.bounds[:-1], len(terms))
        positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
        frequencies = np.bincount(term_ids)
        doc_metadata = to_struct_array(
            doc_id=docs["doc_id"], text_key=docs["text_key"], n_words=words.counts
        )
        yield pa.record_batch(
            {
                "shard": np.full(len(frequencies), shard_id),
                "term": pa.concat_arrays(
                    [terms.view(pa.string()), pa.array([_BOUNDARY])]
                ),
                "frequency": frequencies,
                "positions": to_binary_array(
                    positions, positions.itemsize * lengths_to_offsets(frequencies)
                ),
                "documents": to_list_array(
                    doc_metadata,
                    np.append(np.zeros_like(frequencies), len(doc_metadata)),
                ),
            }
        )


def _explode_required_terms() -> Column:
    """Explode a phrase into the terms whose postings it requires: its own terms plus the boundary sentinel."""
    return F.explode(F.array_union("terms", F.array(F.lit(_BOUNDARY))))


def _match_in_place(postings: DataFrame, phrases: Snapshot, slop: int) -> DataFrame:
    """Match phrases against each shard map-side, without a shuffle.

    Each shard has exactly one boundary row, so if a shard is split, at least one fragment lacks that row. Such a
    fragment emits a marker row with only ``shard`` set, which flags the shard's matches as incomplete.
    """
    limit_arrow_batch_size(postings.sparkSession)
    phrase_table = phrases.frame.where("size(terms) > 0").toArrow()
    empty_matches = to_arrow_schema(StructType.fromDDL(_MATCHES)).empty_table()

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for posting_lists in _rebatch_by_shard(batches):
            shard_ids = posting_lists["shard"].to_numpy()
            shards_with_boundary = shard_ids[
                pc.equal(posting_lists["term"], _BOUNDARY).to_numpy()
            ]
            matches = [
                _match_in_shard(
                    posting_lists.filter(shard_ids == shard_id), phrase_table, slop
                )
                for shard_id in shards_with_boundary
            ]
            split_markers = pa.table(
                {"shard": np.setdiff1d(shard_ids, shards_with_boundary)}
            )
            yield from pa.concat_tables(
                [empty_matches, *matches, split_markers], promote_options="default"
            ).to_batches()

    return postings.mapInArrow(match_partition, _MATCHES)


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables that end on shard boundaries. Each holds at most one shard plus one batch."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        last_shard_start = run_offsets(table["shard"].to_numpy())[-2]
        if last_shard_start:
            yield table[:last_shard_start]
        pending_batches = table[last_shard_start:].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _match_by_shuffle(index: DataFrame, phrases: Snapshot, slop: int) -> DataFrame:
    """Match any number of phrases, regardless of how the index is partitioned.

    Each phrase is routed only to the shards that contain its rarest term, and only its terms' postings are shuffled.
    """
    num_blocks = max(1, math.ceil(phrases.rows / BLOCK_PHRASES))
    phrase_terms = phrases.frame.withColumn(
        "block", F.pmod(F.xxhash64("terms"), F.lit(num_blocks))
    )
    phrase_terms = phrase_terms.withColumn("term", _explode_required_terms())
    postings = join_lookup(
        index, phrase_terms.select("term", "block").distinct(), ["term"]
    )

    frequencies = postings.groupBy("term", "block").agg(
        F.sum("frequency").alias("frequency")
    )
    terms_with_frequency = join_lookup(
        phrase_terms.where(F.col("term") != _BOUNDARY),
        frequencies,
        ["term", "block"],
        "left",
    )
    rarest_term = F.min(F.struct(F.zeroifnull("frequency"), "term"))["term"]
    anchor_terms = terms_with_frequency.groupBy("block", "item_id", "terms").agg(
        rarest_term.alias("term")
    )
    routed_phrases = join_lookup(index.select("shard", "term"), anchor_terms, ["term"])
    routed_phrases = routed_phrases.selectExpr(
        "shard AS to_shard", "block AS to_block", "item_id", "terms"
    )

    def match_group(posting_lists: pa.Table, phrase_table: pa.Table) -> pa.Table:
        return _match_in_shard(posting_lists, phrase_table, slop)

    cogrouped = postings.groupBy("shard", "block").cogroup(
        routed_phrases.groupBy("to_shard", "to_block")
    )
    return cogrouped.applyInArrow(match_group, _MATCHES)


class _Postings:
    """A subset of one shard's posting lists, packed into a sorted array of (term id, position) keys."""

    def __init__(self, posting_lists: pa.Table):
        self.lengths = posting_lists["frequency"].to_numpy()
        self.bounds = lengths_to_offsets(self.lengths)
        self.positions = np.frombuffer(
            to_utf8_buffer(posting_lists["positions"].combine_chunks())[0], "<u4"
        ).astype(np.int64)
        self._keys = np.concatenate(
            [[-(2**62)], (parent_indices(self.lengths) << 33) + self.positions, [2**62]]
        )

    def next_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or an out-of-range sentinel if there is none."""
        return (
            self._keys[np.searchsorted(self._keys, (term_ids << 33) + positions)]
            - (term_ids << 33)
        ).clip(max=2**32)

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (phrase index, start, end) arrays for the matches of equal-length phrases given as rows of term ids."""
        phrase_length = phrases.shape[1]
        offsets_by_frequency = np.argsort(self.lengths[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), offsets_by_frequency[:, 0]]
        for chunk in slices_by_weight(
            self.lengths[rarest_terms] * (slop + 1), STEP_CANDIDATES
        ):
            phrase_idx = chunk.start + parent_indices(self.lengths[rarest_terms[chunk]])
            start = (
                self.positions[
                    concat_ranges(
                        self.bounds[rarest_terms[chunk]],
                        self.lengths[rarest_terms[chunk]],
                    )
                ]
                - offsets_by_frequency[phrase_idx, 0]
            )
            phrase_idx = np.repeat(phrase_idx, slop + 1)
            start = (start[:, None] - np.arange(slop + 1)).ravel()
            for rank in range(1, phrase_length):
                offset = offsets_by_frequency[phrase_idx, rank]
                within_slop = (
                    self.next_from(phrases[phrase_idx, offset], start + offset)
                    <= start + offset + slop
                )
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
            end = start
            for offset in range(phrase_length):
                end = self.next_from(phrases[phrase_idx, offset], end) + 1
            is_match = (self.next_from(phrases[phrase_idx, 0], start) == start) & (
                end - start <= phrase_length + slop
            )
            yield phrase_idx[is_match], start[is_match], end[is_match]


def _match_in_shard(
    posting_lists: pa.Table, phrase_table: pa.Table, slop: int
) -> pa.Table:
    postings = _Postings(posting_lists)
    vocabulary = posting_lists["term"].combine_chunks()
    boundary_id = vocabulary.index(_BOUNDARY).as_py()
    doc_metadata = posting_lists["documents"][boundary_id].values
    doc_starts = (
        postings.positions[slice(*postings.bounds[boundary_id : boundary_id + 2])] + 1
    )

    terms = phrase_table["terms"].combine_chunks()
    term_ids = (
        pc.index_in(terms.flatten(), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    phrase_lengths = terms.value_lengths().to_numpy()
    items = phrase_table["item_id"].combine_chunks().dictionary_encode("encode")
    spans = (np.empty(0, np.int64),) * 3
    for phrase_length in np.unique(phrase_lengths):
        row_indices = np.flatnonzero(phrase_lengths == phrase_length)
        phrases = term_ids[
            lengths_to_offsets(phrase_lengths)[row_indices, None]
            + np.arange(phrase_length)
        ]
        has_all_terms = (phrases >= 0).all(axis=1)
        phrase_to_item = items.indices.to_numpy()[row_indices[has_all_terms]]
        for phrase_idx, start, end in postings.occurrences(
            phrases[has_all_terms], slop
        ):
            within_doc = postings.next_from(np.int64(boundary_id), start) >= end
            new_spans = (phrase_to_item[phrase_idx], start, end)
            spans = merge_intervals(
                *(np.append(old, new[within_doc]) for old, new in zip(spans, new_spans))
            )

    item_idx, start, end = spans
    doc_idx = np.searchsorted(doc_starts, start, "right") - 1
    return pa.table(
        {
            "shard": pa.repeat(posting_lists["shard"][0], len(doc_idx)),
            "place": doc_idx,
            "doc_id": doc_metadata.field("doc_id").take(doc_idx),
            "text_key": doc_metadata.field("text_key").take(doc_idx),
            "item_id": items.dictionary.take(item_idx),
            "start": start - doc_starts[doc_idx],
            "end": end - doc_starts[doc_idx],
        }
    )
