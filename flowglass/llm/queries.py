"""Predefined corpus queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding). Queries that can be expressed in SQL have a DuckDB
reference implementation in a ``<NAME>_SQL`` constant, and the tests compare the two results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.llm import (
    decontamination,
    jaccard_join,
    language,
    neighbours,
    piece_encoding,
    pii,
    quality,
    toxicity,
)
from flowglass.llm.documents import materialize_to_parquet
from flowglass.llm.pii_candidates import BASE_PII_KINDS
from flowglass.llm.pii_examples import generate_synthetic_examples
from flowglass.llm.substring_dedup import remove_duplicate_substrings
from flowglass.llm.token_counts import count_tokens, to_word_pieces
from flowglass.llm.vocabulary import load_piece_model
from flowglass.operators.joins import join_lookup
from flowglass.sources.tables import repartition_if_small, table_path
from flowglass.workspace import snapshot


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, repartitioning small inputs to use all cores."""
    path = table_path(data_dir, name)
    return repartition_if_small(spark.read.parquet(path), path)


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id``. Null ids are in no fold and are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def training_rows(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return the labelled documents outside the 20% holdout set. Conflicting labels resolve to 1."""
    labels = read(spark, data_dir, "labels").filter(
        ~_in_fold(5, 0) & F.col(label_col).isNotNull()
    )
    docs = (
        read(spark, data_dir, "documents")
        .filter(~_in_fold(5, 0))
        .select("doc_id", "text", "lang")
    )
    labels = snapshot(labels.groupBy("doc_id").agg(F.max(label_col).alias(label_col)))
    labelled = join_lookup(docs, labels, ["doc_id"])
    # Training reads these rows several times, so materialize a shuffle join to avoid recomputing it.
    return (
        labelled
        if labels.fits_broadcast
        else materialize_to_parquet(labelled, "training-rows")
    )


_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS_SQL = f"regexp_extract_all({_LOWERED_SQL}, '{decontamination.WORD_PATTERN}')"


def _word_ngrams_sql(width: int | str) -> str:
    """Build a SQL expression listing the space-joined n-grams of length ``width`` in a row's ``words``."""
    return f"[array_to_string(words[p : p + {width} - 1], ' ') FOR p IN generate_series(1, len(words) - {width} + 1)]"


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-word benchmark window, and report the matching items."""
    index = decontamination.build_index(read(spark, data_dir, "documents"))
    phrases = decontamination.extract_item_phrases(read(spark, data_dir, "benchmark"))
    return decontamination.measure_contamination(index, phrases).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_DECONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_id, doc_id, {_TERMS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_TERMS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
phrases AS (SELECT DISTINCT item_id, width, unnest({_word_ngrams_sql("width")}) AS phrase FROM items WHERE width > 0),
windows AS (
    SELECT row_id, width, unnest(generate_series(1, len(words) - width + 1)) AS first,
        unnest({_word_ngrams_sql("width")}) AS phrase
    FROM docs, (SELECT DISTINCT width FROM phrases)
),
matches AS (FROM windows JOIN phrases USING (width, phrase)),
hits AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT row_id, item_id, unnest(range(first, first + width)) AS word FROM matches)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.row_id IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON docs.row_id = hits.row_id
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word windows that also occur in a document with a smaller id."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_duplicate_substrings(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT row_id, doc_id, unnest(generate_series(1, len(words) - 12)) AS first, unnest({_word_ngrams_sql(13)}) AS phrase
    FROM docs
),
repeats AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT DISTINCT row_id, unnest(range(first, first + 13)) AS place FROM repeats),
kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT row_id, unnest(words) AS word, unnest(generate_series(1, len(words))) AS place FROM docs)
    ANTI JOIN removed USING (row_id, place)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_id)
"""


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity of at least 0.9 on 3-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        read(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


NGRAM_JACCARD_JOIN_SQL = rf"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, greatest(least(len(words), 3), 1) AS width,
        list_distinct({_word_ngrams_sql("width")}) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
entries AS (SELECT row_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.row_id, other.row_id AS other_id
    FROM entries AS one JOIN entries AS other USING (shingle)
    GROUP BY one.row_id, other.row_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reached AS (
    SELECT row_id, doc_id AS name FROM sets
    UNION SELECT other_id, name FROM reached JOIN links USING (row_id)
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(name) AS component_id
FROM sets JOIN reached USING (row_id)
GROUP BY row_id, doc_id
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    results = neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )
    return results.withColumnRenamed("distance", "score")


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return piece_encoding.encode_and_verify(docs, load_piece_model(model_path)).drop(
        "text"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked ``held_out`` are excluded from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    predictions = predictions.withColumn("held_out", held_out)
    return predictions.selectExpr(
        "doc_id", "held_out", "language AS lang_pred", "language_score AS score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and classify at 0.5 and at per-language thresholds. Training excludes the ``held_out`` 20%."""
    model = toxicity.fit_toxicity_model(training_rows(spark, data_dir, "toxic"))
    scored = toxicity.score_toxicity(read(spark, data_dir, "documents"), model)
    return scored.select(
        *_prediction_columns(F.col("toxicity"), 0.5), "toxicity_threshold", "is_toxic"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality and classify at a threshold of 0.3. Training excludes the ``held_out`` 20%."""
    model = quality.fit_quality_model(training_rows(spark, data_dir, "quality"))
    scored = quality.score_quality(read(spark, data_dir, "documents"), model)
    return scored.select(*_prediction_columns(F.col("quality_score"), 0.3))


def _prediction_columns(score: Column, threshold: float) -> list[Column]:
    predicted = (score >= threshold).cast("int")
    return [
        F.col("doc_id"),
        _in_fold(5, 0).alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    ]


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    counts = count_tokens(
        read(spark, data_dir, "documents"), to_word_pieces(load_piece_model(model_path))
    )
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base PII spans, plus all its spans as ``kind:start:end``."""
    docs = read(spark, data_dir, "documents")
    detections = pii.find_pii(
        docs.select("doc_id", "text"),
        pii.fit_pii_model(generate_synthetic_examples(docs)),
    )
    spans_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return detections.withColumn(
        "base", F.filter("pii", lambda span: span["is_base"])
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_PII_KINDS
        ),
        f"sha2({spans_template.format('base')}, 256) AS base_sha256",
        f"{spans_template.format('pii')} AS spans",
    )


QUERIES = {
    query.__name__: query
    for query in (
        benchmark_decontamination,
        substring_dedup,
        ngram_jaccard_join,
        nearest_neighbours,
        sentencepiece_round_trip,
        language_id,
        toxicity_scores,
        token_counts,
        quality_scores,
        personal_data,
    )
}
