"""Turn raw documents into token ids: drop toxic texts, near-duplicates and benchmark leaks, redact PII, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, including extra ones,
and empty input produces empty output. Each row is evaluated on its own text, even if its id is null or duplicated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.llm import decontamination, jaccard_join, piece_encoding, pii, toxicity
from flowglass.llm.documents import materialize_to_parquet
from flowglass.llm.pii_examples import generate_synthetic_examples
from flowglass.llm.queries import read, training_rows
from flowglass.llm.vocabulary import load_piece_model
from flowglass.session import build_session
from flowglass.sources.filesystem import scratch_folder
from flowglass.sources.tables import store_table
from flowglass.workspace import get_shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Null text is scored as an empty string."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity_model(training_rows(spark, sf_dir, "toxic"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (Jaccard 0.8 on 5-word shingles). Texts without words are all kept."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole of a shorter item."""
    return decontamination.drop_contaminated(
        docs, decontamination.extract_item_phrases(read(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and set ``n_chars`` to the text length (null for null text). Keeps all rows."""
    redacted = pii.redact_pii(
        docs, pii.fit_pii_model(generate_synthetic_examples(docs))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's SentencePiece token ids, token count and round-trip check result. Keeps all rows."""
    return piece_encoding.encode_and_verify(docs, load_piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, with each stage reading the previous stage's Parquet output.

    Outputs are written to the shared folder, and only the final one is retained.
    """
    docs = read(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with scratch_folder(spark, get_shared_folder(spark)) as scratch_dir:
        for name, stage in intermediate_stages:
            docs = store_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        return materialize_to_parquet(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with the Parquet tables")
    parser.add_argument(
        "output", help="folder for the tokenized documents, which must not exist yet"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
