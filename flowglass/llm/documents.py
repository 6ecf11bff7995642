"""Spark helpers shared by the operators: reading text columns, building row keys and adding result columns."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.functions.wide import quoted
from flowglass.llm.words import CHUNK_BYTES, WIDE_CHUNKS, chunk_slices
from flowglass.operators.joins import join_lookup
from flowglass.session import apply_default_settings
from flowglass.sources.tables import store_table
from flowglass.workspace import new_scratch_path


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few chunks of bytes rather than 10,000 rows, unless the session sets its own limit."""
    apply_default_settings(
        spark,
        {
            "spark.sql.execution.arrow.maxBytesPerBatch": str(
                (WIDE_CHUNKS - 1) * CHUNK_BYTES
            )
        },
    )


def as_id_column(name: str) -> Column:
    """Cast a column to a 64-bit id."""
    return F.col(quoted(name)).cast("long")


def as_text_column(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(quoted(name)).cast("string"))


def text_key(name: str) -> Column:
    """Return a 128-bit hash of the text. Combined with the id, it distinguishes rows with duplicate ids."""
    return F.unhex(
        F.substring(
            F.sha2(F.coalesce(F.col(quoted(name)).cast("string"), F.lit("")), 256),
            1,
            32,
        )
    )


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id``, ``text_key`` and ``text``, so other input columns cannot interfere with an operator."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        as_id_column(id_col), text_key(text_col), as_text_column(text_col)
    ).toDF("doc_id", "text_key", "text")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def chunked_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` once per chunk, with chunks sized by the first input column."""
    limit_arrow_batch_size(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in chunk_slices(columns[0])
            ]
        )
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(apply, return_type)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting existing columns of the same name."""
    temp_col = temp_column_name()
    docs = docs.withColumn(temp_col, struct)
    return docs.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in docs.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def filter_by_keys(
    docs: DataFrame, keys: DataFrame, how: str, id_col: str, text_col: str
) -> DataFrame:
    """Filter ``docs`` with a ``left_semi`` or ``left_anti`` join against ``keys`` on ``doc_id`` and ``text_key``."""
    join_cols = [temp_column_name(), temp_column_name()]
    keyed_docs = docs.withColumns(
        dict(zip(join_cols, (as_id_column(id_col), text_key(text_col))))
    )
    return join_lookup(
        keyed_docs, keys.select("doc_id", "text_key").toDF(*join_cols), join_cols, how
    ).drop(*join_cols)


def materialize_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Materialize a large intermediate result as a Parquet table in the shared scratch directory."""
    return store_table(df, new_scratch_path(df.sparkSession, name))
