"""Read and write the Parquet tables in a data folder. Each is a file or folder named ``<name>.parquet``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from flowglass.schema import TABLE_SCHEMAS
from flowglass.session import WIDE_TABLE_SETTINGS, apply_default_settings
from flowglass.sources import filesystem

ROW_GROUP_BYTES = 128 * 1024**2
MIN_REPARTITION_BYTES = 1024**2


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def load_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema. Set ``spread`` to repartition a small table for expensive per-row work."""
    apply_default_settings(spark, WIDE_TABLE_SETTINGS)
    path = table_path(data_dir, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return repartition_if_small(df, path) if spread else df


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition the table read from ``path`` across all cores if it consists of only a few small files.

    Spark cannot split a Parquet row group, so such a table leaves most cores idle. A large table is never shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        MIN_REPARTITION_BYTES
        < filesystem.get_size_in_bytes(spark, path)
        < cores * ROW_GROUP_BYTES / 2
    )
    return (
        df.repartition(cores, df.columns[0])
        if is_small and len(df.inputFiles()) < cores
        else df
    )


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    path = table_path(data_dir, name)
    if filesystem.is_file(spark, path):
        # The file source requires a folder or a glob, so match a single file with a glob.
        folder, file_name = posixpath.split(path)
        path = f"{folder}/{{{file_name}}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**file_stream_options(spark, files_per_batch))
        .parquet(path)
    )


def file_stream_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int | str]:
    """Return file source options that limit micro-batch size, by default to a few scan tasks per core."""
    # Spark would otherwise ignore a file that lands with a modification time over a week old.
    base_options = {"maxFileAge": "36500d"}
    if files_per_batch:
        return base_options | {"maxFilesPerTrigger": files_per_batch}
    return base_options | {
        "maxBytesPerTrigger": 8
        * spark.sparkContext.defaultParallelism
        * ROW_GROUP_BYTES
    }
