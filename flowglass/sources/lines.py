"""Line-based readers and writers for text files.

A *line table* has one row per line: ``line_id``, ``file_id``, ``line_no`` (1 is the header) and
``line_text``. LF is the only line separator. A path may be a file, a folder or a glob pattern. Files are
decompressed based on their extension, and a missing path raises an error.
"""

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.functions.numbers import floor_divide
from flowglass.functions.text import COMMA
from flowglass.operators.joins import join_lookup
from flowglass.operators.lines import get_data_lines, get_header_lines
from flowglass.operators.ordering import with_running_totals
from flowglass.schema import DATA_COLUMNS
from flowglass.session import derive_session, apply_default_settings
from flowglass.sources import filesystem
from flowglass.sources.tables import file_stream_options
from flowglass.workspace import new_scratch_path, snapshot

LINES_PER_CHUNK = 2_000_000
MIN_SPLIT_BYTES = 4 * 1024**2

# monotonically_increasing_id() starts at n * 2**33 in task n.
_IDS_PER_TASK = 2**33
# With a delimiter and quote that cannot occur within a line, the CSV reader returns whole lines and skips headers.
_WHOLE_LINE_CSV_OPTIONS = {
    "header": True,
    "sep": "\n",
    "quote": "\n",
    "lineSep": "\n",
    "recursiveFileLookup": True,
}


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read files as a line table with each file's ``path``, numbering the files from 1 in name order.

    A first pass counts the lines in each file split. A second pass derives line numbers from those
    counts, so a large file is never shuffled into a single task.
    """
    # Both passes must use the same file splits, but by default the splits depend on the number of live executors.
    apply_default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )
    lines = _read_text(spark, path).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS offset",
        "xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length) AS split_id",
        "monotonically_increasing_id() AS scan_id",
        "value AS line_text",
    )
    splits = lines.groupBy("path", "offset", "split_id").agg(
        F.count("*").alias("lines"), F.max("scan_id").alias("last_scan_id")
    )
    splits = splits.selectExpr(
        "*", "sum(lines) OVER (PARTITION BY path ORDER BY offset) AS last_line_no"
    )
    is_first_split = F.expr("bigint(last_line_no = lines)")
    splits = with_running_totals(
        splits,
        ["path", "offset"],
        {"file_id": is_first_split, "last_line_id": F.col("lines")},
    )
    splits = splits.select(
        "split_id", "lines", "last_scan_id", "file_id", "last_line_id", "last_line_no"
    )
    offset_from_end = F.col("last_scan_id") - F.col("scan_id")
    split_error = F.raise_error(
        f"The files in {path} are no longer split as they were when their lines were counted."
    )
    lines_after = F.when(
        (offset_from_end >= 0) & (offset_from_end < F.col("lines")), offset_from_end
    ).otherwise(split_error)
    return join_lookup(lines, splits, ["split_id"], "left").select(
        (F.zeroifnull("last_line_id") - lines_after).alias("line_id"),
        "file_id",
        (F.zeroifnull("last_line_no") - lines_after).alias("line_no"),
        "line_text",
        "path",
    )


def read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_text`` in a single pass, skipping headers and lines with no printable characters."""
    return (
        spark.read.schema("line_text string")
        .options(**_WHOLE_LINE_CSV_OPTIONS)
        .csv(path)
    )


def read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read all non-header lines, including blank ones, in a single pass without assigning line numbers.

    Each ``line_text`` is identified by its file ``path``, split ``offset`` and index within the split (``place``).
    """
    total_bytes = int(
        _read_text(spark, path)._jdf.queryExecution().analyzed().stats().sizeInBytes()
    )
    bytes_per_core = max(
        total_bytes // spark.sparkContext.defaultParallelism + 1, MIN_SPLIT_BYTES
    )
    split_bytes = str(min(bytes_per_core, spark._jconf.filesMaxPartitionBytes()))
    # Setting openCostInBytes to maxPartitionBytes gives each task one split, so row indexes restart at each split.
    settings = dict.fromkeys(
        ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"],
        split_bytes,
    )
    lines = _read_text(
        derive_session(
            spark, settings | {"spark.sql.files.maxPartitionNum": str(2**31 - 1)}
        ),
        path,
    )
    indexed_lines = lines.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS offset",
        f"monotonically_increasing_id() % {_IDS_PER_TASK} AS place",
        "value AS line_text",
    )
    return indexed_lines.filter("offset > 0 OR place > 0")


def stream_data_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files arriving in a folder, skipping the same lines as :func:`read_data_lines`."""
    options = {**_WHOLE_LINE_CSV_OPTIONS, **file_stream_options(spark, files_per_batch)}
    return spark.readStream.schema("line_text string").options(**options).csv(folder)


def read_first_lines(
    spark: SparkSession,
    path: str,
    limit: int,
    line_filter: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> list[str]:
    """Return the first ``limit`` lines that pass a filter on ``line_text`` and ``is_header``, in file name order.

    Spark reads a file's splits in order and stops once it has enough rows, which avoids a full scan.
    """
    collected = []
    for file in filesystem.list_input_files(_read_text(spark, path)):
        lines = (
            _read_text(spark, file)
            .toDF("line_text")
            .withColumn("is_header", F.monotonically_increasing_id() == 0)
        )
        collected += [
            row.line_text for row in line_filter(lines).take(limit - len(collected))
        ]
        if len(collected) == limit:
            break
    return collected


def read_header(spark: SparkSession, path: str) -> str:
    """Return the first line of the first non-empty file in name order."""
    for line in read_first_lines(spark, path, 1):
        return line
    raise FileNotFoundError(f"No headed file in {path}")


def create_lines_df(spark: SparkSession, texts: Sequence[str]) -> DataFrame:
    """Create a single-partition ``line_text`` DataFrame from a few strings, preserving their order."""
    return spark.createDataFrame(
        pa.table({"line_text": pa.array(texts, pa.string())})
    ).coalesce(1)


def get_first_header(lines: DataFrame, delimiter: str = COMMA) -> str:
    """Return the header of the first file in a line table that has one, falling back to the flow column names."""
    headers = get_header_lines(lines).filter(F.col("line_text").rlike(r"\w"))
    return headers.agg(F.min_by("line_text", "file_id")).first()[0] or delimiter.join(
        DATA_COLUMNS
    )


def write_lines(
    lines: DataFrame, path: str, header: str | None = None, compression: str = "none"
) -> None:
    """Overwrite ``path`` with a single-column DataFrame as text, prepending ``header``, if given, to each part file."""

    def write(df: DataFrame) -> None:
        df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
            path, compression=compression
        )

    if header is None:
        write(lines)
        return
    line = F.col("line")
    is_first_row = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    with_header = lines.toDF("line").select(
        F.when(is_first_row, F.concat(F.lit(f"{header}\n"), line)).otherwise(line)
    )
    write(with_header)
    if _read_text(lines.sparkSession, path).isEmpty():
        write(lines.sparkSession.range(1, numPartitions=1).select(F.lit(header)))


def write_formatted(
    df: DataFrame, path: str, line_format: str, *columns: str, header: str | None = None
) -> None:
    """Overwrite ``path`` with one ``printf``-formatted line per row."""
    write_lines(df.select(F.format_string(line_format, *columns)), path, header)


def write_compacted(
    lines: DataFrame,
    path: str,
    delimiter: str = COMMA,
    compression: str = "none",
    ordered: bool = False,
) -> None:
    """Compact a line table into a few large files, each starting with the header of the table's first file.

    No shuffle is needed unless ``ordered`` is set, which sorts by file and line number across the part files.
    """
    data_lines = get_data_lines(lines)
    data_lines = data_lines.orderBy("file_id", "line_no") if ordered else data_lines
    write_lines(
        data_lines.select("line_text"),
        path,
        get_first_header(lines, delimiter),
        compression,
    )


def stage_lines_as_files(
    lines: DataFrame,
    delimiter: str = COMMA,
    compression: str = "none",
    ordered: bool = False,
) -> str:
    """Compact a line table into a new shared scratch folder for a file-based job, and return its path."""
    folder = new_scratch_path(lines.sparkSession, "files")
    write_compacted(lines, folder, delimiter, compression, ordered)
    return folder


def write_per_file(
    lines: DataFrame, path: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write each file of a line table, in line order, to its own ``file=<file_id>-<piece>`` partition.

    A large file is split into chunks that are written in parallel, each with a copy of the header.
    """
    chunked_lines = lines.select(
        "file_id",
        "line_no",
        "line_text",
        floor_divide(F.col("line_no") - 1, lines_per_piece).alias("piece"),
    )
    later_chunks = (
        chunked_lines.filter(F.col("line_no") > lines_per_piece)
        .select("file_id", "piece")
        .distinct()
    )
    header_copies = (
        get_header_lines(chunked_lines).drop("piece").join(later_chunks, "file_id")
    )
    (
        chunked_lines.unionByName(header_copies)
        .select(
            F.format_string("%010d-%06d", "file_id", "piece").alias("file"),
            "line_no",
            "line_text",
        )
        .repartition("file")
        .sortWithinPartitions("file", "line_no")
        .drop("line_no")
        .write.mode("overwrite")
        .options(maxRecordsPerFile=0, partitionOverwriteMode="static")
        .partitionBy("file")
        .text(path)
    )


def land_new_files(lines: DataFrame, folder: str) -> str:
    """Write the files of a line table that are not yet in ``folder``, and return a glob matching all landed files.

    The files and their IDs are published in one atomic rename, so a failure never leaves duplicate or partial files.
    """
    spark = lines.sparkSession
    new_ids = lines.select("file_id").distinct()
    if filesystem.list_names(spark, f"{folder}/landed"):
        new_ids = new_ids.subtract(
            spark.read.schema(new_ids.schema).parquet(f"{folder}/landed/*/ids")
        )
    new_ids = snapshot(new_ids, lowest=F.min("file_id"))
    if new_ids.rows:
        staging_path = f"{folder}/drafts/{uuid.uuid4().hex}"
        new_lines = lines.filter(F.col("file_id") >= new_ids.metrics["lowest"])
        new_lines = join_lookup(new_lines, new_ids, ["file_id"], "left_semi").select(
            "file_id", "line_no", "line_text"
        )
        # Add a default header where one is missing; otherwise readers would skip the file's first flow.
        headerless_ids = new_ids.frame.join(
            get_header_lines(new_lines), "file_id", "left_anti"
        )
        write_per_file(
            new_lines.union(
                headerless_ids.select("*", F.lit(1), F.lit(COMMA.join(DATA_COLUMNS)))
            ),
            f"{staging_path}/files",
        )
        new_ids.frame.write.parquet(f"{staging_path}/ids")
        filesystem.publish_atomically(
            spark, staging_path, f"{folder}/landed/{uuid.uuid4().hex}"
        )
    return f"{folder}/landed/*/files"
