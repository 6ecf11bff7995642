"""Lightweight metadata operations on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return True for a file, and False for a folder, a glob pattern or a missing path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def require_source_outside_output(
    spark: SparkSession, source: str, output: str
) -> None:
    """Raise ValueError if the input is inside the output folder, where a job could overwrite it while reading it."""
    source_uri, output_uri = (
        fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for fs, hadoop_path in (
            _resolve_hadoop_path(spark, source),
            _resolve_hadoop_path(spark, output),
        )
    )
    if source_uri.startswith(output_uri):
        raise ValueError(
            f"The input {source} must not lie in the output folder {output}"
        )


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_input_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's input file paths in name order, with glob characters escaped."""
    return [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))
        for uri in sorted(df.inputFiles())
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_atomically(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename a staged file or folder to its final path. An existing path is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(path)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish_atomically(spark, staging_path, path)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under ``parent`` and delete it recursively on exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
