"""Tests for file readers and writers. The malformed lines are synthetic."""

import gzip
import math

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from flowglass.sources import delimited, lines
from tests.builders import make_lines_df, read_output_lines, read_part_files
from tests.comparison import assert_same_rows


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_are_numbered_across_splits_files_and_compression(
    spark, tmp_path, tiny_splits, as_if_large
):
    long_file = [
        "head",
        *(f"line {number}\r" for number in range(200)),
        "",
        "x" * 1000,
        "in\rner",
        "\x00\x01",
    ]
    (tmp_path / "a [b]%20.csv").write_bytes("\n".join(long_file).encode())
    (tmp_path / "b.csv").write_bytes(b"")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"other\nlast\n"))
    rows = lines.read_line_table(spark, str(tmp_path)).orderBy("line_id").collect()
    expected = [(1, number, text) for number, text in enumerate(long_file, start=1)] + [
        (2, 1, "other"),
        (2, 2, "last"),
    ]
    assert [(row.file_id, row.line_no, row.line_text) for row in rows] == expected
    assert [row.line_id for row in rows] == list(range(1, len(expected) + 1))
    assert lines.read_header(spark, str(tmp_path)) == "head"


def test_files_are_numbered_in_name_order_across_range_partitions(
    spark, tmp_path, tiny_splits, as_if_large
):
    files = {
        number: [f"file {number} line {line}" for line in range(1 + number * 7 % 60)]
        for number in range(1, 13)
    }
    for number, body in reversed(files.items()):
        (tmp_path / f"{number:02}.csv").write_text("\n".join(body))
    rows = (
        lines.read_line_table(spark, str(tmp_path))
        .orderBy("line_id")
        .drop("path")
        .collect()
    )
    expected = [
        (number, *line)
        for number, body in files.items()
        for line in enumerate(body, start=1)
    ]
    assert rows == [(line_id, *line) for line_id, line in enumerate(expected, start=1)]
    assert lines.read_first_lines(spark, str(tmp_path), 30) == [
        text for *_, text in expected[:30]
    ]


def test_single_pass_read_skips_only_the_header_of_each_file(
    spark, tmp_path, tiny_splits
):
    bodies = {
        "long.csv": [
            *(f"line {number}\r" for number in range(200)),
            "",
            "head",
            "\x00",
        ],
        "b.csv": [" "],
        "c.csv": ["c"],
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes("\n".join(["head", *body]).encode())
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"\nzipped\n"))
    rows = (
        lines.read_lines_with_offsets(spark, str(tmp_path))
        .orderBy("path", "offset", "place")
        .collect()
    )
    assert [row.line_text for row in rows] == [
        "zipped",
        " ",
        "c",
        *bodies["long.csv"],
    ] and rows[-1].offset > 0
    assert lines.read_first_lines(spark, str(tmp_path / "long.csv"), 150) == [
        "head",
        *bodies["long.csv"][:149],
    ]


def test_changed_input_splits_raise_instead_of_misnumbering(
    spark, tmp_path, tiny_splits
):
    (tmp_path / "a.csv").write_text("line\n" * 200)
    df = lines.read_line_table(spark, str(tmp_path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    with pytest.raises(SparkRuntimeException, match="no longer split"):
        df.filter("line_no > 1").collect()


def test_read_data_lines_preserves_raw_text(spark, tmp_path, tiny_splits):
    body = [
        ' a\rb ,"x,y"\r',
        '"unclosed',
        "#hash",
        '\\"',
        "\x00nul\x00",
        "," * 30_000,
        "head",
    ]
    (tmp_path / "a.csv").write_bytes("\n".join(["head", *body, " \t", ""]).encode())
    assert sorted(
        row.line_text for row in lines.read_data_lines(spark, str(tmp_path)).collect()
    ) == sorted(body)


@pytest.mark.parametrize(
    "read", [lines.read_line_table, lines.read_data_lines, delimited.read_table]
)
def test_missing_input_raises(spark, tmp_path, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, str(tmp_path / "missing.csv"))


def test_every_part_file_has_header_even_when_empty(spark, tmp_path):
    numbers_df = spark.range(4, numPartitions=2).selectExpr("string(id)")
    lines.write_lines(numbers_df, str(tmp_path), "head")
    assert read_part_files(tmp_path) == [["head", "0", "1"], ["head", "2", "3"]]
    lines.write_lines(numbers_df.limit(0), str(tmp_path), "head")
    assert read_part_files(tmp_path) == [["head"]]


def test_long_file_is_split_into_ordered_part_files_with_headers(spark, tmp_path):
    df = make_lines_df(spark, {10: ["h", *"abcdefg"], 9: ["other", "z"]}).orderBy(
        "line_text", ascending=False
    )
    lines.write_per_file(df, str(tmp_path), lines_per_piece=3)
    assert read_part_files(tmp_path) == [["other", "z"], [*"hab"], [*"hcde"], [*"hfg"]]


def test_compaction_preserves_lines_of_file_with_missing_header(spark, tmp_path):
    lines.write_compacted(
        make_lines_df(spark, {2: ["h", "b"], 1: [None, "a"]}),
        str(tmp_path),
        ordered=True,
    )
    assert read_output_lines(tmp_path) == ["h", "a", "b"]


@pytest.mark.parametrize(("delimiter", "compression"), [(",", "none"), ("\t", "gzip")])
def test_delimited_table_round_trip(spark, tmp_path, delimiter, compression):
    rows = [
        (" padded ", math.inf),
        ('a "b", c', -math.inf),
        ('"start', math.nan),
        ("tab\tback\\", 0.1),
        (None, 1.0),
    ]
    df = spark.createDataFrame(rows, "text string, rate double")
    delimited.write_table(df, str(tmp_path), delimiter, compression=compression)
    assert_same_rows(
        delimited.read_table(spark, str(tmp_path), delimiter, infer=True).collect(),
        rows,
    )


def test_raw_table_preserves_duplicate_column_names_and_ragged_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '\ufeff A, A,"B"\r\n1\r\n1,,"x,y",surplus\r\n'.encode()
    )
    df = delimited.read_raw_table(spark, str(tmp_path))
    assert df.columns == [" A", " A", "B"]
    assert df.collect() == [("1", None, None), ("1", None, "x,y")]
