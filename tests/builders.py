"""Builders for small test tables. All rows, including the deliberately corrupted ones, are synthetic."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flowglass.schema import (
    DATA_COLUMNS,
    MEASURE_TYPES,
    MEASURE_COLUMNS,
    TABLE_SCHEMAS,
    TCP_FLAGS,
)

START_TIME = datetime(2024, 5, 6, 23, 40, tzinfo=UTC)
HEADER_NAMES = [
    " " + name.removesuffix("_2").replace("_", " ").title() for name in DATA_COLUMNS
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_LABELS = [
    *["BENIGN"] * 12,
    *["Flood"] * 5,
    *[
        "Sweep-Comb",
        "Relay, Stage 38",
        'Beacon "Moth"',
        "Load Test",
        "conTESTed",
        "Marée 3",
        "\U0001f600",
        "\uffee",
    ],
    *[
        None,
        "",
        " ",
        "benign",
        "BENIGN ",
        "BENIGN\u00a0",
        "two  spaces",
        '"quoted"',
        "back\\slash",
        "#hash",
        "-7",
    ],
]
_EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        " 80",
        "80 ",
        "007",
        "+9",
        "-0",
        "12.5",
        "1e3",
        ".5",
        "5.",
        "1,204",
        "n/a",
        "40ms",
        "1d",
        "0x10",
    ],
    *[
        "NaN",
        "nan",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "1e999",
        "9223372036854775808",
        "٣",
    ],
]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``. Columns missing from a row are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def add_parquet_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to a table in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_data_dir(
    data_dir: Path, tables: dict[str, Sequence[dict]], files: int = 1
) -> str:
    """Write every table, distributing rows round-robin across ``files`` files. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        for file_index in range(files):
            add_parquet_file(
                data_dir, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(data_dir)


def flows(*overrides: dict) -> list[dict]:
    """Build one flow per dict of overrides, using benign defaults and IDs starting at 1."""
    defaults = dict.fromkeys(MEASURE_COLUMNS, 1) | {
        "file_id": 1,
        "captured_at": START_TIME,
        "destination_port": 80,
        "label": "BENIGN",
    }
    return [
        {**defaults, "flow_id": flow_id, **override}
        for flow_id, override in enumerate(overrides, start=1)
    ]


def make_flows_df(spark, *overrides: dict):
    return spark.createDataFrame(make_arrow_table("flows", flows(*overrides)))


def make_flow_line(delimiter: str = ",", **overrides: object) -> str:
    """Build a 79-field delimited line for a default benign flow, overriding the given fields with raw text."""
    values = {
        **dict.fromkeys(MEASURE_COLUMNS, 1),
        "destination_port": 80,
        "label": "BENIGN",
        **overrides,
    }
    return delimiter.join(str(values[name]) for name in DATA_COLUMNS)


def make_line_rows(files: dict[int, Sequence[str | None]]) -> list[dict]:
    """Convert file contents to line table rows. ``None`` marks a missing line."""
    lines = [
        (file_id, line_no, text)
        for file_id, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return [
        {"line_id": line_id, "file_id": file_id, "line_no": line_no, "line_text": text}
        for line_id, (file_id, line_no, text) in enumerate(lines, start=1)
        if text is not None
    ]


def make_lines_df(spark, files: dict[int, Sequence[str | None]]):
    return spark.createDataFrame(
        make_arrow_table("flow_csv_lines", make_line_rows(files))
    )


def read_part_files(output_dir: Path) -> list[list[str]]:
    """Return the lines of each non-empty part file under ``output_dir``, in path order."""
    texts = (part.read_bytes().decode() for part in sorted(output_dir.rglob("part-*")))
    return [text.removesuffix("\n").split("\n") for text in texts if text]


def read_output_lines(output_dir: Path, headed: bool = False) -> list[str]:
    """Concatenate the lines of all part files in path order, skipping each file's header if ``headed`` is set."""
    return [line for part in read_part_files(output_dir) for line in part[headed:]]


def make_edge_case_flows(count: int = 400) -> list[dict]:
    """Generate flows with nulls, ties, duplicates, hot keys and boundary values."""
    rng = random.Random(7)
    rates = [
        0.0,
        -0.0,
        0.1,
        0.1,
        0.5,
        1.0,
        999.9999999999999,
        1000.0,
        -3.0,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    byte_totals = [0, 0, 1, 2, 4, 6, 12, -1, 10**8, 10**8 + 1, None]

    def make_overrides() -> dict:
        return {
            **{name: rng.randrange(5) for name in MEASURE_COLUMNS[6:40]},
            **{
                name: rng.choice([0] * 20 + [1] * 8 + [2, -1, None])
                for name in TCP_FLAGS
            },
            "file_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 99]),
            "captured_at": rng.choice(
                [
                    None,
                    *(
                        START_TIME + timedelta(day, 60 * rng.randrange(40))
                        for day in (0, 0, 3)
                    ),
                ]
            ),
            "destination_port": rng.choice(
                [80] * 9
                + [0, -1, 65535, 65536, 10**6, 10**6 + 1, None, *range(1, 60, 2)]
            ),
            "flow_duration": rng.choice(
                [3] * 6
                + [0, -7, 38, 10, 1000, None, rng.randrange(99), rng.randrange(10**8)]
            ),
            "total_fwd_packets": rng.choice([1, 1, 1, 2, 10, 0, None]),
            "total_length_of_fwd_packets": rng.choice(
                [*byte_totals, rng.randrange(500)]
            ),
            "total_length_of_bwd_packets": rng.choice(byte_totals),
            "flow_bytes_s": rng.choice([*rates, rng.lognormvariate(5, 3)]),
            "flow_packets_s": rng.choice([*rates, rng.lognormvariate(5, 3)]),
            "label": rng.choice(_LABELS),
        }

    originals = [make_overrides() for _ in range(count)]
    sampled = rng.choices(originals, k=60)
    duplicates = [
        {**row, "file_id": rng.randrange(1, 4), "label": rng.choice(_LABELS)}
        for row in sampled
    ]
    return flows(*originals, *duplicates)


def _make_edge_case_files(delimiter: str, first_id: int) -> dict[int, list[str | None]]:
    rng = random.Random(first_id)

    def format_field(value: str) -> str:
        needs_quotes = delimiter == "," and (
            "," in value or '"' in value or rng.random() < 0.005
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    def make_line() -> str:
        dtypes = MEASURE_TYPES.values()
        values = [
            str(rng.randrange(9)) if dtype == "bigint" else f"{rng.random():.3f}"
            for dtype in dtypes
        ]
        values.append(rng.choice(_LABELS) or "")
        if rng.random() < 0.6:
            values[rng.choice([0, 0, 1, 2, 3, 4, 5, 14, 77])] = rng.choice(
                _EDGE_CASE_FIELDS
            )
        shape = rng.choice(["whole"] * 8 + ["short", "long"])
        values = {
            "whole": values,
            "short": values[: rng.randrange(1, 9)],
            "long": [*values, "x", ""],
        }[shape]
        return delimiter.join(map(format_field, values))

    header = delimiter.join(HEADER_NAMES)
    blank_lines = ["", "  ", "\t", " \r", delimiter * 78]
    edge_case_lines = [
        *blank_lines,
        header,
        f" 0{delimiter}1",
        f"00{delimiter}1",
        "  \x0b a \x0c b\r c ",
    ]
    return {
        first_id: [
            header,
            *(make_line() for _ in range(150)),
            *edge_case_lines,
            make_flow_line(delimiter, label="in\rner\r\r"),
        ],
        first_id
        + 1: [
            text + "\r"
            for text in [
                "\ufeff" + header.upper(),
                *(make_line() for _ in range(40)),
                header,
            ]
        ],
        first_id + 2: [None, *(make_line() for _ in range(10))],
        first_id + 3: [delimiter.join(["", "a", " A ", "/", "é", "a_2"]), make_line()],
        first_id + 4: [header],
    }


def make_edge_case_capture_files() -> list[dict]:
    """Build file metadata covering redeliveries, a delivery time tie, an entry without rows and unregistered files."""
    file_metadata = [
        (1, "a.csv", "flows", 0, None, None),
        (2, "b.csv", "flows", 0, None, None),
        (3, "b.csv", "flows", 2, None, None),
        (4, "c.csv", "flows", 1, None, None),
        (5, "c.csv", "flows", 1, None, None),
        (6, "b.csv", "flows", 1, None, None),
        (7, "a.csv", "flows", 2, None, None),
        (100, "d.csv.gz", "flow_csv_lines", 0, 5, 79),
        (101, "e.csv.GZ", "flow_csv_lines", 0, 42, None),
        (102, "f.csv", "flow_csv_lines", 0, None, 3),
        (103, "g.csv", "flow_csv_lines", 0, 1, 79),
        (110, "h.csv", "flow_csv_lines", 0, 1, 79),
        (201, "i.tsv.gz", "flow_tsv_lines", 0, 1, 79),
    ]
    return [
        {
            "file_id": file_id,
            "file_name": file_name,
            "stored_in": table_name,
            "sensor": [None, "north", "south"][file_id % 3],
            "delivered_at": START_TIME + timedelta(days=day_offset),
            "stated_rows": row_count,
            "stated_columns": column_count,
        }
        for file_id, file_name, table_name, day_offset, row_count, column_count in file_metadata
    ]


def make_edge_case_connection_records(count: int = 300) -> list[dict]:
    """Generate connection records with edge-case service codes and some duplicate deliveries."""
    rng = random.Random(11)
    services = [
        None,
        "",
        " ",
        "-",
        "-a",
        "a-",
        "Ab-1-X",
        "aB-1-x",
        *("a" * n for n in (4, 5, 10, 11)),
        "É–1",
        "İ-ΟΔΟΣ",
    ]
    records = [
        {
            "record_id": record_id,
            "logged_at": rng.choice([None, START_TIME]),
            "duration": rng.choice([0, 1, 5, 5, 10**6, 10**6 + 1, -1, None]),
            "protocol_type": rng.choice(["tcp", "tcp", "UDP", " ", "", None]),
            "service": rng.choice(
                [*services, "\U0001f600" * 4, "latest", f"rare-{record_id}"]
            ),
            "flag": rng.choice(["DONE", "DONE", "DENY", "SELFTEST", ""]),
            "src_bytes": rng.choice([0, 1, 2, 4, 10**8, 10**8 + 1, -1, None]),
            "dst_bytes": rng.choice([0, 1, 2, 4, 8, None]),
            "label": rng.choice(_LABELS),
        }
        for record_id in range(count)
    ]
    return records + rng.choices(records, k=count // 3)


def make_edge_case_tables() -> dict[str, list[dict]]:
    return {
        "flows": make_edge_case_flows(),
        "flow_csv_lines": make_line_rows(_make_edge_case_files(",", 100)),
        "flow_tsv_lines": make_line_rows(_make_edge_case_files("\t", 200)),
        "capture_files": make_edge_case_capture_files(),
        "service_records": make_edge_case_connection_records(),
    }
