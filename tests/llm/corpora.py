"""Builders for small test corpora. All texts, including the edge-case and toxic ones, are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "\x00",
    "...",
    "x",
    "É é ÉÉ",
    "a\xa0b\u2003c",
    "😀 😀😀",
    "İ ẞ",
    "▁a ▁",
]


def words(seed: int, num_words: int, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def make_random_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    return " ".join(words(seed, num_words, vocabulary))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new tokens."""
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{seed}at{position}"
    return " ".join(tokens)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def frame(spark, rows: Iterable[tuple], schema: str = "doc_id long, text string"):
    """Create a DataFrame via Arrow, so that reading it does not start Python workers on the executors."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(rows), pa.struct(arrow_schema)))
    )


def with_conflicting_columns(docs_df, *extra_names: str):
    """Add columns whose names collide with the operators' internal or output columns."""
    common_names = (
        "text_key",
        "hashes",
        "lane",
        "group",
        "size",
        "count",
        "label",
        "key",
        "rank",
        "shard",
        "_salt",
        "_bucket",
    )
    return docs_df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in (*common_names, "_right_0", "a.b", *extra_names)
        ),
    )


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every corpus table. Omitted tables are written empty, and short rows are padded with nulls."""
    for table_name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(table_name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def make_edge_case_documents() -> list[tuple]:
    """Build documents with edge-case texts, duplicates, shared passages, and null, negative or duplicate IDs."""
    passage = make_random_text(1, 30)
    base = make_random_text(2, 200)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        *[
            (1, base),
            (1, base),
            (2, base.upper()),
            (3, replace_random_words(base, 3, 1)),
            (4, base.replace(" ", " \n\t")),
        ],
        *[
            (5, f"{make_random_text(5, 9)} {passage}"),
            (5, f"{passage}, {make_random_text(6, 40)}"),
            (6, f"  {passage} and {passage}\n"),
        ],
        *[
            (None, passage),
            (None, None),
            (None, make_random_text(7, 50)),
            (7, make_random_text(7, 50)),
            (-(2**63), "a b"),
            (2**63 - 1, "A  B"),
        ],
        *[
            (8, "again " * 300),
            (9, "again " * 13),
            (10, "again " * 12),
            (11, "z" * 70_000),
            (12, "z" * 70_000),
        ],
    ]
    return [
        (doc_id, text, ["en", "de", None][i % 3])
        for i, (doc_id, text) in enumerate(rows)
    ]


def make_edge_case_benchmark() -> list[tuple]:
    passage = make_random_text(1, 30)
    return [
        (9, passage),
        (10, passage.upper()),
        (10, "A, b!"),
        (None, "É"),
        (11, None),
        (12, "?!"),
        (13, "again " * 11),
    ]
