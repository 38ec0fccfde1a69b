"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pe", "ta", "so", "ki"],
    "bb": ["sch", "ung", "ber", "öl", "zw", "cht", "ä", "pf"],
    "cc": ["да", "не", "по", "ст", "ов", "ли", "ра", "ж"],
}

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "doc",
    "score",
    "size",
    "copies",
    "start",
    "role",
    "spans",
    "carried",
    "lang_pred",
    "kept",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 + 34 = 46",
    "x",
    "\0a\0 \0",
    "ÀÉ 🩺  é",
    "w" * 70_000,
    "ab " * 30_000,
]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_document_rows(texts, **columns) -> list[dict]:
    """Build one row per text, with IDs from 0. Each keyword argument lists the values a column cycles through."""
    column_values = {"lang": ["aa"], "source": ["web"], **columns}
    return [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
        | {name: values[doc_id % len(values)] for name, values in column_values.items()}
        for doc_id, text in enumerate(texts)
    ]


def add_duplicate_and_null_ids(rows: list[dict]) -> list[dict]:
    """Add a repeated row, another text under a used id, and two rows without an id."""
    first, second, third = rows[:3]
    return [
        *rows,
        first,
        {**third, "doc_id": second["doc_id"]},
        {**first, "doc_id": None},
        dict.fromkeys(first),
    ]


def documents(spark, rows: list[dict], partitions: int = 3):
    """Create a documents DataFrame with extra columns whose names collide with internal ones."""
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    table = pa.Table.from_pylist(
        rows, pa.schema(column_types | {"n_chars": pa.int64()})
    )
    docs = spark.createDataFrame(table).repartition(partitions)
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def as_stored(row: dict) -> tuple:
    return (
        row["doc_id"],
        row["text"],
        row["lang"],
        row["source"],
        row["n_chars"],
        *["mine"] * len(CONFLICTING_COLUMNS),
    )


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
