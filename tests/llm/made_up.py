"""Synthetic texts and tables for the tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

Row = tuple[int | None, str | None]

_SYLLABLES = "ba ko mi su te ra lo ni vu ze pä ñu".split()
_FUNCTION_WORDS = "the of and to in is".split()
_COLUMNS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
}


def generate_prose(seed: object, n_words: int) -> str:
    """Generate a sentence of synthetic words that resembles clean text. Deterministic for a given seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return (
        " ".join(
            rng.choice(_FUNCTION_WORDS) if i % 4 == 1 else word
            for i, word in enumerate(words)
        )
        + "."
    )


def make_edge_case_rows() -> list[Row]:
    """Build null, empty, very long and special-character texts, duplicate rows, and null, duplicate or extreme ids."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "﻿Été 😀 İstanbul K ǅ \x00 \x1c end ",
        "\n\nsame line\nsame line\r\nsame line\n \n \n",
        "x" * 200_000,
        "ha " * 30_000,
        "\n".join(generate_prose(line, 40) for line in range(1_000)),
    ]
    duplicate_rows = [(9_100, generate_prose("twin", 80))] * 2
    duplicate_id_rows = [
        (doc_id, generate_prose((doc_id, i), 70))
        for doc_id in (None, 9_101)
        for i in range(2)
    ]
    boundary_rows = [
        (-(2**63), generate_prose("least", 60)),
        (2**63 - 1, generate_prose("greatest", 60)),
        (None, None),
    ]
    return [
        *enumerate(texts, 9_000),
        *duplicate_rows,
        *duplicate_id_rows,
        *boundary_rows,
    ]


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the four corpus tables as Parquet. Omitted tables are empty and omitted trailing columns are null."""
    for name, columns in _COLUMNS.items():
        records = [
            dict(zip(columns, row, strict=False)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns.items())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
