"""Synthetic documents for the tests. None of the text is real."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartload.operators.frames import literal_frame

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "document",
        "id_hash",
        "text_hash",
        "size",
        "score",
        "label",
        "weight",
        "draw",
        "kept",
    ),
    *(
        "words",
        "lines",
        "tokens",
        "key",
        "row",
        "copies",
        "bitmap",
        "ids",
        "_salt",
        "a.b c",
    ),
)
_SYLLABLES = "ba be bi bo fa fe ga gu ha he ja ju ka ke la le na ne pa pe va ve wa za zé ñu".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate deterministic text from synthetic words, with three sentences per line."""
    rng, parts = random.Random(str(seed)), []
    for position in range(1, n_words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3, 4))))
        parts.append(
            word
            + (".\n" if position % 30 == 0 else ". " if position % 10 == 0 else " ")
        )
    return "".join(parts).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def null_last(value: object) -> tuple:
    return (value is None, value)


# Nulls in every column, blank and very long texts, duplicate rows, and two texts sharing an ID.
EDGE_CASE_ROWS = [
    (9001, None, "web"),
    (9002, "", None),
    (9003, " \t\r\n\v\f\n", "web"),
    (9004, "one", None),
    (9005, "É é\xa0\u2028 🙂\x00 İ ß", "books"),
    (9006, generate_text("long", 30_000), "books"),
    (9007, "x" * 100_000, "web"),
    (9008, generate_text("twice", 60), "web"),
    (9008, generate_text("twice", 60), "web"),
    (9009, generate_text("first under one id", 60), "web"),
    (9009, generate_text("second under one id", 60), "web"),
    (None, generate_text("no id", 60), "web"),
    (None, None, None),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, adding columns to test name collisions."""
    padded_rows = [(*row, None)[:3] for row in rows]
    df = literal_frame(spark, padded_rows, "doc_id long, text string, source string")
    extra_columns = (lit("extra").alias(name) for name in CLASHING_COLUMNS)
    return df.repartition(n_partitions, "doc_id").select("*", *extra_columns)


def labels(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return literal_frame(spark, rows, "doc_id long, label int")
