"""Column expressions for documents and their text."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITESPACE_CHARS = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = ["id_hash", "text_hash"]


def document_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> list[Column]:
    """Return the two ``DOCUMENT_KEY`` columns used to join results back to documents.

    Unlike the ID alone, they are never null and distinguish different texts that share an ID.
    """
    return [
        xxhash64("doc_id").alias("id_hash"),
        xxhash64(document_text()).alias("text_hash"),
    ]


def with_document_struct(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` plus the input row as a ``document`` struct, to avoid name collisions."""
    return docs.select(struct("*").alias("document"), *columns)


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split the text on line feeds; an empty string yields one empty line."""
    return split(text, "\n")


def strip(text: Column) -> Column:
    return btrim(text, lit(WHITESPACE_CHARS))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside an array lambda for each element, which would make
    the cost quadratic in the text length.
    """
    return transform(array(value), func)[0]
