"""Line-level deduplication to remove boilerplate such as menus, footers and cookie notices.

Duplicates are found by shuffling only line hashes. These are range-partitioned and sorted by
document and position, so one pass finds each line's first occurrence and document count. Hot keys
are salted across tasks and their global totals joined back. The result is a keep bitmap per
document.

A bitmap stores one bit per line in 64-bit words, set if the line is kept. It is run-length encoded:
each entry holds a word with at least one dropped line (``bits``) and the number of all-ones words
before it (``skipped``). Lines after the last entry are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    asc_nulls_last,
    bit_get,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    expr,
    first,
    flatten,
    get,
    isnull,
    lag,
    length,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from cartload.llm.text import (
    DOCUMENT_KEY,
    ascii_lower,
    document_key,
    document_text,
    bind_once,
    split_lines,
    strip,
    with_document_struct,
)
from cartload.operators.skew import HotKeys, find_hot_keys
from cartload.storage.scratch import materialize, working_tables

_LINE_HASH = ["high", "low"]
_ALL_KEPT = -1


def line_key(line: Column) -> Column:
    """Normalize a line by trimming whitespace and lowercasing ASCII letters."""
    return bind_once(strip(line), ascii_lower)


def build_keep_bitmaps(
    docs: DataFrame,
    *,
    min_docs: int = 2,
    keep_first: bool = True,
    min_chars: int = 1,
    key: Callable[[Column], Column] = line_key,
) -> DataFrame:
    """Find duplicate lines and build per-document bitmaps of the lines to keep.

    Args:
        min_docs: drop a line if its key occurs in at least this many documents. Rows with the
            same id and text count as one document and share a bitmap.
        keep_first: keep the first occurrence, ordered by ``doc_id`` (nulls last) and position.
        min_chars: lines whose key is shorter than this are always kept.
        key: maps a line to its deduplication key. Keys are compared by a 128-bit hash.

    Returns:
        One row per document with dropped lines: ``doc_id``, the ``DOCUMENT_KEY`` and ``bitmap``.
    """
    with working_tables(docs.sparkSession) as save:
        occurrences = save(_extract_line_occurrences(docs, key, min_chars))
        dropped = _with_line_totals(occurrences).where(col("n_docs") >= min_docs)
        if keep_first:
            dropped = dropped.where(_corpus_position() != col("first_place"))
        return materialize(_encode_bitmaps(dropped))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the lines marked as dropped by ``build_keep_bitmaps``.

    Returns:
        One row per input row: ``document`` (the input row as a struct), ``n_lines``, ``n_dropped``
        and ``kept_text``. Null or empty text counts as one empty line, with an empty ``kept_text``.
    """
    joined = with_document_struct(docs, *document_key()).join(
        bitmaps, DOCUMENT_KEY, "left"
    )
    text = coalesce(col("document.text"), lit(""))
    with_lines = joined.select("document", "bitmap", split_lines(text).alias("lines"))
    filtered = with_lines.withColumn(
        "kept", bind_once(_decode_bitmap(col("bitmap")), _filter_kept_lines)
    )
    return filtered.select(
        "document",
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("kept")).cast("long").alias("n_dropped"),
        array_join("kept", "\n").alias("kept_text"),
    )


def _extract_line_occurrences(
    docs: DataFrame, key: Callable[[Column], Column], min_chars: int
) -> DataFrame:
    keys = transform(split_lines(document_text()), key)
    exploded = docs.select("doc_id", "text", *document_key()).select(
        "doc_id", "text_hash", posexplode(keys).alias("position", "key")
    )
    return exploded.where(length("key") >= min_chars).select(
        xxhash64("key").alias("high"),
        xxhash64(lit(1), "key").alias("low"),
        "doc_id",
        "text_hash",
        "position",
    )


def _corpus_position() -> Column:
    """Return the sort key that orders line occurrences across the corpus."""
    return struct(isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "position")


def _with_line_totals(occurrences: DataFrame) -> DataFrame:
    """Add each line's document count (``n_docs``) and first occurrence (``first_place``)."""
    hot_keys = find_hot_keys(occurrences, _LINE_HASH)
    doc_key = struct("doc_id", "text_hash")
    salted, partition_cols = occurrences, _LINE_HASH
    if hot_keys:
        salted = occurrences.withColumn(
            "slice", pmod(F.hash(doc_key), hot_keys.pieces())
        )
        partition_cols = [*_LINE_HASH, "slice"]

    line_window = Window.partitionBy(*partition_cols).orderBy(
        asc_nulls_last("doc_id"), "text_hash", "position"
    )
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_totals = (
        salted.repartitionByRange(*partition_cols)
        .withColumn(
            "opens_document", ~doc_key.eqNullSafe(lag(doc_key).over(line_window))
        )
        .withColumns(
            {
                "n_docs": count_if("opens_document").over(full_window),
                "first_place": first(_corpus_position()).over(full_window),
            }
        )
    )
    if not hot_keys:
        return with_totals
    # Safe to broadcast: one row per hot key, and there are fewer hot keys than tasks.
    hot_totals = broadcast(_aggregate_hot_lines(occurrences, hot_keys))
    return with_totals.join(hot_totals, _LINE_HASH, "left").withColumns(
        {name: coalesce(f"overall_{name}", name) for name in ("n_docs", "first_place")}
    )


def _aggregate_hot_lines(occurrences: DataFrame, hot_keys: HotKeys) -> DataFrame:
    return (
        occurrences.where(hot_keys.is_hot())
        .groupBy(*_LINE_HASH)
        .agg(
            count_distinct(struct("doc_id", "text_hash")).alias("overall_n_docs"),
            F.min(_corpus_position()).alias("overall_first_place"),
        )
    )


def _encode_bitmaps(dropped: DataFrame) -> DataFrame:
    by_word = dropped.groupBy(
        "doc_id", "text_hash", shiftright("position", 6).alias("word")
    )
    words = by_word.agg(expr("~bit_or(shiftleft(1L, position % 64))").alias("bits"))
    documents = words.groupBy("doc_id", "text_hash").agg(
        sort_array(collect_list(struct("word", "bits"))).alias("words")
    )

    def run_length_encode(sorted_words: Column) -> Column:
        def encode_entry(current: Column, index: Column) -> Column:
            previous = coalesce(get(sorted_words, index - 1)["word"], lit(-1))
            skipped = current["word"] - previous - 1
            return struct(skipped.alias("skipped"), current["bits"].alias("bits"))

        return transform(sorted_words, encode_entry)

    return documents.select(
        "doc_id",
        xxhash64("doc_id").alias("id_hash"),
        "text_hash",
        bind_once(col("words"), run_length_encode).alias("bitmap"),
    )


def _decode_bitmap(bitmap: Column) -> Column:
    def decode_entry(entry: Column) -> Column:
        all_kept = array_repeat(lit(_ALL_KEPT).cast("long"), entry["skipped"])
        return concat(all_kept, array(entry["bits"]))

    return flatten(transform(bitmap, decode_entry))


def _filter_kept_lines(words: Column) -> Column:
    def is_kept(_: Column, position: Column) -> Column:
        word = coalesce(get(words, shiftright(position, 6)), lit(_ALL_KEPT))
        return bit_get(word, position % 64) == 1

    return F.filter("lines", is_kept)
