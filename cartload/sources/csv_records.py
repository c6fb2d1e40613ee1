"""Split CSV files into records in parallel, using the same rules regardless of file size.

A quote opens a quoted value only at the start of a field; elsewhere it is a literal character. A
record ends at the first line feed outside a quoted value. If a value is unterminated, or makes its
record longer than ``MAX_RECORD_CHARS``, each affected line becomes a separate record.

Files are processed in *blocks* of whole lines. Each block is parsed twice, once for each possible
initial state: outside or inside a quoted value. A pass over the resulting compact summaries then
resolves the actual state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
)

from cartload.storage.scratch import Save

LINES_PER_BLOCK = 1024
MAX_RECORD_CHARS = 16 << 20

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\n]*+'
_RECORD_PATTERN = rf"(?!\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+(?:\n|\z)"
_NON_EMPTY_PATTERN = r"[^\r\n]"


def blocks_from_contents(files: DataFrame) -> DataFrame:
    """Split files, given as ``file_name`` and ``content`` columns, into blocks."""
    text = concat(regexp_replace("content", "\\A\ufeff", ""), lit("\n"))
    blocks = regexp_extract_all(text, lit(rf"(?:[^\n]*+\n){{1,{LINES_PER_BLOCK}}}+"), 0)
    return files.select("file_name", posexplode(blocks).alias("block", "text"))


def blocks_from_lines(lines: DataFrame) -> DataFrame:
    """Group a text file scan with ``file_name``, ``value`` and ``_metadata`` into blocks."""
    line_id = monotonically_increasing_id().alias("n")
    indexed_lines = lines.select(
        "file_name", "value", "_metadata.file_block_start", line_id
    )
    block = expr(f"struct(file_block_start, n DIV {LINES_PER_BLOCK} AS part) AS block")
    sorted_lines = sort_array(collect_list(struct("n", "value")))["value"]
    text = concat(array_join(sorted_lines, "\n"), lit("\n"))
    return indexed_lines.groupBy("file_name", block).agg(text.alias("text"))


def split_records(blocks: DataFrame, save: Save) -> DataFrame:
    """Return the ``file_name`` and ``text`` of each record, excluding headers and empty lines."""
    summaries = save(_summarise_blocks(blocks))
    resolved_blocks = summaries.select("file_name", "block", "text").join(
        _resolve_block_boundaries(summaries.drop("text")), ["file_name", "block"]
    )
    is_fragment = expr("record IS NOT NULL AND is_sound")
    fragments = sort_array(collect_list(struct("block", "text")))["text"]
    reassembled_records = (
        _pieces(resolved_blocks.where("begins_inside OR ends_inside"))
        .where(is_fragment)
        .groupBy("file_name", "record")
        .agg(
            array_join(fragments, "").alias("text"),
            bool_or("is_header").alias("is_header"),
        )
    )
    parts = when(col("is_sound"), array("text")).otherwise(split("text", "\n"))
    single_block_records = (
        _pieces(resolved_blocks)
        .where(~is_fragment)
        .select("file_name", "is_header", posexplode(parts).alias("part", "text"))
        .withColumn("is_header", expr("is_header AND part = 0"))
    )
    records = single_block_records.drop("part").unionByName(
        reassembled_records.drop("record")
    )
    return records.where(
        ~col("is_header") & col("text").rlike(_NON_EMPTY_PATTERN)
    ).select("file_name", regexp_replace("text", r"\r?\n?\z", "").alias("text"))


def _split_block(begins_inside: Column) -> Column:
    """Split a block into records. The last element is any unterminated text plus a sentinel
    character. A quote is prepended if the block begins inside a quoted value."""
    text = concat(when(begins_inside, '"').otherwise(""), "text", lit("$"))
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def _summarise_blocks(blocks: DataFrame) -> DataFrame:
    """Compute the lengths of leading and trailing record fragments for each initial quote state."""
    parsed = blocks.withColumns(
        {"outside": _split_block(lit(False)), "inside": _split_block(lit(True))}
    )
    return parsed.select(
        *blocks.columns,
        col("text").rlike(_NON_EMPTY_PATTERN).alias("is_filled"),
        expr("length(element_at(outside, -1)) - 1 AS open_if_outside"),
        expr(
            "length(element_at(inside, -1)) - IF(size(inside) = 1, 2, 1) AS open_if_inside"
        ),
        expr("IF(size(inside) = 1, 0, length(inside[0]) - 1) AS closing_if_inside"),
    )


def _resolve_block_boundaries(summaries: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state and validate the records that span blocks."""
    file_window = Window.partitionBy("file_name").orderBy("block")
    cumulative = file_window.rowsBetween(Window.unboundedPreceding, 0)
    record_window = Window.partitionBy("file_name", "last_record")

    # A block either resets the quote state to a fixed value, preserves it, or toggles it.
    open_if_outside = col("open_if_outside") > 0
    open_if_inside = col("open_if_inside") > 0
    toggle_parity = (
        count_if(open_if_outside & ~open_if_inside).over(cumulative) % 2 == 1
    )
    reset_state = when(
        open_if_outside == open_if_inside, open_if_outside != col("is_reversed")
    )
    last_reset = coalesce(
        last(reset_state, ignorenulls=True).over(cumulative), lit(False)
    )

    closing_chars = lead(expr("IF(begins_inside, closing_if_inside, 0)")).over(
        file_window
    )
    open_chars = expr("IF(begins_inside, open_if_inside, open_if_outside)")
    has_record_boundary = expr("NOT begins_inside OR closing_if_inside > 0")
    is_terminated = bool_and(isnotnull("chars")).over(record_window)
    is_within_limit = F.sum("chars").over(record_window) <= MAX_RECORD_CHARS
    return (
        summaries.withColumn("is_reversed", toggle_parity)
        .withColumn("ends_inside", last_reset != col("is_reversed"))
        .withColumn(
            "begins_inside", lag("ends_inside", default=False).over(file_window)
        )
        .withColumns(
            {
                "last_record": count_if(has_record_boundary).over(cumulative),
                "chars": open_chars + closing_chars,
                "has_header": col("is_filled")
                & (count_if("is_filled").over(cumulative) == 1),
            }
        )
        .withColumn("end_is_sound", is_terminated & is_within_limit)
        .withColumn("start_is_sound", lag("end_is_sound").over(file_window))
    )


def _pieces(blocks: DataFrame) -> DataFrame:
    """Return one row per record or fragment; a record's fragments share its ``record`` number."""
    header_pos = regexp_count(regexp_extract("text", r"\A[\r\n]*", 0), lit("\n"))
    parsed = blocks.withColumns(
        {"pieces": _split_block(col("begins_inside")), "header": header_pos}
    )
    indexed = parsed.withColumn("last", size("pieces") - 1).drop("text")
    is_first = "(begins_inside AND position = 0)"
    is_last = "(position = last)"
    return indexed.select(
        "*", posexplode_outer("pieces").alias("position", "piece")
    ).selectExpr(
        "file_name",
        "block",
        f"substr(left(piece, length(piece) - int{is_last}), 1 + int{is_first}) AS text",
        f"CASE WHEN {is_last} THEN last_record WHEN {is_first} THEN last_record - 1 END AS record",
        f"""CASE WHEN {is_last} THEN end_is_sound WHEN {is_first} THEN start_is_sound
            ELSE length(piece) <= {MAX_RECORD_CHARS} END AS is_sound""",
        "has_header AND position = header AS is_header",
    )
