"""Counts and ratios that describe a text, for quality rules and heuristic labellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from cartload.llm.text import WORD_PATTERN, document_text, bind_once, split_lines, words

REPEAT_WINDOW = 8
_NON_LETTERS = r"[^\p{L}\x20\x09-\x0D\p{M}]+"

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "ended_line_share": ("n_ended_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_statistics(docs: DataFrame, *carried: str) -> DataFrame:
    """Return the ``carried`` columns, the counts below and the ``RATIOS`` (0 on division by zero).

    * ``n_words``, ``n_distinct_words``, and ``word_chars``, the total code points in all words
    * ``n_symbols``: any of ``#*$%&|<>``; ``n_non_letters``, ``n_capitals``, ``n_digits`` in words
    * ``n_short_words``: words of two or three characters, which covers most function words
    * ``n_echoes``: words equal to the previous word
    * ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text
    * ``n_lines``: lines containing a word; of these, ``n_dup_lines`` duplicate an earlier line and
      ``n_ended_lines`` end with terminal punctuation
    """
    text = col("text")
    tokenized = docs.select(*carried, document_text().alias("text")).withColumns(
        {
            "words": words(text),
            "lines": F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN)),
            "non_letters": array_join(
                regexp_extract_all(text, lit(_NON_LETTERS), 0), ""
            ),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": _count_characters("non_letters", "[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_distinct_words": size(array_distinct("words")),
        "n_non_letters": length("non_letters"),
        "n_capitals": _count_characters("text", r"\p{Lu}"),
        "n_digits": _count_characters("non_letters", "[0-9]"),
        "n_short_words": size(F.filter("words", lambda word: length(word).isin(2, 3))),
        "n_echoes": size(
            F.filter("words", lambda word, i: word == get("words", i - 1))
        ),
        "n_lines": size("lines"),
        "n_ended_lines": size(F.filter("lines", _has_terminal_punctuation)),
    }
    with_counts = tokenized.select(
        *carried, *(expr.cast("long").alias(name) for name, expr in counts.items())
    )
    return with_counts.withColumns(
        {
            name: coalesce(try_divide(numerator, denominator), lit(0.0))
            for name, (numerator, denominator) in RATIOS.items()
        }
    )


def _count_characters(column: str, character_class: str) -> Column:
    return regexp_count(column, lit(character_class))


def _has_terminal_punctuation(line: Column) -> Column:
    return substring(line, -8, 8).rlike(r"[.!?…。][\"'»”)]?\s*\z")


def _count_repeated_words(all_words: Column) -> Column:
    """Count words in repeated windows, using hashes to skip the exact comparison for most texts."""

    def count_repeats(tokens: Column) -> Column:
        def build_window(start: Column) -> Column:
            window = (tokens[start + offset] for offset in range(REPEAT_WINDOW))
            return struct(concat_ws(" ", *window).alias("text"), start.alias("start"))

        n_windows = size(tokens) - REPEAT_WINDOW + 1
        starts = sequence(lit(0), n_windows - 1)
        hashes = F.slice(_window_hashes(tokens), 1, n_windows)
        duplicate_starts = bind_once(
            sort_array(transform(starts, build_window)), _duplicate_window_starts
        )
        return (
            when(n_windows < 2, 0)
            .when(size(array_distinct(hashes)) == n_windows, 0)
            .otherwise(bind_once(duplicate_starts, _count_covered_words))
        )

    return bind_once(all_words, count_repeats)


def _window_hashes(tokens: Column) -> Column:
    """Hash the 8-gram starting at each word, doubling the window width at each step."""

    def double_width(hashes: Column, width: int) -> Column:
        def combine_with_shifted(current: Column) -> Column:
            shifted = F.slice(current, width + 1, size(current))
            return zip_with(current, shifted, lambda left, right: xxhash64(left, right))

        return bind_once(hashes, combine_with_shifted)

    return double_width(double_width(double_width(tokens, 1), 2), 4)


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return window["text"].isin(
            get(windows, i - 1)["text"], get(windows, i + 1)["text"]
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count covered words, truncating each window at the next start to avoid double counting."""
    lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(lengths, lit(0), lambda acc, x: acc + x)
