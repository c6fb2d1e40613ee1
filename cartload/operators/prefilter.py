"""Bloom filter prefiltering for joins, to avoid shuffling wide rows that have no match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# The Bloom filter is broadcast, and has at most this many rows of two longs.
FILTER_WORDS = 1 << 20


def bloom_semi_join(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return all ``rows`` whose key is in ``keys_df``, plus a few false positives.

    Uses a Bloom filter with 64-bit blocks. Beyond roughly ten million keys the filter saturates
    and the false positive rate grows, so an exact join must follow.
    """
    return _join_bloom_filter(rows, keys_df, on, "left_semi")


def bloom_anti_join(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out, without shuffling them."""
    return _join_bloom_filter(rows, keys_df, on, "left_anti")


def exact_anti_join(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform an exact anti join, shuffling only the rows that pass ``bloom_semi_join``."""
    false_positives_df = bloom_semi_join(rows, keys_df, on).join(
        keys_df, list(on), "left_anti"
    )
    return bloom_anti_join(rows, keys_df, on).unionByName(false_positives_df)


def _join_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    hash_expr = f"xxhash64({', '.join(on)})"
    word_index = expr(f"pmod(shiftright({hash_expr}, 18), {FILTER_WORDS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int({hash_expr} >> {shift} & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter_df = keys_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(bitmask).alias("filter_bits")
    )
    might_contain = (word_index == col("filter_word")) & (
        col("filter_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_filter_df), might_contain, how)
