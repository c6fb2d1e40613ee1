"""Duplicate detection and deduplication that avoid shuffling unique rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartload.functions.hashes import fingerprint
from cartload.operators.prefilter import bloom_semi_join, bloom_anti_join
from cartload.storage.scratch import materialize


def has_unique_fingerprints(df: DataFrame) -> bool:
    """Return whether all row fingerprints are unique, which guarantees there are no duplicates."""
    return _find_duplicate_fingerprints(df).isEmpty()


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows. Equivalent to ``df.distinct()``, but cheaper when they are rare."""
    duplicate_hashes_df = materialize(_find_duplicate_fingerprints(df))
    hashed_df = df.withColumn("_fingerprint", fingerprint(df.columns))
    unique_df = bloom_anti_join(
        hashed_df, duplicate_hashes_df, duplicate_hashes_df.columns
    )
    possible_duplicates_df = bloom_semi_join(
        hashed_df, duplicate_hashes_df, duplicate_hashes_df.columns
    )
    return unique_df.unionByName(possible_duplicates_df.distinct()).drop("_fingerprint")


def _find_duplicate_fingerprints(df: DataFrame) -> DataFrame:
    counts_df = df.groupBy(fingerprint(df.columns).alias("_fingerprint")).count()
    return counts_df.where("count > 1").drop("count")
