"""Build the shingle sets of a corpus and prune them for a similarity join.

A *singleton* shingle occurs in only one set. It cannot be in any intersection, so only a count is
needed (``n_private``), and a set with too many singletons cannot match any other. That applies to
most sets in a corpus. Probing a fixed fraction of the hash range prunes most of them, so only the
rest have all their shingles counted. Pruning is exact: a set with a match is never dropped.

Shingles are compared by 64-bit fingerprints, and whole sets by 128-bit digests.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from cartload.llm.batches import (
    Chunks,
    Columns,
    map_chunks,
    counts_to_offsets,
    concat_ranges,
    make_span_hasher,
    split_words,
)
from cartload.llm.text import DOCUMENT_KEY, document_key, document_text
from cartload.operators.prefilter import exact_anti_join, bloom_semi_join
from cartload.operators.skew import skew_join
from cartload.storage.scratch import materialize, working_tables

# The fraction of shingles probed first, as a multiple of the allowed fraction of singletons.
_PROBE_FACTOR = 1.6


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Map documents to shingle sets and find the candidate sets for a similarity join.

    Returns:
        * Per input row: ``doc_id``, the ``DOCUMENT_KEY``, ``size`` and ``set_id``, which is the
          same for rows with equal sets and null for an empty set.
        * Per candidate set: ``set_id``, ``size``, and the shingles that it shares with any other
          set, rarest first, in ``shared`` with their ``frequencies``.
    """
    texts = docs.select("doc_id", *document_key(), document_text().alias("text"))
    with working_tables(docs.sparkSession) as save:
        profiles = save(
            _build_set_profiles(
                texts, shingle_words, _PROBE_FACTOR * float(1 - threshold)
            )
        )
        sets = save(_deduplicate_sets(profiles))
        set_ids = sets.select("digest", "set_id")
        with_set_ids = skew_join(
            profiles.drop("probes"), set_ids, "digest", spread_by=["row"], how="left"
        )
        members = materialize(with_set_ids.drop("digest"))

        duplicates = members.where("row != set_id")
        distinct_profiles = exact_anti_join(
            profiles.select("row", "probes"), duplicates, ["row"]
        )
        singleton_counts = _count_singleton_shingles(
            distinct_profiles.withColumnRenamed("row", "set_id")
        )
        sets_with_counts = sets.join(singleton_counts, "set_id", "left").fillna(
            {"n_private": 0}
        )
        prefiltered = save(
            sets_with_counts.where(col("n_private") <= max_missing_shingles(threshold))
        )

        postings = save(_explode_shingles(texts, prefiltered, shingle_words))
        ranked = _sort_shingles_by_frequency(
            postings, save(_count_shared_shingles(postings))
        )
        candidates = ranked.where(
            col("size") - size("shared") <= max_missing_shingles(threshold)
        )
        return members.drop("row"), materialize(candidates)


def max_missing_shingles(threshold: Fraction) -> Column:
    """Return how many of a set's ``size`` shingles another set can lack and meet the threshold."""
    max_distance = 1 - threshold
    return expr(f"size * {max_distance.numerator} div {max_distance.denominator}")


def _build_set_profiles(
    texts: DataFrame, shingle_words: int, probe_fraction: float
) -> DataFrame:
    last_probe = int(min(probe_fraction, 1.0) * (2**64 - 2**12)) - 2**63
    profiles = map_chunks(
        texts,
        functools.partial(
            _profile_partition, shingle_words=shingle_words, last_probe=last_probe
        ),
        carried=["doc_id", *DOCUMENT_KEY],
        added="digest binary, size long, probes array<long>",
    )
    return profiles.withColumn("row", monotonically_increasing_id())


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return each distinct non-empty set, using its lowest row ID as ``set_id``."""
    return (
        profiles.where("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("row").alias("set_id"),
            *(min_by(name, "row").alias(name) for name in DOCUMENT_KEY),
        )
    )


def _count_singleton_shingles(probes: DataFrame) -> DataFrame:
    postings = probes.select(
        "set_id", explode_outer("probes").alias("shingle")
    ).dropna()
    frequencies = postings.groupBy("shingle").agg(
        count("*").alias("frequency"), F.min("set_id").alias("set_id")
    )
    return (
        frequencies.where("frequency = 1")
        .groupBy("set_id")
        .agg(count("*").alias("n_private"))
    )


def _explode_shingles(
    texts: DataFrame, sets: DataFrame, shingle_words: int
) -> DataFrame:
    """Return one row per shingle of each set in ``sets``."""
    prefiltered = bloom_semi_join(texts, sets, DOCUMENT_KEY)
    matched = prefiltered.join(sets, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, "set_id", "size", "text"
    )
    shingle_sets = map_chunks(
        matched.dropDuplicates(DOCUMENT_KEY),
        functools.partial(_shingle_partition, shingle_words=shingle_words),
        carried=["set_id", "size"],
        added="shingles array<long>",
    )
    return shingle_sets.select("set_id", "size", explode("shingles").alias("shingle"))


def _count_shared_shingles(postings: DataFrame) -> DataFrame:
    frequencies = postings.groupBy("shingle").agg(count("*").alias("frequency"))
    return frequencies.where("frequency > 1")


def _sort_shingles_by_frequency(
    postings: DataFrame, frequencies: DataFrame
) -> DataFrame:
    shared = skew_join(postings, frequencies, "shingle", spread_by=["set_id"])
    ranked = (
        shared.repartition("set_id")
        .groupBy("set_id", "size")
        .agg(sort_array(collect_list(struct("frequency", "shingle"))).alias("ranked"))
    )
    return ranked.selectExpr(
        "set_id", "size", "ranked.shingle AS shared", "ranked.frequency AS frequencies"
    )


def _iter_sorted_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> Iterator[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    lengths = np.repeat(np.minimum(n_words, shingle_words), counts)
    fingerprints = make_span_hasher(words)(starts, starts + lengths)
    for shingles in np.split(fingerprints, counts_to_offsets(counts)[1:-1]):
        shingles.sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        yield shingles[is_first]


def _profile_partition(chunks: Chunks, shingle_words: int, last_probe: int) -> Columns:
    for chunk in chunks:
        sets = list(_iter_sorted_shingle_sets(chunk["text"], shingle_words))
        yield (
            *(chunk[name] for name in ("doc_id", *DOCUMENT_KEY)),
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            [len(shingles) for shingles in sets],
            [shingles[: shingles.searchsorted(last_probe)] for shingles in sets],
        )


def _shingle_partition(chunks: Chunks, shingle_words: int) -> Columns:
    for chunk in chunks:
        yield chunk["set_id"], chunk["size"], list(
            _iter_sorted_shingle_sets(chunk["text"], shingle_words)
        )
