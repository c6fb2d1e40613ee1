"""Detect licence notices anywhere in a text using MinHash LSH and exact containment checks.

Documents and templates are split into three-token shingles, where a token is a lowercased run of
letters and digits. Documents are scanned with overlapping windows, and templates are split into
segments short enough that each segment of a notice fits in one window. A window that contains
enough of a segment has a known minimum Jaccard similarity with it, and the LSH bands are chosen to
keep the false negative rate for such pairs within the given probability. Each candidate is then
verified by computing the exact fraction of the template's shingles in the surrounding passage.

Candidate generation runs in the scan stage as a broadcast join against the templates. Only
candidate passages are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cartload.llm.notices import LICENSE_NOTICES
from cartload.llm.text import DOCUMENT_KEY, document_key, document_text, bind_once
from cartload.operators.frames import literal_frame

SHINGLE_TOKENS = 3
# Capped because the templates and their band keys are broadcast.
MAX_TEMPLATE_CHARS = 1_000_000
# Hash budget per window. Within it, prefer more rows per band to reduce false positives.
_HASHES_PER_WINDOW = 64


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: sets collide if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def guaranteeing(cls, similarity: float, miss_probability: float) -> LshBanding:
        """Choose a banding with at most ``miss_probability`` at the given Jaccard similarity."""

        def with_rows(rows: int) -> LshBanding:
            band_miss_rate = max(1 - similarity**rows, miss_probability)
            return cls(
                math.ceil(math.log(miss_probability) / math.log(band_miss_rate)), rows
            )

        choices = (with_rows(rows) for rows in (4, 3, 2))
        return next(
            (c for c in choices if c.bands * c.rows <= _HASHES_PER_WINDOW), with_rows(1)
        )

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = LICENSE_NOTICES,
    *,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
    window: int = 8,
    stride: int = 6,
) -> DataFrame:
    """Detect the licences mentioned in each document.

    Args:
        notices: templates by licence name. Each template needs at least three tokens.
        min_containment: minimum fraction of a template's shingles that a passage must contain.
        miss_probability: maximum probability of missing a template that appears in a passage,
            either verbatim or with token substitutions.
        window: number of shingles per window.
        stride: number of shingles between the starts of consecutive windows.

    Returns:
        One row per input row: ``doc_id``; ``licenses``, the sorted licence names (empty if there
        is no match or no text); and ``matches``, each ``license`` with its highest ``containment``.
    """
    if not (
        0 < stride < window and 0 < min_containment <= 1 and 0 < miss_probability < 1
    ):
        raise ValueError(
            "Windows must overlap, and both shares must lie between 0 and 1"
        )
    templates = _build_templates(docs.sparkSession, notices)
    segment_length = window - stride + 1
    segments = _shingle_templates(templates, segment_length)
    similarity = _min_jaccard_similarity(
        segments, segment_length, window, min_containment
    )
    banding = LshBanding.guaranteeing(similarity, miss_probability)

    index = _with_band_keys(segments, segment_length, banding)
    index = index.select("key", "template", F.size("tokens").alias("reach")).distinct()
    tokenized = docs.select(*document_key(), _tokenize(document_text()).alias("tokens"))
    windows = _with_band_keys(
        _shingle_documents(tokenized, window, stride), window, banding
    )
    candidates = (
        windows.join(broadcast(index), "key")
        .select(*DOCUMENT_KEY, "template", _context_tokens(window).alias("passage"))
        .distinct()
    )
    verified = _verified(candidates, templates, min_containment)

    all_docs = docs.select("doc_id", *document_key()).join(
        verified, DOCUMENT_KEY, "left"
    )
    matches = coalesce("matches", array())
    return all_docs.select(
        "doc_id", matches["license"].alias("licenses"), matches.alias("matches")
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    entries = [(name, text) for name, texts in notices.items() for text in texts]
    if not 0 < sum(len(text) for _, text in entries) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must hold between 1 and {MAX_TEMPLATE_CHARS} characters"
        )
    rows = [(template_id, *template) for template_id, template in enumerate(entries)]
    templates = literal_frame(spark, rows, "template int, license string, text string")
    templates = templates.withColumn("tokens", _tokenize(col("text")))
    if too_short := templates.where(F.size("tokens") < SHINGLE_TOKENS).first():
        raise ValueError(
            f"The template {too_short.text!r} has fewer than {SHINGLE_TOKENS} tokens"
        )
    return templates


def _shingle_columns(length: int) -> list[str]:
    return [f"shingle_{offset}" for offset in range(length)]


def _with_shingles(df: DataFrame, starts: Column, length: int) -> DataFrame:
    """Explode to one row per ``start`` with ``length`` shingle hashes, padded with the last one.

    Separate columns are used instead of an array so the MinHash arithmetic stays in codegen.
    """
    last_start = F.size("tokens") - SHINGLE_TOKENS

    def hash_shingle(start: Column) -> Column:
        return F.hash(
            *(get("tokens", start + offset) for offset in range(SHINGLE_TOKENS))
        )

    return df.withColumn("start", explode(starts)).withColumns(
        {
            name: hash_shingle(least(col("start") + offset, last_start))
            for offset, name in enumerate(_shingle_columns(length))
        }
    )


def _shingle_templates(templates: DataFrame, length: int) -> DataFrame:
    last_start = greatest(F.size("tokens") - SHINGLE_TOKENS - length + 1, lit(0))
    return _with_shingles(templates, sequence(lit(0), last_start), length)


def _shingle_documents(tokenized: DataFrame, length: int, stride: int) -> DataFrame:
    last_start = F.size("tokens") - SHINGLE_TOKENS
    starts = when(last_start >= 0, sequence(lit(0), last_start, lit(stride)))
    return _with_shingles(tokenized, starts, length)


def _min_jaccard_similarity(
    segments: DataFrame, length: int, window: int, containment: float
) -> float:
    """Return the minimum segment-window Jaccard similarity at the given containment."""
    sizes = segments.select(
        F.size(array_distinct(array(_shingle_columns(length))))
    ).distinct()
    min_overlaps = {size: math.ceil(containment * size) for (size,) in sizes.collect()}
    return min(
        overlap / (window + size - overlap) for size, overlap in min_overlaps.items()
    )


def _with_band_keys(df: DataFrame, length: int, banding: LshBanding) -> DataFrame:
    """Explode to one row per band, with a ``key`` hashed from the band and its MinHash values."""
    banded = df.withColumn("band", explode(sequence(lit(1), lit(banding.bands))))
    seeds = {f"seed_{row}": F.hash("band", lit(row)) for row in range(banding.rows)}
    minhashes = (
        least(
            *(
                F.hash(col(name).bitwiseXOR(col(seed)))
                for name in _shingle_columns(length)
            )
        )
        for seed in seeds
    )
    return banded.withColumns(seeds).withColumn("key", xxhash64("band", *minhashes))


def _context_tokens(window: int) -> Column:
    """Join a window's tokens into a passage, extended by the template length on each side."""
    start = greatest(col("start") - col("reach"), lit(0))
    end = col("start") + window + col("reach")
    return array_join(F.slice("tokens", start + 1, end - start), " ")


def _shingle_set(tokens: Column) -> Column:
    def build_shingle(start: Column) -> Column:
        return concat_ws(
            " ", *(tokens[start + offset] for offset in range(SHINGLE_TOKENS))
        )

    starts = sequence(lit(0), F.size(tokens) - SHINGLE_TOKENS)
    return array_distinct(transform(starts, build_shingle))


def _verified(
    candidates: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    template_shingles = templates.select(
        "template", "license", _shingle_set(col("tokens")).alias("wanted")
    )
    overlap = array_intersect("wanted", bind_once(split("passage", " "), _shingle_set))
    return (
        candidates.join(broadcast(template_shingles), "template")
        .groupBy(*DOCUMENT_KEY, "license")
        .agg(F.max(F.size(overlap) / F.size("wanted")).alias("containment"))
        .where(col("containment") >= min_containment)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_list(struct("license", "containment"))).alias("matches")
        )
    )
