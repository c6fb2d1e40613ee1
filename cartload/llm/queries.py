"""Queries that run each corpus operator on the full ``documents`` table with production settings.

Text and token id outputs are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, crc32, sha2

from cartload.llm import recipe
from cartload.llm.exact import find_exact_duplicates
from cartload.llm.jaccard import jaccard_join
from cartload.llm.licenses import scan_licenses
from cartload.llm.lines import apply_bitmaps, build_keep_bitmaps
from cartload.llm.quality_classifier import score_quality, train_quality_classifier
from cartload.llm.quality_rules import apply_quality_rules, learn_quality_rules
from cartload.llm.recipe import read_documents
from cartload.llm.substrings import remove_duplicate_passages
from cartload.llm.text import ascii_lower
from cartload.llm.toxicity import score_toxicity


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix 1.5 times the size of the corpus."""
    return recipe.plan_source_mix(read_documents(spark, source_dir)).allocation()


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign documents to connected components by Jaccard similarity >= 0.85 on 4-word shingles."""
    docs = read_documents(spark, source_dir)
    return jaccard_join(docs, shingle_words=4, threshold=0.85).components()


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 35 words from each document."""
    return remove_duplicate_passages(
        read_documents(spark, source_dir), min_words=35
    ).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each document against the base rules and those learned from ``labels.quality``."""
    docs = read_documents(spark, source_dir)
    rules = learn_quality_rules(
        docs, recipe.read_training_labels(spark, source_dir, "quality")
    )
    return apply_quality_rules(docs, rules).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rule"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_documents(spark, source_dir)
    scores = score_toxicity(docs, recipe.build_toxicity_model(docs, source_dir))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", recipe.held_out().alias("held_out"), "score", predicted
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the 2,048-token training sequences."""
    return recipe.build_sequence_segments(
        read_documents(spark, source_dir), tokenizer_dir
    ).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality with a classifier weakly supervised by heuristics."""
    docs = read_documents(spark, source_dir)
    return score_quality(docs, train_quality_classifier(docs))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect common licence notices in each document."""
    return scan_licenses(read_documents(spark, source_dir))


def boilerplate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove all occurrences of lines that appear in at least ten documents."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_docs=10, keep_first=False)
    ).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the highest id in each group."""
    docs = read_documents(spark, source_dir)
    return find_exact_duplicates(
        docs, normalize=ascii_lower, identifier=bitwise_not("doc_id")
    )
