"""Exact deduplication using a tree merge of sorted digest runs.

Each input partition becomes a *run*: its sorted distinct digests, each with a count and the
smallest identifier seen. At every level, ``fan_in`` adjacent runs are merged into one. The merged
run is range-partitioned by digest across the partitions that held its inputs, so no task ever
holds more than one partition's share. A text has at most one entry per run, however often it
is duplicated.

    level 0   [a] [b] [c] [d]                      four runs
    level 1   [ab: low half] [ab: high] [cd: low] [cd: high]
    level 2   [abcd: first quarter] ... [abcd: last quarter]

Texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    isnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from cartload.llm.text import document_text
from cartload.operators.skew import skew_join
from cartload.storage.scratch import materialize

# The length and an independent hash guard against SHA-256 collisions.
_DEDUP_KEY = ["digest", "length", "checksum"]


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalize: Callable[[Column], Column] | None = None,
    identifier: Column | None = None,
    fan_in: int = 8,
) -> DataFrame:
    """Group identical texts and choose the row to keep from each group.

    Args:
        normalize: applied to each text before it is compared.
        identifier: the row with the smallest value is kept; defaults to ``doc_id``.
            Nulls sort last, and ties are broken by the smaller ``doc_id``.
        fan_in: the number of runs merged at once.

    Returns:
        One row per input row: ``doc_id``, ``keep_id`` (the kept row's id), ``group_size``,
        ``kept`` and ``text_sha256`` (of the normalised text). Null and empty texts form one group.
        Exactly one row per group is kept, even if rows are identical in every column.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    identifier = col("doc_id") if identifier is None else identifier
    text = normalize(document_text()) if normalize else document_text()
    texts = docs.select("doc_id", identifier.alias("identifier"), text.alias("text"))
    digests = materialize(_compute_digests(texts))

    duplicate_groups = _merge_tree(digests, fan_in).where("group_size > 1").drop("slot")
    joined = skew_join(
        digests, duplicate_groups, _DEDUP_KEY, spread_by=["row"], how="left"
    )
    is_unique = col("group_size").isNull()
    return joined.select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("holder.doc_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("row") == col("holder.row"))).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _compute_digests(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id",
        "identifier",
        monotonically_increasing_id().alias("row"),
        spark_partition_id().alias("partition"),
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("length"),
        xxhash64("text").alias("checksum"),
    )


def _merge_tree(digests: DataFrame, fan_in: int) -> DataFrame:
    """Merge all runs into the root run. An entry's ``slot`` is the partition that holds it."""
    n_slots = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leaves = digests.select(
        (col("partition") % n_slots).alias("slot"),
        *_DEDUP_KEY,
        struct(isnull("identifier"), "identifier", "doc_id", "row").alias("holder"),
        lit(1).cast("long").alias("group_size"),
    )
    runs, span = _merge_entries(leaves), 1
    while span < n_slots:
        span *= fan_in
        shuffled = runs.withColumn("slot", _target_slot(span, n_slots)).repartitionById(
            n_slots, "slot"
        )
        runs = _merge_entries(shuffled.sortWithinPartitions("slot", *_DEDUP_KEY))
    return runs


def _target_slot(span: int, n_slots: int) -> Column:
    """Return the partition that owns the entry's digest range, among the ``span`` being merged."""
    first_slot = col("slot") - col("slot") % span
    n_merged_slots = least(lit(span), n_slots - first_slot)
    leading_bits = conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("long")
    return (first_slot + shiftright(leading_bits * n_merged_slots, 32)).cast("int")


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("slot", *_DEDUP_KEY).agg(
        F.min("holder").alias("holder"), F.sum("group_size").alias("group_size")
    )
