"""Bounded, deterministic samples for training the classifiers.

Rows are selected by hash and length. Texts can be arbitrarily large, so they stay distributed
across the executors until a byte limit has been applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from cartload.llm.text import document_text
from cartload.operators.frames import union_all
from cartload.storage.scratch import materialize

_SORT_COLUMNS = ["draw", "text_hash", "row"]


def sample_documents(docs: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``doc_id`` and ``text`` of up to ``max_rows`` documents, sampled by ID hash."""
    hashes = docs.select(_sampling_hash())
    sampled_hashes = _bottom_k_sample(hashes, hashes.count(), max_rows).distinct()
    return _with_texts(docs, sampled_hashes, ["draw"], max_rows)


def sample_labelled(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Return the ``doc_id``, ``text`` and ``label`` of up to ``max_per_class`` IDs per class.

    Labels other than 0 or 1, or with no matching document, are ignored. An ID with both labels is
    an example of both classes. ``weight`` is the number of labelled documents a row represents.
    """
    examples = (
        labels.where(col("label").cast("int").isin(0, 1))
        .select("doc_id", _sampling_hash(), col("label").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    class_counts = {0: 0, 1: 0} | dict(examples.groupBy("label").count().collect())
    sampled_labels = union_all(
        _bottom_k_sample(
            examples.where(col("label") == label), count, max_per_class
        ).withColumn("weight", lit(max(1.0, count / max_per_class)))
        for label, count in class_counts.items()
    )
    return _with_texts(docs, sampled_labels, ["doc_id", "draw"], 2 * max_per_class)


def limit_by_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Return the first rows of a sample, in order, whose full texts fit within ``max_bytes``."""
    within_limit = col("bytes") <= max_bytes
    cumulative_bytes = F.sum("bytes").over(Window.orderBy(*_SORT_COLUMNS))
    selected = (
        sample.where(within_limit)
        .select("row", cumulative_bytes.alias("bytes"))
        .where(within_limit)
    )
    return (
        _filter_to_sample(sample, selected)
        .repartition(1)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )


def _sampling_hash() -> Column:
    return shiftrightunsigned(xxhash64("doc_id"), 1).alias("draw")


def _bottom_k_sample(df: DataFrame, row_count: int, sample_size: int) -> DataFrame:
    # Prefilter well above the expected k-th hash so top-k avoids fetching k rows per partition.
    fraction = min(1.0, (2 * sample_size + 100) / max(row_count, 1))
    return (
        df.where(col("draw") <= fraction * 2.0**63).orderBy("draw").limit(sample_size)
    )


def _with_texts(
    docs: DataFrame, sample: DataFrame, join_keys: list[str], max_rows: int
) -> DataFrame:
    texts = docs.select("doc_id", _sampling_hash(), document_text().alias("text"))
    metadata_columns = {
        "row": monotonically_increasing_id(),
        "text_hash": xxhash64("text"),
        "bytes": octet_length("text"),
    }
    joined = materialize(
        texts.join(broadcast(sample), join_keys).withColumns(metadata_columns)
    )
    # Limit again because duplicate IDs can push the join result past max_rows.
    return _filter_to_sample(
        joined, joined.select(_SORT_COLUMNS).orderBy(*_SORT_COLUMNS).limit(max_rows)
    )


def _filter_to_sample(df: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that are in ``sample``, which is small enough to broadcast."""
    return df.join(broadcast(sample.select("row")), "row", "left_semi")
