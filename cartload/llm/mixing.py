"""Mix sources to target weights using deterministic hash-based sampling.

Each document has a fixed sampling hash (``draw``). A source is repeated for as many full epochs as
fit in its target, and a threshold on the hash samples the remainder. The threshold is found from a
histogram of sizes by hash prefix, refining only the bucket that contains the target until it holds
a single hash value. Applying the mix is then a filter, so documents are never sorted or shuffled.

Samples are nested: with the same seed, a larger target selects a superset of a smaller one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cartload.llm.text import document_text, with_document_struct, words
from cartload.operators.frames import union_all
from cartload.operators.skew import skew_join
from cartload.storage.scratch import materialize

_SAMPLING_HASH_BITS = 60
_BITS_PER_LEVEL = 10


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that determines how many copies of each document the mix includes.

    Attributes:
        sources: one row per ``source`` with its ``source_size``, ``target``, number of full
            ``epochs``, and the hash ``threshold`` below which a document gets an extra copy.
        sizes: the size and sampling hash of each document.
    """

    sources: DataFrame
    sizes: DataFrame
    max_epochs: float
    seed: int

    def allocation(self) -> DataFrame:
        """Return one row per input row: ``doc_id``, ``size``, the source's ``source_size`` and
        ``target``, ``taken`` (size times copies), ``copies`` and ``source``."""
        return self._with_copies(self.sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * col("copies")).alias("taken"),
            "copies",
            "source",
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the planned number of copies of each row in ``docs``.

        Each epoch is a separate pass, so copies of a document are not adjacent.
        """
        planned = self._with_copies(
            with_document_struct(docs, _source_key(), _sampling_hash(self.seed))
        )
        return union_all(
            planned.where(col("copies") > epoch).select("document.*")
            for epoch in range(math.ceil(self.max_epochs))
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        planned = skew_join(df, self.sources, "source_key", spread_by=["draw"])
        extra_copy = (col("draw") < col("threshold")).cast("long")
        return planned.withColumn("copies", col("epochs") + extra_copy)


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    *,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Allocate a size budget across the values of ``source`` and plan which documents to sample.

    Documents are never split, so a source can miss its target by up to half the size of the
    document at its threshold. Null is treated as a regular source. Rows with the same id and text
    have the same hash and are sampled together. A source with zero weight or size has target 0.

    Args:
        weights: weight by source, defaulting to 0. Alternatively, an expression over one row per
            source with the columns ``source`` and ``source_size``, such as ``sqrt(source_size)``.
        budget: size of the mix, as a multiple of the total corpus size.
        max_epochs: caps each target at this multiple of the source's size. The excess is
            redistributed to the other sources by weight.
        size: document size expression, such as a token count. Defaults to the word count. Null
            and negative sizes count as 0.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    size = F.size(words(document_text())) if size is None else size
    size = greatest(size.cast("long"), lit(0)).alias("size")
    sizes = materialize(
        docs.select("doc_id", _source_key(), size, _sampling_hash(seed))
    )

    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    weighted = totals.withColumn("source", col("source_key.source")).withColumn(
        "weight", greatest(_source_weight(weights).cast("double"), lit(0.0))
    )
    target_size = "bigint(round(target))"
    epoch_size = "greatest(source_size, 1)"
    sources = materialize(
        _with_targets(weighted, budget, max_epochs).selectExpr(
            *("source_key", "source", "source_size", "target"),
            f"{target_size} div {epoch_size} AS epochs",
            f"{target_size} % {epoch_size} AS wanted",
        )
    )
    planned = sources.drop("wanted").join(
        _compute_sampling_thresholds(sizes, sources), "source_key", "left"
    )
    return MixPlan(
        materialize(planned.fillna({"threshold": 0})), sizes, max_epochs, seed
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct("source").alias("source_key")


def _sampling_hash(seed: int) -> Column:
    hashed = xxhash64(lit(seed), "doc_id", document_text())
    return shiftrightunsigned(hashed, 64 - _SAMPLING_HASH_BITS).alias("draw")


def _source_weight(weights: Mapping[str | None, float] | Column) -> Column:
    if isinstance(weights, Column):
        return weights
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0))


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``, computed by water-filling as ``min(cap, level * weight)``.

    Sources reach their caps in order of ``cap / weight``. For each source, assuming that all
    preceding sources are capped gives a lower bound on the level. The largest bound is exact.
    """
    cap = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(try_divide(cap, "weight"), "source_key")
    capped_size = (
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    desc_window = Window.orderBy(try_divide(cap, "weight").desc(), desc("source_key"))
    uncapped_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_budget = (
        F.sum("source_size").over(global_window) * float(budget) - capped_size
    )
    with_levels = sources.withColumn(
        "level", try_divide(remaining_budget, uncapped_weight)
    )
    share = coalesce(F.max("level").over(global_window) * col("weight"), lit(0.0))
    return with_levels.withColumn("target", least(cap, share))


def _compute_sampling_thresholds(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source with a partial epoch, find the ``threshold`` that best matches its size."""
    pending = sources.where("wanted > 0").select(
        "source_key", lit(0).alias("bucket"), "wanted"
    )
    resolved = []
    for shift in range(_SAMPLING_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        boundaries = materialize(_refine_boundary_buckets(sizes, pending, shift))
        resolved.append(boundaries.where("first_draw = last_draw"))
        pending = boundaries.where("first_draw < last_draw").select(pending.columns)
        if pending.isEmpty():
            break
    include_boundary = (2 * col("wanted") >= col("size")).cast("long")
    threshold = (col("first_draw") + include_boundary).alias("threshold")
    return union_all(resolved).select("source_key", threshold)


def _refine_boundary_buckets(
    sizes: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Narrow each source's boundary bucket to the sub-bucket that contains its target.

    ``wanted`` is updated to the size still to be sampled from that sub-bucket.
    """
    in_bucket = skew_join(sizes, pending, "source_key", spread_by=["draw"]).where(
        shiftright("draw", shift + _BITS_PER_LEVEL) == col("bucket")
    )
    histogram = in_bucket.groupBy(
        "source_key", shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        first("wanted").alias("wanted"),
        F.min("draw").alias("first_draw"),
        F.max("draw").alias("last_draw"),
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source_key").orderBy("bucket")
    )
    remaining = histogram.withColumn(
        "wanted", col("wanted") - cumulative_size + col("size")
    )
    return remaining.where("0 <= wanted AND wanted < size")
