"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
Many joins here have an aggregate on one side, so hot keys are detected up front and salted.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

# Sampling fraction, increased when the sample would be smaller than a few megabytes.
PROBE_FRACTION = 0.01
MIN_PROBE_BYTES = 4 << 20
MIN_PROBED_ROWS_PER_HOT_KEY = 20
# Even with few shuffle partitions, a hot key is split into buckets of at most 1% of the table.
MIN_SHARES = 100
# Target number of output rows per task in a fan-out step.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class HotKeys:
    """Keys that exceed one task's share of a table, with the number of shares each holds.

    Keys are stored as hashes, which handles both composite and null keys. A hash collision only
    causes a non-skewed key to be treated as hot.
    """

    columns: tuple[str, ...]
    shares: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.shares)

    def is_hot(self) -> Column:
        hashes = ", ".join(f"{key}L" for key in self.shares)
        return expr(f"{_key_hash(self.columns)} IN ({hashes})")

    def pieces(self) -> Column:
        """Return the number of salt buckets for the row's key, or 1 for a non-skewed key."""
        entries = ", ".join(f"{key}L, {shares}" for key, shares in self.shares.items())
        nb_buckets = expr(f"map({entries})[{_key_hash(self.columns)}]")
        return when(self.is_hot(), nb_buckets).otherwise(1)


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Find keys that exceed one task's share of the rows; there are fewer such keys than tasks.

    Counts are estimated from a sample of the key columns. They only affect partitioning, never
    results. Input within the broadcast threshold is not sampled.
    """
    keys_df = rows.selectExpr(f"{_key_hash(columns)} AS key")
    size_bytes = _input_bytes(keys_df)
    if size_bytes <= _broadcast_threshold(keys_df):
        return HotKeys(tuple(columns), {})
    nb_tasks = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MIN_SHARES
    )
    return HotKeys(
        tuple(columns),
        _estimate_hot_key_shares(
            _SkewProbe(keys_df, keys_df.semanticHash(), size_bytes, nb_tasks)
        ),
    )


@dataclass(frozen=True)
class _SkewProbe:
    """Cache key for skew estimates, compared by query plan, input size and task count."""

    keys: DataFrame = field(compare=False)
    plan: int
    size: int
    tasks: int


@functools.lru_cache(maxsize=128)
def _estimate_hot_key_shares(probe: _SkewProbe) -> dict[int, int]:
    fraction = min(1.0, max(PROBE_FRACTION, MIN_PROBE_BYTES / max(probe.size, 1)))
    counts_df = probe.keys.sample(fraction, seed=0).groupBy("key").count()
    shares = ceil(col("count") * probe.tasks / counts_df.agg(F.sum("count")).scalar())
    hot_keys_df = counts_df.where(
        (col("count") >= MIN_PROBED_ROWS_PER_HOT_KEY) & (shares > 1)
    )
    return dict(
        sorted(hot_keys_df.select("key", shares).collect(), key=lambda row: -row[1])
    )


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: Sequence[str] = (),
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join large, possibly skewed ``rows`` to a ``lookup_df`` with few rows per key.

    A lookup table within Spark's broadcast threshold is joined directly. Otherwise each hot key
    is salted across several tasks, and the lookup rows for that key are replicated to each.

    Args:
        spread_by: columns that distinguish rows with the same key. The salt is their hash rather
            than a random number, so task retries partition rows deterministically. Omit if rows
            may be exact duplicates; they are then salted by input partition id.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        keys_like: a DataFrame with the same hot keys as ``rows`` that is cheaper to scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the repeated rows of the table")
    join_keys = [on] if isinstance(on, str) else list(on)
    key_source_df = rows if keys_like is None else keys_like
    if _is_broadcastable(lookup_df) or not (
        hot_keys := find_hot_keys(key_source_df, join_keys)
    ):
        return rows.join(lookup_df, join_keys, how)
    salt_source = F.hash(*spread_by) if spread_by else spark_partition_id()
    salted_df = rows.withColumn("_salt", pmod(salt_source, hot_keys.pieces()))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), hot_keys.pieces() - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def repartition_for_fanout(
    rows: DataFrame, keys: Sequence[str], nb_output_rows: int
) -> DataFrame:
    """Repartition by key ahead of a fan-out step that produces about ``nb_output_rows`` rows.

    Spark sizes tasks by their input, so it creates too few when the output is much larger.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, nb_output_rows // ROWS_PER_TASK + 1), *keys
    )


def _is_broadcastable(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _broadcast_threshold(df)


def _input_bytes(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        scans.apply(index).stats().sizeInBytes() for index in range(scans.size())
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _key_hash(columns: Sequence[str]) -> str:
    # Cast to string so both sides of a join hash identically even if their integer widths differ.
    return "xxhash64({})".format(", ".join(f"string(`{column}`)" for column in columns))
