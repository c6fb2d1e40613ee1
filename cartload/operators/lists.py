"""Per-group aggregation that shuffles entries as arrays before exploding them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, coalesce, inline

from cartload.operators.skew import find_hot_keys, repartition_for_fanout


def explode_and_reduce(
    df: DataFrame,
    group_key: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    estimated_entries: int,
    keys_like: DataFrame,
) -> DataFrame:
    """Explode arrays into one row per entry and apply ``reduce_fn`` to aggregate by ``group_key``.

    The other columns of ``df`` are arrays that are zipped; short or null arrays are padded with
    nulls. Rows are repartitioned by group first, so per-group aggregates and windows need no
    further shuffle. Hot keys are exploded without repartitioning and stay spread across tasks.

    Args:
        estimated_entries: approximate total number of entries. Only sets the partition count.
        keys_like: a DataFrame with the same hot keys that is cheap to read.
    """
    array_cols = [name for name in df.columns if name != group_key]
    entries = inline(arrays_zip(*(coalesce(name, array()) for name in array_cols)))

    def reduce_entries(subset: DataFrame) -> DataFrame:
        return reduce_fn(subset.select(group_key, entries.alias(*array_cols)))

    def repartition_and_reduce(subset: DataFrame) -> DataFrame:
        return reduce_entries(
            repartition_for_fanout(subset, [group_key], estimated_entries)
        )

    if not (hot_keys := find_hot_keys(keys_like, [group_key])):
        return repartition_and_reduce(df)
    return repartition_and_reduce(df.where(~hot_keys.is_hot())).unionByName(
        reduce_entries(df.where(hot_keys.is_hot()))
    )
