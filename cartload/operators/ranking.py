"""Ranking and percent-of-total helpers for report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number

from cartload.functions.numbers import percent


def descending_order(measure: Column | str, tie_break_col: str) -> list[Column]:
    """Return the standard ranking order: measure descending, tie-breaker ascending, nulls last."""
    return [desc_nulls_last(measure), asc_nulls_last(tie_break_col)]


def top_n(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. Each task emits only its local top ``n``."""
    return with_rank(df.orderBy(*order_by).limit(n), order_by)


def top_n_per_group(
    df: DataFrame, group_col: str, n: int, order_by: Sequence[Column]
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle, so even a very large group shuffles only
    ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= n)


def with_rank(summary_df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Prepend a 1-based ``rank`` column to a summary (one row per state, status or category).

    Use ``ordered.running_totals`` instead to rank tables that grow with the data.
    """
    rank = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return summary_df.select(rank.alias("rank"), "*")


def sort_summary(summary_df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort a summary in a single partition, avoiding the sampling and shuffle of a global sort."""
    return summary_df.coalesce(1).sortWithinPartitions(*order_by)


def global_aggregate(aggregate: Column) -> Column:
    """Evaluate an aggregate over all rows of a summary, repeating the result on each row."""
    return aggregate.over(Window.partitionBy())


def share_of_total(measure: str) -> Column:
    """Return a summary row's percentage of the total, or null if the total is 0."""
    return percent(measure, global_aggregate(F.sum(measure)))
