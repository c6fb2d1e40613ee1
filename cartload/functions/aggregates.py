"""Aggregate functions with null and empty-input handling suited to reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    expr,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def latest_non_null(value_col: str, time_col: str, tiebreak_col: str) -> Column:
    """Return the latest value, ignoring rows with a null value or timestamp.

    Ties are broken by the greatest ``tiebreak_col`` to keep the result deterministic.
    """
    is_non_null = f"{value_col} IS NOT NULL AND {time_col} IS NOT NULL"
    return expr(
        f"max_by({value_col}, IF({is_non_null}, struct({time_col}, {tiebreak_col}), NULL))"
    )


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant.

    The built-in ``corr`` raises a divide-by-zero error on constant input in ANSI mode.
    """
    is_complete = col(x).isNotNull() & col(y).isNotNull()
    stddev_product = stddev_pop(when(is_complete, col(x))) * stddev_pop(
        when(is_complete, col(y))
    )
    return try_divide(covar_pop(x, y), stddev_product)
