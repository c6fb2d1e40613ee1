"""Column functions for monetary amounts, percentages and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, try_divide


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, so floating-point summation order can't affect ties."""
    # Adding 0.5 and truncating is far cheaper per row than round(), which converts via a string.
    return (as_column(amount) * 100 + signum(amount) / 2).try_cast("bigint")


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total`` as a double, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def two_decimals(value: Column | str) -> Column:
    """Round half up to two decimals.

    Rounding to ten places first removes floating-point summation error, which would otherwise
    make an exact half such as 4.125 round differently between runs.
    """
    return F.round(F.round(value, 10), 2)
