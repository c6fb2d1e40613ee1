"""Point lookups for a small set of keys in a large table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartload.functions.literals import is_in, sql_literal
from cartload.operators.skew import skew_join

MAX_PUSHED_KEYS = 256

Fetch = Callable[[DataFrame], DataFrame]


def make_key_fetcher(keys: DataFrame) -> Fetch:
    """Return a function that filters a table to the values in the single-column ``keys``.

    Small key sets use predicate pushdown. If the table is stored sorted by the key, each value
    reads one Parquet page regardless of table size. Larger sets use an equivalent semi join.
    """
    [key] = keys.columns
    distinct_keys = keys.dropna().distinct()
    key_values = [
        value for (value,) in distinct_keys.limit(MAX_PUSHED_KEYS + 1).collect()
    ]
    if len(key_values) > MAX_PUSHED_KEYS:
        return lambda df: skew_join(df, distinct_keys, key, how="left_semi")
    # The IN list is fast to evaluate per row, but Parquet page skipping needs single comparisons.
    or_predicate = (
        " OR ".join(f"`{key}` = {sql_literal(value)}" for value in key_values)
        or "false"
    )
    return lambda df: df.where(is_in(f"`{key}`", key_values) & expr(or_predicate))
