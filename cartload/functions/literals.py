"""Render Python values as SQL, for predicates too large to build with the Column API."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sql_literal(value: str | int) -> str:
    if isinstance(value, str):
        return "'{}'".format(
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        )
    return str(value)


def is_in(column: str, values: Iterable[str | int]) -> Column:
    """Build an ``IN`` predicate on the column. It is always false if ``values`` is empty."""
    in_list = ", ".join(map(sql_literal, values))
    return expr(f"{column} IN ({in_list})" if in_list else "false")
