"""Report formatting helpers using French locale conventions. Null inputs return null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    lower,
    map_from_arrays,
    substr,
    substring,
    translate,
    try_element_at,
    upper,
    when,
)

from cartload.functions.numbers import as_column

CURRENCY = "R$"
SHORT_ID_LENGTH = 8


def short_id(identifier: Column | str) -> Column:
    """Truncate an ID and append an ellipsis: ``4a3135a7…``."""
    return concat(substring(identifier, 1, SHORT_ID_LENGTH), lit("…"))


def sentence_case(name: Column | str) -> Column:
    """A technical name as words: ``solar_LED_garlands`` becomes ``Solar led garlands``."""
    words = translate(name, "_", " ")
    return concat(upper(substring(words, 1, 1)), lower(substr(words, lit(2))))


def code_to_label(code: Column | str, labels: Mapping[str, str]) -> Column:
    """Look up the label for a code, falling back to the code itself."""
    label_map = map_from_arrays(lit(list(labels)), lit(list(labels.values())))
    return coalesce(try_element_at(label_map, code), code)


def format_stars(score: Column | str) -> Column:
    """Format a review score as a star rating: ``5 ★``."""
    return concat(as_column(score).cast("string"), lit(" ★"))


def count_text(number: Column | str) -> Column:
    """Format a number's integer part with a space as the thousands separator: ``12 345``."""
    return translate(format_number(as_column(number).try_cast("bigint"), 0), ",", " ")


def decimal_text(
    number: Column | str, places: int, unit: str = "", point: str = ","
) -> Column:
    """Format with fixed decimal places, no thousands separator and an optional unit: ``6,3 %``."""
    formatted = translate(format_number(number, places), ".,", point)
    return concat(formatted, lit(f" {unit}")) if unit else formatted


def money_text(amount: Column | str) -> Column:
    """Format millions to one decimal (``2,4 M R$``), smaller amounts as integers (``12 345 R$``)."""
    amount = F.round(amount, 2)
    millions_text = decimal_text(amount / 1e6, 1, f"M {CURRENCY}")
    units_text = concat(count_text(amount), lit(f" {CURRENCY}"))
    return when(amount >= 1e6, millions_text).otherwise(units_text)
