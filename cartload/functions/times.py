"""Date and time arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, trunc

from cartload.functions.numbers import as_column


def timestamp_ntz_literal(value: dt.date | str | None) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return lit(value and str(value)).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its month."""
    return trunc(timestamp, "month").cast("timestamp_ntz")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the calendar days from start to end, so 23:59 to 00:01 counts as one day."""
    return datediff(end, start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from start to end."""
    return _seconds_between(start, end) / 3600


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional 24-hour days from start to end."""
    return _seconds_between(start, end) / 86400


def _seconds_between(start: Column | str, end: Column | str) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")
