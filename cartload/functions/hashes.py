"""Hash fingerprints that can be shuffled in place of long keys and wide rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, xxhash64


def fingerprint(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a null-aware 64-bit hash of the columns. Vary ``seed`` to get additional hashes.

    Spark's hash skips nulls, so null flags are added to tell ``(1, null)`` from ``(null, 1)``.
    """
    return xxhash64(
        lit(seed), *(part for name in columns for part in (isnull(name), name))
    )
