"""Compact integer codes that replace long ids during fan-outs and shuffles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from cartload.operators.ordered import running_totals
from cartload.operators.skew import skew_join
from cartload.storage.scratch import materialize


@dataclass(frozen=True)
class IdEncoder:
    """Maps ids to integer codes, preserving sort order (and so tie-breaking) and nulls."""

    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame, column: str) -> IdEncoder:
        ids = df.select(col(column).alias("_id")).dropna().distinct()
        ranked = running_totals(ids, [], ["_id"], {"n": lit(1)})
        return cls(materialize(ranked.selectExpr("_id", "int(running_n) AS _code")))

    def encode(
        self, df: DataFrame, column: str, keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Replace the ids in a column with their codes. See ``skew_join`` for ``keys_like``."""
        return _map_column(df, column, self.table.select("_id", "_code"), keys_like)

    def decode(
        self, df: DataFrame, column: str, keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Replace the codes in a column with the original ids."""
        return _map_column(df, column, self.table.select("_code", "_id"), keys_like)


def with_surrogate_key(df: DataFrame) -> DataFrame:
    """Add a unique ``number`` column, assigned in arbitrary order but stable across reads."""
    return materialize(df.withColumn("number", monotonically_increasing_id()))


def _map_column(
    df: DataFrame, column: str, mapping: DataFrame, keys_like: DataFrame | None
) -> DataFrame:
    joined = skew_join(
        df, mapping.toDF(column, "_other"), column, how="left", keys_like=keys_like
    )
    return joined.withColumn(column, col("_other")).select(df.columns)
