"""Column profiling: row, null and distinct counts for every column of several tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from cartload.operators.frames import literal_frame, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts, with one output row per column.

    Returns ``model``, ``column_name``, ``nb_rows``, ``nb_nulls`` and ``nb_distinct``. Each table
    is scanned once and unpivoted into a single aggregation that combines equal values before the
    shuffle. Values keep their types, using one slot column per data type.
    """
    columns = [
        (model, name, dtype)
        for model, df in tables.items()
        for name, dtype in df.dtypes
    ]
    dtypes = sorted({dtype for _, _, dtype in columns})
    slot_cols = [f"slot_{index}" for index in range(len(dtypes))]

    def unpivot_table(model: str) -> DataFrame:
        stack_args = [
            ", ".join(
                [str(index)]
                + [
                    (
                        f"`{name}`"
                        if slot_dtype == dtype
                        else f"CAST(NULL AS {slot_dtype})"
                    )
                    for slot_dtype in dtypes
                ]
            )
            for index, (column_model, name, dtype) in enumerate(columns)
            if column_model == model
        ]
        return tables[model].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_id, {', '.join(slot_cols)})"
        )

    is_null = " AND ".join(f"{slot_col} IS NULL" for slot_col in slot_cols)
    counts_df = (
        union_all(unpivot_table(model) for model in tables)
        .groupBy("column_id", *slot_cols)
        .agg(count("*").alias("copies"))
        .groupBy("column_id")
        .agg(
            expr("sum(copies) AS nb_rows"),
            expr(f"sum(IF({is_null}, copies, 0)) AS nb_nulls"),
            expr(f"count_if(NOT ({is_null})) AS nb_distinct"),
        )
    )
    column_names_df = literal_frame(
        counts_df.sparkSession,
        [(index, model, name) for index, (model, name, _) in enumerate(columns)],
        "column_id int, model string, column_name string",
    )
    return (
        column_names_df.join(counts_df, "column_id", "left").drop("column_id").fillna(0)
    )
