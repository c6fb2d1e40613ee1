"""Skew-resistant, order-dependent calculations within groups.

A window function processes a whole group in one task, so it is applied directly only to non-skewed
groups. Hot groups are range-partitioned into consecutive slices, each slice is windowed
independently, and one summary row per slice supplies the offset from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cartload.operators.frames import join_null_safe
from cartload.operators.skew import find_hot_keys
from cartload.storage.scratch import materialize

Order = Sequence[Column | str]

_SLICE = "_slice"


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    amounts: Mapping[str, Column],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a cumulative sum (including the current row) and a group total for each amount.

    The new columns are ``running_<name>`` and ``total_<name>``. Amounts must not be null.
    ``order_by`` should produce few ties, since tied rows stay in one slice. If ``group_by`` is
    empty, the whole DataFrame is one group. See ``exact_medians`` for ``keys_like``.
    """

    def compute_windowed(subset_df: DataFrame) -> DataFrame:
        return _windowed_totals(subset_df, group_by, order_by, amounts)

    def compute_sliced(subset_df: DataFrame) -> DataFrame:
        return _sliced_totals(subset_df, group_by, order_by, amounts)

    if not group_by:
        return compute_sliced(df)
    return _apply_with_skew_split(
        df, group_by, compute_windowed, compute_sliced, keys_like
    )


def exact_medians(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact median of each column's non-null values per group.

    The built-in ``median`` holds all values of a group in the memory of one task. ``keys_like``
    is a cheaper-to-scan DataFrame with the same hot keys as ``df``, used for skew detection.
    """

    def is_median_position(position: Column, count: Column) -> Column:
        return (2 * position).between(count, count + 2)

    def compute_windowed(subset_df: DataFrame) -> DataFrame:
        median_cols = []
        for name in columns:
            window = Window.partitionBy(group_col).orderBy(asc_nulls_last(name))
            position = row_number().over(window)
            count = F.count(name).over(_unbounded_window(window))
            median_cols.append(
                when(is_median_position(position, count), col(name)).alias(name)
            )
        return subset_df.select(group_col, *median_cols)

    def compute_sliced(subset_df: DataFrame) -> DataFrame:
        unpivoted_df = (
            subset_df.withColumn("_tie_break", xxhash64(*subset_df.columns))
            .unpivot([group_col, "_tie_break"], list(columns), "_column", "_value")
            .where("_value IS NOT NULL")
        )
        order_by = ["_value", "_tie_break"]
        ranked_df = _sliced_totals(
            unpivoted_df, [group_col, "_column"], order_by, {"n": lit(1)}
        )
        median_cols = (
            F.expr(f"IF(_column = '{name}', _value, NULL)").alias(name)
            for name in columns
        )
        return ranked_df.where(
            is_median_position(col("running_n"), col("total_n"))
        ).select(group_col, *median_cols)

    middle_values_df = _apply_with_skew_split(
        df, [group_col], compute_windowed, compute_sliced, keys_like
    )
    return middle_values_df.groupBy(group_col).agg(
        *(avg(name).alias(name) for name in columns)
    )


def collapse_runs(
    df: DataFrame,
    group_col: str,
    time_col: str,
    tie_break_col: str,
    value_cols: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Collapse each group's consecutive rows with equal ``value_cols`` into validity intervals.

    Rows are ordered by the non-null ``time_col``, then ``tie_break_col``; value comparison is
    null-safe. Returns the group, ``run`` (1-based), the values, ``valid_from``, ``valid_to`` (the
    start of the next run, null for the last) and ``nb_rows``. See ``exact_medians`` for
    ``keys_like``.
    """
    state = struct(*value_cols)

    def compute_windowed(subset_df: DataFrame, *extra_keys: str) -> DataFrame:
        group_window = Window.partitionBy(group_col, *extra_keys)
        ordered_window = group_window.orderBy(time_col, tie_break_col)
        return (
            subset_df.withColumn(
                "_starts", ~state.eqNullSafe(lag(state).over(ordered_window))
            )
            .withColumn(
                "run", count_if("_starts").over(_cumulative_window(ordered_window))
            )
            .groupBy(group_col, *extra_keys, "run", *value_cols)
            .agg(F.min(time_col).alias("valid_from"), F.count("*").alias("nb_rows"))
            .withColumn(
                "valid_to", lead("valid_from").over(group_window.orderBy("run"))
            )
        )

    def compute_sliced(subset_df: DataFrame) -> DataFrame:
        partial_runs_df = compute_windowed(
            _repartition_by_slice(
                _range_partition(subset_df, [group_col, time_col, tie_break_col])
            ),
            _SLICE,
        )
        return _merge_adjacent_runs(partial_runs_df, group_col, value_cols)

    projected_df = df.select(group_col, time_col, tie_break_col, *value_cols)
    runs_df = _apply_with_skew_split(
        projected_df, [group_col], compute_windowed, compute_sliced, keys_like
    )
    return runs_df.select(
        group_col, "run", *value_cols, "valid_from", "valid_to", "nb_rows"
    )


def _windowed_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    sum_cols = {}
    for name, amount in amounts.items():
        sum_cols[f"running_{name}"] = F.sum(amount).over(_cumulative_window(window))
        sum_cols[f"total_{name}"] = F.sum(amount).over(_unbounded_window(window))
    return df.withColumns(sum_cols)


def _sliced_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    amounts: Mapping[str, Column],
) -> DataFrame:
    sliced_df = _range_partition(df, [*group_by, *order_by])
    keys = [*group_by, _SLICE]
    slice_window = Window.partitionBy(*group_by).orderBy(_SLICE)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    summary_cols, adjusted_cols = {}, {}
    for name, amount in amounts.items():
        summary_cols[f"_before_{name}"] = zeroifnull(
            F.sum(F.sum(amount)).over(preceding_window)
        )
        summary_cols[f"_total_{name}"] = F.sum(F.sum(amount)).over(
            _unbounded_window(slice_window)
        )
        adjusted_cols[f"running_{name}"] = col(f"running_{name}") + col(
            f"_before_{name}"
        )
        adjusted_cols[f"total_{name}"] = col(f"_total_{name}")
    summaries_df = sliced_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in summary_cols.items())
    )
    slice_totals_df = _windowed_totals(
        _repartition_by_slice(sliced_df), keys, order_by, amounts
    )
    joined_df = _with_summaries(slice_totals_df, summaries_df, keys)
    return joined_df.withColumns(adjusted_cols).drop(_SLICE, *summary_cols)


def _merge_adjacent_runs(
    partial_runs_df: DataFrame, group_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Renumber the per-slice runs and merge those split by a slice boundary."""
    state = struct(*value_cols)
    slice_window = Window.partitionBy(group_col).orderBy(_SLICE)
    continues_previous_run = col("_first").eqNullSafe(lag("_last").over(slice_window))
    summaries_df = (
        partial_runs_df.groupBy(group_col, _SLICE)
        .agg(
            min_by(state, "run").alias("_first"),
            max_by(state, "run").alias("_last"),
            F.min("valid_from").alias("_start"),
            F.count("*").alias("_pieces"),
        )
        .withColumn("_new_runs", col("_pieces") - continues_previous_run.cast("int"))
        .select(
            group_col,
            _SLICE,
            (F.sum("_new_runs").over(slice_window) - col("_pieces")).alias("_offset"),
            lead("_start").over(slice_window).alias("_next_start"),
        )
    )
    return (
        _with_summaries(partial_runs_df, summaries_df, [group_col, _SLICE])
        .groupBy(group_col, F.expr("run + _offset AS run"), *value_cols)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "_next_start"), _SLICE).alias("valid_to"),
            F.sum("nb_rows").alias("nb_rows"),
        )
    )


def _apply_with_skew_split(
    df: DataFrame,
    group_by: Sequence[str],
    default_transform: Callable[[DataFrame], DataFrame],
    hot_key_transform: Callable[[DataFrame], DataFrame],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    hot_keys = find_hot_keys(df if keys_like is None else keys_like, group_by)
    if not hot_keys:
        return default_transform(df)
    return default_transform(df.where(~hot_keys.is_hot())).unionByName(
        hot_key_transform(df.where(hot_keys.is_hot()))
    )


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    # Range boundaries differ between evaluations, so materialize to keep the slices stable.
    partitioned_df = df.repartitionByRange(*order_by)
    return materialize(partitioned_df.withColumn(_SLICE, spark_partition_id()))


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    # A window's own hash shuffle would give some tasks several slices and others none.
    nb_partitions = int(sliced_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sliced_df.repartitionById(nb_partitions, _SLICE)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _with_summaries(
    df: DataFrame, summaries_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Safe to broadcast: slices are consecutive, so the summary row count is at most the number
    # of shuffle partitions plus hot groups, regardless of input size.
    return join_null_safe(df, broadcast(summaries_df), keys)
