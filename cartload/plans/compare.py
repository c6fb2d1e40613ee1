"""Row-level diff of two versions of the star schema, to detect unexpected data changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from cartload.functions.hashes import fingerprint
from cartload.models.orders import LAYOUT_COLUMNS
from cartload.models.warehouse import Warehouse
from cartload.operators.frames import union_all
from cartload.operators.prefilter import exact_anti_join, bloom_semi_join
from cartload.operators.repeats import deduplicate_rows
from cartload.plans.build import write_models
from cartload.plans.changes import ORDER_COLUMNS, get_latest_updates
from cartload.session import run_concurrently
from cartload.storage.scratch import materialize
from cartload.storage.store import Store

MART_KEYS = {
    "dim_customers": ["customer_unique_id"],
    "dim_products": ["product_id"],
    "dim_sellers": ["seller_id"],
    "fct_orders": ["order_id"],
    "fct_order_items": ["order_id", "order_item_id"],
}
# Relative tolerance for doubles (absolute below magnitude 1), as summation order affects rounding.
TOLERANCE = 1e-9


def diff_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per added, removed or changed key. Keys must be unique on each side.

    The result has ``row_key`` (comma-separated key values), ``change``, ``changed_columns``
    (sorted, null unless the row changed), and the full rows as the structs ``old`` and ``new``.

    Rows are compared by fingerprint first, so only those that may differ are shuffled in full.
    """
    changed_key_hashes = materialize(_find_changed_key_hashes(old, new, key))
    candidates = [
        bloom_semi_join(
            df.withColumn("_key", _key_hash(key)), changed_key_hashes, ["_key"]
        ).select(struct(*key).alias("key"), struct(*old.columns).alias(side))
        for side, df in (("old", old), ("new", new))
    ]
    changed_cols = (
        when(~_values_match(name, dtype), name) for name, dtype in sorted(old.dtypes)
    )
    in_both = isnotnull("old") & isnotnull("new")
    change_type = (
        when(in_both, "changed").when(isnull("old"), "added").otherwise("removed")
    )
    diff_df = (
        candidates[0]
        .join(candidates[1], "key", "full")
        .select(
            concat_ws(",", *(f"key.{column}" for column in key)).alias("row_key"),
            change_type.alias("change"),
            when(in_both, concat_ws(",", *changed_cols)).alias("changed_columns"),
            *("old", "new"),
        )
    )
    return diff_df.where(~col("changed_columns").eqNullSafe(""))


def publish_differences(old: Store, new: Store, store: Store) -> DataFrame:
    """Publish ``diff_<mart>`` and ``diff_counts`` for two stores, without modifying either.

    Returns all differing keys: ``model``, ``row_key``, ``change``, ``changed_columns``.
    """

    def write_diff(name: str) -> DataFrame:
        old_df, new_df = (
            version.read(name).drop(*LAYOUT_COLUMNS) for version in (old, new)
        )
        return store.replace(f"diff_{name}", diff_rows(old_df, new_df, MART_KEYS[name]))

    diffs = run_concurrently(store.spark, MART_KEYS, write_diff).items()
    count_exprs = [
        f"count_if(change = '{c}') AS nb_{c}" for c in ("added", "removed", "changed")
    ]
    store.replace(
        "diff_counts",
        union_all(
            df.selectExpr(f"'{name}' AS model", *count_exprs) for name, df in diffs
        ),
    )
    store.publish()
    return union_all(
        df.selectExpr(f"'{name}' AS model", "row_key", "change", "changed_columns")
        for name, df in diffs
    )


def apply_corrections(exports: Warehouse) -> Warehouse:
    """Upsert order updates, deduplicate payments and reviews, and drop negatively priced items."""
    updates = materialize(
        get_latest_updates(exports["order_updates"]).select(ORDER_COLUMNS)
    )
    unchanged_orders = exact_anti_join(exports["raw_orders"], updates, ["order_id"])
    return exports.with_tables(
        {
            "raw_orders": materialize(unchanged_orders.union(updates)),
            "raw_payments": deduplicate_rows(exports["raw_payments"]),
            "raw_reviews": deduplicate_rows(exports["raw_reviews"]),
            "raw_order_items": exports["raw_order_items"].where(
                "price IS NULL OR price >= 0"
            ),
        }
    )


def warehouse_diff(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Show which rows of the marts would change if the sources were corrected."""
    exports = Warehouse.from_exports(spark, source_dir)
    old = Store(spark)
    new = Store(spark)
    for sources, store in ((exports, old), (apply_corrections(exports), new)):
        write_models(sources, store, MART_KEYS)
        store.publish()
    return publish_differences(old, new, Store(spark, output_dir))


def _find_changed_key_hashes(
    old: DataFrame, new: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the hash (``_key``) of each key missing from one side or whose fingerprints differ."""
    hash_cols = (
        _key_hash(key).alias("_key"),
        fingerprint(old.columns).alias("content"),
    )
    hashes_df = union_all(
        df.select(*hash_cols, lit(side).alias("side"))
        for side, df in enumerate((old, new))
    )
    is_unchanged = expr(
        "min(side) < max(side) AND min(content) = max(content) AS is_settled"
    )
    # Keys are unique on each side, so map-side aggregation would only widen the shuffled rows.
    by_key = hashes_df.repartition("_key").groupBy("_key")
    return by_key.agg(is_unchanged).where("NOT is_settled").select("_key")


def _key_hash(key: Sequence[str]) -> Column:
    # Cast to string so that hashes match even if the two sides use different integer widths.
    return xxhash64(*(col(column).cast("string") for column in key))


def _values_match(name: str, kind: str) -> Column:
    old_col = col("old")[name]
    new_col = col("new")[name]
    if kind != "double":
        return old_col.eqNullSafe(new_col)
    rel_diff = F.abs(old_col - new_col) / greatest(
        lit(1.0), F.abs(old_col), F.abs(new_col)
    )
    return old_col.eqNullSafe(new_col) | (rel_diff <= TOLERANCE).eqNullSafe(True)
