"""Incremental upserts of the order change feed (CDC) into stored tables.

Updates can arrive late, out of order and duplicated. An order's current state is its latest
update, by ``updated_at`` and then ``update_id``. Each job keeps a log of the latest update per
order, and uses it to rewrite the orders affected by a batch. This makes applying a batch
idempotent, and the result independent of batch boundaries.

The log and every other table that a batch looks up are stored sorted by order id, so a small batch
reads only a few pages instead of the full history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from cartload.functions.times import hours_between, timestamp_ntz_literal
from cartload.models import marts
from cartload.models.orders import with_purchase_date
from cartload.models.staging import stage_orders
from cartload.models.warehouse import MARTS, Warehouse
from cartload.operators.fetch import Fetch, make_key_fetcher
from cartload.operators.ordered import collapse_runs
from cartload.sources.exports import export_version
from cartload.sources.schemas import COLUMNS
from cartload.storage.scratch import Save, working_tables
from cartload.storage.store import Store, publish_table

DEFAULT_BATCHES = 3
RECENCY_COLUMNS = ("updated_at", "update_id")
ORDER_COLUMNS = list(COLUMNS["raw_orders"])
ORDER_DETAILS = ("order_items", "payments", "reviews")


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each order, from a batch or streaming DataFrame.

    Uses an aggregation rather than a window, so frequently updated orders are partially
    aggregated before the shuffle.
    """
    payload_cols = (
        name
        for name in updates_df.columns
        if name not in ("order_id", *RECENCY_COLUMNS)
    )
    latest_df = updates_df.groupBy("order_id").agg(
        F.max(struct(*RECENCY_COLUMNS, *payload_cols)).alias("newest")
    )
    return latest_df.select("order_id", "newest.*")


class Revision(NamedTuple):
    """The latest update for each order affected by a batch, before and after applying it.

    ``fetch`` looks up the rows for these orders in any table.
    """

    before: DataFrame
    after: DataFrame
    fetch: Fetch


def upsert_batch(
    store: Store,
    log_table: str,
    batch: DataFrame,
    save: Save,
    details: DataFrame | None = None,
) -> Revision:
    """Upsert a batch's latest update per order into a log, and return the before and after state.

    ``details`` must have at most one row per order, and is logged along with the updates.
    """
    latest_df = save(get_latest_updates(batch))
    fetch = make_key_fetcher(latest_df.select("order_id"))
    if details is not None:
        latest_df = latest_df.join(fetch(details), "order_id", "left")
    store.declare(log_table, latest_df.schema, sorted_by="order_id")
    before_df = save(fetch(store.read(log_table)))
    after_df = store.upsert(
        log_table, get_latest_updates(before_df.unionByName(latest_df)), "order_id"
    )
    return Revision(before_df, after_df, fetch)


def pending_batches(
    updates_df: DataFrame, since: str | None, nb_batches: int
) -> Iterator[tuple[DataFrame, str]]:
    """Split the updates loaded at or after ``since`` into batches of similar size, oldest first.

    Yields each batch with its ``loaded_at`` high watermark. ``since`` is inclusive, because more
    updates may have been loaded with that same timestamp.
    """
    loaded_at = col("loaded_at")
    pending_df = (
        updates_df
        if since is None
        else updates_df.where(loaded_at >= timestamp_ntz_literal(since))
    )
    probabilities = [(index + 1) / nb_batches for index in range(nb_batches)]
    quantiles, max_loaded_at = pending_df.select(
        percentile_approx(loaded_at, probabilities, accuracy=100).cast("array<string>"),
        F.max(loaded_at).cast("string"),
    ).first()
    if max_loaded_at is None:
        return
    for batch_end in sorted(
        {
            *(batch_end for batch_end in quantiles if batch_end < max_loaded_at),
            max_loaded_at,
        }
    ):
        yield pending_df.where(loaded_at <= timestamp_ntz_literal(batch_end)), batch_end
        pending_df = updates_df.where(loaded_at > timestamp_ntz_literal(batch_end))


def merge_into_orders(store: Store, batch: DataFrame) -> None:
    """Upsert a batch into ``orders``, recording each order's change type relative to the export."""
    order_struct = struct(*ORDER_COLUMNS)
    change_type = (
        when(isnull("original"), "inserted")
        .when(order_struct.eqNullSafe(col("original")), "unchanged")
        .otherwise("updated")
    )
    # An order matches its exported row until its first update; `original` then preserves that row.
    original = when(isnull("last_update_id"), order_struct).otherwise(col("original"))
    with working_tables(store.spark) as save:
        _, after_df, fetch = upsert_batch(store, "orders_log", batch, save)
        originals_df = fetch(store.read("orders")).select(
            "order_id", original.alias("original")
        )
        merged_df = after_df.join(originals_df, "order_id", "left").select(
            *ORDER_COLUMNS,
            col("update_id").alias("last_update_id"),
            change_type.alias("change"),
            "original",
        )
        store.upsert("orders", save(merged_df), "order_id")


def merge_into_order_fact(store: Store, batch: DataFrame) -> None:
    """Recompute only the orders affected by a batch and upsert them into ``fct_orders``."""
    with working_tables(store.spark) as save:
        _, after_df, fetch = upsert_batch(store, "fct_orders_log", batch, save)
        totals_dfs = [fetch(store.read("order_totals"))]
        facts_df = marts.orders_with_totals(
            stage_orders(after_df), totals_dfs, unique_keys=True
        )
        store.upsert("fct_orders", with_purchase_date(facts_df), "order_id")


def store_order_totals(store: Store, source_dir: str) -> None:
    """Store the item, payment and review totals per order id, unless their exports are unchanged.

    Ids with no matching order are kept, since the order may arrive later in the change feed.
    """
    exports = Warehouse.from_exports(store.spark, source_dir)
    version = export_version(
        store.spark, source_dir, *(f"raw_{name}" for name in ORDER_DETAILS)
    )
    item_totals_df, payment_totals_df, review_totals_df = marts.order_totals(
        *(exports[f"stg_{name}"] for name in ORDER_DETAILS)
    )
    totals_df = item_totals_df.join(payment_totals_df, "order_id", "full").join(
        review_totals_df, "order_id", "full"
    )
    store.refresh("order_totals", totals_df, version, sorted_by="order_id")


def orders_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    nb_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the change feed into a stored copy of the exported orders, and return the table.

    ``change`` indicates whether an order was inserted, updated or left unchanged by the feed.
    """
    warehouse = Warehouse.from_exports(spark, source_dir)
    store = Store(spark, output_dir)
    if "orders" not in store:
        raw_orders_df = warehouse["raw_orders"]
        initial_df = raw_orders_df.selectExpr(
            "*", "bigint(NULL) AS last_update_id", "'unchanged' AS change"
        ).withColumn("original", lit(None).cast(raw_orders_df.schema))
        store.replace("orders", initial_df, sorted_by="order_id")
        store.publish()
    updates_df = warehouse["order_updates"]
    return _apply_pending_batches(
        store, "orders", merge_into_orders, updates_df, nb_batches
    ).drop("original")


def fct_orders_incremental(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    nb_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update ``fct_orders`` from the change feed, and return its main columns.

    The result is identical to a full rebuild from the merged orders.
    """
    warehouse = Warehouse.from_exports(spark, source_dir)
    store = Store(spark, output_dir)
    store_order_totals(store, source_dir)
    if "fct_orders" not in store:
        initial_df = warehouse.for_storage("fct_orders")
        store.replace("fct_orders", initial_df, **MARTS["fct_orders"].layout)
    store.publish()
    updates_df = warehouse["order_updates"]
    facts_df = _apply_pending_batches(
        store, "fct_orders", merge_into_order_fact, updates_df, nb_batches
    )
    return facts_df.select(
        "order_id",
        "order_status",
        "is_late_delivery",
        "delivery_days",
        "nb_items",
        "total_payment_value",
        "avg_review_score",
    )


def status_history(updates_df: DataFrame) -> DataFrame:
    """Build each order's status history with hours per status, deduplicating updates first."""
    deduplicated_df = updates_df.select(
        "update_id", "order_id", "updated_at", "order_status"
    ).distinct()
    runs_df = collapse_runs(
        deduplicated_df,
        "order_id",
        "updated_at",
        "update_id",
        ["order_status"],
        updates_df,
    )
    return runs_df.select(
        "order_id",
        expr("int(run) AS step"),
        "order_status",
        "valid_from",
        "valid_to",
        hours_between("valid_from", "valid_to").alias("hours_in_status"),
        expr("nb_rows AS nb_updates"),
    )


def order_status_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the order status history derived from the change feed."""
    history_df = status_history(
        Warehouse.from_exports(spark, source_dir)["order_updates"]
    )
    return publish_table("order_status_history", history_df, output_dir)


def _apply_pending_batches(
    store: Store,
    table_name: str,
    apply_batch: Callable[[Store, DataFrame], None],
    updates_df: DataFrame,
    nb_batches: int,
) -> DataFrame:
    """Apply each batch and commit it with its high watermark, so a restart resumes from there."""
    for batch, high_watermark in pending_batches(
        updates_df, store.properties.get(table_name), nb_batches
    ):
        with store.batch(table_name, high_watermark):
            apply_batch(store, batch)
    return store.read(table_name)
