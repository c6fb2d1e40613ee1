"""Streaming metrics computed from the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnull, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from cartload.functions.times import (
    calendar_days_between,
    hours_between,
    timestamp_ntz_literal,
    month_start,
)
from cartload.models.orders import DELIVERED, NON_REVENUE_STATUSES, is_sale
from cartload.plans.changes import upsert_batch, get_latest_updates
from cartload.sources.exports import export_version, read_export
from cartload.storage.scratch import working_tables
from cartload.storage.store import Store
from cartload.streaming.backfill import stream_export
from cartload.streaming.sink import deduplicate_stream, publish_batches

LATE_ARRIVAL_HOURS = 24
# Running totals use decimals: with doubles, adding and retracting an order leaves rounding error.
AMOUNT_DECIMAL_TYPE = "decimal(28, 8)"


def start_monthly_revenue_stream(
    updates: DataFrame,
    payments: DataFrame,
    store: Store,
    interval: str | None = None,
    payments_version: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_monthly_revenue``: order count and revenue per purchase month.

    For each order in a micro-batch, the previous contribution is retracted and the new one is
    added, so a canceled or redated order no longer counts toward its old month. ``payments`` is
    aggregated at query start, unless the totals for this ``payments_version`` are already stored.
    """
    table = "live_monthly_revenue"
    payment_totals = payments.groupBy("order_id").agg(
        F.sum("payment_value").try_cast(AMOUNT_DECIMAL_TYPE).alias("paid")
    )
    paid_per_order = store.refresh(
        "paid_per_order", payment_totals, payments_version, sorted_by="order_id"
    )
    store.declare(
        table, f"month timestamp_ntz, nb_orders bigint, revenue {AMOUNT_DECIMAL_TYPE}"
    )

    def compute_deltas(orders: DataFrame, sign: int) -> DataFrame:
        return orders.where(is_sale()).selectExpr(
            "month", f"{sign} AS nb_orders", f"{sign} * zeroifnull(paid) AS revenue"
        )

    def apply_batch(batch_df: DataFrame) -> None:
        with working_tables(store.spark) as save:
            changes = upsert_batch(
                store, f"{table}_log", batch_df, save, details=paid_per_order
            )
            totals = (
                store.read(table)
                .unionByName(compute_deltas(changes.after, 1))
                .unionByName(compute_deltas(changes.before, -1))
                .groupBy("month")
                .agg(
                    F.sum("nb_orders").alias("nb_orders"),
                    F.sum("revenue").cast(AMOUNT_DECIMAL_TYPE).alias("revenue"),
                )
            )
            store.replace(table, totals.where("nb_orders > 0"))

    month = month_start("order_purchase_timestamp").alias("month")
    projected_updates = updates.select(
        "order_id", "updated_at", "update_id", "order_status", month
    )
    return publish_batches(projected_updates, store, table, apply_batch, interval)


def start_daily_status_counts_stream(
    updates: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_status_counts``: distinct updates and ingestion lag per day and status."""
    table = "daily_status_counts"

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("day", "order_status").agg(
            F.sum("nb_updates").alias("nb_updates"),
            F.sum("nb_late_arrivals").alias("nb_late_arrivals"),
            F.max("max_lag_hours").alias("max_lag_hours"),
        )

    lag_hours = hours_between("updated_at", "loaded_at")
    unique_updates = deduplicate_stream(
        updates.select("update_id", "order_status", "updated_at", "loaded_at")
    )
    increments = unique_updates.select(
        to_date("updated_at").alias("day"),
        "order_status",
        lit(1).alias("nb_updates"),
        (lag_hours > LATE_ARRIVAL_HOURS).cast("int").alias("nb_late_arrivals"),
        lag_hours.alias("max_lag_hours"),
    )
    store.declare(table, aggregate_counts(increments).schema)

    def apply_batch(batch_df: DataFrame) -> None:
        store.replace(table, aggregate_counts(store.read(table).unionByName(batch_df)))

    return publish_batches(increments, store, table, apply_batch, interval)


def start_overdue_orders_stream(
    updates: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``overdue_orders``: undelivered orders past their estimated delivery date.

    The current event time is the maximum ``updated_at`` seen, so an order can become overdue
    without being updated itself. Streaming state holds the latest update for every order. Closed
    orders are pruned from ``watched_orders``, so each micro-batch only evaluates open ones.
    """
    table = "overdue_orders"
    due_date_col = "order_estimated_delivery_date"
    required_cols = (
        "order_id",
        "order_status",
        due_date_col,
        "order_delivered_customer_date",
    )
    changes = get_latest_updates(
        updates.select(*required_cols, "updated_at", "update_id")
    )
    is_closed = (
        col("order_status").isin(DELIVERED, *NON_REVENUE_STATUSES).eqNullSafe(True)
    )
    is_open = isnull("order_delivered_customer_date") & ~is_closed

    def get_overdue_orders() -> DataFrame:
        event_time = timestamp_ntz_literal(store.properties.get("feed_clock"))
        overdue_orders = store.read("watched_orders").where(
            is_open & (col(due_date_col) < event_time)
        )
        days_overdue = calendar_days_between(due_date_col, event_time).alias(
            "days_overdue"
        )
        return overdue_orders.select(
            "order_id", "order_status", due_date_col, days_overdue
        )

    def apply_batch(batch_df: DataFrame) -> None:
        open_orders = store.read("watched_orders").where(is_open)
        watched_orders = store.replace(
            "watched_orders", get_latest_updates(open_orders.unionByName(batch_df))
        )
        max_event_time = greatest(
            F.max("updated_at"),
            timestamp_ntz_literal(store.properties.get("feed_clock")),
        )
        store.properties["feed_clock"] = watched_orders.agg(
            max_event_time.cast("string")
        ).first()[0]
        store.replace(table, get_overdue_orders())

    store.declare("watched_orders", changes.schema)
    store.declare(table, get_overdue_orders().schema)
    return publish_batches(changes, store, table, apply_batch, interval)


def stream_monthly_revenue(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available exported order updates and return monthly revenue."""
    store = Store(spark, output_dir)
    updates = stream_export(source_dir, "order_updates", store)
    version = export_version(spark, source_dir, "raw_payments")
    payments = read_export(spark, source_dir, "raw_payments")
    start_monthly_revenue_stream(
        updates, payments, store, payments_version=version
    ).awaitTermination()
    return store.read("live_monthly_revenue").withColumn(
        "revenue", expr("double(revenue)")
    )


def stream_daily_status_counts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available exported order updates and return counts per day and status."""
    store = Store(spark, output_dir)
    updates = stream_export(source_dir, "order_updates", store)
    start_daily_status_counts_stream(updates, store).awaitTermination()
    return store.read("daily_status_counts")


def stream_overdue_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available exported updates and return orders overdue as of the latest one."""
    store = Store(spark, output_dir)
    updates = stream_export(source_dir, "order_updates", store)
    start_overdue_orders_stream(updates, store).awaitTermination()
    return store.read("overdue_orders")
