"""Tables maintained from the order stream: the customer dimension and delivery reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from cartload.functions.times import hours_between
from cartload.models.marts import customer_type
from cartload.models.orders import is_delivered, with_customer
from cartload.models.staging import stage_orders
from cartload.operators.fetch import make_key_fetcher
from cartload.operators.skew import skew_join
from cartload.sources.exports import export_version, read_export
from cartload.storage.scratch import working_tables
from cartload.storage.store import Store
from cartload.streaming.backfill import stream_export
from cartload.streaming.sink import publish_batches

REVIEW_WINDOW_HOURS = 14 * 24
PERSON_KEY = "customer_unique_id"
ADDRESS_COLUMNS = ("customer_city", "customer_state")


def start_dim_customers_stream(
    orders: DataFrame,
    customers: DataFrame,
    store: Store,
    interval: str | None = None,
    customers_version: str | None = None,
) -> StreamingQuery:
    """Maintain ``dim_customers`` from a stream that contains each raw order exactly once.

    Each micro-batch is merged into ``person_totals``, whose aggregates are independent of arrival
    order. Only the affected customers are read and upserted. ``customers`` is persisted at query
    start, unless this ``customers_version`` is already stored.
    """
    table = "dim_customers"
    staged_orders = stage_orders(orders)
    addresses = store.refresh(
        "addresses", customers, customers_version, sorted_by="customer_id"
    )
    store.declare(
        "person_totals",
        _orders_to_totals(staged_orders.join(addresses, "customer_id")).schema,
        sorted_by=PERSON_KEY,
    )
    store.declare(table, _totals_to_dimension(store.read("person_totals")).schema)

    def apply_batch(batch_df: DataFrame) -> None:
        with working_tables(store.spark) as save:
            batch_orders = save(batch_df)
            batch_addresses = make_key_fetcher(batch_orders.select("customer_id"))(
                addresses
            )
            batch_totals = save(
                _aggregate_totals(
                    _orders_to_totals(with_customer(batch_orders, batch_addresses))
                )
            )
            existing_totals = make_key_fetcher(batch_totals.select(PERSON_KEY))(
                store.read("person_totals")
            )
            totals = store.upsert(
                "person_totals",
                save(_aggregate_totals(existing_totals.union(batch_totals))),
                PERSON_KEY,
            )
            store.upsert(table, _totals_to_dimension(totals), PERSON_KEY)

    projected_orders = staged_orders.select(
        "order_id", "customer_id", "order_purchased_at"
    )
    return publish_batches(projected_orders, store, table, apply_batch, interval)


def start_delivery_reviews_stream(
    orders: DataFrame, reviews: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append reviews answered within two weeks of delivery to ``delivery_reviews``.

    Either side may arrive arbitrarily late, which rules out a watermarked outer join. Instead,
    both sides are persisted in ``delivery_events`` and joined incrementally: each micro-batch
    joins its new reviews to all deliveries, and its new deliveries to previously stored reviews.
    """
    table = "delivery_reviews"
    events_table = "delivery_events"
    delivery_events = orders.where(is_delivered()).selectExpr(
        "order_id", "order_delivered_customer_date AS delivered_at"
    )
    review_events = reviews.selectExpr(
        "order_id",
        "review_id",
        "review_score",
        "review_answer_timestamp AS answered_at",
    )
    events = delivery_events.unionByName(review_events, allowMissingColumns=True)
    store.declare(events_table, events.schema, sorted_by="order_id")
    store.declare(
        table,
        _join_reviews_to_deliveries(
            store.read(events_table), store.read(events_table)
        ).schema,
    )

    def apply_batch(batch_df: DataFrame) -> None:
        with working_tables(store.spark) as save:
            batch_events = save(batch_df.distinct())
            existing_events = save(
                make_key_fetcher(batch_events.select("order_id"))(
                    store.read(events_table)
                )
            )
            new_events = store.append(
                events_table, batch_events.subtract(existing_events)
            )
            store.append(
                table,
                _join_reviews_to_deliveries(
                    existing_events.union(new_events), new_events
                ).union(_join_reviews_to_deliveries(new_events, existing_events)),
            )

    timestamped_events = events.where(
        "delivered_at IS NOT NULL OR answered_at IS NOT NULL"
    )
    return publish_batches(timestamped_events, store, table, apply_batch, interval)


def reviewed_deliveries(store: Store) -> DataFrame:
    """Return the stored delivery-review pairs, plus a null-padded row per unmatched delivery."""
    pairs = store.read("delivery_reviews")
    reviewed_order_ids = pairs.select("order_id").distinct()
    unmatched_deliveries = _select_deliveries(store.read("delivery_events")).join(
        reviewed_order_ids, "order_id", "left_anti"
    )
    return pairs.unionByName(unmatched_deliveries, allowMissingColumns=True)


def stream_dim_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available exported orders and return the customer dimension."""
    store = Store(spark, output_dir)
    orders = stream_export(source_dir, "raw_orders", store)
    version = export_version(spark, source_dir, "raw_customers")
    customers = read_export(spark, source_dir, "raw_customers")
    start_dim_customers_stream(
        orders, customers, store, customers_version=version
    ).awaitTermination()
    return store.read("dim_customers")


def stream_order_reviews(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available exported orders and reviews; return each delivery with its reviews."""
    store = Store(spark, output_dir)
    orders = stream_export(source_dir, "raw_orders", store)
    reviews = stream_export(source_dir, "raw_reviews", store)
    start_delivery_reviews_stream(orders, reviews, store).awaitTermination()
    return reviewed_deliveries(store)


def _orders_to_totals(orders: DataFrame) -> DataFrame:
    """Map each order to a partial aggregate, tagging address fields with the order time and ID."""
    address_template = """IF({0} IS NULL OR order_purchased_at IS NULL, NULL,
        struct(order_purchased_at, order_id, {0} AS value)) AS {0}"""
    return orders.where(isnotnull(PERSON_KEY)).selectExpr(
        PERSON_KEY,
        "1L AS nb_orders",
        "order_purchased_at AS first_order_at",
        "order_purchased_at AS last_order_at",
        *map(address_template.format, ADDRESS_COLUMNS),
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(PERSON_KEY).agg(
        F.sum("nb_orders").alias("nb_orders"),
        F.min("first_order_at").alias("first_order_at"),
        *(F.max(name).alias(name) for name in ("last_order_at", *ADDRESS_COLUMNS)),
    )


def _totals_to_dimension(totals: DataFrame) -> DataFrame:
    address_values = {name: col(f"{name}.value") for name in ADDRESS_COLUMNS}
    return totals.withColumns(address_values | {"customer_type": customer_type()})


def _select_deliveries(events: DataFrame) -> DataFrame:
    return events.where("delivered_at IS NOT NULL").select("order_id", "delivered_at")


def _join_reviews_to_deliveries(
    delivery_events: DataFrame, review_events: DataFrame
) -> DataFrame:
    reviews = review_events.where("answered_at IS NOT NULL").drop("delivered_at")
    hours_to_answer = hours_between("delivered_at", "answered_at").alias(
        "hours_to_answer"
    )
    return (
        skew_join(
            reviews,
            _select_deliveries(delivery_events),
            "order_id",
            spread_by=["review_id"],
        )
        .select(
            "order_id", "review_id", "delivered_at", "review_score", hours_to_answer
        )
        .where(col("hours_to_answer").between(0, REVIEW_WINDOW_HOURS))
    )
