"""The star schema: three dimensions and two fact tables, built from staging tables.

Detail rows are aggregated to the grain of a mart before they are joined. This prevents join fan-out
from inflating metrics, and reduces hot product, seller or order keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from cartload.functions.aggregates import latest_non_null
from cartload.functions.times import calendar_days_between
from cartload.models.orders import count_orders, with_customer, with_details
from cartload.operators.repeats import deduplicate_rows
from cartload.operators.skew import skew_join


def dim_customers(
    customers: DataFrame, orders: DataFrame, unique_keys: bool = False
) -> DataFrame:
    """Build one row per unique customer with orders: count, dates, latest address and segment."""
    grouped = with_customer(orders, customers).groupBy("customer_unique_id")
    return grouped.agg(*person_attributes(unique_keys)).withColumn(
        "customer_type", customer_type()
    )


def person_attributes(unique_keys: bool) -> list[Column]:
    """Return per-customer aggregates: order count, first and last order time, and latest address.

    City and state each take the latest non-null value, so they may come from different orders.
    """
    return [
        count_orders(unique_keys).alias("nb_orders"),
        expr("min(order_purchased_at) AS first_order_at"),
        expr("max(order_purchased_at) AS last_order_at"),
        *(
            latest_non_null(column, "order_purchased_at", "order_id").alias(column)
            for column in ("customer_city", "customer_state")
        ),
    ]


def customer_type() -> Column:
    """Return the customer's loyalty segment based on ``nb_orders``."""
    return expr("IF(nb_orders = 1, 'one_time', 'returning')")


def dim_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Build one row per product with its sales; unsold products get zeros and a null mean price."""
    sales = items.groupBy("product_id").agg(
        expr("count(*) AS nb_times_sold"),
        expr("sum(price) AS total_revenue"),
        expr("avg(price) AS avg_selling_price"),
    )
    catalogue = products.selectExpr(
        "product_id",
        "product_category_name",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_photos_qty",
    )
    return _with_totals(catalogue, sales, "product_id", means=("avg_selling_price",))


def dim_sellers(sellers: DataFrame, items: DataFrame) -> DataFrame:
    """Build one row per seller with item and order counts, revenue and freight (0 if no sales)."""
    return _sellers_with_sales(sellers, items, "count(*)", "count(DISTINCT order_id)")


def dim_sellers_in_steps(sellers: DataFrame, items: DataFrame) -> DataFrame:
    """Build ``dim_sellers``, deduplicating first to avoid shuffling most order ids."""
    seller_orders = deduplicate_rows(items.select("seller_id", "order_id").dropna())
    combined = items.withColumn("is_item", lit(True)).unionByName(
        seller_orders.withColumn("is_order", lit(True)), allowMissingColumns=True
    )
    return _sellers_with_sales(sellers, combined, "count(is_item)", "count(is_order)")


def fct_orders(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    unique_keys: bool = False,
) -> DataFrame:
    """Build one row per order with its item, payment and review totals and its delivery time.

    All four inputs are shuffled once, by order id, and the joins reuse that partitioning. If a
    query selects only some of the totals, Catalyst prunes the unused joins.
    """
    return orders_with_totals(
        orders, order_totals(items, payments, reviews), unique_keys
    )


def order_totals(
    items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> list[DataFrame]:
    """Aggregate items, payments and reviews separately to one row per order id."""
    item_totals = items.groupBy("order_id").agg(
        expr("count(*) AS nb_items"),
        expr("sum(price) AS total_items_price"),
        expr("sum(freight_value) AS total_freight_value"),
    )
    payment_totals = payments.groupBy("order_id").agg(
        expr("count(*) AS nb_payments"),
        expr("sum(payment_value) AS total_payment_value"),
    )
    review_totals = reviews.groupBy("order_id").agg(
        expr("avg(review_score) AS avg_review_score"), expr("count(*) AS nb_reviews")
    )
    return [item_totals, payment_totals, review_totals]


def orders_with_totals(
    orders: DataFrame, all_totals: Iterable[DataFrame], unique_keys: bool
) -> DataFrame:
    """Build the order fact from ``order_totals``. Non-unique ids, including null, may be skewed."""
    fact_df = orders
    for totals in all_totals:
        if unique_keys:
            fact_df = fact_df.join(totals, "order_id", "left")
        else:
            fact_df = skew_join(
                fact_df, totals, "order_id", how="left", keys_like=orders
            )
        fact_df = _fill_missing_totals(
            fact_df, totals.columns[1:], means=("avg_review_score",)
        )
    delivery_days = calendar_days_between(
        "order_purchased_at", "order_delivered_customer_at"
    )
    return fact_df.withColumn("delivery_days", delivery_days.cast("bigint"))


def fct_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per unit sold with a matching order, adding its customer, status and flags."""
    return with_details(items, orders, "order_id").selectExpr(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "shipping_limit_at",
        "customer_id",
        "order_status",
        "order_purchased_at",
        "has_date_anomaly",
        "is_late_delivery",
    )


def _sellers_with_sales(
    sellers: DataFrame, details: DataFrame, item_count_sql: str, order_count_sql: str
) -> DataFrame:
    sales = details.groupBy("seller_id").agg(
        expr(f"{item_count_sql} AS nb_items_sold"),
        expr(f"{order_count_sql} AS nb_orders"),
        expr("sum(price) AS total_revenue"),
        expr("sum(freight_value) AS total_freight_collected"),
    )
    return _with_totals(sellers.drop("seller_zip_code_prefix"), sales, "seller_id")


def _with_totals(
    df: DataFrame, totals: DataFrame, join_key: str, means: tuple[str, ...] = ()
) -> DataFrame:
    return _fill_missing_totals(
        df.join(totals, join_key, "left"), totals.columns[1:], means
    )


def _fill_missing_totals(
    df: DataFrame, columns: Iterable[str], means: tuple[str, ...]
) -> DataFrame:
    """Fill null counts and sums with 0, leaving the ``means`` columns unchanged."""
    return df.withColumns(
        {name: expr(f"coalesce({name}, 0)") for name in columns if name not in means}
    )
