"""The eight core business analyses, covering sales, loyalty, products, delays and sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, avg, col, count, count_if, expr

from cartload.functions.numbers import to_cents, percent, two_decimals
from cartload.functions.times import month_start
from cartload.models.marts import customer_type, person_attributes
from cartload.models.orders import (
    count_orders,
    is_delivered,
    is_sale,
    with_customer,
    with_details,
)
from cartload.models.warehouse import Warehouse
from cartload.operators.ranking import descending_order, top_n

# A late rate is only reported for a category with more delivered orders than this.
MIN_CATEGORY_ORDERS = 100


def monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Return order count, revenue and average order value per purchase month, for sales only."""
    return aggregate_monthly_sales(warehouse["fct_orders"], warehouse.unique_keys)


def aggregate_monthly_sales(
    orders: DataFrame, unique_keys: bool, *extra_aggs: Column
) -> DataFrame:
    """Aggregate the sales in ``orders`` by purchase month. Undated orders get a null month."""
    return (
        orders.where(is_sale())
        .groupBy(month_start("order_purchased_at").alias("month"))
        .agg(*sales_metrics(unique_keys), *extra_aggs)
        .orderBy(asc_nulls_last("month"))
    )


def sales_metrics(unique_keys: bool) -> list[Column]:
    """Return the ``nb_orders``, ``revenue`` and ``avg_basket`` aggregates for order facts."""
    return [
        count_orders(unique_keys).alias("nb_orders"),
        expr("sum(total_payment_value) AS revenue"),
        two_decimals(avg("total_payment_value")).alias("avg_basket"),
    ]


def revenue_by_status(warehouse: Warehouse) -> DataFrame:
    """Return order count and amount paid per status, to show where order value is lost."""
    return aggregate_by_status(warehouse["fct_orders"])


def aggregate_by_status(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by status, sorted by descending revenue."""
    return (
        orders.groupBy("order_status")
        .agg(expr("count(*) AS nb_orders"), expr("sum(total_payment_value) AS revenue"))
        .orderBy(*descending_order(to_cents("revenue"), "order_status"))
    )


def get_customer_spending(warehouse: Warehouse) -> DataFrame:
    """Return the customer dimension columns, plus revenue and paid order count (``nb_paid``).

    A single aggregation computes all columns, which avoids a join to the dimension.
    """
    customer_orders = with_customer(warehouse["fct_orders"], warehouse["stg_customers"])
    customers = aggregate_customer_payments(
        customer_orders, *person_attributes(warehouse.unique_keys)
    )
    return customers.withColumn("customer_type", customer_type())


def aggregate_customer_payments(
    customer_orders: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute ``nb_paid`` and ``revenue`` per unique customer from orders joined to customers."""
    by_customer = customer_orders.where("customer_unique_id IS NOT NULL").groupBy(
        "customer_unique_id"
    )
    return by_customer.agg(
        *extra_aggs,
        expr("count(total_payment_value) AS nb_paid"),
        expr("sum(total_payment_value) AS revenue"),
    )


def revenue_by_customer_type(warehouse: Warehouse) -> DataFrame:
    """Compare one-time and returning customers by count, revenue and average order value."""
    return (
        get_customer_spending(warehouse)
        .groupBy("customer_type")
        .agg(
            expr("count(*) AS nb_customers"),
            expr("sum(revenue) AS revenue"),
            two_decimals(expr("sum(revenue) / sum(nb_paid)")).alias("avg_basket"),
        )
    )


def top_customers(warehouse: Warehouse, size: int = 10) -> DataFrame:
    """Return the top customers by revenue, with their order count and latest state."""
    customers = get_customer_spending(warehouse).select(
        "customer_unique_id", "nb_orders", "customer_state", "revenue"
    )
    return top_n(
        customers, size, descending_order(to_cents("revenue"), "customer_unique_id")
    )


def category_sales(warehouse: Warehouse) -> DataFrame:
    """Return product count, units sold and revenue per category, including the null category."""
    by_category = warehouse["dim_products"].groupBy("product_category_name")
    return by_category.agg(
        expr("count(*) AS nb_products"),
        expr("sum(nb_times_sold) AS units_sold"),
        expr("sum(total_revenue) AS revenue"),
    )


def top_categories(warehouse: Warehouse, size: int = 10) -> DataFrame:
    """Return the top categories by revenue."""
    sort_order = descending_order(to_cents("revenue"), "product_category_name")
    return top_n(category_sales(warehouse), size, sort_order)


def dormant_products(warehouse: Warehouse) -> DataFrame:
    """Return one row with the number of products never sold and their share of the catalogue."""
    never_sold = expr("count_if(nb_times_sold = 0)")
    return warehouse["dim_products"].agg(
        never_sold.alias("never_sold"),
        two_decimals(percent(never_sold, count("*"))).alias("pct_catalogue"),
    )


def category_late_rates(
    warehouse: Warehouse, min_orders: int = MIN_CATEGORY_ORDERS
) -> DataFrame:
    """Return late rate and average review score per category with over ``min_orders`` deliveries.

    The rate is late *items* per hundred *orders*, so it can exceed 100, and the score is weighted
    by items. Items are pre-aggregated to one row per order and category before the join to orders,
    so a skewed category is never shuffled under a single key.
    """
    # The join below drops orphan items, so there is no need to build the item fact table. Don't
    # filter on its status column either: the change feed refreshes only the order fact table.
    items_table = (
        "fct_order_items" if warehouse.holds("fct_order_items") else "stg_order_items"
    )
    categories = warehouse["dim_products"].select("product_id", "product_category_name")
    order_category_units = (
        with_details(warehouse[items_table], categories, "product_id")
        .groupBy("order_id", "product_category_name")
        .agg(count("*").alias("units"))
    )
    nb_orders = count_orders(warehouse.unique_keys)
    late_units = expr("sum(IF(is_late_delivery, units, 0))")
    mean_score = expr(
        "sum(avg_review_score * units) / sum(nvl2(avg_review_score, units, NULL))"
    )
    return (
        order_category_units.join(
            warehouse["fct_orders"].where(is_delivered()), "order_id"
        )
        .groupBy("product_category_name")
        .agg(
            nb_orders.alias("nb_orders"),
            two_decimals(percent(late_units, nb_orders)).alias("pct_late"),
            two_decimals(mean_score).alias("avg_score"),
        )
        .where(col("nb_orders") > min_orders)
    )


def late_rate_by_category(warehouse: Warehouse, size: int = 15) -> DataFrame:
    """Return the categories with the highest late rate among those above the order threshold."""
    sort_order = descending_order("pct_late", "product_category_name")
    return top_n(category_late_rates(warehouse), size, sort_order)


def top_sellers(warehouse: Warehouse, size: int = 10) -> DataFrame:
    """Return the top sellers by revenue among those with at least one delivered item.

    Orders and revenue cover all of a seller's items; the late rate covers only delivered items.
    """
    late_rate = two_decimals(percent(count_if("is_late_delivery"), count("*")))
    delivered_items = warehouse["fct_order_items"].where(is_delivered())
    seller_late_rates = delivered_items.groupBy("seller_id").agg(
        late_rate.alias("pct_late")
    )
    sellers = (
        warehouse["dim_sellers"]
        .join(seller_late_rates, "seller_id")
        .select("seller_id", "seller_state", "nb_orders", "total_revenue", "pct_late")
    )
    return top_n(
        sellers, size, descending_order(to_cents("total_revenue"), "seller_id")
    )
