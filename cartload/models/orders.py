"""Order business rules shared by models, reports and streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, to_date, trunc

from cartload.operators.skew import skew_join

# Orders with these statuses are excluded from revenue.
NON_REVENUE_STATUSES = ("canceled", "unavailable")
DELIVERED = "delivered"
# Columns added to the stored order fact for sorting and partitioning.
PURCHASE_DATE, PURCHASE_MONTH = LAYOUT_COLUMNS = ("purchase_date", "purchase_month")


def is_sale() -> Column:
    """Return whether an order counts towards revenue. Orders with a null status do not."""
    return ~col("order_status").isin(*NON_REVENUE_STATUSES)


def is_delivered() -> Column:
    return col("order_status") == DELIVERED


def count_orders(unique_keys: bool) -> Column:
    """Count distinct orders, using a plain row count when keys are unique."""
    return expr("count(*)" if unique_keys else "count(DISTINCT order_id)")


def with_purchase_date(orders: DataFrame) -> DataFrame:
    """Add ``purchase_date`` and ``purchase_month`` if missing, matching the stored order fact."""
    if PURCHASE_MONTH in orders.columns:
        return orders
    day = to_date("order_purchased_at")
    return orders.withColumns({PURCHASE_DATE: day, PURCHASE_MONTH: trunc(day, "month")})


def sorted_by_purchase_date(orders: DataFrame) -> DataFrame:
    """Rebalance and sort the order fact for monthly partitions, so date filters skip most pages.

    Large months are split across several tasks and files. Page skipping requires a date column:
    Spark doesn't use Parquet statistics for ``timestamp_ntz`` columns.
    """
    by_month = with_purchase_date(orders).hint("rebalance", PURCHASE_MONTH)
    return by_month.sortWithinPartitions(PURCHASE_MONTH, PURCHASE_DATE)


def with_customer(
    orders: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each order to its customer and the address used for that order."""
    return skew_join(orders, customers, "customer_id", spread_by=["order_id"], how=how)


def with_details(
    items: DataFrame,
    details: DataFrame,
    join_key: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join order items to their order, product or seller details."""
    item_key = ["order_id", "order_item_id"]
    return skew_join(
        items, details, join_key, spread_by=item_key, how=how, keys_like=keys_like
    )
