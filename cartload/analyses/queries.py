"""Standalone entry points that run each analysis on a directory of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartload.analyses import (
    business,
    customers,
    delivery,
    estimates,
    exploration,
    payments,
    products,
    reviews,
    sellers,
)
from cartload.models.warehouse import Warehouse
from cartload.storage.store import publish_table


def eda_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows in each source table."""
    return exploration.row_counts(Warehouse.from_exports(spark, source_dir))


def eda_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customer rows, distinct customer IDs and unique customers."""
    return exploration.customer_key_counts(Warehouse.from_exports(spark, source_dir))


def eda_cardinality_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute histograms of items and payments per order, and orders per unique customer."""
    return exploration.cardinality_histograms(Warehouse.from_exports(spark, source_dir))


def eda_status_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each order status: share of orders, missing reviews and inconsistent dates."""
    return exploration.status_profile(Warehouse.from_exports(spark, source_dir))


def eda_order_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize missing reviews, inconsistent dates and late deliveries across all orders."""
    return exploration.order_quality_metrics(Warehouse.from_exports(spark, source_dir))


def eda_split_payments(
    spark: SparkSession, source_dir: str, order_id: str | None = None
) -> DataFrame:
    """Return the payments for the five orders with the most payments, or for a given order."""
    return exploration.split_payments(
        Warehouse.from_exports(spark, source_dir), order_id=order_id
    )


def eda_nonpositive_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payments with a zero or negative amount for inspection."""
    return exploration.nonpositive_payments(Warehouse.from_exports(spark, source_dir))


def eda_top_repeat_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the unique customer with the most orders."""
    return exploration.top_repeat_customer(Warehouse.from_exports(spark, source_dir))


def eda_product_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count products with a null category, weight, length or description."""
    return exploration.product_null_counts(Warehouse.from_exports(spark, source_dir))


def eda_translation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much of the catalogue the translation table covers."""
    return exploration.translation_coverage(Warehouse.from_exports(spark, source_dir))


def eda_untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the categories missing from the translation table."""
    return exploration.untranslated_categories(
        Warehouse.from_exports(spark, source_dir)
    )


def eda_geo_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count geolocation rows, distinct zip prefixes and distinct coordinates."""
    return exploration.geo_counts(Warehouse.from_exports(spark, source_dir))


def eda_geo_top_zips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten zip prefixes with the most geolocation rows."""
    return exploration.geo_top_zips(Warehouse.from_exports(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly orders, revenue and average order value, excluding canceled/unavailable."""
    return business.monthly_revenue(Warehouse.from_exports(spark, source_dir))


def revenue_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate order counts and payment totals by order status."""
    return business.revenue_by_status(Warehouse.from_exports(spark, source_dir))


def revenue_by_customer_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare revenue from one-time and returning customers."""
    return business.revenue_by_customer_type(Warehouse.from_exports(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten unique customers by total spend."""
    return business.top_customers(Warehouse.from_exports(spark, source_dir))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten categories by revenue."""
    return business.top_categories(Warehouse.from_exports(spark, source_dir))


def dormant_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much of the catalogue has never sold."""
    return business.dormant_products(Warehouse.from_exports(spark, source_dir))


def late_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fifteen high-volume categories with the highest late rate, with review scores."""
    return business.late_rate_by_category(Warehouse.from_exports(spark, source_dir))


def top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten sellers by revenue, with their late delivery rate."""
    return business.top_sellers(Warehouse.from_exports(spark, source_dir))


def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute overview metrics for every combination of month, state and status, with subtotals."""
    return customers.revenue_cube(Warehouse.from_exports(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    return customers.cohort_retention(Warehouse.from_exports(spark, source_dir))


def return_rate_by_first_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the repeat purchase rate after an on-time, late or failed first delivery."""
    return customers.repeat_rate_by_first_delivery(
        Warehouse.from_exports(spark, source_dir)
    )


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores to find VIP and lapsed customers."""
    return customers.rfm_scores(Warehouse.from_exports(spark, source_dir))


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each unique customer's address history with validity periods."""
    return customers.address_history(Warehouse.from_exports(spark, source_dir))


def seller_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute sales, rank, delays and review score per seller and month."""
    return sellers.monthly_scorecard(Warehouse.from_exports(spark, source_dir))


def delivery_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate delivery time, late deliveries and freight by shipping distance."""
    return delivery.delivery_metrics_by_distance(
        Warehouse.from_exports(spark, source_dir)
    )


def score_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay in days."""
    return delivery.score_by_delay(Warehouse.from_exports(spark, source_dir))


def fulfilment_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare days spent in approval, seller handling and transit for late and on-time orders."""
    return delivery.fulfilment_stages(Warehouse.from_exports(spark, source_dir))


def open_orders_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the orders awaiting delivery each day, and how many of them were overdue."""
    return delivery.open_orders_daily(Warehouse.from_exports(spark, source_dir))


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize payment type combinations with their payment and installment counts."""
    return payments.payment_mix(Warehouse.from_exports(spark, source_dir))


def payment_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each order's payments across its items, exact to the cent."""
    return payments.allocate_payments(Warehouse.from_exports(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find co-purchased product pairs for cross-selling."""
    return products.find_co_purchased_products(
        Warehouse.from_exports(spark, source_dir)
    )


def product_revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products by revenue and split them into best sellers and the long tail."""
    return products.revenue_concentration(Warehouse.from_exports(spark, source_dir))


def review_linked_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group orders that are linked through shared reviews."""
    return reviews.group_linked_orders(Warehouse.from_exports(spark, source_dir))


def approx_distinct_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish customer sketches per state and month, and estimate unique customers from them."""
    sketches = estimates.customer_sketches(Warehouse.from_exports(spark, source_dir))
    return estimates.estimate_distinct_customers(
        publish_table("customer_sketches", sketches, output_dir)
    )


def approx_delivery_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile delivery times per state."""
    return estimates.estimate_delivery_quantiles(
        Warehouse.from_exports(spark, source_dir)
    )


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the heavy hitters among zip prefixes, sellers and products."""
    return estimates.find_heavy_hitters(Warehouse.from_exports(spark, source_dir))
