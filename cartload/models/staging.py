"""The staging layer: one renamed table per source. Anomalies are flagged, never removed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartload.operators.skew import skew_join
from cartload.sources.schemas import COLUMNS


def stage_orders(orders: DataFrame) -> DataFrame:
    """Stage orders and flag date anomalies and late deliveries.

    ``has_date_anomaly`` is true if purchase, approval and delivery are out of order, and is never
    null. ``is_late_delivery`` is null until the order is delivered to the customer; a delivery
    without an estimated date is not late.
    """
    renamed = orders.selectExpr(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp::timestamp_ntz AS order_purchased_at",
        "order_approved_at::timestamp_ntz AS order_approved_at",
        "order_delivered_carrier_date::timestamp_ntz AS order_delivered_carrier_at",
        "order_delivered_customer_date::timestamp_ntz AS order_delivered_customer_at",
        "order_estimated_delivery_date::timestamp_ntz AS order_estimated_delivery_at",
    )
    out_of_order = """order_approved_at < order_purchased_at
        OR order_delivered_customer_at < greatest(order_purchased_at, order_approved_at)"""
    after_estimate = (
        "(order_delivered_customer_at > order_estimated_delivery_at) IS TRUE"
    )
    return renamed.selectExpr(
        "*",
        f"({out_of_order}) IS TRUE AS has_date_anomaly",
        f"nvl2(order_delivered_customer_at, {after_estimate}, NULL) AS is_late_delivery",
    )


def stage_customers(customers: DataFrame) -> DataFrame:
    """Stage per-order customer records; ``customer_unique_id`` links them across orders."""
    return customers.selectExpr(*COLUMNS["raw_customers"])


def stage_order_items(items: DataFrame) -> DataFrame:
    """Stage order items, one row per unit sold."""
    return items.selectExpr(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date::timestamp_ntz AS shipping_limit_at",
        "price",
        "freight_value",
    )


def stage_payments(payments: DataFrame) -> DataFrame:
    """Stage payments and flag zero-value vouchers, which are valid records."""
    return payments.selectExpr(
        *COLUMNS["raw_payments"],
        "payment_type <=> 'voucher' AND payment_value <=> 0 AS is_zero_value_voucher",
    )


def stage_reviews(reviews: DataFrame) -> DataFrame:
    """Stage reviews, one row per review and order (a many-to-many relationship)."""
    return reviews.selectExpr(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date::timestamp_ntz AS review_created_at",
        "review_answer_timestamp::timestamp_ntz AS review_answered_at",
    )


def stage_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Stage products, using the English category name where available."""
    return with_translation(products, translation).selectExpr(
        "product_id",
        "coalesce(product_category_name_english, product_category_name) AS product_category_name",
        "product_name_lenght AS product_name_length",
        "product_description_lenght AS product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def with_translation(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Left join raw products to the category translation table."""
    return skew_join(
        products,
        translation,
        "product_category_name",
        spread_by=["product_id"],
        how="left",
    )


def stage_sellers(sellers: DataFrame) -> DataFrame:
    """Stage sellers, one row per seller."""
    return sellers.selectExpr(*COLUMNS["raw_sellers"])


def stage_geolocation(geolocation: DataFrame) -> DataFrame:
    """Stage GPS points, removing exact duplicates."""
    return rename_geolocation(geolocation).distinct()


def rename_geolocation(geolocation: DataFrame) -> DataFrame:
    """Rename geolocation columns to their staging names without deduplicating."""
    selected = geolocation.selectExpr(*COLUMNS["raw_geolocation"])
    return selected.toDF("zip_code_prefix", "latitude", "longitude", "city", "state")
