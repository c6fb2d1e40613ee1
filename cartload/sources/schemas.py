"""Explicit schemas for every source, with columns in CSV file order.

Schemas are never inferred: inference would read the zip prefix 01037 as the number 1037.
"""

from __future__ import annotations

COLUMNS: dict[str, dict[str, str]] = {
    "raw_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_approved_at": "timestamp_ntz",
        "order_delivered_carrier_date": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
    },
    "raw_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "raw_order_items": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "double",
        "freight_value": "double",
    },
    "raw_payments": {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    "raw_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp_ntz",
        "review_answer_timestamp": "timestamp_ntz",
    },
    "raw_products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_photos_qty": "int",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    "raw_sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "raw_geolocation": {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "raw_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    # Display labels for product categories.
    "category_labels": {"category_name": "string", "label": "string"},
    # Purchases made by loyalty club members in the club's own shop.
    "member_purchases": {
        "purchase_id": "bigint",
        "customer_unique_id": "string",
        "product_id": "string",
        "purchased_at": "timestamp_ntz",
    },
    # A CSV delivery stored as a table, one file per row.
    "source_files": {
        "file_name": "string",
        "source_name": "string",
        "landed_at": "timestamp_ntz",
        "content": "string",
    },
}

# CDC feed: the full order row after each change, with its event time and ingestion time.
COLUMNS["order_updates"] = {
    "update_id": "bigint",
    **COLUMNS["raw_orders"],
    "updated_at": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}

SOURCES = tuple(
    name.removeprefix("raw_") for name in COLUMNS if name.startswith("raw_")
)


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())
