"""The fifty data quality checks that run on every warehouse build.

Columns with expected duplicates, such as ``customer_unique_id`` in staging or ``review_id``, have
no uniqueness check. Known gaps in the product catalogue are reported as non-blocking warnings.
"""

from __future__ import annotations

from cartload.quality.checks import (
    WARN,
    Check,
    accepted_values,
    not_null,
    relationship,
    unique,
    unique_combination,
)

# Accepted values for the three categorical columns.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
REVIEW_SCORES = (1, 2, 3, 4, 5)
CUSTOMER_TYPES = ("one_time", "returning")

STAGING_CHECKS: tuple[Check, ...] = (
    unique("stg_customers", "customer_id"),
    *not_null("stg_customers", "customer_id", "customer_unique_id"),
    unique_combination("stg_order_items", "order_id", "order_item_id"),
    *not_null(
        "stg_order_items",
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
    ),
    relationship("stg_order_items", "order_id", "stg_orders"),
    unique_combination("stg_payments", "order_id", "payment_sequential"),
    *not_null("stg_payments", "order_id", "payment_sequential", "payment_value"),
    accepted_values("stg_payments", "payment_type", PAYMENT_TYPES),
    relationship("stg_payments", "order_id", "stg_orders"),
    unique_combination("stg_reviews", "review_id", "order_id"),
    *not_null("stg_reviews", "review_id", "order_id", "review_score"),
    accepted_values("stg_reviews", "review_score", REVIEW_SCORES),
    relationship("stg_reviews", "order_id", "stg_orders"),
    unique("stg_products", "product_id"),
    *not_null("stg_products", "product_id"),
    *not_null(
        "stg_products", "product_category_name", "product_weight_g", severity=WARN
    ),
    unique("stg_sellers", "seller_id"),
    *not_null("stg_sellers", "seller_id"),
    *not_null("stg_geolocation", "zip_code_prefix"),
)

MART_CHECKS: tuple[Check, ...] = (
    unique("dim_customers", "customer_unique_id"),
    *not_null("dim_customers", "customer_unique_id", "nb_orders"),
    accepted_values("dim_customers", "customer_type", CUSTOMER_TYPES),
    unique("dim_products", "product_id"),
    *not_null("dim_products", "product_id", "nb_times_sold"),
    unique("dim_sellers", "seller_id"),
    *not_null("dim_sellers", "seller_id", "nb_items_sold"),
    unique("fct_orders", "order_id"),
    *not_null("fct_orders", "order_id", "customer_id", "total_payment_value"),
    relationship("fct_orders", "customer_id", "stg_customers"),
    unique_combination("fct_order_items", "order_id", "order_item_id"),
    *not_null("fct_order_items", "order_id", "product_id", "seller_id"),
    relationship("fct_order_items", "product_id", "dim_products"),
    relationship("fct_order_items", "seller_id", "dim_sellers"),
)

ALL_CHECKS = STAGING_CHECKS + MART_CHECKS

# Lookup references as (child, child column, parent, parent column). Unmatched keys are expected
# and only leave a location or label missing, so they are reported separately from the build.
LOOKUP_REFERENCES = (
    ("stg_customers", "customer_zip_code_prefix", "stg_geolocation", "zip_code_prefix"),
    ("stg_sellers", "seller_zip_code_prefix", "stg_geolocation", "zip_code_prefix"),
    ("stg_products", "product_category_name", "category_labels", "category_name"),
    (
        "category_labels",
        "category_name",
        "raw_translation",
        "product_category_name_english",
    ),
)
