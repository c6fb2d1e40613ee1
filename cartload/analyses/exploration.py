"""Source data profiling: volumes, keys, nulls and anomalies. Duplicate rows are always counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr

from cartload.functions.numbers import percent, two_decimals
from cartload.models.orders import is_delivered
from cartload.models.staging import rename_geolocation
from cartload.models.warehouse import Warehouse
from cartload.operators.frames import union_all
from cartload.operators.ranking import (
    descending_order,
    share_of_total,
    sort_summary,
    top_n,
)
from cartload.sources.schemas import SOURCES

CARDINALITIES = {
    "items_per_order": ("raw_order_items", "order_id"),
    "payments_per_order": ("raw_payments", "order_id"),
    "orders_per_person": ("raw_customers", "customer_unique_id"),
}


def row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every source except the translation table."""
    return union_all(
        warehouse[f"raw_{source}"].selectExpr(
            f"'{source}' AS table_name", "count(*) AS nb_rows"
        )
        for source in SOURCES
        if source != "translation"
    )


def customer_key_counts(warehouse: Warehouse) -> DataFrame:
    """Count rows, customer ids and unique customers, to show a customer can have several ids."""
    return warehouse["raw_customers"].selectExpr(
        "count(*) AS nb_rows",
        "count(DISTINCT customer_id) AS distinct_customer_ids",
        "count(DISTINCT customer_unique_id) AS distinct_persons",
    )


def cardinality_histograms(warehouse: Warehouse) -> DataFrame:
    """Count keys (``nb_keys``) by rows per key (``nb_rows``) for each cardinality measure."""
    rows_per_key = union_all(
        warehouse[table]
        .groupBy(key)
        .count()
        .selectExpr(f"'{measure}' AS measure", "count AS nb_rows")
        for measure, (table, key) in CARDINALITIES.items()
    )
    histograms = rows_per_key.groupBy("measure", "nb_rows").agg(
        count("*").alias("nb_keys")
    )
    return sort_summary(histograms, ["measure", "nb_rows"])


def status_profile(warehouse: Warehouse) -> DataFrame:
    """Return order count and share, missing reviews and date anomalies per order status."""
    statuses = (
        warehouse["fct_orders"]
        .groupBy("order_status")
        .agg(
            expr("count(*) AS nb_orders"),
            expr("count_if(nb_reviews = 0) AS nb_without_review"),
            expr("count_if(has_date_anomaly) AS nb_date_anomalies"),
        )
        .select(
            "order_status",
            "nb_orders",
            two_decimals(share_of_total("nb_orders")).alias("pct_orders"),
            "nb_without_review",
            "nb_date_anomalies",
        )
    )
    return sort_summary(statuses, descending_order("nb_orders", "order_status"))


def order_quality_metrics(warehouse: Warehouse) -> DataFrame:
    """Return one row with missing review and date anomaly counts, and the late delivery rate."""
    counts = warehouse["fct_orders"].agg(
        expr("count_if(nb_reviews = 0) AS orders_without_review"),
        expr("count_if(has_date_anomaly) AS date_anomalies"),
        count_if(is_delivered()).alias("delivered_orders"),
        count_if(is_delivered() & col("is_late_delivery")).alias("late_orders"),
    )
    return counts.withColumn(
        "pct_late", two_decimals(percent("late_orders", "delivered_orders"))
    )


def split_payments(
    warehouse: Warehouse, size: int = 5, order_id: str | None = None
) -> DataFrame:
    """Return all payments for the orders with the most payments, or for ``order_id`` if given."""
    payments = warehouse["raw_payments"]
    if order_id is not None:
        payments = payments.where(col("order_id") == order_id)
    totals = payments.groupBy("order_id").agg(
        expr("count(*) AS nb_payments"), expr("sum(payment_value) AS total_paid")
    )
    top_orders = top_n(totals, size, descending_order("nb_payments", "order_id"))
    detail_columns = [name for name in payments.columns if name != "order_id"]
    # The broadcast side has at most `size` rows.
    return payments.join(broadcast(top_orders), "order_id").select(
        *top_orders.columns, *detail_columns
    )


def nonpositive_payments(warehouse: Warehouse) -> DataFrame:
    """Return payments with a zero or negative value."""
    return warehouse["raw_payments"].where("payment_value <= 0")


def top_repeat_customer(warehouse: Warehouse) -> DataFrame:
    """Return the unique customer with the most customer rows, an outlier in loyalty metrics."""
    by_customer = warehouse["raw_customers"].groupBy("customer_unique_id")
    counts = by_customer.agg(count("*").alias("nb_orders"))
    return counts.orderBy(*descending_order("nb_orders", "customer_unique_id")).limit(1)


def product_null_counts(warehouse: Warehouse) -> DataFrame:
    """Return one row with null counts per main product attribute and a count of empty products."""
    return warehouse["raw_products"].selectExpr(
        "count(*) AS nb_rows",
        "count_if(isnull(product_category_name)) AS nulls_category",
        "count_if(isnull(product_weight_g)) AS nulls_weight",
        "count_if(isnull(product_length_cm)) AS nulls_length",
        "count_if(isnull(product_description_lenght)) AS nulls_description",
        "count_if(isnull(product_category_name) AND isnull(product_description_lenght)"
        " AND isnull(product_weight_g)) AS empty_products",
    )


def translation_coverage(warehouse: Warehouse) -> DataFrame:
    """Return one row counting categories in use, those translated, and untranslated products."""
    translations = warehouse["raw_translation"].selectExpr(
        "*", "product_category_name AS listed_name"
    )
    categories = _count_products_per_category(warehouse).join(
        translations, "product_category_name", "left"
    )
    return categories.selectExpr(
        "count(DISTINCT product_category_name) AS categories",
        "count(DISTINCT listed_name) AS translated_categories",
        "zeroifnull(sum(IF(isnull(product_category_name_english), nb_products, 0)))"
        " AS untranslated_products",
    )


def untranslated_categories(warehouse: Warehouse) -> DataFrame:
    """Return product counts for categories that are missing from the translation table."""
    categories = _count_products_per_category(warehouse).where(
        "product_category_name IS NOT NULL"
    )
    return categories.join(
        warehouse["raw_translation"], "product_category_name", "left_anti"
    )


def geo_counts(warehouse: Warehouse) -> DataFrame:
    """Return one row counting geolocation rows, zip prefixes and rows after deduplication."""
    return _count_points_per_prefix(warehouse).selectExpr(
        "zeroifnull(sum(nb_points)) AS nb_rows",
        "count(zip_code_prefix) AS distinct_zips",
        "zeroifnull(sum(nb_distinct_points)) AS distinct_points",
    )


def geo_top_zips(warehouse: Warehouse, size: int = 10) -> DataFrame:
    """Return the zip prefixes with the most geolocation rows, with total and distinct counts."""
    return top_n(
        _count_points_per_prefix(warehouse),
        size,
        descending_order("nb_points", "zip_code_prefix"),
    )


def source_metrics(warehouse: Warehouse) -> DataFrame:
    """Return all scalar metrics in this module as rows of ``metric`` and ``value``."""
    row_count_metrics = row_counts(warehouse).selectExpr(
        "concat('rows_', table_name) AS metric", "double(nb_rows) AS value"
    )
    metric_dfs = (
        customer_key_counts(warehouse),
        order_quality_metrics(warehouse),
        nonpositive_payments(warehouse).selectExpr("count(*) AS nonpositive_payments"),
        product_null_counts(warehouse),
        translation_coverage(warehouse),
        geo_counts(warehouse),
    )
    unpivoted_dfs = (
        df.drop("nb_rows").unpivot([], None, "metric", "value") for df in metric_dfs
    )
    return union_all([row_count_metrics, *unpivoted_dfs])


def _count_products_per_category(warehouse: Warehouse) -> DataFrame:
    by_category = warehouse["raw_products"].groupBy("product_category_name")
    return by_category.agg(count("*").alias("nb_products"))


def _count_points_per_prefix(warehouse: Warehouse) -> DataFrame:
    # Group by all columns first to reduce skew from hot prefixes and to count points with nulls.
    points = rename_geolocation(warehouse["raw_geolocation"])
    return (
        points.groupBy(*points.columns)
        .count()
        .groupBy("zip_code_prefix")
        .agg(F.sum("count").alias("nb_points"), count("*").alias("nb_distinct_points"))
    )
