"""Entry points for building individual warehouse tables from a directory of Parquet exports.

Staging tables are returned lazily. Dimensions and facts are also published to ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartload.models import geography
from cartload.models.orders import LAYOUT_COLUMNS
from cartload.models.warehouse import MARTS, Warehouse
from cartload.storage.store import publish_table


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with renamed timestamps and flags for date anomalies and late delivery."""
    return Warehouse.from_exports(spark, source_dir)["stg_orders"]


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mapping from per-order customer id to unique customer id and address."""
    return Warehouse.from_exports(spark, source_dir)["stg_customers"]


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per unit sold, with its shipping deadline."""
    return Warehouse.from_exports(spark, source_dir)["stg_order_items"]


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payments with zero-value vouchers flagged."""
    return Warehouse.from_exports(spark, source_dir)["stg_payments"]


def stg_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order reviews with renamed timestamp columns."""
    return Warehouse.from_exports(spark, source_dir)["stg_reviews"]


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products with translated categories and corrected column names."""
    return Warehouse.from_exports(spark, source_dir)["stg_products"]


def stg_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sellers with their addresses."""
    return Warehouse.from_exports(spark, source_dir)["stg_sellers"]


def stg_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return GPS points with exact duplicates removed."""
    return Warehouse.from_exports(spark, source_dir)["stg_geolocation"]


def dim_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the customer dimension: one row per unique customer with at least one order."""
    return _publish_mart(spark, source_dir, output_dir, "dim_customers")


def dim_products(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the product dimension: every product with its sales metrics."""
    return _publish_mart(spark, source_dir, output_dir, "dim_products")


def dim_sellers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the seller dimension: every seller with its sales metrics."""
    return _publish_mart(spark, source_dir, output_dir, "dim_sellers")


def fct_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the order fact: every order with its item, payment and review totals."""
    return _publish_mart(spark, source_dir, output_dir, "fct_orders")


def fct_order_items(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the order item fact: every unit sold with its order attributes."""
    return _publish_mart(spark, source_dir, output_dir, "fct_order_items")


def dim_zip_prefixes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the zip dimension: one location, city and state per prefix."""
    prefixes = geography.dim_zip_prefixes(Warehouse.from_exports(spark, source_dir))
    return publish_table("dim_zip_prefixes", prefixes, output_dir)


def _publish_mart(
    spark: SparkSession, source_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    mart = Warehouse.from_exports(spark, source_dir).for_storage(name)
    return publish_table(name, mart, output_dir, **MARTS[name].layout).drop(
        *LAYOUT_COLUMNS
    )
