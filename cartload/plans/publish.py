"""Publish the warehouse for downstream tools as plain Parquet folders, a catalogue and SQL views.

    <folder>/fct_orders/part-….parquet     one folder per table, for any Parquet reader
    <folder>/catalogue/part-….parquet      each table's location, columns, inputs and checks
    <folder>/_replaced/…                   previous versions, kept until you remove them

All tables are written to a staging folder and then swapped in by renaming, the catalogue last. An
interrupted run can simply be retried.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartload.models.orders import LAYOUT_COLUMNS
from cartload.models.warehouse import MODELS
from cartload.operators.frames import literal_frame
from cartload.plans.build import get_or_build_store
from cartload.quality.suite import ALL_CHECKS
from cartload.session import run_concurrently
from cartload.storage.files import FileSystem
from cartload.storage.scratch import new_output_folder
from cartload.storage.store import COMPRESSION, Store

CATALOGUE = "catalogue"
CATALOGUE_SCHEMA = """name string, location string, warehouse_version int,
    columns array<struct<name: string, type: string>>, inputs array<string>,
    checks array<struct<column_name: string, kind: string, severity: string, parent: string>>"""
_PUBLISHED_MARKER = "_PUBLISHED"

# Each join swaps a long id for a short attribute, so the rows get narrower with every shuffle.
DELIVERIES_BY_CATEGORY_AND_ROUTE = """
WITH baskets AS (
    SELECT order_id, product_category_name, seller_state, customer_state,
        count(*) AS units, count_if(is_late_delivery) AS late_units, sum(price) AS amount
    FROM fct_order_items
    LEFT JOIN dim_sellers USING (seller_id)
    LEFT JOIN stg_customers USING (customer_id)
    LEFT JOIN dim_products USING (product_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
)
SELECT product_category_name, seller_state, customer_state,
    sum(units) AS nb_items,
    count(DISTINCT order_id) AS nb_orders,
    sum(late_units) AS nb_late_items,
    coalesce(sum(amount), 0) AS revenue,
    sum(delivery_days * units) / sum(nvl2(delivery_days, units, NULL)) AS avg_delivery_days
FROM baskets
LEFT JOIN (SELECT order_id, delivery_days FROM fct_orders) USING (order_id)
GROUP BY ALL
"""


def publish_tables(store: Store, folder: str) -> None:
    """Publish the staging tables and marts of one store version, without modifying the store.

    They are also registered as views in the current database, visible to sessions sharing the
    catalog. Raises ``FileExistsError`` rather than overwrite a folder that is not a published table.
    """
    spark = store.spark
    fs = FileSystem(store.spark, folder)
    folder, run_id = fs.qualified(folder), uuid.uuid4().hex
    tables = {name: store.read(name).drop(*LAYOUT_COLUMNS) for name in MODELS}
    tables[CATALOGUE] = _build_catalogue(tables, folder, store)
    for name in tables:
        if fs.exists(f"{folder}/{name}") and not fs.exists(
            f"{folder}/{name}/{_PUBLISHED_MARKER}"
        ):
            raise FileExistsError(f"{folder}/{name} is not a published table")

    def stage_table(name: str) -> None:
        tables[name].write.parquet(
            f"{folder}/_drafts/{run_id}/{name}", compression=COMPRESSION
        )
        fs.create_text(f"{folder}/_drafts/{run_id}/{name}/{_PUBLISHED_MARKER}", run_id)

    run_concurrently(spark, tables, stage_table)
    for name in tables:
        if fs.exists(f"{folder}/{name}"):
            fs.move(f"{folder}/{name}", f"{folder}/_replaced/{run_id}/{name}")
        fs.move(f"{folder}/_drafts/{run_id}/{name}", f"{folder}/{name}")
    for name in MODELS:
        location = f"{folder}/{name}".replace("`", "``")
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{location}`"
        )


def query_published(spark: SparkSession, folder: str, sql: str) -> DataFrame:
    """Run a SQL query against the tables published in ``folder``, from any session."""
    for name, location in spark.read.parquet(f"{folder}/{CATALOGUE}")[
        "name", "location"
    ].collect():
        spark.read.parquet(location).createOrReplaceTempView(name)
    return spark.sql(sql)


def warehouse_publish(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
    sql: str = DELIVERIES_BY_CATEGORY_AND_ROUTE,
) -> DataFrame:
    """Publish the warehouse under plain table names and run a SQL query against it.

    If ``warehouse_dir`` is empty or omitted, the warehouse is built from the exports first.
    """
    folder = output_dir or new_output_folder(spark)
    publish_tables(get_or_build_store(spark, source_dir, warehouse_dir), folder)
    return query_published(spark, folder, sql)


def _build_catalogue(
    tables: dict[str, DataFrame], folder: str, store: Store
) -> DataFrame:
    rows = [
        (
            *(
                name,
                f"{folder}/{name}",
                store.version,
                table.dtypes,
                MODELS[name].inputs,
            ),
            [
                (c.column_name, c.kind, c.severity, c.parent)
                for c in ALL_CHECKS
                if c.model == name
            ],
        )
        for name, table in tables.items()
    ]
    return literal_frame(store.spark, rows, CATALOGUE_SCHEMA).coalesce(1)
