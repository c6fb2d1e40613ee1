"""Erase customers and their addresses, orders, payments and reviews from a stored warehouse.

The tables are rewritten without their rows and published atomically, after which earlier versions
can no longer be opened. The folders of those versions are listed in the ``folders_to_purge`` table.
Those written by the current run are deleted immediately. The library deletes nothing else, so **for
a warehouse from an earlier run, erasure is complete only once your retention job purges the rest**.

Sources are not modified, so erase the customers there too before the next build or feed merge.
Rejected CSV records, stream checkpoints, landed stream input and copies published elsewhere are not
modified either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartload.functions.times import timestamp_ntz_literal
from cartload.models.orders import LAYOUT_COLUMNS, PURCHASE_DATE, PURCHASE_MONTH
from cartload.models.warehouse import MODELS, Warehouse
from cartload.operators.frames import literal_frame, union_all
from cartload.operators.prefilter import bloom_semi_join, bloom_anti_join
from cartload.operators.skew import skew_join
from cartload.plans.build import CONTROL_COLUMNS, get_or_build_store, control_totals
from cartload.session import run_concurrently
from cartload.storage.scratch import Save, working_tables
from cartload.storage.store import Store

RETAINED_SINCE = dt.date(2017, 7, 1)
# Marts that have no customer identifiers but aggregate customer purchases.
_SALES_DIMENSIONS = ("dim_products", "dim_sellers")


def erase_persons(store: Store, persons: DataFrame) -> None:
    """Erase the customers in ``persons``, keyed by ``customer_unique_id``, from every table.

    A row is deleted if it references one of them, one of their customer ids, or an order placed
    under such an id. Unknown customers are ignored. An interrupted run leaves the store unchanged.
    """
    tables = {name: store.read(name) for name in store.names()}
    with working_tables(store.spark) as save:
        ids_to_erase = _resolve_ids_to_erase(persons, list(tables.values()), save)

        def erase_from_table(name: str) -> bool:
            df = tables[name]
            key = next(
                (column for column in ids_to_erase if column in df.columns), None
            )
            if (
                key is None
                or _join_with_prefilter(df, ids_to_erase[key], "left_semi").isEmpty()
            ):
                return False
            store.rewrite(name, _exclude_ids(name, df, ids_to_erase[key]))
            return True

        if any(run_concurrently(store.spark, tables, erase_from_table).values()):
            updated_warehouse = Warehouse.from_store(store)
            for name in filter(updated_warehouse.holds, _SALES_DIMENSIONS):
                store.rewrite(name, updated_warehouse.for_storage(name))
        elif not _exists_in_earlier_versions(store, ids_to_erase["customer_unique_id"]):
            return
    unused_folders = literal_frame(
        store.spark, zip(store.unused_paths()), "folder string"
    )
    store.replace("folders_to_purge", unused_folders.coalesce(1))
    store.retire_earlier_versions()
    store.publish()
    store.remove_own_unused()


def customer_erasure(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    persons: DataFrame | None = None,
) -> DataFrame:
    """Erase customers from the warehouse in ``output_dir``.

    If the folder is empty, the warehouse is built from the exports first. ``persons`` defaults to
    the customers who have not ordered since ``RETAINED_SINCE``.

    Returns the remaining and removed row counts per table, and each mart's control total.
    """
    store = get_or_build_store(spark, source_dir, output_dir)
    tables_before = {name: store.read(name) for name in MODELS if name in store}
    if persons is None:
        persons = tables_before["dim_customers"].where(
            col("last_order_at") < timestamp_ntz_literal(RETAINED_SINCE)
        )
    counts_before = dict(
        control_totals(tables_before).select("model", "counted").collect()
    )
    erase_persons(store, persons)

    models = literal_frame(
        spark,
        [
            (name, counts_before.get(name, 0), name in CONTROL_COLUMNS)
            for name in tables_before
        ],
        "model string, nb_before bigint, is_mart boolean",
    )
    totals_after = control_totals({name: store.read(name) for name in tables_before})
    return models.join(totals_after, "model", "left").selectExpr(
        "model",
        "zeroifnull(counted) AS nb_rows",
        "nb_before - zeroifnull(counted) AS nb_removed",
        "IF(is_mart, zeroifnull(summed), NULL) AS control_total",
    )


def _join_with_prefilter(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Prefilter ``rows`` with a Bloom filter, then shuffle and join only those to ``ids``."""
    return skew_join(
        bloom_semi_join(rows, ids, ids.columns),
        ids,
        ids.columns,
        how=how,
        keys_like=rows,
    )


def _exclude_ids(name: str, rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return a stored table without the rows matching ``ids``, ready to be written."""
    false_positives = _join_with_prefilter(rows, ids, "left_anti")
    if name in MODELS:
        false_positives = MODELS[name].arrange(false_positives)
    retained_df = bloom_anti_join(rows, ids, ids.columns).unionByName(false_positives)
    if set(LAYOUT_COLUMNS) <= set(retained_df.columns):
        # Rows that were not shuffled are still clustered by month.
        return retained_df.sortWithinPartitions(PURCHASE_MONTH, PURCHASE_DATE)
    return retained_df


def _resolve_ids_to_erase(
    persons: DataFrame, tables: list[DataFrame], save: Save
) -> dict[str, DataFrame]:
    """Return the ids to erase by key column. Each table is filtered on the first key it has."""

    def lookup_related_ids(ids: DataFrame, target_col: str) -> DataFrame:
        [key] = ids.columns
        id_maps = (
            df.select(key, target_col)
            for df in tables
            if {key, target_col} <= set(df.columns)
        )
        matched_df = _join_with_prefilter(union_all(id_maps), ids, "left_semi")
        return save(matched_df.select(target_col).distinct())

    unique_ids = save(
        persons.select(col("customer_unique_id").cast("string")).distinct()
    )
    customer_ids = lookup_related_ids(unique_ids, "customer_id")
    order_ids = lookup_related_ids(customer_ids, "order_id")
    return {
        "customer_unique_id": unique_ids,
        "customer_id": customer_ids,
        "order_id": order_ids,
    }


def _exists_in_earlier_versions(store: Store, persons: DataFrame) -> bool:
    folders = [
        path for path in store.unused_paths() if path.split("/")[-2] == "stg_customers"
    ]
    if not folders:
        return False
    historical_ids = store.spark.read.schema(persons.schema).parquet(*folders)
    return not skew_join(
        historical_ids, persons, "customer_unique_id", how="left_semi"
    ).isEmpty()
