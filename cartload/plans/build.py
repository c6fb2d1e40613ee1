"""Warehouse build pipeline: staging tables, then marts, then data quality checks.

A build is published atomically on completion. Rerunning a completed or interrupted build
overwrites the tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cartload.analyses.business import aggregate_monthly_sales
from cartload.models.warehouse import MARTS, MODELS, STAGING, Warehouse
from cartload.operators.frames import literal_frame, union_all
from cartload.operators.profile import profile_columns
from cartload.operators.repeats import has_unique_fingerprints
from cartload.plans.load import load_sources
from cartload.quality.checks import all_passed, run_checks
from cartload.quality.suite import ALL_CHECKS, MART_CHECKS, STAGING_CHECKS
from cartload.session import run_concurrently
from cartload.sources.deliveries import open_delivery
from cartload.storage.scratch import materialize
from cartload.storage.store import Store

# The column of each mart whose sum can be reconciled with the sources.
CONTROL_COLUMNS = {
    "dim_customers": "nb_orders",
    "dim_products": "total_revenue",
    "dim_sellers": "total_revenue",
    "fct_orders": "total_payment_value",
    "fct_order_items": "price",
}
# When these keys are unique and non-null, a row count can replace a distinct count of orders.
ORDER_KEYS = (("fct_orders", "order_id"), ("stg_customers", "customer_id"))


@dataclass(frozen=True)
class BuildResult:
    """The outcome of a build: the tables it wrote, and the results of the checks it ran."""

    tables: Mapping[str, DataFrame]
    check_results: DataFrame

    @property
    def passed(self) -> bool:
        """True if no check failed."""
        return all_passed(self.check_results)

    def summary(self) -> DataFrame:
        """Return each model's status, row count, control total, and failure and warning counts."""
        spark = self.check_results.sparkSession
        models_df = literal_frame(
            spark,
            [(name, name in self.tables, name in CONTROL_COLUMNS) for name in MODELS],
            "model string, is_built boolean, is_mart boolean",
        )
        check_counts_df = self.check_results.groupBy("model").agg(
            expr("count_if(status = 'fail') AS failed"),
            expr("count_if(status = 'warn') AS warned"),
        )
        status_expr = """CASE
            WHEN NOT is_built THEN 'skipped'
            WHEN failed > 0 THEN 'failed'
            WHEN warned > 0 THEN 'warned'
            ELSE 'passed'
        END"""
        return (
            models_df.join(control_totals(self.tables), "model", "left")
            .join(check_counts_df, "model", "left")
            .selectExpr(
                "model",
                f"{status_expr} AS status",
                "IF(is_built, zeroifnull(counted), NULL) AS nb_rows",
                "IF(is_built AND is_mart, zeroifnull(summed), NULL) AS control_total",
                "zeroifnull(failed) AS nb_failed",
                "zeroifnull(warned) AS nb_warned",
            )
        )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count (``counted``) and control total (``summed``) per non-empty ``model``."""
    amounts_df = union_all(
        df.selectExpr(
            f"'{name}' AS model", f"double({CONTROL_COLUMNS.get(name, 'NULL')}) AS x"
        )
        for name, df in tables.items()
    )
    return amounts_df.groupBy("model").agg(
        expr("count(*) AS counted"), expr("sum(x) AS summed")
    )


def write_models(
    warehouse: Warehouse, store: Store, model_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Write independent models concurrently and return the written tables.

    Key uniqueness is only assumed once verified; downstream readers don't assume it until the
    checks confirm it.
    """
    unvalidated = warehouse.without_assumptions()

    def write_model(name: str) -> DataFrame:
        sources = unvalidated
        # A distinct order count per customer reshuffles all orders; verifying keys is far cheaper.
        if name == "dim_customers" and _has_unique_keys(unvalidated):
            sources = unvalidated.with_unique_keys()
        return store.replace(name, sources.for_storage(name), **MODELS[name].layout)

    store.properties["unique_keys"] = False
    return run_concurrently(store.spark, model_names, write_model)


def build_all(sources: Warehouse, store: Store) -> BuildResult:
    """Build and publish every table with its check results. Failed checks are non-blocking."""
    staging_tables = write_models(sources, store, STAGING)
    tables = staging_tables | write_models(
        sources.with_tables(staging_tables), store, MARTS
    )
    return _publish(store, tables, run_checks(sources.with_tables(tables), ALL_CHECKS))


def build_gated(sources: Warehouse, store: Store) -> BuildResult:
    """Build and publish the staging tables, and the marts whose inputs pass their checks.

    A mart is skipped if a failed check involves only tables that the mart reads. Its previous
    version then stays in place, and the checks that depend on it don't run.
    """
    staging_tables = write_models(sources, store, STAGING)
    results_df = materialize(
        run_checks(sources.with_tables(staging_tables), STAGING_CHECKS)
    )
    failed_checks = results_df.where("status = 'fail'").collect()
    failed_table_sets = [
        {check.model, check.parent or check.model} for check in failed_checks
    ]
    buildable_marts = [
        name
        for name, mart in MARTS.items()
        if not any(
            failed_tables <= set(mart.inputs) for failed_tables in failed_table_sets
        )
    ]
    tables = staging_tables | write_models(
        sources.with_tables(staging_tables), store, buildable_marts
    )
    if runnable_checks := [
        check for check in MART_CHECKS if check.tables <= set(tables)
    ]:
        results_df = results_df.unionByName(
            run_checks(sources.with_tables(tables), runnable_checks)
        )
    return _publish(store, tables, results_df)


def get_or_build_store(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> Store:
    """Return the store in ``warehouse_dir``, building it from the exports first if it is empty."""
    store = Store(spark, warehouse_dir)
    if not store.names():
        build_all(Warehouse.from_exports(spark, source_dir), store)
    return store


def load_delivery(source_dir: str, store: Store) -> Warehouse:
    """Load the CSV delivery in ``source_dir`` into the store, excluding rejected records."""
    return Warehouse.from_frames(
        load_sources(open_delivery(store.spark, source_dir), store)
    )


def staging_build(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the staging tables and return row, null and distinct counts for every column."""
    store = Store(spark, output_dir)
    staging_tables = write_models(
        Warehouse.from_exports(spark, source_dir), store, STAGING
    )
    store.publish()
    return profile_columns(staging_tables)


def warehouse_build(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and validate the warehouse, and return each table's row count and control total."""
    build_result = build_all(
        Warehouse.from_exports(spark, source_dir), Store(spark, output_dir)
    )
    return build_result.summary().select("model", "nb_rows", "control_total")


def warehouse_build_gated(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse, skipping marts with invalid inputs, and return each table's status."""
    build_result = build_gated(
        Warehouse.from_exports(spark, source_dir), Store(spark, output_dir)
    )
    return build_result.summary().drop("control_total")


def warehouse_from_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a CSV delivery, build and validate the warehouse from it, and return monthly sales."""
    store = Store(spark, output_dir)
    sources = load_delivery(source_dir, store)
    orders_df = build_all(sources, store).tables["fct_orders"]
    volume_aggs = (F.sum(name).alias(name) for name in ("nb_items", "nb_reviews"))
    return aggregate_monthly_sales(orders_df, sources.unique_keys, *volume_aggs).drop(
        "avg_basket"
    )


def _has_unique_keys(warehouse: Warehouse) -> bool:
    """Return whether order ids are non-null and unique, and customer ids are unique."""
    order_ids_df = warehouse["stg_orders"].select("order_id")
    customer_ids_df = warehouse["stg_customers"].select("customer_id")
    has_no_nulls = order_ids_df.where("order_id IS NULL").isEmpty()
    return (
        has_no_nulls
        and has_unique_fingerprints(order_ids_df)
        and has_unique_fingerprints(customer_ids_df)
    )


def _publish(
    store: Store, tables: Mapping[str, DataFrame], check_results: DataFrame
) -> BuildResult:
    result_rows = check_results.collect()
    results_df = literal_frame(store.spark, result_rows, check_results.schema).coalesce(
        1
    )
    passed_checks = {
        (row.model, row.column_name, row.kind)
        for row in result_rows
        if row.status == "pass"
    }
    build_result = BuildResult(tables, store.replace("check_results", results_df))
    store.properties["unique_keys"] = all(
        (*key, kind) in passed_checks
        for key in ORDER_KEYS
        for kind in ("unique", "not_null")
    )
    store.properties["withheld"] = [name for name in MARTS if name not in tables]
    store.publish()
    return build_result
