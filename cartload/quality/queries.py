"""Data quality checks and audits, each run against a directory of Parquet exports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartload.models.staging import rename_geolocation
from cartload.models.warehouse import Warehouse
from cartload.quality import audits
from cartload.quality.checks import (
    WARN,
    ChecksFailedError,
    all_passed,
    count_checked_rows,
    find_offending_keys,
    relationship,
    run_checks,
)
from cartload.quality.suite import ALL_CHECKS, LOOKUP_REFERENCES
from cartload.sources.deliveries import open_delivery
from cartload.sources.exports import read_export
from cartload.sources.schemas import SOURCES
from cartload.storage.store import publish_table

DEFAULT_CHECK_TIME = dt.datetime(2019, 1, 1)


def quality_suite(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all declared checks and publish the results with a pass, warn or fail status.

    With ``strict``, a failed check raises ``ChecksFailedError`` after the results are published.
    """
    check_results = run_checks(Warehouse.from_exports(spark, source_dir), ALL_CHECKS)
    results = publish_table("check_results", check_results, output_dir)
    if strict and not all_passed(results):
        raise ChecksFailedError(results)
    return results.select(
        "model", "column_name", "kind", "severity", "failures", "status"
    )


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the nulls in each column that has a not-null check."""
    results = _checks_of_kind(spark, source_dir, "not_null")
    return results.select("model", "column_name", "severity", "failures")


def dq_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the duplicated values of each unique key and their rows beyond the first."""
    results = _checks_of_kind(spark, source_dir, "unique", "unique_combination")
    return results.selectExpr(
        "model", "column_name", "failures", "nb_rows - nb_keys AS nb_extra_rows"
    )


def dq_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the invalid values and affected rows for each categorical column."""
    results = _checks_of_kind(spark, source_dir, "accepted_values")
    return results.selectExpr(
        "model", "column_name", "failures", "nb_rows AS nb_bad_rows"
    )


def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the orphaned rows and distinct missing keys for each foreign key."""
    results = _checks_of_kind(spark, source_dir, "relationships")
    return results.selectExpr(
        "model", "column_name", "parent", "failures", "nb_keys AS nb_missing_keys"
    )


def dq_lookup_references(
    spark: SparkSession,
    source_dir: str,
    references: Sequence[tuple[str, str, str, str]] = LOOKUP_REFERENCES,
) -> DataFrame:
    """Count the checked and unmatched rows for each lookup table reference."""
    warehouse = Warehouse.from_exports(spark, source_dir)
    checks = [
        relationship(model, column, parent, WARN, parent_column)
        for model, column, parent, parent_column in references
    ]
    if all(check.model != "stg_geolocation" for check in checks):
        # Duplicate parent rows don't affect the result, so skip deduplicating the largest table.
        geolocation = rename_geolocation(warehouse["raw_geolocation"])
        warehouse = warehouse.with_tables({"stg_geolocation": geolocation})
    results = run_checks(warehouse, checks)
    return results.join(
        count_checked_rows(warehouse, checks), ["model", "column_name"]
    ).selectExpr(
        *("model", "column_name", "parent", "parent_column", "nb_checked", "failures"),
        "nb_keys AS nb_missing_keys",
    )


def dq_offending_keys(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the key values that caused each check failure or warning, for remediation."""
    offending_keys = find_offending_keys(
        Warehouse.from_exports(spark, source_dir), ALL_CHECKS
    )
    return publish_table("offending_keys", offending_keys, output_dir)


def dq_business_rules(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish business rule violations: delivery before purchase, or a negative amount."""
    violations = audits.find_business_rule_violations(
        Warehouse.from_exports(spark, source_dir)
    )
    return publish_table("broken_business_rules", violations, output_dir)


def source_freshness(
    spark: SparkSession, source_dir: str, checked_at: dt.datetime = DEFAULT_CHECK_TIME
) -> DataFrame:
    """Report the latest arrival time and staleness of each CSV source and the order feed."""
    files = open_delivery(spark, source_dir).arrivals()
    updates = read_export(spark, source_dir, "order_updates")
    arrivals = files.selectExpr("source_name", "landed_at AS arrived_at").unionByName(
        updates.selectExpr("'order_updates' AS source_name", "loaded_at AS arrived_at")
    )
    return audits.check_freshness(arrivals, [*SOURCES, "order_updates"], checked_at)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the orders whose payments don't match the price and freight of their items."""
    return audits.find_payment_mismatches(Warehouse.from_exports(spark, source_dir))


def unusual_order_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the days whose order count suggests a promotion, a duplicate load or missing data."""
    return audits.unusual_order_volumes(Warehouse.from_exports(spark, source_dir))


def misplaced_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the GPS points that are outliers for their zip prefix, each with a likely cause."""
    return audits.misplaced_points(Warehouse.from_exports(spark, source_dir))


def city_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map every stored spelling of a city to its canonical spelling."""
    return audits.city_spellings(Warehouse.from_exports(spark, source_dir))


def _checks_of_kind(spark: SparkSession, source_dir: str, *kinds: str) -> DataFrame:
    checks = [check for check in ALL_CHECKS if check.kind in kinds]
    return run_checks(Warehouse.from_exports(spark, source_dir), checks)
