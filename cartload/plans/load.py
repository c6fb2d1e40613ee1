"""Load a CSV delivery into typed source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, when

from cartload.operators.frames import union_all
from cartload.operators.profile import profile_columns
from cartload.session import run_concurrently
from cartload.sources.deliveries import Delivery, open_delivery
from cartload.sources.schemas import SOURCES, get_schema_ddl
from cartload.storage.scratch import working_tables
from cartload.storage.store import Store


def source_tables(source: str) -> dict[str, str]:
    """Return the names and schemas of a source's tables for valid and rejected records."""
    return {
        f"raw_{source}": f"file_name string, {get_schema_ddl(f'raw_{source}')}",
        f"rejected_{source}": "file_name string, reason string, record string",
    }


def append_records(delivery: Delivery, source: str, store: Store) -> None:
    """Parse a source's files once and append each record to its raw or rejected table."""
    raw_table, rejected_table = source_tables(source)
    destination = when(isnull("reason"), raw_table).otherwise(rejected_table)
    with working_tables(store.spark) as save:
        store.append_routed(
            delivery.records(source, save), destination, [raw_table, rejected_table]
        )


def load_sources(
    delivery: Delivery, store: Store, sources: Sequence[str] = SOURCES
) -> dict[str, DataFrame]:
    """Overwrite the tables of ``sources`` and return the raw tables. The caller must publish."""
    for source in sources:
        for name, schema in source_tables(source).items():
            store.drop(name)
            store.declare(name, schema)
    run_concurrently(
        store.spark, sources, lambda source: append_records(delivery, source, store)
    )
    return {f"raw_{source}": store.read(f"raw_{source}") for source in sources}


def csv_sources_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all sources of the delivery in ``source_dir``, replacing any previous load.

    Returns one row per column of each delivered source, with the source's loaded and rejected
    record counts and the column's null and distinct counts.
    """
    delivery = open_delivery(spark, source_dir)
    store = Store(spark, output_dir)
    tables = load_sources(delivery, store)
    store.publish()

    profile = profile_columns(
        {name: tables[f"raw_{name}"].drop("file_name") for name in SOURCES}
    )
    # Add a zero per file so that all delivered sources, and only those, get a rejection count.
    files = delivery.arrivals().selectExpr("source_name AS model", "0 AS is_rejected")
    rejected_records = (
        store.read(f"rejected_{name}").selectExpr(
            f"'{name}' AS model", "1 AS is_rejected"
        )
        for name in SOURCES
    )
    by_source = union_all([files, *rejected_records]).groupBy("model")
    rejection_counts = by_source.agg(F.sum("is_rejected").alias("nb_rejected"))
    return profile.join(rejection_counts, "model").selectExpr(
        "model AS source_name",
        "column_name",
        "nb_rows AS nb_loaded",
        "nb_rejected",
        "nb_nulls",
        "nb_distinct",
    )


def csv_reviews_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the reviews and return them with their comments preserved verbatim."""
    store = Store(spark, output_dir)
    reviews = load_sources(open_delivery(spark, source_dir), store, ["reviews"])[
        "raw_reviews"
    ]
    store.publish()
    return reviews
