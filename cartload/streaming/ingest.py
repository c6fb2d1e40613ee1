"""Append-only streaming ingestion of CSV files and GPS points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from cartload.models.staging import rename_geolocation
from cartload.plans.load import append_records, source_tables
from cartload.sources.deliveries import FolderDelivery, PackedDelivery, open_delivery
from cartload.storage.store import Store
from cartload.streaming.backfill import stream_export
from cartload.streaming.sink import deduplicate_stream, publish_batches


def start_source_ingest_stream(
    files: DataFrame,
    source: str,
    store: Store,
    interval: str | None = None,
    folder: str | None = None,
) -> StreamingQuery:
    """Ingest each CSV file of a source exactly once, as it arrives.

    ``files`` is either a stream of packed files or the stream of new files in ``folder`` returned
    by ``FolderDelivery.watch``. Valid records go to ``raw_<source>`` and invalid ones to
    ``rejected_<source>``. Every file is logged in ``files_<source>``, even if it has no records.
    """
    log_table = f"files_{source}"
    store.declare(log_table, "file_name string, landed_at timestamp_ntz")
    for name, schema in source_tables(source).items():
        store.declare(name, schema)

    def apply_batch(batch_df: DataFrame) -> None:
        if folder is None:
            append_records(PackedDelivery(batch_df), source, store)
        else:
            file_names = [name for (name,) in batch_df.select("file_name").collect()]
            append_records(
                FolderDelivery(store.spark, folder, only=file_names), source, store
            )
        store.append(log_table, batch_df.select("file_name", "landed_at"))

    source_files = files.where(col("source_name") == source)
    return publish_batches(source_files, store, log_table, apply_batch, interval)


def start_geolocation_staging_stream(
    points: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate raw GPS points across all batches and append them to ``stg_geolocation``."""
    table = "stg_geolocation"
    unique_points = deduplicate_stream(rename_geolocation(points))
    store.declare(table, unique_points.schema)
    return publish_batches(
        unique_points,
        store,
        table,
        lambda batch_df: store.append(table, batch_df),
        interval,
    )


def stream_file_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest payment files added since the last run and return one summary row per file."""
    store = Store(spark, output_dir)
    delivery = open_delivery(spark, source_dir)
    if isinstance(delivery, FolderDelivery):
        files = delivery.watch("payments")
        folder = source_dir
    else:
        files = stream_export(source_dir, "source_files", store)
        folder = None
    start_source_ingest_stream(
        files, "payments", store, folder=folder
    ).awaitTermination()

    loaded_totals = (
        store.read("raw_payments")
        .groupBy("file_name")
        .agg(
            expr("count(*) AS nb_loaded"),
            expr("sum(payment_value) AS total_payment_value"),
        )
    )
    rejected_counts = store.read("rejected_payments").groupBy("file_name").count()
    return (
        store.read("files_payments")
        .join(loaded_totals, "file_name", "left")
        .join(rejected_counts, "file_name", "left")
        .selectExpr(
            "file_name", "nb_loaded", "count AS nb_rejected", "total_payment_value"
        )
        .fillna(0)
    )


def stream_geolocation_dedup(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the exported GPS points into staging and return point counts per zip prefix."""
    store = Store(spark, output_dir)
    points = stream_export(source_dir, "raw_geolocation", store)
    start_geolocation_staging_stream(points, store).awaitTermination()
    points_by_prefix = store.read("stg_geolocation").groupBy("zip_code_prefix")
    return points_by_prefix.agg(
        expr("count(*) AS nb_points"), expr("count(latitude, longitude) AS nb_located")
    )
