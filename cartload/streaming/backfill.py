"""Read an exported table incrementally as a stream.

Spark's file source never splits a file across micro-batches or reprocesses a path. An export may be
a single large file, and may be overwritten as it grows. Each run therefore first writes the new
rows to a landing directory in files of bounded size, and the stream reads those files.

    <store>/_landed/<table>/0000000001/rows/part-*.parquet
    <store>/_landed/<table>/0000000001/export.json          snapshot of the export's file listing
"""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from cartload.functions.literals import is_in
from cartload.sources.exports import export_files, export_path, read_export
from cartload.sources.schemas import get_schema_ddl
from cartload.storage.files import FileSystem
from cartload.storage.store import Store

MAX_BATCH_BYTES = 16 << 30
MIN_BATCHES = 3
_LANDING_GLOB = "[0-9]*"


def stream_export(
    source_dir: str, table: str, store: Store, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream each exported row exactly once across all runs on a store, in no particular order.

    Micro-batches are capped at roughly ``max_batch_bytes``, and new data is split into at least
    three. Deletes in the export are not propagated. An append-only directory of small files does
    not need the landing step: stream it into the job directly.
    """
    spark = store.spark
    landing_root = f"{store.root}/_landed/{table}"
    latest_dir = _land_new_rows(spark, source_dir, table, landing_root, max_batch_bytes)
    target_bytes = math.ceil(
        FileSystem(spark, landing_root).size(f"{latest_dir}/rows") / MIN_BATCHES
    )
    reader = spark.readStream.option(
        "maxBytesPerTrigger", max(1, min(max_batch_bytes, target_bytes))
    )
    return reader.schema(get_schema_ddl(table)).parquet(
        f"{landing_root}/{_LANDING_GLOB}/rows"
    )


def _land_new_rows(
    spark: SparkSession,
    source_dir: str,
    table: str,
    landing_root: str,
    max_file_bytes: int,
) -> str:
    """Land any new rows from the export and return the latest landing directory."""
    fs = FileSystem(spark, landing_root)
    latest_dir = fs.last_match(f"{landing_root}/{_LANDING_GLOB}")
    previous_files = (
        json.loads(fs.read_text(f"{latest_dir}/export.json")) if latest_dir else {}
    )
    current_files = export_files(spark, source_dir, table)
    if latest_dir and current_files == previous_files:
        return latest_dir

    export_df = read_export(spark, source_dir, table)
    if previous_files.items() <= current_files.items():
        new_df = export_df.where(
            is_in("_metadata.file_path", current_files.keys() - previous_files.keys())
        )
    else:
        landed_df = spark.read.schema(export_df.schema).parquet(
            f"{landing_root}/{_LANDING_GLOB}/rows"
        )
        new_df = export_df.where(is_in("_metadata.file_path", current_files)).exceptAll(
            landed_df
        )

    path = export_path(source_dir, table)
    max_rows_per_file = (
        export_df.count() * max_file_bytes / max(FileSystem(spark, path).size(path), 1)
    )
    rows_per_file = math.ceil(min(new_df.count() / MIN_BATCHES, max_rows_per_file))
    temp_dir = f"{landing_root}/draft-{uuid.uuid4().hex}"
    new_df.write.option("maxRecordsPerFile", rows_per_file).parquet(f"{temp_dir}/rows")
    fs.create_text(f"{temp_dir}/export.json", json.dumps(current_files))
    landing_dir = (
        f"{landing_root}/{fs.count_matches(f'{landing_root}/{_LANDING_GLOB}') + 1:010d}"
    )
    fs.move(temp_dir, landing_dir)
    return landing_dir
