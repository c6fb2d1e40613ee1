"""Read Parquet exports, stored as one ``<table>.parquet`` file or directory per source table."""

from __future__ import annotations

import functools
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from cartload.sources.schemas import COLUMNS, get_schema_ddl
from cartload.storage.files import FileSystem


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an export or has a different type."""


def export_path(source_dir: str, table: str) -> str:
    return f"{source_dir}/{table}.parquet"


def read_export(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read the declared columns of an exported table, ignoring any extra columns.

    Raises ``SchemaMismatchError`` if a column is missing or has the wrong type. A column renamed
    upstream would otherwise be read as all null.
    """
    path = export_path(source_dir, table)
    df = spark.read.schema(get_schema_ddl(table)).parquet(path)
    _validate_schema(spark, path, table, FileSystem(spark, path).stamp(path))
    return df


def export_files(spark: SparkSession, source_dir: str, table: str) -> dict[str, str]:
    """Map each file in an export to a fingerprint of its size and modification time."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(export_path(source_dir, table))
    fingerprint = "concat_ws(' ', length, unix_millis(modificationTime))"
    return dict(sorted(files.selectExpr("_metadata.file_path", fingerprint).collect()))


def export_version(spark: SparkSession, source_dir: str, *tables: str) -> str:
    """Return a hash that changes whenever a file in the given exports changes."""
    fingerprints = [export_files(spark, source_dir, table) for table in tables]
    return hashlib.sha256(json.dumps(fingerprints).encode()).hexdigest()


@functools.lru_cache(maxsize=256)
def _validate_schema(
    spark: SparkSession, path: str, table: str, stamp: tuple[int, int]
) -> None:
    """Validate the schema in the Parquet footer. ``stamp`` is only used for cache invalidation."""
    actual_types = dict(spark.read.parquet(path).dtypes)
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in COLUMNS[table].items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
