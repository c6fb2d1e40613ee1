"""A directory of Parquet tables that are committed together atomically.

Every write goes to a new subdirectory of its table. A small JSON manifest lists the subdirectories
that make up each table, and changes only become visible when the next manifest is written. Readers
therefore never see a partially written table or a mix of two builds, and an interrupted job leaves
the last published version intact. Files are never overwritten, and files written by earlier runs
are never deleted.

    <root>/fct_orders/000001-9f2c41d7/part-*.parquet
    <root>/_manifests/0000000001.json
"""

from __future__ import annotations

import contextlib
import copy
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import LongType, StructField, StructType

from cartload.operators.frames import literal_frame
from cartload.storage.files import FileSystem
from cartload.storage.scratch import new_output_folder

# IDs account for most of each table's size, and Spark's default codec does not compress them.
COMPRESSION = "zstd"
MAX_CHANGE_SETS = 16
ROWS_PER_SORTED_PAGE = 1000
_CHANGE_SET_COLUMN = "_change_set"


class Store:
    """A snapshot of the published tables under ``root``, plus this instance's own writes.

    The snapshot is taken at construction. Only one job may write to a store at a time. ``root``
    defaults to a new directory in the cluster's shared directory. ``properties`` holds small JSON
    values that are published with the tables. A property named after a table tracks how far its
    sources have been processed, so it is cleared when the table is replaced. Pass ``version`` to
    open an earlier snapshot, which must be treated as read-only.

    A table may have a *layout*: ``partition_by`` a low-cardinality column, or ``sorted_by`` a key
    that needs efficient lookups.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self.root = (root or new_output_folder(spark)).rstrip("/")
        self._files = FileSystem(spark, self.root)
        latest_path = self._files.last_match(f"{self.root}/_manifests/*.json")
        manifest = json.loads(self._files.read_text(latest_path)) if latest_path else {}
        self._oldest_version: int = manifest.get("oldest_version", 1)
        if version is not None:
            if not self._oldest_version <= version <= manifest.get("version", 0):
                raise KeyError(f"No version {version} in {self.root}")
            manifest = json.loads(self._files.read_text(self._manifest_path(version)))
        self.version: int = manifest.get("version", 0)
        self.properties: dict[str, Any] = manifest.get("properties", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self._written: set[str] = set()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def paths(self, name: str) -> list[str]:
        """Return a table's current data directories. Its other subdirectories are obsolete."""
        return [self._path(part) for part in self._table(name)["parts"]]

    def unused_paths(self) -> list[str]:
        """List directories left by old versions or interrupted jobs, for retention cleanup."""
        parts = {part for table in self._tables.values() for part in table["parts"]}
        used_paths = {
            self._files.qualified(self._path(part))
            for part in parts | self._used_folders()
        }
        patterns = (
            f"{name}/{suffix}" for name in self.names() for suffix in ("*", "*/table=*")
        )
        all_paths = (
            path
            for pattern in patterns
            for path in self._files.matches(self._path(pattern))
        )
        return [path for path in all_paths if path not in used_paths]

    def remove_own_unused(self) -> None:
        """Delete directories written by this instance that no table references any more."""
        for folder in self._written - self._used_folders():
            self._files.remove(self._path(folder))

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        table = self._table(name)
        schema = StructType.fromJson(table["schema"])
        parts = table["parts"]
        if len(parts) < 2:
            return self._scan(parts, schema)
        base_df = self._scan(parts[:1], schema)
        changes_df = self._scan(parts[1:], schema)
        if "key" not in table:
            return base_df.unionByName(changes_df)
        unchanged_df = base_df.join(
            changes_df.select(table["key"]), table["key"], "left_anti"
        )
        return self._latest_changes(table).unionByName(unchanged_df)

    def register_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def declare(self, name: str, schema: StructType | str, **layout: str) -> None:
        """Create an empty table if it does not exist."""
        if name not in self._tables:
            struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._tables[name] = {
                "schema": struct.jsonValue(),
                "parts": [],
                "layout": layout,
            }

    def drop(self, name: str) -> None:
        """Drop a table, if it exists, from the next version without deleting its files."""
        self._tables.pop(name, None)
        self.properties.pop(name, None)

    def replace(self, name: str, rows: DataFrame, **layout: str) -> DataFrame:
        """Create or replace a table with ``rows``. Like other writes, return the written rows."""
        part = self._write(name, rows, **layout)
        self.drop(name)
        self._tables[name] = {
            "schema": rows.schema.jsonValue(),
            "parts": [part],
            "layout": layout,
        }
        return self._scan([part], rows.schema)

    def refresh(
        self, name: str, rows: DataFrame, version: str | None, **layout: str
    ) -> DataFrame:
        """Replace a table unless it was already built from this source ``version``."""
        if version is None or self.properties.get(name) != version:
            self.replace(name, rows, **layout)
            self.properties[name] = version
        return self.read(name)

    def rewrite(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite an existing table with ``rows``, preserving its layout and feed offset."""
        table = self._checked(name, rows)
        table["parts"] = [self._write(name, rows, **table.get("layout", {}))]
        return self._scan(table["parts"], rows.schema)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table."""
        table = self._checked(name, rows)
        self._compact(name)
        table["parts"].append(self._write_part(name, rows, len(table["parts"])))
        return self._scan(table["parts"][-1:], rows.schema)

    def append_routed(
        self, rows: DataFrame, destination: Column, table_names: Sequence[str]
    ) -> None:
        """Append each row to the declared table named by ``destination``, in a single pass.

        ``rows`` contains the columns of all target tables; each table exposes only its own.
        """
        part = self.new_part(table_names[0])
        rows.withColumn("table", destination).write.parquet(
            self._path(part), partitionBy="table"
        )
        for name in table_names:
            if self._files.exists(self._path(f"{part}/table={name}")):
                self._compact(name)
                self._table(name)["parts"].append(f"{part}/table={name}")

    def upsert(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """Insert or replace rows by ``key``, which must be non-null and unique within ``rows``.

        Only these rows are written, so the cost scales with the change set, not the table.
        """
        self._checked(name, rows)["key"] = key
        return self.append(name, rows)

    def new_part(self, name: str) -> str:
        """Return a unique directory, relative to the root, for new table files or a saved model."""
        return f"{name}/{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def publish(self, properties: Mapping[str, Any] | None = None) -> None:
        """Atomically commit all pending writes, together with any new ``properties``."""
        self.properties.update(properties or {})
        version = self.version + 1
        manifest = {
            "version": version,
            "oldest_version": self._oldest_version,
            "properties": self.properties,
            "tables": self._tables,
        }
        self._files.create_text(self._manifest_path(version), json.dumps(manifest))
        self.version = version

    def retire_earlier_versions(self) -> None:
        """Expire all earlier versions once the next version is published."""
        self._oldest_version = self.version + 1

    @contextlib.contextmanager
    def batch(self, job: str, offset: Any) -> Iterator[None]:
        """Commit the block's writes with the job's new offset, or roll back on error."""
        snapshot = copy.deepcopy((self._tables, self.properties))
        try:
            yield
            self.publish({job: offset})
        except BaseException:
            self._tables, self.properties = snapshot
            raise

    def _path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def _used_folders(self) -> set[str]:
        parts = (part for table in self._tables.values() for part in table["parts"])
        return {"/".join(part.split("/")[:2]) for part in parts}

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"

    def _table(self, name: str) -> dict[str, Any]:
        if name not in self._tables:
            raise KeyError(f"No table {name} in {self.root}")
        return self._tables[name]

    def _checked(self, name: str, rows: DataFrame) -> dict[str, Any]:
        self.declare(name, rows.schema)
        stored_schema = StructType.fromJson(self._tables[name]["schema"]).simpleString()
        if stored_schema != rows.schema.simpleString():
            raise ValueError(
                f"{name} holds {stored_schema}, not {rows.schema.simpleString()}"
            )
        return self._tables[name]

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        sorted_by: str | None = None,
    ) -> str:
        part, writer = self.new_part(name), rows.write
        if sorted_by:
            # Salt with a row hash to spread hot keys across tasks.
            partitioned_df = rows.repartitionByRange(sorted_by, F.hash(*rows.columns))
            writer = partitioned_df.sortWithinPartitions(sorted_by).write
            writer.option("parquet.page.row.count.limit", ROWS_PER_SORTED_PAGE)
        writer.parquet(
            self._path(part), partitionBy=partition_by, compression=COMPRESSION
        )
        self._written.add(part)
        return part

    def _write_part(self, name: str, rows: DataFrame, index: int) -> str:
        """Write the table part at ``index``. Only the first (base) part is partitioned."""
        table = self._tables[name]
        layout = table.get("layout", {}) | ({"partition_by": None} if index else {})
        return self._write(
            name, _with_change_set(rows, index) if "key" in table else rows, **layout
        )

    def _scan(self, parts: list[str], schema: StructType) -> DataFrame:
        if not parts:
            return literal_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self._path, parts))

    def _latest_changes(self, table: dict[str, Any], start_index: int = 1) -> DataFrame:
        schema = StructType.fromJson(table["schema"]).add(
            StructField(_CHANGE_SET_COLUMN, LongType())
        )
        # A key occurs at most once per change set, which bounds the window partition size.
        latest_window = Window.partitionBy(table["key"]).orderBy(
            desc(_CHANGE_SET_COLUMN)
        )
        changes_df = self._scan(table["parts"][start_index:], schema)
        ranked_df = changes_df.withColumn(
            _CHANGE_SET_COLUMN, row_number().over(latest_window)
        )
        return ranked_df.where(f"{_CHANGE_SET_COLUMN} = 1").drop(_CHANGE_SET_COLUMN)

    def _compact(self, name: str) -> None:
        """Compact the newest parts into one when the part count exceeds ``MAX_CHANGE_SETS``.

        An older part is included only if the newer parts add up to at least half its size, so
        write amplification grows logarithmically with table size.
        """
        table = self._tables[name]
        if len(table["parts"]) <= MAX_CHANGE_SETS:
            return
        sizes = [self._files.size(path) for path in self.paths(name)]
        start_index = len(sizes) - 2
        while start_index > 0 and sizes[start_index - 1] <= 2 * sum(
            sizes[start_index:]
        ):
            start_index -= 1
        if start_index == 0:
            rows = self.read(name)
        elif "key" in table:
            rows = self._latest_changes(table, start_index)
        else:
            rows = self._scan(
                table["parts"][start_index:], StructType.fromJson(table["schema"])
            )
        table["parts"][start_index:] = [self._write_part(name, rows, start_index)]


def publish_table(
    name: str, rows: DataFrame, output_dir: str | None = None, **layout: str
) -> DataFrame:
    """Publish a single table to the store at ``output_dir`` and return the written rows."""
    store = Store(rows.sparkSession, output_dir)
    written_df = store.replace(name, rows, **layout)
    store.publish()
    return written_df


def _with_change_set(rows: DataFrame, change_set: int) -> DataFrame:
    return rows.withColumn(_CHANGE_SET_COLUMN, lit(change_set).cast("bigint"))
