"""Read CSV deliveries, cast their records to the declared schema, and report rejection reasons.

CSV dialect: a header line, comma delimiters, LF or CRLF, double quotes around commas, line breaks
and doubled quotes, and no backslash escapes. Byte-order marks and empty lines are skipped,
whitespace is preserved, and empty fields are null. See ``csv_records`` for malformed quoting.

Every reader returns *validated records*: ``file_name``, the source's typed columns, and, for
rejected records, the rejection ``reason`` and the record text as ``record``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_csv,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    to_csv,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from cartload.functions.literals import is_in
from cartload.operators.frames import union_all
from cartload.sources.csv_records import (
    blocks_from_contents,
    blocks_from_lines,
    split_records,
)
from cartload.sources.exports import export_path, read_export
from cartload.sources.schemas import COLUMNS, SOURCES
from cartload.storage.files import FileSystem
from cartload.storage.scratch import Save, materialize

_CSV_NAME_PATTERN = r"(?i)\.csv(\.gz|\.bz2)?\z"
_DIALECT = {"quote": '"', "escape": '"', "columnNameOfCorruptRecord": "_misshapen"}
_PRESERVE_WHITESPACE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The accepted format for each type. A cast alone would also accept " 12", "1e3" and "2018".
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


@dataclass(frozen=True)
class PackedDelivery:
    """Files stored as table rows: ``file_name``, ``source_name``, ``landed_at``, ``content``."""

    files: DataFrame

    def arrivals(self) -> DataFrame:
        """List the files of known sources as ``file_name``, ``source_name``, ``landed_at``."""
        return self.files.where(col("source_name").isin(*SOURCES)).drop("content")

    def records(self, source: str, save: Save = materialize) -> DataFrame:
        """Return a source's validated records. ``save`` materializes the intermediate table."""
        blocks = blocks_from_contents(self.files.where(col("source_name") == source))
        return _checked(split_records(blocks, save), source)


@dataclass(frozen=True)
class FolderDelivery:
    """Files on disk, discovered recursively.

    A source's files are those in ``<folder>/<source>/`` if it exists, otherwise those whose name
    contains the source name. CSV files end in ``.csv``, ``.csv.gz`` or ``.csv.bz2``
    (case-insensitive); any other file of a source is reported as a rejected record. ``only``
    restricts the delivery to the given file names.
    """

    spark: SparkSession
    folder: str
    only: Sequence[str] | None = None

    def arrivals(self) -> DataFrame:
        """Return one row per file: ``file_name``, ``source_name``, ``landed_at``."""
        return union_all(self._listing(self.spark.read, source) for source in SOURCES)

    def records(self, source: str, save: Save = materialize) -> DataFrame:
        """Return a source's validated records. ``save`` materializes the intermediate table."""
        is_csv = col("file_name").rlike(_CSV_NAME_PATTERN)
        lines = self._load(
            self.spark.read.format("text").option("lineSep", "\n"), source
        )
        records = _checked(
            split_records(blocks_from_lines(lines.where(is_csv)), save), source
        )
        non_csv_files = self._listing(self.spark.read, source).where(~is_csv)
        rejected_files = non_csv_files.select(
            "file_name", lit("not a CSV file").alias("reason")
        )
        return records.unionByName(rejected_files, allowMissingColumns=True)

    def watch(self, source: str, files_per_batch: int = 1000) -> DataFrame:
        """Return a source's file arrivals as a streaming DataFrame."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return self._listing(reader.option("maxFileAge", "36500d"), source)

    def _listing(
        self, reader: DataFrameReader | DataStreamReader, source: str
    ) -> DataFrame:
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return self._load(reader.format("binaryFile").schema(schema), source).select(
            "file_name",
            lit(source).alias("source_name"),
            col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, source: str
    ) -> DataFrame:
        """Read a source's files and add each row's ``file_name``, relative to ``folder``."""
        fs = FileSystem(self.spark, self.folder)
        reader = reader.option("recursiveFileLookup", True)
        if fs.exists(f"{self.folder}/{source}"):
            df = reader.load(f"{self.folder}/{source}")
        else:
            df = reader.option("pathGlobFilter", f"*{source}*").load(self.folder)
        # Spark reports the path as a URI, where a plus sign is literal and not an encoded space.
        uri_path = regexp_replace("_metadata.file_path", "^[^:]+:(//[^/]*)?", "")
        path = url_decode(replace(uri_path, lit("+"), lit("%2B")))
        prefix_length = len(fs.absolute(self.folder).rstrip("/")) + 1
        with_file_name = df.withColumn(
            "file_name", substr(path, lit(prefix_length + 1))
        )
        other_sources = sorted(set(SOURCES) - {source})
        filtered = with_file_name.where(
            ~substring_index("file_name", "/", 1).isin(other_sources)
        )
        return (
            filtered
            if self.only is None
            else filtered.where(is_in("file_name", self.only))
        )


Delivery = PackedDelivery | FolderDelivery


def open_delivery(spark: SparkSession, source_dir: str) -> Delivery:
    """Open a directory's delivery: its ``source_files`` export if present, else its CSV files."""
    fs = FileSystem(spark, source_dir)
    if fs.exists(export_path(source_dir, "source_files")):
        return PackedDelivery(read_export(spark, source_dir, "source_files"))
    if not fs.exists(source_dir):
        raise FileNotFoundError(source_dir)
    return FolderDelivery(spark, source_dir)


def _checked(records: DataFrame, source: str) -> DataFrame:
    """Parse each record's ``text`` into typed columns and report its first validation error."""
    fields = from_csv("text", _text_schema(source), _DIALECT)
    columns = COLUMNS[f"raw_{source}"]
    casts = []
    errors = [f"WHEN _misshapen IS NOT NULL THEN 'not {len(columns)} fields'"]
    for name, dtype in columns.items():
        if dtype == "string":
            casts.append(f"IF({name} = '', NULL, {name}) AS typed_{name}")
        else:
            matches_format = rf"{name} RLIKE r'\A{_TYPE_PATTERNS[dtype]}\z'"
            casts.append(
                f"IF({matches_format}, try_cast({name} AS {dtype}), NULL) AS typed_{name}"
            )
            errors.append(
                f"WHEN {name} != '' AND typed_{name} IS NULL THEN '{name} is no {dtype}'"
            )
    typed_columns = [f"typed_{name} AS {name}" for name in columns]
    text = coalesce(
        "_misshapen", to_csv(struct(*columns), _PRESERVE_WHITESPACE_OPTIONS)
    )
    return (
        # The inline generator forces one full parse per record, regardless of column pruning.
        records.select("file_name", inline(array(fields)))
        .selectExpr("*", *casts)
        .withColumn("reason", expr(f"CASE {' '.join(errors)} END"))
        .withColumn("record", when(isnotnull("reason"), text))
        .selectExpr("file_name", *typed_columns, "reason", "record")
    )


def _text_schema(source: str) -> str:
    return ", ".join(
        f"{name} string" for name in [*COLUMNS[f"raw_{source}"], "_misshapen"]
    )
