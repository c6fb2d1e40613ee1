"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from cartload.session import overridden
from cartload.storage.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RELEASE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Save = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartload-"))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique output path for a job with no explicit destination."""
    return f"{shared_folder(spark)}/cartload/output-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so it is computed only once.

    This truncates the lineage, tolerates executor loss, and gives the optimizer accurate size
    statistics. The files are kept until the application exits.
    """
    spark = frame.sparkSession
    return _materialize_to_parquet(
        _temporary_folder(spark, shared_folder(spark)), frame
    )


@contextlib.contextmanager
def working_tables(spark: SparkSession) -> Iterator[Save]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    shared_dir = shared_folder(spark)
    with FileSystem(spark, shared_dir).working_folder(
        f"{shared_dir}/cartload"
    ) as temp_dir:
        yield functools.partial(_materialize_to_parquet, temp_dir)


def _materialize_to_parquet(folder: str, frame: DataFrame) -> DataFrame:
    spark = frame.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    # Clean up the shuffle files, which are no longer needed once the table is written.
    with overridden(spark, _RELEASE_SHUFFLE_FILES):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@functools.lru_cache(maxsize=8)
def _temporary_folder(spark: SparkSession, shared: str) -> str:
    return FileSystem(spark, shared).create_temporary_folder(f"{shared}/cartload")
