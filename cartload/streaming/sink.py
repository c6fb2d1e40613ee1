"""A streaming sink that commits each micro-batch to a store exactly once."""

from __future__ import annotations

import contextlib
import threading
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from cartload.storage.store import Store

# State grows with every distinct key, so keep it on disk and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost an extra read per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


def publish_batches(
    changes: DataFrame,
    store: Store,
    job: str,
    apply_batch: Callable[[DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` on each micro-batch of new or changed rows.

    The callback's writes to the store are committed atomically with the batch ID. If the job stops
    before the commit, none of them are visible; if it stops just after, Spark replays the batch
    and it is skipped. The checkpoint is kept inside the store so the two stay in sync.

    With a trigger ``interval`` such as ``"1 minute"`` the query runs indefinitely; without one it
    stops after processing all available data.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.properties.get(job, -1):
            # Stateful operators only save their state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.batch(job, batch_id):
            apply_batch(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{job}")
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, _state_defaults(store.spark):
        return writer.start()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if all its occurrences are in one micro-batch.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


@contextlib.contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state configs; a query copies them when it starts."""
    defaults = dict(STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
