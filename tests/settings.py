"""Spark settings for the tests."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from cartload.session import overridden

SESSION_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    # The tests run many short jobs, which finish faster without the JVM's optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}

# Disable auto-broadcast and partition coalescing so small tables get the same plans as large ones.
# The time zone skips midnight on 2017-10-15 (DST), exposing any use of timezone-aware timestamps.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


def simulate_large_tables(spark: SparkSession) -> AbstractContextManager[None]:
    return overridden(spark, LARGE_TABLE_SETTINGS)
