"""Spark session helpers."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.app.name": "cartload",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge when all partitions of one side are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # A build compiles several hundred classes, but the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session with the default settings, overridden by ``settings``.

    The library gives the same results in any session, so using this one is optional.
    """
    return SparkSession.builder.config(
        map=DEFAULT_SETTINGS | (settings or {})
    ).getOrCreate()


@contextlib.contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    changed_keys = [key for key in settings if settings[key] != original_settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original_settings[key])


def run_concurrently(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Run one independent Spark action per name concurrently and return the results by name.

    Overlapping the jobs keeps executors from sitting idle while one job finishes its last
    tasks. Worker threads inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}
