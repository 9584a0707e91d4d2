"""SparkSession setup and tuning options, which affect execution but never results."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_GROUP_ROWS = "spark.hearthline.maxGroupRows"
MAX_SORTED_ROWS = "spark.hearthline.maxSortedRows"
MAX_BROADCAST_BYTES = "spark.hearthline.maxBroadcastBytes"
MAX_BATCH_BYTES = "spark.hearthline.maxBatchBytes"
ZIP_BUCKETS = "spark.hearthline.zipBuckets"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("hearthline").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.session.timeZone": "UTC",
            # Jobs share most of their generated code, which is large for wide downloads.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            # Recording the Python call site of every column expression slows down planning.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group for a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "50000"))


def max_group_histories(spark: SparkSession) -> int:
    """Return `max_group_rows` scaled down for rows that each hold a full monthly history."""
    return max(1, max_group_rows(spark) // 10)


def max_sorted_rows(spark: SparkSession) -> int:
    """Return the approximate limit on extract records sorted per task (about 250 bytes each)."""
    return int(spark.conf.get(MAX_SORTED_ROWS, "250000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables; larger ones use a salted shuffle join."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 << 20)))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a streaming micro-batch."""
    return int(spark.conf.get(MAX_BATCH_BYTES, str(64 << 30)))


def zip_buckets(spark: SparkSession) -> int:
    """Return the bucket count for new streaming zip tables. Higher makes small batches cheaper."""
    return int(spark.conf.get(ZIP_BUCKETS, "32"))


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override session config inside the block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in reversed(previous_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
