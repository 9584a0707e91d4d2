"""Increase parallelism for inputs that are too small for Spark to split."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from hearthline.files import StoragePath

_MIN_BYTES_PER_TASK = 1 << 20
_ROW_GROUP_BYTES = 128 << 20


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small table by `keys` to use more cores; return a large one unchanged."""
    num_tasks = tasks_for_small_scan(df)
    return df.repartition(num_tasks, *keys) if num_tasks else df


def tasks_for_small_scan(df: DataFrame, read_fraction: float = 1.0) -> int | None:
    """Return the target task count for a table, or None if its scan has enough parallelism.

    A Parquet row group is read by one task, so a table of a few small files would leave most
    cores idle while each row is exploded into hundreds. Large tables are never repartitioned.
    """
    spark = df.sparkSession
    files = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(files) < spark.sparkContext.defaultParallelism:
        return None
    size_bytes = sum(StoragePath(spark, unquote(file)).size() for file in files)
    num_tasks = estimate_task_count(spark, size_bytes * read_fraction)
    return (
        num_tasks
        if num_tasks > max(len(files), size_bytes / _ROW_GROUP_BYTES)
        else None
    )


def estimate_task_count(spark: SparkSession, size_bytes: float) -> int:
    """Estimate a task count that uses all cores without making tasks too small or too large."""
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes / _MIN_BYTES_PER_TASK
    )
    return max(math.ceil(target_parallelism), int(size_bytes / _ROW_GROUP_BYTES), 1)
