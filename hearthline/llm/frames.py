"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.llm.arrays import sizes_to_offsets
from hearthline.llm.key_filter import KeyFilter
from hearthline.operators.joins import LookupTable
from hearthline.scratch import materialize
from hearthline.session import configured

# Composite key that distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY = ["doc_id", "_text_hash"]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the columns of `DOCUMENT_KEY`."""
    return docs.withColumn("_text_hash", xxhash64("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name`, which must be lowercase, until it is not a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_document_key(
    docs: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a materialized table that has at most one row per `DOCUMENT_KEY`."""
    value_columns = lookup_df.drop(*DOCUMENT_KEY).columns
    hash_column = unique_column_name(docs, "_text_hash")
    keyed_docs = docs.drop(*value_columns).withColumn(hash_column, xxhash64("text"))
    keyed_lookup = lookup_df.withColumnRenamed("_text_hash", hash_column)
    return sparse_lookup_join(
        keyed_docs, keyed_lookup, ["doc_id", hash_column], how
    ).drop(hash_column)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe `LookupTable` join. The non-key columns of `df` may have any name."""
    df, restore_names = with_safe_column_names(df, keys)
    return restore_names(LookupTable(lookup_df).join(df, keys, how, match_nulls=True))


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `lookup_join`, for large rows (such as text) that rarely match a materialized table.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead and only
    the rows that pass it are shuffled. If the filter would also be too large, all rows are shuffled.
    """
    df, restore_names = with_safe_column_names(df, keys)
    lookup = LookupTable(lookup_df)
    lookup_keys = lookup_df.select(
        *(col(key).cast(df.schema[key].dataType) for key in keys)
    )
    key_filter = None if lookup.is_small else KeyFilter.of(lookup_keys)
    if key_filter is None:
        return restore_names(lookup.join(df, keys, how, match_nulls=True))
    candidates, unmatched = key_filter.split(df)
    joined = lookup.join(candidates, keys, how, match_nulls=True)
    if how in ("left", "left_anti"):
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return restore_names(joined)


def materialized_step_conf(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that configures Spark for a chain of materialized steps.

    Joins split skewed keys across several tasks, and a step's shuffle files are deleted as soon
    as it is materialized rather than at a later garbage collection.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    }
    return configured(spark, conf)


def create_broadcast_df(
    spark: SparkSession, records: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame with a broadcast hint from a bounded list of records."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, record)) for record in records]
    table = pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type))
    return broadcast(spark.createDataFrame(table, struct_type))


def explode_range(count: Column | int) -> Column:
    """Repeat each row `count` times, at least once, numbering the copies from 0."""
    return explode(sequence(lit(0), greatest(lit(count) - 1, lit(0))))


def with_running_total(
    df: DataFrame, order: Sequence[str], amount: Column, output_column: str
) -> DataFrame:
    """Add `output_column`, the sum of the integer `amount` over all preceding rows in `order`.

    Rows are range-partitioned and sorted, each task computes a local prefix sum, and the partition
    totals give the offsets. Range partitioning scans `df` an extra time, so materialize it first
    if it is expensive to compute.
    """

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            totals = running_total + sizes_to_offsets(batch["_amount"].to_numpy())
            running_total = totals[-1]
            yield batch.append_column(output_column, pa.array(totals[:-1]))

    df, restore_names = with_safe_column_names(
        df.drop(output_column).withColumn(output_column, amount),
        [*order, output_column],
    )
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = partitioned.withColumnRenamed(output_column, "_amount").withColumn(
        "_range", spark_partition_id()
    )
    local_sums = materialize(
        partitioned.mapInArrow(
            add_prefix_sums,
            StructType([*partitioned.schema]).add(output_column, "long"),
        )
    )
    totals = dict(sorted(local_sums.groupBy("_range").agg(F.sum("_amount")).collect()))
    offset_rows = list(zip(totals, accumulate(totals.values(), initial=0)))
    offsets = create_broadcast_df(
        df.sparkSession, offset_rows, "_range int, _range_start long"
    )
    global_sums = local_sums.join(offsets, "_range").withColumn(
        output_column, col(output_column) + col("_range_start")
    )
    return restore_names(global_sums.drop("_range", "_range_start", "_amount"))


def with_safe_column_names(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Rename all columns except `keys` so that none collides or needs quoting.

    Return the renamed DataFrame and a function that restores the original names.
    """
    safe_names = {
        name: f"_carried_{i}" for i, name in enumerate(df.columns) if name not in keys
    }

    def rename_columns(frame: DataFrame, names: Mapping[str, str]) -> DataFrame:
        return frame.toDF(*(names.get(name, name) for name in frame.columns))

    return rename_columns(df, safe_names), partial(
        rename_columns, names=dict(zip(safe_names.values(), safe_names))
    )
