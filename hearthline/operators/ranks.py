"""Ranking and top-k selection within groups of any size."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    expr,
    get,
    lit,
    percentile_approx,
    sort_array,
    when,
)

from hearthline.operators.groups import GROUP_SIZE, apply_by_group_size
from hearthline.operators.joins import LookupTable, row_salt
from hearthline.scratch import materialize

RANK = "rank"

_MIN_RANGES = 32
_MAX_RANGES = 4096


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: Column, weight: str | None = None
) -> DataFrame:
    """Add `group_size` and `rank` (1 + the number of rows in the group with a lower `order`).

    `order` must be a non-null number, date or timestamp. If `weight` is given, each row counts as
    that many rows, and `order` must be unique within each group.
    """
    rank_small_groups = partial(rank_by_window, order=order, weight=weight)
    return apply_by_group_size(
        rows,
        keys,
        rank_small_groups,
        partial(rank_by_ranges, order=order, weight=weight),
    )


def with_global_rank(
    rows: DataFrame, order: Column, weight: str | None = None
) -> DataFrame:
    """Apply `with_rank` to the whole DataFrame as a single group."""
    materialized_df = materialize(rows.withColumn("_table", lit(0)))
    return with_rank(materialized_df, ["_table"], order, weight).drop("_table")


def rank_by_window(
    rows: DataFrame, keys: Sequence[str], order: Column, weight: str | None = None
) -> DataFrame:
    """Compute `with_rank` for groups known to be small, sorting each group in a single task."""
    group_window = Window.partitionBy(*keys).orderBy(order)
    group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_size = _weighted_count(weight).over(group_window)
    return rows.withColumns(
        {RANK: _local_rank(keys, order, weight), GROUP_SIZE: group_size}
    )


def rank_by_ranges(
    rows: DataFrame, keys: Sequence[str], order: Column, weight: str | None = None
) -> DataFrame:
    """Compute `with_rank` for large groups. Ranks are exact for any value distribution.

    Each group is split at approximate quantiles into range buckets, which are ranked separately
    and offset by the sizes of the preceding buckets. A value frequent enough to overflow a bucket
    is always a boundary; its rows share one rank, so they can safely be salted across partitions.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(max(shuffle_partitions, _MIN_RANGES), _MAX_RANGES)
    bucketed_df = _with_range_bucket(
        rows.withColumn("_order", order), keys, num_buckets
    )

    offset_window = Window.partitionBy(*keys).orderBy("_range", "_on_cut")
    bucket_keys = [*keys, "_range", "_on_cut"]
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(_weighted_count(weight).alias("_size"))
        .select(
            *bucket_keys,
            (F.sum("_size").over(offset_window) - col("_size")).alias("_offset"),
            F.sum("_size").over(Window.partitionBy(*keys)).alias(GROUP_SIZE),
        )
    )
    salt = when(col("_on_cut"), row_salt(rows, num_buckets))
    # The offset comes first because it is nearly unique per bucket, which speeds up the sort.
    rank = col("_offset") + _local_rank(
        ["_offset", *bucket_keys, "_salt"], col("_order"), weight
    )
    salted_df = (
        LookupTable(materialize(offsets_df))
        .join(bucketed_df, bucket_keys)
        .withColumn("_salt", salt)
    )
    return salted_df.select(*rows.columns, rank.alias(RANK), GROUP_SIZE)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with the row number in `place`.

    Spark applies the group limit in each map task before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = rows.withColumn("place", row_number).where(col("place") <= limit)
    return top_df.withColumn("place", col("place").cast("long"))


def _with_range_bucket(
    rows: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Add `_range` (count of group boundaries below `_order`) and `_on_cut` (equals a boundary)."""
    fractions = expr(
        f"array({', '.join(f'{i / num_buckets}D' for i in range(1, num_buckets))})"
    )
    quantiles = array_distinct(percentile_approx("_order", fractions, 4 * num_buckets))
    boundaries_df = materialize(
        rows.groupBy(*keys).agg(sort_array(quantiles).alias("_cuts"))
    )
    bucketed_df = (
        LookupTable(boundaries_df).join(rows, keys).withColumn("_range", lit(0))
    )
    for bit in reversed(range(num_buckets.bit_length())):
        candidate = col("_range") + (1 << bit)
        exceeds_boundary = get("_cuts", candidate - 1) < col("_order")
        bucketed_df = bucketed_df.withColumn(
            "_range", when(exceeds_boundary, candidate).otherwise(col("_range"))
        )
    is_boundary = get("_cuts", col("_range")).eqNullSafe(col("_order"))
    return bucketed_df.withColumn("_on_cut", is_boundary).drop("_cuts")


def _local_rank(keys: Sequence[str], order: Column, weight: str | None) -> Column:
    window = Window.partitionBy(*keys).orderBy(order)
    if weight is None:
        return F.rank().over(window).cast("long")
    return F.sum(weight).over(window) - col(weight) + 1


def _weighted_count(weight: str | None) -> Column:
    return count("*") if weight is None else F.sum(weight)
