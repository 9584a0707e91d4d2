"""Grouped medians for any group size. Results contain the keys, `group_size` and `median_value`.

Spark's `median` holds an entire group in one task, and `percentile_approx` bounds rank error but
not value error. This module sorts small groups directly. Large groups use a histogram, which is
partially aggregated before the shuffle and identifies the bucket containing the median. For an
exact median, a second pass ranks only the values in that bucket.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    floor,
    get,
    least,
    lit,
    log,
    posexplode_outer,
    shiftright,
    size,
    sort_array,
    try_divide,
    when,
)

from hearthline.functions.numeric import midpoint
from hearthline.operators.evaluation import if_else, with_column_barrier
from hearthline.operators.groups import GROUP_SIZE, apply_by_group_size
from hearthline.operators.joins import LookupTable
from hearthline.operators.panel import CELLS, MONTH_INDEX, Panel
from hearthline.operators.ranks import RANK, with_rank
from hearthline.scratch import materialize
from hearthline.session import max_group_rows

MEDIAN = "median_value"
_VALUE = "_value"

# Histogram buckets per natural log unit. Values in a fine bucket differ by less than 0.8%.
# Coarse buckets only need to narrow the search, and are few enough to fit in the CPU cache.
_FINE_BUCKETS = 128
_COARSE_BUCKETS = 32
# Offset that makes the logarithm of any positive double positive.
_LOG_SHIFT = 746


def group_medians(
    rows: DataFrame, keys: Sequence[str], value: str, size_bound: int | None = None
) -> DataFrame:
    """Compute the exact median of a finite, non-null `value` column for each group.

    Even-sized groups use the mean of the two middle values. Pass `size_bound`, an upper bound on
    the rows per group, to skip computing group sizes.
    """
    small_group_fn = partial(_small_group_medians, value=value)
    large_group_fn = partial(large_group_medians, value=value)
    if size_bound is None:
        return apply_by_group_size(rows, keys, small_group_fn, large_group_fn)
    return (
        small_group_fn
        if size_bound <= max_group_rows(rows.sparkSession)
        else large_group_fn
    )(rows, keys)


def monthly_medians(
    panel: Panel,
    area: Sequence[str],
    lower_only: bool = False,
    around: float = 0.0,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact median for each area and month that has values.

    Even-sized groups use the mean of the two middle values, or the lower one if `lower_only` is
    set. To reduce work, pass `around` when values cluster near a known number (such as 1 for
    ratios), and `sizes` when the region count per area is already available.
    """

    def aggregate_small_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return _small_area_medians(panel.with_rows(rows), keys, lower_only)

    def aggregate_large_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        long_df = panel.with_rows(rows).long(_VALUE)
        return large_group_medians(
            long_df, [*keys, "month"], _VALUE, lower_only, around
        )

    return apply_by_group_size(
        panel.rows, area, aggregate_small_groups, aggregate_large_groups, sizes=sizes
    )


def approx_monthly_medians(panel: Panel, area: Sequence[str]) -> DataFrame:
    """Approximate the lower median for each area and month in a single pass.

    The relative error is below 0.8%, and usually much smaller. The estimate lies within the range
    of the input values and depends only on those values.

    A small area's histogram would have nearly one row per value, so its values are sorted instead
    and only the bucket containing the median is built.
    """
    lower_rank, _ = _middle_ranks(col("_total"))

    def aggregate_small_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return _median_bucket(
            _collect_sorted_monthly_values(panel.with_rows(rows), keys),
            [*keys, "month"],
        )

    def aggregate_large_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        long_df = panel.with_rows(rows).long(_VALUE)
        histogram_df = _build_histogram(
            long_df, [*keys, "month"], _VALUE, _FINE_BUCKETS
        )
        return histogram_df.where(_contains_rank(lower_rank)).drop("_bucket")

    bucket_fraction = try_divide(lower_rank - col("_below") - 1, col("_count") - 1)
    estimate = least(
        col("_low") + (col("_high") - col("_low")) * bucket_fraction, "_high"
    )
    return apply_by_group_size(
        panel.rows, area, aggregate_small_groups, aggregate_large_groups
    ).select(*area, "month", col("_total").alias(GROUP_SIZE), estimate.alias(MEDIAN))


def large_group_medians(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    lower_only: bool = False,
    around: float = 0.0,
) -> DataFrame:
    """Compute exact medians for large groups in two passes, shuffling only aggregated counts."""
    lower_rank, upper_rank = _middle_ranks(col("_total"), lower_only)
    median_bounds_df = (
        _build_histogram(rows, keys, value, _COARSE_BUCKETS, around)
        .where(_contains_rank(lower_rank) | _contains_rank(upper_rank))
        .groupBy(*keys, "_total")
        .agg(
            F.min("_below").alias("_below"),
            F.min("_low").alias("_low"),
            F.max("_high").alias("_high"),
        )
    )
    candidates_df = (
        LookupTable(materialize(median_bounds_df))
        .join(rows, keys)
        .where(col(value).between(col("_low"), col("_high")))
        .groupBy(*keys, "_total", "_below", value)
        .agg(count("*").alias("_count"))
    )
    ranked_df = with_rank(materialize(candidates_df), keys, col(value), weight="_count")

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(col("_below") + col(RANK) <= rank, col(value)))

    return ranked_df.groupBy(*keys).agg(
        F.max("_total").alias(GROUP_SIZE),
        midpoint(value_at_rank(lower_rank), value_at_rank(upper_rank)).alias(MEDIAN),
    )


def median_over_ranked(value: str, keys: Sequence[str]) -> Column:
    """Return a median window expression for small groups already ranked by descending `value`."""
    upper_value, lower_value = (
        F.min(when(col(RANK) <= rank, col(value))).over(Window.partitionBy(*keys))
        for rank in _middle_ranks(col(GROUP_SIZE))
    )
    return midpoint(lower_value, upper_value)


def _small_group_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    grouped_df = rows.groupBy(*keys).agg(
        sort_array(collect_list(value)).alias("_sorted")
    )
    return _select_median(grouped_df, keys, lower_only=False)


def _small_area_medians(
    panel: Panel, area: Sequence[str], lower_only: bool
) -> DataFrame:
    return _select_median(
        _collect_sorted_monthly_values(panel, area), [*area, "month"], lower_only
    )


def _collect_sorted_monthly_values(panel: Panel, area: Sequence[str]) -> DataFrame:
    return (
        panel.aggregate_years(area, lambda value: sort_array(collect_list(value)))
        .select("*", posexplode_outer(CELLS).alias("_offset", "_sorted"))
        .where(size("_sorted") > 0)
        .withColumn("month", panel.month_at(col(MONTH_INDEX) + col("_offset")))
    )


def _median_bucket(grouped_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the fine histogram bucket containing each group's lower median from `_sorted`."""
    group_size = size("_sorted")
    lower_rank, _ = _middle_ranks(group_size)
    median_bucket_df = with_column_barrier(
        grouped_df,
        "_bucket",
        _bucket_index(get("_sorted", lower_rank - 1), _FINE_BUCKETS),
    )
    bucket_values = F.filter(
        "_sorted", lambda value: _bucket_index(value, _FINE_BUCKETS) == col("_bucket")
    )
    return with_column_barrier(median_bucket_df, "_alike", bucket_values).select(
        *keys,
        size("_alike").cast("long").alias("_count"),
        array_min("_alike").alias("_low"),
        array_max("_alike").alias("_high"),
        (array_position("_sorted", get("_alike", 0)) - 1).alias("_below"),
        group_size.cast("long").alias("_total"),
    )


def _select_median(
    grouped_df: DataFrame, keys: Sequence[str], lower_only: bool
) -> DataFrame:
    group_size = size("_sorted")
    lower_value, upper_value = (
        get("_sorted", rank - 1) for rank in _middle_ranks(group_size, lower_only)
    )
    median = midpoint(lower_value, upper_value).alias(MEDIAN)
    return grouped_df.select(*keys, group_size.cast("long").alias(GROUP_SIZE), median)


def _build_histogram(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    resolution: int,
    around: float = 0.0,
) -> DataFrame:
    """Build a log-scale histogram with one row per group and bucket.

    Each row has the bucket's `_count`, minimum (`_low`) and maximum (`_high`), the cumulative count
    of preceding buckets (`_below`) and the group size (`_total`).

    The range of a double bounds the number of buckets, and therefore the window partition size.
    """
    bucket_index = _bucket_index(col(value) - around, resolution)
    histogram_df = rows.groupBy(*keys, bucket_index.alias("_bucket")).agg(
        count("*").alias("_count"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    )
    group_window = Window.partitionBy(*keys)
    return histogram_df.withColumns(
        {
            "_below": F.sum("_count").over(group_window.orderBy("_bucket"))
            - col("_count"),
            "_total": F.sum("_count").over(group_window),
        }
    )


def _bucket_index(deviation: Column, resolution: int) -> Column:
    magnitude = floor((log(F.abs(deviation)) + _LOG_SHIFT) * resolution)
    return if_else(deviation > 0, magnitude, if_else(deviation < 0, -magnitude, lit(0)))


def _contains_rank(rank: Column) -> Column:
    return (col("_below") < rank) & (rank <= col("_below") + col("_count"))


def _middle_ranks(
    group_size: Column, lower_only: bool = False
) -> tuple[Column, Column]:
    """Return the two 1-based middle ranks, which are equal for odd sizes or with `lower_only`."""
    lower_rank = shiftright(group_size + 1, 1)
    return lower_rank, lower_rank if lower_only else shiftright(group_size, 1) + 1
