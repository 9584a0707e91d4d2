"""Windows and aggregations over long-format time series, with at most one row per key and `month`.

Series length is bounded by the number of months, so group size does not grow with data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    greatest,
    lag,
    max_by,
    min_by,
    month,
    row_number,
    struct,
    try_divide,
    year,
)

from hearthline.functions.dates import MONTHS_PER_YEAR
from hearthline.functions.numeric import (
    growth_rate,
    drawdown_from_peak,
    abs_change_ratio,
)


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each series, ordered by month ascending."""
    return Window.partitionBy(*keys).orderBy("month")


def yearly_growth(value: str, keys: Sequence[str]) -> Column:
    """Return growth over a 12-row lag, regardless of month gaps. Null for the first 12 rows."""
    return growth_rate(
        col(value), lag(value, MONTHS_PER_YEAR).over(series_window(keys))
    )


def abs_step_change(value: str, keys: Sequence[str]) -> Column:
    """Return the absolute relative change from the previous row. Null for the first row."""
    return abs_change_ratio(col(value), lag(value).over(series_window(keys)))


def find_large_change_candidates(
    df: DataFrame, keys: Sequence[str], value: str, threshold: float
) -> DataFrame:
    """Return the keys of series whose `abs_step_change` may exceed `threshold`.

    Only yearly aggregates are shuffled, and the input need not be sorted. There are no false
    negatives: within a year of positive values, no change exceeds that from minimum to maximum.
    """
    yearly_df = df.groupBy(*keys, year("month")).agg(
        F.min("month").alias("month"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
        min_by(value, "month").alias("_first"),
        max_by(value, "month").alias("_last"),
    )
    within_year_bound = abs_change_ratio(col("_high"), col("_low"))
    cross_year_change = abs_change_ratio(
        col("_first"), lag("_last").over(series_window(keys))
    )
    is_unbounded = (col("_low") <= 0) | col("month").isNull()
    flagged_df = yearly_df.withColumn(
        "_may_swing",
        is_unbounded | (greatest(within_year_bound, cross_year_change) > threshold),
    )
    return flagged_df.where("_may_swing").select(*keys).distinct()


def index_vs_start(value: str, keys: Sequence[str]) -> Column:
    """Return the ratio of each value to the first value in its series."""
    return try_divide(col(value), first(value).over(cumulative_window(keys)))


def running_peak(value: str, keys: Sequence[str]) -> Column:
    """Return the running maximum, including the current row."""
    return F.max(value).over(cumulative_window(keys))


def cumulative_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each series from its first row to the current row."""
    return series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def consecutive_run_id(keys: Sequence[str]) -> Column:
    """Return an ID shared by all rows in a run of consecutive months (gaps and islands).

    Month and row number increase together within a run, so their difference identifies it.
    """
    month_number = year("month") * MONTHS_PER_YEAR + month("month")
    return month_number - row_number().over(series_window(keys))


def run_aggregates() -> list[Column]:
    """Return aggregate expressions for a run's `start_month`, `end_month` and length in `months`."""
    return [
        F.min("month").alias("start_month"),
        F.max("month").alias("end_month"),
        count("*").alias("months"),
    ]


def summarize_peaks(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each series' peak value, earliest peak month, latest value and drawdown from peak."""
    summary_df = df.groupBy(*keys).agg(
        min_by("month", struct(-col(value), "month")).alias("peak_month"),
        F.max(value).alias("peak_value"),
        F.max("month").alias("current_month"),
        max_by(value, "month").alias("current_value"),
    )
    return summary_df.withColumn(
        "off_peak", drawdown_from_peak(col("current_value"), col("peak_value"))
    )
