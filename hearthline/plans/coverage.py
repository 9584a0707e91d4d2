"""Gaps in the zip panel, and their effect on metrics that use row-based lags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count, count_if, get, size

from hearthline.functions.dates import MONTHS_PER_YEAR, month_diff
from hearthline.functions.numeric import growth_rate
from hearthline.operators.history import (
    earlier_month,
    earlier_value,
    build_histories,
    explode_observations,
)
from hearthline.operators.panel import CELLS, cell
from hearthline.plans.long_tables import build_zip_panel
from hearthline.plans.staging import read_staged_panel
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.inputs import read_download


def monthly_coverage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count zips with a value, and zips entering or leaving coverage, per state and month."""
    is_present = cell().isNotNull()
    was_present = cell(-1).isNotNull()
    return (
        build_zip_panel(read_download(spark, input_dir))
        .with_known("state")
        .by_month()
        .groupBy("state", "month")
        .agg(
            count("*").alias("zips"),
            count_if(is_present).alias("observed"),
            count_if(cell() <= settings.value_floor).alias("below_floor"),
            count_if(is_present & ~was_present).alias("entered"),
            count_if(was_present & ~is_present).alias("departed"),
        )
    )


def coverage_gaps(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per gap (consecutive months with no staged value) within a zip's history."""
    panel = build_zip_panel(read_download(spark, input_dir))
    observations = explode_observations(
        build_histories(panel, lambda value: value > settings.value_floor), "value"
    )
    start_index = panel.slot_of(earlier_month(1)) + 1
    gap_months = month_diff(col("month"), earlier_month(1)) - 1
    # Any non-null value inside a gap must have been filtered out by the value floor.
    filtered_out_values = array_compact(
        F.slice(CELLS, start_index + 1, gap_months.cast("int"))
    )
    return observations.where(gap_months > 0).select(
        "zip_code",
        panel.month_at(start_index).alias("gap_start"),
        panel.month_at(panel.slot_of(col("month")) - 1).alias("gap_end"),
        gap_months.alias("gap_months"),
        size(filtered_out_values).cast("long").alias("floored_months"),
        earlier_value(1).alias("value_before"),
        col("value").alias("value_after"),
    )


def row_lag_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare row-based and calendar-based growth where gaps make a 12-row lag exceed a year."""
    staged = read_staged_panel(spark, input_dir, settings)
    value = col("value")
    months_back = month_diff(col("month"), earlier_month(MONTHS_PER_YEAR))
    prior_year_value = get(CELLS, staged.slot_of(col("month")) - MONTHS_PER_YEAR)
    return (
        explode_observations(build_histories(staged), "value")
        .where(months_back > MONTHS_PER_YEAR)
        .select(
            "zip_code",
            "month",
            earlier_month(MONTHS_PER_YEAR).alias("lag_month"),
            months_back.alias("months_back"),
            growth_rate(value, earlier_value(MONTHS_PER_YEAR)).alias("row_growth"),
            growth_rate(value, prior_year_value).alias("calendar_growth"),
        )
    )
