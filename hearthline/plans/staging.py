"""Staging: filter out implausibly low home values and flag zips in the focus area."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from hearthline.functions.numeric import finite
from hearthline.operators.panel import Panel
from hearthline.plans.long_tables import to_long, build_zip_panel
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.inputs import read_download
from hearthline.sources.wide import month_columns

STAGING_VIEW = "staged_values"


def focus_flags(settings: Settings) -> dict[str, Column]:
    """Return the focus state and metro flags. Each is null when its source column is null."""
    return {
        "is_focus_state": col("state") == settings.focus_state,
        "is_focus_metro": col("metro").startswith(settings.focus_metro_prefix),
    }


def stage_values(long_df: DataFrame, settings: Settings) -> DataFrame:
    """Keep long-format home values strictly above the floor and add the focus flags."""
    return long_df.where(col("home_value") > settings.value_floor).withColumns(
        focus_flags(settings)
    )


def build_staged_panel(
    wide_df: DataFrame, settings: Settings, months: Sequence[date] | None = None
) -> Panel:
    """Build a panel with one row per zip and the same values and flags as `stage_values`."""
    return build_zip_panel(wide_df, settings.value_floor, months).with_columns(
        **focus_flags(settings)
    )


def read_staged_panel(spark: SparkSession, input_dir: str, settings: Settings) -> Panel:
    """Read the current download from `input_dir` and build its staged panel."""
    return build_staged_panel(read_download(spark, input_dir), settings)


def in_focus_metro() -> Column:
    """Match staged zips in the focus metro, excluding same-named metros in other states."""
    return col("is_focus_state") & col("is_focus_metro")


def find_latest_month(wide_df: DataFrame, settings: Settings) -> date:
    """Return the latest month with any staged value, falling back to the latest month column.

    The latest column almost always has a valid value, which avoids a full table scan.
    """
    latest_month, column = max(month_columns(wide_df.columns).items())
    if not wide_df.where(
        finite(wide_df[column], settings.value_floor).isNotNull()
    ).isEmpty():
        return latest_month
    staged_df = build_staged_panel(wide_df, settings).long("home_value")
    return staged_df.agg(F.max("month")).first()[0] or latest_month


def replace_staging_view(long_df: DataFrame, settings: Settings) -> DataFrame:
    """Register the long table's staged rows as the temp view `staged_values` and return it."""
    stage_values(long_df, settings).createOrReplaceTempView(STAGING_VIEW)
    return long_df.sparkSession.table(STAGING_VIEW)


def floor_audit_aggregates(settings: Settings) -> list[Column]:
    """Return aggregates for a long table's row count and the count and share the floor drops."""
    dropped_count = count_if(col("home_value") <= settings.value_floor)
    return [
        count("*").alias("total_rows"),
        dropped_count.alias("dropped_rows"),
        try_divide(dropped_count, count("*")).alias("drop_share"),
    ]


def staged_values(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Create the view of home values above the floor, flagged for the focus state and metro."""
    return replace_staging_view(to_long(read_download(spark, input_dir)), settings)


def floor_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the home values that the quality floor would drop."""
    return to_long(read_download(spark, input_dir)).agg(
        *floor_audit_aggregates(settings)
    )
