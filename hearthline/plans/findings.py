"""Validate the dashboard's headline findings against each month's metrics."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, lag, lit, when

from hearthline.functions.numeric import drawdown_from_peak
from hearthline.operators.medians import MEDIAN, monthly_medians
from hearthline.operators.panel import CELLS
from hearthline.operators.series import (
    series_window,
    running_peak,
    cumulative_window,
    yearly_growth,
)
from hearthline.plans.dashboard import Dashboard
from hearthline.plans.staging import in_focus_metro
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.inputs import PRICE_CUTS, ZIP_VALUES, read_downloads


def recheck_dashboard_findings(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report per finding and month whether it holds, its margin, and when that status began."""
    read_downloads(spark, input_dir, ZIP_VALUES, PRICE_CUTS)
    dashboard = Dashboard(spark, input_dir, settings)
    margin_dfs = (
        _compute_county_margins(dashboard),
        _compute_premium_over_nation(dashboard),
        _compute_price_tier_gap(dashboard),
        dashboard.cut_gap().withColumnRenamed("cut_gap_pp", "seller_pressure"),
    )
    unpivoted_dfs = (
        df.unpivot("month", None, "finding", "margin") for df in margin_dfs
    )
    findings = reduce(DataFrame.union, unpivoted_dfs).where(col("margin").isNotNull())
    findings = findings.select(
        "finding", "month", "margin", (col("margin") > 0).alias("holds")
    )
    has_changed = ~col("holds").eqNullSafe(
        lag("holds").over(series_window(["finding"]))
    )
    with_change_month = findings.withColumn(
        "since_month", when(has_changed, col("month"))
    )
    return with_change_month.withColumn(
        "since_month", F.max("since_month").over(cumulative_window(["finding"]))
    )


def _compute_county_margins(dashboard: Dashboard) -> DataFrame:
    """Compute margins for: all core counties falling, all below peak, any outer county growing."""
    counties = dashboard.county_medians().withColumns(
        {
            "state": lit(dashboard.settings.focus_state),
            "growth": yearly_growth(MEDIAN, ["county"]),
            "off_peak": drawdown_from_peak(
                col(MEDIAN), running_peak(MEDIAN, ["county"])
            ),
        }
    )

    def max_county_metric(metric: str, is_core: bool) -> Column:
        return F.max(when(col("is_core_county") == is_core, col(metric)))

    grouped_by_month = dashboard.labels.attach(counties).groupBy("month")
    return grouped_by_month.agg(
        (0 - max_county_metric("growth", is_core=True)).alias("core_falling"),
        max_county_metric("growth", is_core=False).alias("outer_growing"),
        (0 - max_county_metric("off_peak", is_core=True)).alias("core_off_peak"),
    )


def _compute_premium_over_nation(dashboard: Dashboard) -> DataFrame:
    cohorts = {"metro": col("is_focus_metro"), "nation": lit(True)}
    medians = monthly_medians(dashboard.staged.in_cohorts("area", cohorts), ["area"])
    metro_median, nation_median = (
        F.max(when(col("area") == area, col(MEDIAN))) for area in cohorts
    )
    return medians.groupBy("month").agg(
        (metro_median / nation_median - 1).alias("above_nation")
    )


def _compute_price_tier_gap(dashboard: Dashboard) -> DataFrame:
    settings = dashboard.settings
    focus_panel = dashboard.staged.where(in_focus_metro())
    panel_with_base = focus_panel.with_columns(
        base=get(CELLS, focus_panel.slot_of(lit(settings.boom_base_month)))
    )
    base_value = col("base")
    tier_conditions = (
        base_value < settings.boom_low_band,
        base_value > settings.boom_high_band,
    )
    low_tier_index, high_tier_index = (
        avg(when(in_tier, col("home_value") / base_value))
        for in_tier in tier_conditions
    )
    after_base_df = panel_with_base.long("home_value").where(
        col("month") > settings.boom_base_month
    )
    return after_base_df.groupBy("month").agg(
        (low_tier_index - high_tier_index).alias("cheap_won")
    )
