"""Extend the focus metro's metrics to every metro, state and county."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    product,
    struct,
    try_divide,
    when,
)

from hearthline.functions.dates import MONTHS_PER_YEAR
from hearthline.operators.groups import GROUP_SIZE
from hearthline.operators.history import (
    earlier_value,
    build_histories,
    explode_observations_with_peak,
)
from hearthline.operators.joins import LookupTable, broadcast_monthly, hint_shuffle_join
from hearthline.operators.medians import MEDIAN, monthly_medians
from hearthline.operators.panel import Panel, cell
from hearthline.operators.ranks import RANK, with_rank
from hearthline.operators.series import (
    summarize_peaks,
    cumulative_window,
    yearly_growth,
)
from hearthline.plans.marts import (
    rank_peers_by_growth,
    compute_metro_counts,
    peer_metros,
)
from hearthline.plans.staging import read_staged_panel
from hearthline.scratch import materialize
from hearthline.settings import DEFAULTS, Settings

ALL = "ALL"


def compute_matched_index(staged: Panel, group_keys: Sequence[str]) -> DataFrame:
    """Compute a chain-linked index (base 100) from the median of zips' month-over-month ratios.

    Returns one row per group and month with values. A zip is included only if it also has a value
    for the previous month, so zips entering or leaving don't bias the index as they would a plain
    median. A month with no matched zips leaves the index unchanged.
    """
    medians = monthly_medians(staged.steps(try_divide), group_keys, around=1.0)
    unmatched_df = staged.by_month().where(cell().isNotNull() & cell(-1).isNull())
    monthly_ratios = (
        medians.unionByName(
            unmatched_df.select(*group_keys, "month").distinct(),
            allowMissingColumns=True,
        )
        .repartition(*group_keys)
        .groupBy(*group_keys, "month")
        .agg(
            coalesce(F.max(GROUP_SIZE), lit(0)).alias("matched_zips"),
            coalesce(F.max(MEDIAN), lit(1.0)).alias("monthly_ratio"),
        )
    )
    return monthly_ratios.withColumn(
        "index_100", product("monthly_ratio").over(cumulative_window(group_keys)) * 100
    )


def get_primary_states(staged: Panel) -> DataFrame:
    """Return the state with the most staged zips for each metro, breaking ties alphabetically."""
    return (
        staged.with_known("metro", "state")
        .observed()
        .groupBy("metro", "state")
        .agg(count_distinct("zip_code").alias("zips"))
        .groupBy("metro")
        .agg(min_by("state", struct(-col("zips"), "state")).alias("home_state"))
    )


def top_metro_rankings(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the largest metros by year-over-year growth for each month."""
    staged = read_staged_panel(spark, input_dir, settings)
    peers = peer_metros(compute_metro_counts(staged), settings)
    peer_zips = staged.with_rows(staged.rows.join(peers, "metro", "left_semi"))
    rankings = rank_peers_by_growth(monthly_medians(peer_zips, ["metro"])).join(
        peers, "metro"
    )
    return rankings.select("metro", "month", "zips", MEDIAN, "yoy_growth", "yoy_rank")


def all_metro_benchmark(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each metro's monthly median with those of its primary state and the nation."""
    staged = read_staged_panel(spark, input_dir, settings)
    level = col("level")
    metro = col("metro")
    state = col("state")
    cohorts = {
        "metro": metro.isNotNull(),
        "state": state.isNotNull(),
        "nation": lit(True),
    }
    cohort_panel = staged.in_cohorts("level", cohorts).with_columns(
        area=when(level == "metro", metro).when(level == "state", state)
    )
    medians = materialize(monthly_medians(cohort_panel, ["level", "area"]))

    def select_level_medians(level_name: str, *join_keys: str) -> DataFrame:
        columns = (*(col("area").alias(key) for key in join_keys), "month")
        return medians.where(level == level_name).select(
            *columns, col(MEDIAN).alias(f"{level_name}_median")
        )

    metro_medians = select_level_medians("metro", "metro").join(
        hint_shuffle_join(get_primary_states(staged)), "metro", "left"
    )
    joined_df = LookupTable(select_level_medians("state", "home_state")).join(
        metro_medians, ["home_state", "month"], "left"
    )
    return joined_df.join(
        broadcast_monthly(select_level_medians("nation")), "month"
    ).select(
        "metro",
        "month",
        "home_state",
        "metro_median",
        "state_median",
        "nation_median",
        try_divide("metro_median", "state_median").alias("vs_state"),
        try_divide("metro_median", "nation_median").alias("vs_nation"),
    )


def geography_medians(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact monthly medians and year-over-year growth at nation, state and county level."""
    level = col("geo_level")
    state = col("state")
    county = col("county")
    cohorts = {
        "nation": lit(True),
        "state": state.isNotNull(),
        "county": state.isNotNull() & county.isNotNull(),
    }
    cohort_panel = (
        read_staged_panel(spark, input_dir, settings)
        .in_cohorts("geo_level", cohorts)
        .with_columns(
            state=when(level == "nation", ALL).otherwise(state),
            county=when(level == "county", county).otherwise(ALL),
        )
    )
    group_keys = ["geo_level", "state", "county"]
    return monthly_medians(cohort_panel, group_keys).select(
        *group_keys,
        "month",
        col(GROUP_SIZE).alias("zips"),
        MEDIAN,
        yearly_growth(MEDIAN, group_keys).alias("yoy_growth"),
    )


def all_county_offpeak(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each county's drawdown from peak and rank counties by peak month within a state."""
    county_keys = ["state", "county"]
    staged = read_staged_panel(spark, input_dir, settings).with_known(*county_keys)
    peaks = materialize(
        summarize_peaks(monthly_medians(staged, county_keys), county_keys, MEDIAN)
    )
    ranked_df = with_rank(peaks, ["state"], col("peak_month"))
    return ranked_df.select(*peaks.columns, col(RANK).alias("peak_order"))


def matched_zip_index(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each metro's chain-linked index from the zips present in consecutive months."""
    staged = read_staged_panel(spark, input_dir, settings).with_known("metro")
    return compute_matched_index(staged, ["metro"])


def decline_breadth(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count zips that are down year over year or below their own peak, per metro and month."""
    staged = read_staged_panel(spark, input_dir, settings).with_known("metro")
    observations = explode_observations_with_peak(build_histories(staged), "home_value")
    value = col("home_value")
    prior_year_value = earlier_value(MONTHS_PER_YEAR)
    return observations.groupBy("metro", "month").agg(
        count("*").alias("zips"),
        count(prior_year_value).alias("comparable"),
        count_if(value < prior_year_value).alias("falling"),
        try_divide(count_if(value < prior_year_value), count(prior_year_value)).alias(
            "falling_share"
        ),
        count_if(value < col("peak")).alias("below_peak"),
    )
