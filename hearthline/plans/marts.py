"""Build the three data marts: zip growth, focus metro benchmark, and market spread."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    lit,
    try_divide,
    when,
)

from hearthline.functions.dates import MONTHS_PER_YEAR
from hearthline.functions.numeric import growth_rate
from hearthline.operators import history
from hearthline.operators.groups import GROUP_SIZE
from hearthline.operators.joins import broadcast_monthly
from hearthline.operators.medians import MEDIAN, monthly_medians
from hearthline.operators.panel import CELLS, Panel, align_series, cell
from hearthline.operators.series import yearly_growth
from hearthline.plans.long_tables import MARKET_MEASURES, build_market_panel
from hearthline.plans.staging import read_staged_panel, build_staged_panel
from hearthline.scratch import materialize
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.inputs import ZIP_VALUES, read_downloads
from hearthline.sources.store import Store
from hearthline.sources.wide import get_covering_months

ZIP_GROWTH = "zip_growth"
METRO_BENCHMARK = "metro_benchmark"
MARKET_SPREAD = "market_spread"

GROWTH_METRICS = ("yoy_growth", "value_12mo_avg", "index_vs_start")


def with_growth(observations: DataFrame) -> DataFrame:
    """Add growth metrics to `home_value` observations, treating twelve observations as a year."""
    value = col("home_value")
    prior_year_value = history.earlier_value(MONTHS_PER_YEAR)
    return observations.withColumns(
        {
            "value_prior_year": prior_year_value,
            "yoy_growth": growth_rate(value, prior_year_value),
            "value_12mo_avg": history.trailing_mean(MONTHS_PER_YEAR),
            "index_vs_start": try_divide(value, history.first_value()),
        }
    )


def build_growth_mart(staged: Panel, *extra_columns: Column) -> DataFrame:
    """Return each staged value with its growth metrics and any history-based `extra_columns`."""
    return with_growth(
        history.explode_observations(history.build_histories(staged), "home_value")
    ).select(
        "zip_code",
        "state",
        "metro",
        "county",
        "is_focus_state",
        "is_focus_metro",
        "month",
        "home_value",
        "value_prior_year",
        *GROWTH_METRICS,
        *extra_columns,
    )


def compute_latest_growth(staged: Panel, latest_month: date) -> DataFrame:
    """Return the latest value and growth metrics for zips whose history ends at `latest_month`."""
    latest_observations = history.get_latest_observations(
        history.build_histories(staged), "home_value"
    )
    return with_growth(latest_observations.where(col("month") == latest_month))


def geography_cohorts() -> dict[str, Column]:
    """Return predicates for the three overlapping zip cohorts used to benchmark the focus metro."""
    return {
        "metro": col("is_focus_metro"),
        "state": col("is_focus_state"),
        "nation": lit(True),
    }


def compute_metro_counts(staged: Panel) -> DataFrame:
    """Count rows (`group_size`) and zips with a value (`zips`) by metro and focus flags."""
    has_value = exists(CELLS, lambda value: value.isNotNull())
    grouped_by_metro = staged.rows.groupBy("metro", "is_focus_metro", "is_focus_state")
    return grouped_by_metro.agg(
        count("*").alias(GROUP_SIZE), count_if(has_value).alias("zips")
    )


def peer_metros(metro_counts: DataFrame, settings: Settings) -> DataFrame:
    """Select the top metros by staged `zips`, breaking ties by name; broadcast the small result."""
    metros = (
        metro_counts.groupBy("metro")
        .agg(F.sum("zips").alias("zips"))
        .dropna()
        .where("zips > 0")
    )
    top_metros = metros.orderBy(desc("zips"), "metro").limit(settings.peer_metros)
    return broadcast(materialize(top_metros))


def rank_peers_by_growth(peer_medians: DataFrame) -> DataFrame:
    """Rank peers within each month by the year-over-year growth of their median, descending."""
    growth_df = peer_medians.withColumn("yoy_growth", yearly_growth(MEDIAN, ["metro"]))
    rank = F.rank().over(Window.partitionBy("month").orderBy(desc("yoy_growth")))
    return growth_df.where(col("yoy_growth").isNotNull()).withColumn(
        "yoy_rank", rank.cast("long")
    )


def build_benchmark_mart(
    staged: Panel, settings: Settings, peers: DataFrame | None = None
) -> DataFrame:
    """Compute monthly focus metro, state and national medians, and the metro's rank among peers.

    Uses the lower median, so each median is an actual zip's value. All metros matching the focus
    prefix are pooled into the focus median. If several are peers, each gets its own row per month.
    `peers` is required if `staged` contains only a subset of the months.
    """
    metro_counts = compute_metro_counts(staged)
    if peers is None:
        metro_counts = materialize(metro_counts)
        peers = peer_metros(metro_counts, settings)
    group_keys = ["geography", "metro"]
    is_peer = col("geography") == "peer"

    def assign_cohorts(df: DataFrame) -> Panel:
        return (
            staged.with_rows(df.join(peers, "metro", "left"))
            .in_cohorts(
                "geography", {**geography_cohorts(), "peer": col("zips").isNotNull()}
            )
            .with_columns(metro=when(is_peer, col("metro")))
        )

    group_sizes = (
        assign_cohorts(metro_counts.drop("zips"))
        .rows.groupBy(group_keys)
        .agg(F.sum(GROUP_SIZE).alias(GROUP_SIZE))
    )
    medians = materialize(
        monthly_medians(
            assign_cohorts(staged.rows), group_keys, lower_only=True, sizes=group_sizes
        )
    )
    pivoted_medians = (
        medians.groupBy("month")
        .pivot("geography", list(geography_cohorts()))
        .max(MEDIAN)
        .toDF("month", "focus_median", "state_median", "nation_median")
    )
    focus_ranks = (
        rank_peers_by_growth(medians.where(is_peer))
        .where(col("metro").startswith(settings.focus_metro_prefix))
        .selectExpr("month", "yoy_growth AS focus_yoy", "yoy_rank AS focus_yoy_rank")
    )
    return pivoted_medians.join(broadcast_monthly(focus_ranks), "month", "left")


def build_spread_mart(
    downloads: Mapping[str, DataFrame], metros: Sequence[str] | None
) -> DataFrame:
    """Align the three market series for `metros` (all if None) and add the sale-to-list ratio.

    The series cover different months; a month is kept if any series has a value for it.
    """
    months = get_covering_months(*(downloads[name] for name in MARKET_MEASURES))
    metro_filter = lit(True) if metros is None else col("metro").isin(*metros)
    panels = {
        measure: build_market_panel(downloads[name], months=months).where(metro_filter)
        for name, measure in MARKET_MEASURES.items()
    }
    ratio = try_divide("median_sale_price", "median_list_price")
    return (
        align_series(panels, "metro")
        .select(
            "metro",
            "month",
            *(cell(series=measure).alias(measure) for measure in panels),
        )
        .where(coalesce(*panels).isNotNull())
        .withColumn("sale_to_list_ratio", ratio)
    )


def build_focus_spread_mart(
    downloads: Mapping[str, DataFrame], settings: Settings
) -> DataFrame:
    """Run `build_spread_mart` for the focus metro and the nation."""
    return build_spread_mart(downloads, [settings.focus_market, settings.nation_market])


def build_mart(
    name: str, downloads: Mapping[str, DataFrame], settings: Settings
) -> DataFrame:
    """Build the named mart from the wide downloads."""
    if name == MARKET_SPREAD:
        return build_focus_spread_mart(downloads, settings)
    staged = build_staged_panel(downloads[ZIP_VALUES], settings)
    return (
        build_growth_mart(staged)
        if name == ZIP_GROWTH
        else build_benchmark_mart(staged, settings)
    )


def zip_growth(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each zip's monthly value with its year-over-year growth, trailing mean and index."""
    mart = build_mart(
        ZIP_GROWTH, read_downloads(spark, input_dir, ZIP_VALUES), settings
    )
    return Store(spark, output_dir).table(ZIP_GROWTH).replace(mart)


def metro_benchmark(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the focus metro's monthly median and growth rank, with state and national medians."""
    mart = build_benchmark_mart(read_staged_panel(spark, input_dir, settings), settings)
    return Store(spark, output_dir).table(METRO_BENCHMARK).replace(mart)


def market_spread(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write sale price, list price and price cuts by month for the focus metro and the nation."""
    mart = build_focus_spread_mart(
        read_downloads(spark, input_dir, *MARKET_MEASURES), settings
    )
    return Store(spark, output_dir).table(MARKET_SPREAD).replace(mart)
