"""Zip-level metrics: rankings within each metro and historical drawdowns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    create_map,
    explode,
    lit,
    nullif,
    struct,
    transform,
    try_divide,
)

from hearthline.functions.numeric import drawdown_from_peak
from hearthline.operators.evaluation import if_else, with_column_barrier
from hearthline.operators.groups import GROUP_SIZE, apply_by_group_size
from hearthline.operators.joins import LookupTable
from hearthline.operators.medians import MEDIAN, large_group_medians, median_over_ranked
from hearthline.operators.panel import CELLS
from hearthline.operators.ranks import (
    RANK,
    rank_by_ranges,
    rank_by_window,
    top_per_group,
)
from hearthline.plans.marts import compute_latest_growth
from hearthline.plans.staging import (
    find_latest_month,
    read_staged_panel,
    build_staged_panel,
)
from hearthline.scratch import materialize
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.inputs import read_download


def zip_vs_metro(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each zip's monthly ratio to the metro median and its value rank within the metro."""
    panel = read_staged_panel(spark, input_dir, settings).with_known("metro")
    value_desc = -col("home_value")

    def rank_small_metros(zips_df: DataFrame, metro_keys: Sequence[str]) -> DataFrame:
        values_df = panel.with_rows(zips_df).long("home_value")
        group_keys = [*metro_keys, "month"]
        ranked_df = rank_by_window(values_df, group_keys, value_desc)
        return ranked_df.withColumn(
            MEDIAN, median_over_ranked("home_value", group_keys)
        )

    def rank_large_metros(zips_df: DataFrame, metro_keys: Sequence[str]) -> DataFrame:
        values_df = panel.with_rows(zips_df).long("home_value")
        group_keys = [*metro_keys, "month"]
        medians_df = large_group_medians(values_df, group_keys, "home_value").drop(
            GROUP_SIZE
        )
        ranked_df = rank_by_ranges(values_df, group_keys, value_desc)
        return LookupTable(materialize(medians_df)).join(ranked_df, group_keys)

    zips_df = panel.rows.select("zip_code", "metro", CELLS)
    return apply_by_group_size(
        zips_df, ["metro"], rank_small_metros, rank_large_metros
    ).select(
        "zip_code",
        "metro",
        "month",
        "home_value",
        col(GROUP_SIZE).alias("metro_zips"),
        col(MEDIAN).alias("metro_median"),
        try_divide("home_value", MEDIAN).alias("ratio_to_metro"),
        col(RANK).alias("value_rank"),
    )


def metro_top_movers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each metro's top and bottom zips by year-over-year growth in the latest month."""
    wide_df = read_download(spark, input_dir)
    panel = build_staged_panel(wide_df, settings).with_known("metro")
    yoy = col("yoy_growth")
    scores_by_direction = create_map(lit("strongest"), -yoy, lit("weakest"), yoy)
    candidates_df = (
        compute_latest_growth(panel, find_latest_month(wide_df, settings))
        .where(yoy.isNotNull())
        .select("*", explode(scores_by_direction).alias("direction", "score"))
    )
    movers_df = top_per_group(
        candidates_df,
        ["metro", "direction"],
        ["score", "zip_number"],
        settings.top_movers,
    )
    return movers_df.select(
        "metro", "direction", "place", "zip_code", "home_value", "yoy_growth"
    )


def zip_drawdowns(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each zip's maximum drawdown and the number of months from trough to recovery."""
    panel = read_staged_panel(spark, input_dir, settings)
    drawdowns_df = with_column_barrier(panel.rows, "fall", _max_drawdown()).where(
        col("fall.depth") < 0
    )

    def find_next_index(
        after_index: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        later_values = F.slice(CELLS, after_index + 2, len(panel.months))
        return after_index + nullif(
            array_position(transform(later_values, predicate), True), lit(0)
        )

    peak = col("fall.peak")
    trough = col("fall.trough")
    return (
        drawdowns_df.withColumn("peak_at", array_position(CELLS, peak) - 1)
        .withColumn(
            "trough_at", find_next_index(col("peak_at"), lambda value: value == trough)
        )
        .withColumn(
            "recovery_at",
            find_next_index(col("trough_at"), lambda value: value >= peak),
        )
        .select(
            "zip_code",
            panel.month_at(col("peak_at")).alias("peak_month"),
            panel.month_at(col("trough_at")).alias("trough_month"),
            col("fall.depth").alias("max_drawdown"),
            panel.month_at(col("recovery_at")).alias("recovery_month"),
            (col("recovery_at") - col("trough_at")).alias("months_to_recover"),
        )
    )


def _max_drawdown() -> Column:
    """Compute a zip's maximum drawdown in one pass, tracking the running maximum in `high`."""

    def build_state(*values: Column) -> Column:
        names = ("high", "peak", "trough", "depth")
        return struct(*(value.alias(name) for value, name in zip(values, names)))

    def update_state(acc: Column, value: Column) -> Column:
        running_max = acc["high"]
        drawdown = drawdown_from_peak(value, running_max)
        new_high_state = build_state(value, acc["peak"], acc["trough"], acc["depth"])
        new_trough_state = build_state(running_max, running_max, value, drawdown)
        return if_else(
            value > running_max,
            new_high_state,
            if_else(drawdown < acc["depth"], new_trough_state, acc),
        )

    return aggregate(CELLS, build_state(*[lit(0.0)] * 4), update_state)
