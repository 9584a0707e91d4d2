"""Impute missing values in the zip panel from the monthly changes of nearby zips."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    flatten,
    get,
    last,
    least,
    lit,
    log,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from hearthline.functions.numeric import log_change
from hearthline.operators.groups import GROUP_SIZE
from hearthline.operators.joins import LookupTable
from hearthline.operators.medians import MEDIAN, monthly_medians
from hearthline.operators.panel import CELLS, MONTH_INDEX, Panel, cell
from hearthline.operators.series import cumulative_window
from hearthline.operators.slips import repair_spikes
from hearthline.plans.staging import read_staged_panel
from hearthline.scratch import materialize
from hearthline.session import run_concurrently
from hearthline.settings import DEFAULTS, Settings

# Grouping keys of the peer areas used for imputation, most specific first. Each maps to the minimum
# number of zips that must have values in both months of a month-over-month change.
_MIN_PEERS_BY_AREA = {("state", "metro", "county"): 3, ("metro",): 1, ("state",): 3}


def monthly_peer_changes(staged: Panel, spike_threshold: float) -> DataFrame:
    """Return each zip-month's `observed` value and its closest peers' median log change as `step`.

    Falls back to the national median when none of the zip's areas has enough peers.
    """
    changes = repair_spikes(staged, spike_threshold).steps(log_change).rows
    change_panel = staged.with_rows(
        materialize(changes.select("state", "metro", "county", CELLS))
    )
    median_jobs = (
        partial(_median_changes_by_area, change_panel, *peer_rule)
        for peer_rule in {**_MIN_PEERS_BY_AREA, (): 1}.items()
    )
    *area_medians, national_medians = run_concurrently(
        staged.rows.sparkSession, *median_jobs
    )

    df = staged.rows.withColumn("nearest", array().cast("array<double>"))
    filled = zip_with(
        "nearest", "steps", lambda preferred, fallback: coalesce(preferred, fallback)
    )
    for join_keys, medians in zip(_MIN_PEERS_BY_AREA, area_medians):
        joined = LookupTable(medians).join(df, join_keys, "left")
        df = joined.withColumn("nearest", coalesce(filled, "nearest")).drop("steps")

    peer_change = coalesce(
        cell(series="nearest"),
        get(national_medians.scalar(), col(MONTH_INDEX)),
        lit(0.0),
    )
    zip_months = (
        staged.with_rows(df).clustered_by("zip_code", staged.rows.count()).by_month()
    )
    return zip_months.select(
        "zip_code",
        "month",
        MONTH_INDEX,
        cell().alias("observed"),
        peer_change.alias("step"),
    )


def impute_panel(staged: Panel, spike_threshold: float) -> DataFrame:
    """Return all months for each zip with at least one observation, imputing missing values.

    Estimates follow the peer trend plus the zip's log offset from it. The offset is held constant
    before the first and after the last observation. Within a gap it is linearly interpolated, so
    estimates match the observed values at both ends.
    """
    forward_window = cumulative_window(["zip_code"])
    backward_window = Window.partitionBy("zip_code").orderBy(desc("month"))
    trend_offset = (log("observed") - col("trend")).alias("distance")
    last_observation = last(
        when(col("observed").isNotNull(), struct(MONTH_INDEX, trend_offset)), True
    )
    zip_months = (
        monthly_peer_changes(staged, spike_threshold)
        .withColumn("trend", F.sum("step").over(forward_window))
        .withColumn("before", last_observation.over(forward_window))
        .withColumn("after", last_observation.over(backward_window))
    )

    months_since = col(MONTH_INDEX) - col("before")[MONTH_INDEX]
    months_until = col("after")[MONTH_INDEX] - col(MONTH_INDEX)
    prev_offset = col("before.distance")
    next_offset = col("after.distance")
    gap_fraction = try_divide(months_since, months_since + months_until)
    imputed_offset = coalesce(
        prev_offset + (next_offset - prev_offset) * gap_fraction,
        prev_offset,
        next_offset,
    )
    source = (
        when(col("observed").isNotNull(), "observed")
        .when(prev_offset.isNull(), "before_start")
        .when(next_offset.isNull(), "after_end")
        .otherwise("gap")
    )
    return zip_months.where(imputed_offset.isNotNull()).select(
        "zip_code",
        "month",
        coalesce("observed", exp(col("trend") + imputed_offset)).alias("home_value"),
        col("observed").isNull().alias("is_estimate"),
        source.alias("source"),
        least(months_since, months_until).cast("long").alias("months_from_observed"),
    )


def backfill_missing_history(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a complete panel of home values, with missing months imputed from peer zips."""
    return impute_panel(
        read_staged_panel(spark, input_dir, settings), settings.slip_limit
    )


def _median_changes_by_area(
    steps: Panel, area: Sequence[str], fewest_zips: int
) -> DataFrame:
    """Return one row per area, with its median monthly changes in the `steps` array."""
    medians = monthly_medians(steps.with_known(*area), area).where(
        col(GROUP_SIZE) >= fewest_zips
    )
    sorted_points = sort_array(
        collect_list(struct(steps.slot_of(col("month")).alias(MONTH_INDEX), MEDIAN))
    )

    def pad_gap_with_nulls(point: Column, index: Column) -> Column:
        gap_length = point[MONTH_INDEX] - coalesce(
            get("known", index - 1)[MONTH_INDEX] + 1, lit(0)
        )
        return array_append(
            array_repeat(lit(None).cast("double"), gap_length), point[MEDIAN]
        )

    areas = medians.groupBy(*area).agg(sorted_points.alias("known"))
    return materialize(
        areas.select(
            *area, flatten(transform("known", pad_gap_with_nulls)).alias("steps")
        )
    )
