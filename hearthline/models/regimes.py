"""Segment each metro's price history into market regimes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    get,
    inline,
    product,
    size,
    sort_array,
    struct,
    when,
)

from hearthline.functions.numeric import abs_change_ratio
from hearthline.operators.evaluation import if_else
from hearthline.operators.panel import CELLS
from hearthline.operators.series import run_aggregates, running_peak
from hearthline.operators.slips import repair_spikes
from hearthline.plans.national import compute_matched_index
from hearthline.plans.staging import read_staged_panel
from hearthline.scratch import materialize
from hearthline.settings import DEFAULTS, Settings

_INDEX_COLUMN = "index_100"


def regime_periods(index_df: DataFrame, settings: Settings) -> DataFrame:
    """Split each metro's chained index at its peaks and troughs, and label each period's regime.

    A decline is a `crash` if its drawdown reaches `crash_depth`, otherwise a `correction`. The
    following rise is a `recovery` until it exceeds the all-time peak, and a `boom` after that. A
    period with no turning point and no net gain is a `correction`, or `flat` if its net change is
    zero. Each period ends in the month of its turning point, and every month belongs to exactly
    one period.
    """
    points = sort_array(collect_list(struct("month", _INDEX_COLUMN, "monthly_ratio")))
    metros = index_df.groupBy("metro").agg(points.alias("points"))
    metro_months = metros.select(
        "metro",
        "points",
        get("points", 0)["month"].alias("first_month"),
        inline(array(_find_turning_points(col("points"), settings.regime_turn))),
    ).select("metro", "first_month", "turns", "extreme", inline("points"))

    def is_prior_turning_point(point: Column) -> Column:
        return (point["month"] < col("month")) | (point["month"] == col("first_month"))

    def turning_point_level(offset: int) -> Column:
        return get(array_append("turns", col("extreme")), col("leg") + offset)[
            _INDEX_COLUMN
        ]

    leg_window = Window.partitionBy("metro").orderBy("leg")
    prior_peak = F.max(_INDEX_COLUMN).over(
        leg_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    legs = metro_months.withColumn(
        "leg", size(F.filter("turns", is_prior_turning_point))
    ).withColumns(
        {
            "depth": abs_change_ratio(turning_point_level(0), turning_point_level(-1)),
            "last_peak": prior_peak,
        }
    )
    is_declining = col("leg") % 2 == 1
    regime = (
        when(is_declining & (col("depth") >= settings.crash_depth), "crash")
        .when(is_declining, "correction")
        .when(
            running_peak(_INDEX_COLUMN, ["metro", "leg"]) <= col("last_peak"),
            "recovery",
        )
        .otherwise("boom")
    )
    no_gain_regime = when(col("change") < 0, "correction").otherwise("flat")
    return (
        legs.withColumn("regime", regime)
        .groupBy("metro", "leg", "regime")
        .agg(*run_aggregates(), (product("monthly_ratio") - 1).alias("change"))
        .withColumn(
            "regime",
            if_else(is_declining | (col("change") > 0), col("regime"), no_gain_regime),
        )
        .drop("leg")
    )


def market_regime_periods(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Segment each metro's history into boom, crash, recovery and correction periods."""
    staged = read_staged_panel(spark, input_dir, settings).with_known("metro")
    repaired = repair_spikes(staged, settings.slip_limit).rows.select("metro", CELLS)
    index_df = compute_matched_index(staged.with_rows(materialize(repaired)), ["metro"])
    return regime_periods(index_df, settings)


def _find_turning_points(points: Column, threshold: float) -> Column:
    """Return a struct of `turns` (alternating peaks and troughs) and the `extreme` since the last.

    An extremum is confirmed as a turning point once the index reverses from it by `threshold`.
    """

    def update_state(acc: Column, point: Column) -> Column:
        level = point[_INDEX_COLUMN]
        extreme_level = acc["extreme"][_INDEX_COLUMN]
        with_new_extreme = acc.withField("extreme", point)
        with_new_turn = with_new_extreme.withField(
            "turns", array_append(acc["turns"], acc["extreme"])
        )
        is_new_extreme = if_else(
            size(acc["turns"]) % 2 == 0, level > extreme_level, level < extreme_level
        )
        is_reversal = abs_change_ratio(level, extreme_level) >= threshold
        return if_else(
            is_new_extreme, with_new_extreme, if_else(is_reversal, with_new_turn, acc)
        )

    initial_state = struct(
        F.slice(points, 1, 0).alias("turns"), get(points, 0).alias("extreme")
    )
    return aggregate(points, initial_state, update_state)
