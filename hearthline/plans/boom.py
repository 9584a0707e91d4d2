"""Housing boom analysis: how zip-level growth since the base month varies with base value."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from hearthline.functions.numeric import has_multiple_values
from hearthline.operators.groups import GROUP_SIZE
from hearthline.operators.panel import CELLS
from hearthline.operators.ranks import RANK, with_rank
from hearthline.plans.staging import (
    in_focus_metro,
    find_latest_month,
    build_staged_panel,
)
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.inputs import read_download


def compute_growth_multiples(
    wide_df: DataFrame, settings: Settings, latest_month: date | None = None
) -> DataFrame:
    """Return the base value, latest value and their ratio for zips staged in both months.

    Only those two month columns are read.
    """
    months = [
        settings.boom_base_month,
        latest_month or find_latest_month(wide_df, settings),
    ]
    base_value = get(CELLS, 0)
    current_value = get(CELLS, 1)
    multiples_df = build_staged_panel(wide_df, settings, months).rows.withColumns(
        {
            "base_value": base_value,
            "current_value": current_value,
            "multiple": try_divide(current_value, base_value),
        }
    )
    return multiples_df.where(col("multiple").isNotNull()).drop(CELLS)


def boom_summary(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare growth since the base month for the focus metro's low, middle and high price bands."""
    base_value = col("base_value")
    multiple = col("multiple")
    price_band = (
        when(base_value < settings.boom_low_band, "low")
        .when(base_value > settings.boom_high_band, "high")
        .otherwise("middle")
    )
    return (
        compute_growth_multiples(read_download(spark, input_dir), settings)
        .where(in_focus_metro())
        .groupBy(price_band.alias("band"))
        .agg(
            count("*").alias("zips"),
            avg(multiple).alias("avg_multiple"),
            count_if(multiple >= 3).alias("tripled"),
            count_if(multiple >= 4).alias("quadrupled"),
        )
    )


def price_tier_growth(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each metro's zips into price tiers by base value and compare the tiers' growth."""
    ranked_df = with_rank(
        _read_metro_zip_multiples(spark, input_dir, settings),
        ["metro"],
        col("base_value"),
    )
    tier = expr(f"1 + {settings.price_tiers} * ({RANK} - 1) DIV {GROUP_SIZE}")
    return ranked_df.groupBy("metro", tier.alias("tier")).agg(
        count("*").alias("zips"),
        avg("base_value").alias("avg_base"),
        avg("multiple").alias("avg_multiple"),
        count_if(col("multiple") >= 3).alias("tripled"),
    )


def boom_regression(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Regress log growth multiple on log base value for each metro.

    A negative slope means that cheaper zips grew more. Each fit requires at least three zips and
    two distinct base values.
    """
    x, y = log("base_value"), log("multiple")
    regressions_df = (
        _read_metro_zip_multiples(spark, input_dir, settings)
        .groupBy("metro")
        .agg(
            count("*").alias("zips"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            when(has_multiple_values(y), regr_r2(y, x)).alias("r_squared"),
            has_multiple_values("base_value").alias("bases_differ"),
        )
    )
    return regressions_df.where((col("zips") >= 3) & col("bases_differ")).drop(
        "bases_differ"
    )


def _read_metro_zip_multiples(
    spark: SparkSession, input_dir: str, settings: Settings
) -> DataFrame:
    multiples_df = compute_growth_multiples(read_download(spark, input_dir), settings)
    return multiples_df.where(col("metro").isNotNull())
