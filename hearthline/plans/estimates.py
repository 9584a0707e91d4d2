"""Low-cost approximate aggregations with bounded memory use."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    concat,
    count,
    date_format,
    expr,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from hearthline.operators.groups import GROUP_SIZE
from hearthline.operators.medians import approx_monthly_medians
from hearthline.plans.national import ALL
from hearthline.plans.staging import read_staged_panel
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.inputs import read_feed

# A boundary's rank error is at most 1 / _PERCENTILE_ACCURACY of the month's value count.
_PERCENTILE_ACCURACY = 1000
# The relative standard error of a distinct count.
_DISTINCT_COUNT_RSD = 0.02


def approx_value_percentiles(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate percentiles 0 to 100 of each month's home values; the min and max are exact."""
    values = read_staged_panel(spark, input_dir, settings).long("value")
    probabilities = expr(
        f"array({', '.join(f'{pct / 100}D' for pct in range(1, 100))})"
    )
    boundaries = concat(
        array(F.min("value")),
        percentile_approx("value", probabilities, _PERCENTILE_ACCURACY),
        array(F.max("value")),
    )
    monthly_stats = values.groupBy("month").agg(
        count("*").alias("zips"), boundaries.alias("boundaries")
    )
    exploded_df = monthly_stats.select(
        "*", posexplode("boundaries").alias("pct", "boundary")
    )
    return exploded_df.select("month", "pct", "zips", "boundary")


def approx_metro_medians(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each metro's monthly median to within 1% in one pass, regardless of metro size."""
    staged = read_staged_panel(spark, input_dir, settings).with_known("metro")
    return approx_monthly_medians(staged, ["metro"]).withColumnRenamed(
        GROUP_SIZE, "zips"
    )


def approx_zip_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct zips in each release, per state and in total."""

    def coalesce_to_all(col_name: str) -> Column:
        return coalesce(col_name, lit(ALL)).alias(col_name)

    release = date_format(col("published_at").cast("date"), "yyyy-MM")
    counts = (
        read_feed(spark, input_dir)
        .where(col("state").isNotNull())
        .withColumn("release", release)
        .cube("state", "release")
        .agg(
            count("*").alias("deliveries"),
            approx_count_distinct("region_name", _DISTINCT_COUNT_RSD).alias(
                "approx_zips"
            ),
        )
    )
    return counts.select(
        when(col("state").isNull(), "nation").otherwise("state").alias("geo_level"),
        coalesce_to_all("state"),
        coalesce_to_all("release"),
        "deliveries",
        "approx_zips",
    )
