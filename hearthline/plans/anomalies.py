"""Detect anomalies that pass the quality floor: spikes, stale or duplicate series, name variants."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    least,
    length,
    lit,
    lower,
    min_by,
    sha2,
    size,
    struct,
    to_json,
    trim,
    when,
)

from hearthline.functions.numeric import log_distance, abs_change_ratio
from hearthline.operators.history import (
    earlier_month,
    earlier_value,
    build_histories,
    explode_observations,
    last_stable_value,
)
from hearthline.operators.joins import LookupTable, hint_shuffle_join
from hearthline.operators.panel import CELLS, cell
from hearthline.operators.series import run_aggregates, consecutive_run_id
from hearthline.plans.long_tables import build_zip_panel
from hearthline.plans.staging import read_staged_panel
from hearthline.scratch import materialize
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.inputs import read_download


def swing_causes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify large changes nationwide by likely cause, to separate typos from revaluations.

    The baseline is the zip's last stable value. A change that returns close to the baseline is a
    `rebound`. Any other is a `slip` (spike) if the next value is closer to the baseline, a `jump`
    (level shift) if it is closer to the new value, or `unconfirmed` if there is no next value yet.
    """
    value, prev_value, next_value, baseline = *map(earlier_value, (0, 1, -1)), col(
        "level"
    )
    rebound_tolerance = least(
        log_distance(value, prev_value), lit(math.log1p(settings.swing_limit))
    )
    cause = (
        when(log_distance(value, baseline) < rebound_tolerance, "rebound")
        .when(next_value.isNull(), "unconfirmed")
        .when(
            log_distance(next_value, baseline) < log_distance(next_value, value), "slip"
        )
        .otherwise("jump")
    )
    observations_df = explode_observations(
        build_histories(read_staged_panel(spark, input_dir, settings)), "home_value"
    )
    large_changes_df = observations_df.where(
        abs_change_ratio(value, prev_value) > settings.swing_limit
    )
    return large_changes_df.withColumn("level", last_stable_value()).select(
        "zip_code",
        "state",
        "month",
        "home_value",
        earlier_month(1).alias("previous_month"),
        earlier_value(1).alias("previous_value"),
        earlier_value(-1).alias("next_value"),
        cause.alias("cause"),
    )


def frozen_value_runs(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find runs of consecutive months in which a zip's value was carried forward unchanged."""
    staged_panel = read_staged_panel(spark, input_dir, settings)
    unchanged_df = (
        staged_panel.by_month()
        .where((cell() == cell(-1)) | (cell() == cell(1)))
        .select("zip_code", "month", cell().alias("home_value"))
    )
    return (
        unchanged_df.withColumn("run", consecutive_run_id(["zip_code", "home_value"]))
        .groupBy("zip_code", "run", "home_value")
        .agg(*run_aggregates())
        .where(col("months") >= settings.frozen_months)
        .select("zip_code", "start_month", "end_month", "months", "home_value")
    )


def copied_zip_series(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find zips with identical staged histories, which are double-counted in every median.

    Only a SHA-256 digest of each history is shuffled.
    """
    staged_panel = read_staged_panel(spark, input_dir, settings)
    digests_df = materialize(
        staged_panel.rows.select(
            "zip_code",
            size(array_compact(CELLS)).cast("long").alias("months"),
            sha2(to_json(CELLS), 256).alias("digest"),
        )
    ).where(col("months") > 0)
    digest_counts_df = digests_df.groupBy("digest").agg(
        F.min("zip_code").alias("first_zip"), count("*").alias("copies")
    )
    duplicates_df = LookupTable(
        materialize(digest_counts_df.where(col("copies") > 1))
    ).join(digests_df, ["digest"])
    return duplicates_df.select("zip_code", "first_zip", "copies", "months")


def place_name_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find place names that differ from the most common spelling only in case or space padding.

    Other jobs match names exactly, so zips with a variant are grouped separately from their area.
    """
    places_df = build_zip_panel(read_download(spark, input_dir), months=[]).rows
    spellings_df = materialize(
        places_df.unpivot([], ["state", "metro", "county"], "place", "name")
        .dropna()
        .groupBy("place", "name")
        .agg(count("*").alias("zips"))
        .withColumn("folded", lower(trim("name")))
    )
    canonical_df = spellings_df.groupBy("place", "folded").agg(
        min_by("name", struct(-col("zips"), length("name"), "name")).alias(
            "usual_name"
        ),
        F.max("zips").alias("usual_zips"),
    )
    variants_df = spellings_df.join(
        hint_shuffle_join(canonical_df), ["place", "folded"]
    ).where("name != usual_name")
    return variants_df.select("place", "name", "zips", "usual_name", "usual_zips")
