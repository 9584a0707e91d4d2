"""Streaming ingestion jobs that append each incoming row to a table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, when

from hearthline.functions.dates import MONTHS_PER_YEAR
from hearthline.functions.numeric import finite, growth_rate
from hearthline.operators.joins import hint_shuffle_join
from hearthline.operators.panel import CELLS
from hearthline.plans.counties import read_county_labels
from hearthline.plans.long_tables import to_long
from hearthline.plans.staging import read_staged_panel, stage_values
from hearthline.session import run_concurrently
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.inputs import ZIP_VALUES, locate_table, read_download
from hearthline.sources.store import Store, Table
from hearthline.streaming.arrivals import (
    consume_feed,
    run_available_now,
    read_file_stream,
)


def filter_new_updates(updates: DataFrame, table: Table) -> DataFrame:
    """Deduplicate updates within the batch and against the table, however late duplicates arrive.

    Streaming `dropDuplicates` would need a watermark, which drops late rows, or unbounded state,
    and it shuffles all duplicates of an update to one task. Here the table itself is the state.
    Duplicates share `published_on`, so only rows on or after the batch's earliest date are read.
    """
    deduplicated = updates.dropDuplicates(["update_id"])
    if not table.exists():
        return deduplicated
    min_date = updates.select(F.min("published_on")).scalar()
    existing_ids = (
        table.read().where(col("published_on") >= min_date).select("update_id")
    )
    return deduplicated.join(
        hint_shuffle_join(existing_ids), "update_id", "left_anti"
    ).select(updates.columns)


def stream_staged_values(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage wide-format zip code files as they land, appending their values to a long table.

    Parquet files may have different month columns. CSV files must all have the same header.
    """
    store = Store(spark, output_dir)
    source = locate_table(spark, input_dir, ZIP_VALUES)
    if source.is_csv:
        source_df = read_download(spark, input_dir)
    else:
        source_df = spark.read.parquet(source.path, mergeSchema=True)
    wide_df = read_file_stream(
        store, source, source_df, "region_name", settings.batches
    )
    staged = stage_values(to_long(wide_df), settings)
    target = (store.folder / "streams/staged_values").path
    run_available_now(
        staged.writeStream.format("parquet").option("path", target),
        store,
        "staged_values",
    )
    return spark.read.schema(staged.schema).parquet(target)


def stream_feed_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the feed, appending valid values and withdrawals and quarantining the rest."""
    store = Store(spark, output_dir)
    intake = store.table("feed_intake")
    quarantine = store.table("feed_quarantine")

    def ingest_batch(updates: DataFrame) -> None:
        value = col("home_value")
        outcome = (
            when(value.isNull(), "withdrawn")
            .when(finite(value).isNull(), "invalid")
            .when(value <= settings.value_floor, "below_floor")
            .otherwise("accepted")
        )
        classified = updates.select(
            "update_id",
            "zip_code",
            "month",
            finite(value).alias("home_value"),
            outcome.alias("outcome"),
            "published_on",
        )
        is_valid = col("outcome").isin("accepted", "withdrawn")
        run_concurrently(
            spark,
            lambda: intake.append(
                filter_new_updates(classified.where(is_valid), intake)
            ),
            lambda: quarantine.append(
                filter_new_updates(classified.where(~is_valid), quarantine)
            ),
        )

    consume_feed(store, input_dir, "feed_intake", ingest_batch, settings)
    return intake.read().unionByName(quarantine.read()).drop("published_on")


def stream_yoy_growth(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append valid feed values with county labels and YoY growth against the staged download."""
    store = Store(spark, output_dir)
    table = store.table("feed_growth")
    labels = read_county_labels(spark, input_dir, settings)
    staged = read_staged_panel(spark, input_dir, settings)

    def append_growth(updates: DataFrame) -> None:
        value = col("home_value")
        prior_year_value = get(CELLS, staged.slot_of(col("month")) - MONTHS_PER_YEAR)
        valid = updates.where(finite(value, settings.value_floor).isNotNull())
        zip_lookup = staged.restricted_to(valid.select("zip_code")).lookup("zip_code")
        enriched = labels.attach(
            zip_lookup.join(filter_new_updates(valid, table), ["zip_code"], "left")
        ).select(
            "update_id",
            "zip_code",
            "county_label",
            "month",
            "home_value",
            prior_year_value.alias("value_prior_year"),
            growth_rate(value, prior_year_value).alias("yoy_growth"),
            "published_on",
        )
        table.append(enriched)

    consume_feed(store, input_dir, "feed_growth", append_growth, settings)
    return table.read().drop("published_on")
