"""Similarity search and clustering of zips by their growth profiles over the last decade."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, isnotnull, zip_with

from hearthline.functions.dates import MONTHS_PER_YEAR, shift_month
from hearthline.functions.numeric import clamp, growth_rate
from hearthline.functions.text import pad_code
from hearthline.operators.kmeans import kmeans
from hearthline.operators.neighbors import find_nearest_neighbors
from hearthline.operators.panel import CELLS
from hearthline.plans.staging import build_staged_panel
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.inputs import read_download
from hearthline.sources.store import Store


def growth_profiles(wide_df: DataFrame, settings: Settings) -> DataFrame:
    """Return each zip's annual growth rates as a `vector`, excluding zips with any missing rate.

    Rates are clamped so that a single data entry error doesn't dominate the distance between zips.
    """
    years = settings.profile_years
    rate_limit = settings.profile_rate_limit
    months = [
        shift_month(settings.profile_end_month, MONTHS_PER_YEAR * year_offset)
        for year_offset in range(-years, 1)
    ]
    rates = zip_with(
        F.slice(CELLS, 2, years),
        F.slice(CELLS, 1, years),
        lambda value, previous: clamp(growth_rate(value, previous), rate_limit),
    )
    complete_zips = build_staged_panel(wide_df, settings, months).rows.where(
        forall(CELLS, isnotnull)
    )
    return complete_zips.select(
        "zip_code", col("zip_number").alias("id"), rates.alias("vector")
    )


def similar_zips(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each zip's nearest neighbors nationwide by growth profile."""
    profiles = growth_profiles(read_download(spark, input_dir), settings)
    search_params = settings.similar_cuttings, settings.similar_box_zips
    return find_nearest_neighbors(
        profiles, settings.similar_zips, *search_params
    ).select(
        pad_code(col("id")).alias("zip_code"),
        "place",
        pad_code(col("neighbor")).alias("similar_zip"),
        "distance",
    )


def zip_growth_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster zips by growth profile with k-means, and save the centroids to `market_types`."""
    profiles = growth_profiles(read_download(spark, input_dir), settings)
    clustered, centroids = kmeans(
        profiles, settings.profile_years, settings.market_types
    )
    store = Store(spark, output_dir)
    store.table("market_types").replace_with_records(
        sorted(centroids.items()), "cluster_id int, mean_profile array<double>"
    )
    assignments = clustered.select("zip_code", "cluster_id", "distance")
    return store.table("zip_growth_clusters").replace(assignments)
