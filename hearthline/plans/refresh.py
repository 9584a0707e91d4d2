"""End-to-end batch pipeline, from CSV downloads to validated extracts."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from hearthline.plans import extracts
from hearthline.plans.counties import read_county_labels
from hearthline.plans.long_tables import LONG_TABLES, MARKET_MEASURES, write_long_table
from hearthline.plans.staging import (
    STAGING_VIEW,
    floor_audit_aggregates,
    replace_staging_view,
)
from hearthline.plans.validation import validate
from hearthline.scratch import materialize
from hearthline.session import run_concurrently
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.inputs import (
    CURRENT_DOWNLOADS,
    ZIP_VALUES,
    locate_table,
    read_downloads,
)
from hearthline.sources.small_scans import repartition_if_small
from hearthline.sources.store import Store
from hearthline.sources.wide import read_wide_csv, with_source_column_names


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild and validate raw and long tables, staging, marts and extracts; return a manifest.

    Nothing is written unless all four downloads have a recognized schema. Each dataset is fully
    overwritten, so an interrupted run is safe to rerun. A failed check does not abort the run: it
    is recorded in the `validation_report` and `validation_verdict` tables.
    """
    store = Store(spark, output_dir)
    downloads = read_downloads(spark, input_dir, *CURRENT_DOWNLOADS)
    labels = read_county_labels(spark, input_dir, settings)
    load_tasks = (partial(_load, store, input_dir, *item) for item in downloads.items())
    raw_tables = dict(zip(downloads, run_concurrently(spark, *load_tasks)))

    home_values = store.table(LONG_TABLES[ZIP_VALUES]).read()
    # The marts apply the same staging rule to the raw tables; regrouping long rows needs a shuffle.
    zip_manifest, _ = run_concurrently(
        spark,
        lambda: _audit_floor(store, home_values, settings),
        lambda: extracts.publish_marts(store, raw_tables, settings),
    )
    replace_staging_view(home_values, settings)
    # Validation reads back every mart and file, so compute their manifest rows in the same pass.
    validation_result = validate(
        store,
        raw_tables[ZIP_VALUES],
        labels,
        settings,
        *_coverage_aggregates(col("month")),
    )

    market_tables = {
        name: store.table(name).read() for name in map(LONG_TABLES.get, MARKET_MEASURES)
    }
    manifest = zip_manifest.union(build_manifest(market_tables)).unionByName(
        validation_result.datasets
    )
    return store.table("refresh_manifest").replace(manifest)


def build_manifest(datasets: dict[str, DataFrame]) -> DataFrame:
    """Return one row per monthly dataset with its name, row count, and first and last month."""
    summaries = (
        df.agg(*_manifest_aggregates(name, col("month")))
        for name, df in datasets.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _manifest_aggregates(name: str, month: Column) -> list[Column]:
    return [lit(name).alias("dataset"), *_coverage_aggregates(month)]


def _coverage_aggregates(month: Column) -> list[Column]:
    return [
        count(month).alias("row_count"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
    ]


def _audit_floor(store: Store, long_df: DataFrame, settings: Settings) -> DataFrame:
    """Write the floor audit and return long table and staging view manifest rows, in one pass."""
    staged_month = when(col("home_value") > settings.value_floor, col("month"))
    manifest_aggs = _manifest_aggregates(
        LONG_TABLES[ZIP_VALUES], col("month")
    ), _manifest_aggregates(STAGING_VIEW, staged_month)
    manifest_entries = array(*map(struct, manifest_aggs)).alias("listed")
    metrics = materialize(
        long_df.agg(*floor_audit_aggregates(settings), manifest_entries)
    )
    store.table("floor_audit").replace(metrics.drop("listed"))
    return metrics.select(inline("listed"))


def _load(store: Store, input_dir: str, download: str, wide: DataFrame) -> DataFrame:
    """Load one CSV download into its raw table, rebuild its long table, and return the raw table.

    A Parquet download is first archived in the publisher's CSV layout, so that every run can be
    reproduced from the same file format.
    """
    if not locate_table(store.spark, input_dir, download).is_csv:
        archive = store.extract(f"download_{download}")
        archive.replace(
            with_source_column_names(repartition_if_small(wide, "region_name"))
        )
        wide = read_wide_csv(store.spark, *archive.paths(), archive.read_options)
    raw_df = store.table(f"raw_{download}").replace(wide)
    write_long_table(store, raw_df, download)
    return raw_df
