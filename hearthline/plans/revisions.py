"""Compare the prior and current downloads. The source revises historical values in every release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct, when

from hearthline.functions.numeric import growth_rate, relative_delta
from hearthline.functions.status import pass_if
from hearthline.operators.joins import broadcast_monthly, hint_shuffle_join
from hearthline.operators.medians import MEDIAN, monthly_medians
from hearthline.operators.panel import align_series, cell
from hearthline.plans.long_tables import write_long_table, build_zip_panel
from hearthline.scratch import materialize
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.inputs import PRIOR_ZIP_VALUES, ZIP_VALUES, read_downloads
from hearthline.sources.store import Store
from hearthline.sources.wide import get_covering_months

_GEO_COLUMNS = ("state", "metro", "county")


def download_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every home value that was added, withdrawn or revised since the prior download."""
    downloads = _read_prior_and_current(spark, input_dir)
    months = get_covering_months(*downloads.values())
    panels = {
        version: build_zip_panel(wide_df, months=months)
        for version, wide_df in downloads.items()
    }
    old, new = cell(series="old"), cell(series="new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "withdrawn").otherwise("revised")
    )
    return (
        align_series(panels, "zip_code")
        .where(~old.eqNullSafe(new))
        .select(
            "zip_code",
            "month",
            change_type.alias("change_type"),
            old.alias("old_value"),
            new.alias("new_value"),
            growth_rate(new, old).alias("relative_change"),
        )
    )


def revision_impact(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each month's national median is within tolerance of the prior download's."""
    downloads = _read_prior_and_current(spark, input_dir)
    months = get_covering_months(*downloads.values())
    panels = {
        version: build_zip_panel(downloads[version], settings.value_floor, months)
        for version in downloads
    }

    def compute_medians(version: str) -> DataFrame:
        medians_df = monthly_medians(panels[version], area=[])
        return medians_df.select("month", col(MEDIAN).alias(f"{version}_median"))

    medians_df = compute_medians("old").join(
        broadcast_monthly(compute_medians("new")), "month"
    )
    old, new = cell(series="old"), cell(series="new")
    revision_stats_df = (
        align_series(panels, "zip_code", "inner")
        .where(old != new)
        .groupBy("month")
        .agg(
            count("*").alias("zips"),
            avg(relative_delta(new, old)).alias("mean_revision"),
        )
    )
    delta = relative_delta(col("new_median"), col("old_median"))
    return medians_df.join(
        broadcast_monthly(revision_stats_df), "month", "left"
    ).select(
        *medians_df.columns,
        delta.alias("delta"),
        pass_if(delta <= settings.median_tolerance),
        coalesce("zips", lit(0)).alias("revised_zips"),
        "mean_revision",
    )


def geography_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find zips that were added, dropped or reassigned to another state, metro or county."""
    old_df, new_df = (
        build_zip_panel(wide_df, months=[]).rows.select(
            "zip_code", struct(*_GEO_COLUMNS).alias(version)
        )
        for version, wide_df in _read_prior_and_current(spark, input_dir).items()
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "dropped")
        .otherwise("moved")
    )
    geo_cols = [
        col(version)[field].alias(f"{version}_{field}")
        for field in _GEO_COLUMNS
        for version in ("old", "new")
    ]
    return (
        old_df.join(hint_shuffle_join(new_df), "zip_code", "full")
        .where(~col("old").eqNullSafe(col("new")))
        .select("zip_code", change_type.alias("change_type"), *geo_cols)
    )


def replace_on_redownload(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the prior download, overwrite it with the current one, and compare monthly totals."""
    store = Store(spark, output_dir)

    def load_and_summarize(wide_df: DataFrame, suffix: str) -> DataFrame:
        stored_df = write_long_table(store, wide_df, ZIP_VALUES)
        return stored_df.groupBy("month").agg(
            count("*").alias(f"rows_{suffix}"),
            F.sum("home_value").alias(f"total_{suffix}"),
        )

    downloads = _read_prior_and_current(spark, input_dir)
    before_df = materialize(load_and_summarize(downloads["old"], "before"))
    after_df = load_and_summarize(downloads["new"], "after")
    totals_df = before_df.join(hint_shuffle_join(after_df), "month", "full").fillna(
        0, ["rows_before", "rows_after"]
    )
    return store.table("redownload_totals").replace(totals_df)


def _read_prior_and_current(
    spark: SparkSession, input_dir: str
) -> dict[str, DataFrame]:
    downloads = read_downloads(spark, input_dir, PRIOR_ZIP_VALUES, ZIP_VALUES)
    return {"old": downloads[PRIOR_ZIP_VALUES], "new": downloads[ZIP_VALUES]}
