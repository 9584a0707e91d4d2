"""Merge all later releases into the download and export a snapshot in the same wide format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    lit,
    map_from_entries,
    nvl2,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from hearthline.functions.csv_records import plain_decimal
from hearthline.functions.dates import date_array
from hearthline.functions.numeric import finite
from hearthline.operators.history import MONTHS, VALUES, build_histories
from hearthline.operators.joins import hint_shuffle_join
from hearthline.operators.panel import CELLS, Panel
from hearthline.plans.feed import normalize_feed_columns, winning_updates
from hearthline.plans.long_tables import build_zip_panel
from hearthline.scratch import materialize
from hearthline.sources import csv_format
from hearthline.sources.inputs import ZIP_VALUES, read_downloads, read_feed
from hearthline.sources.store import Store
from hearthline.sources.wide import month_columns, read_wide_csv

_GEO_COLUMNS = {"state": "State", "metro": "Metro", "county": "CountyName"}


def build_merged_panel(wide_df: DataFrame, updates_df: DataFrame) -> Panel:
    """Upsert the deduplicated feed updates into the download's panel.

    Zips left without values are dropped. The rest take their geography from their latest month
    with a value.
    """
    feed_months = (
        month for (month,) in updates_df.select("month").distinct().collect()
    )
    base_panel = build_zip_panel(
        wide_df, months=sorted({*month_columns(wide_df.columns), *feed_months})
    )

    month_index = (
        array_position(date_array(base_panel.months), col("month")) - 1
    ).cast("int")
    revision = struct(
        finite(col("home_value")).alias("value"), struct(*_GEO_COLUMNS).alias("place")
    )
    revision_map = map_from_entries(collect_list(struct(month_index, revision))).alias(
        "revisions"
    )
    revisions_df = winning_updates(updates_df).groupBy("zip_code").agg(revision_map)

    def resolve_field(field: str, base_value: Column, index: Column) -> Column:
        update = try_element_at("revisions", index)
        return nvl2(update, update[field], base_value)

    cells = coalesce(CELLS, array_repeat(lit(None), len(base_panel.months)))
    latest_index = array_max(
        transform(CELLS, lambda value, i: when(value.isNotNull(), i))
    )
    merged_df = (
        base_panel.rows.join(hint_shuffle_join(revisions_df), "zip_code", "full")
        .withColumn(
            CELLS, transform(cells, lambda value, i: resolve_field("value", value, i))
        )
        .withColumn("latest", latest_index)
        .withColumn(
            "place", resolve_field("place", struct(*_GEO_COLUMNS), col("latest"))
        )
        .select("zip_code", "place.*", "latest", CELLS)
    )
    return base_panel.with_rows(materialize(merged_df)).with_known("latest")


def export_wide_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the home values merged with the feed as a wide CSV, and return a summary per zip.

    The `wide_snapshot` extract is a drop-in replacement for `zip_values` in any job.
    """
    wide_df = read_downloads(spark, input_dir, ZIP_VALUES)[ZIP_VALUES]
    panel = build_merged_panel(
        wide_df, normalize_feed_columns(read_feed(spark, input_dir))
    )
    populated_months = {
        month for (month,) in panel.long("value").select("month").distinct().collect()
    }
    month_exprs = (
        f"{CELLS}[{i}] AS `{month}`"
        for i, month in enumerate(panel.months)
        if month in populated_months
    )
    geo_exprs = (
        f"nullif({name}, '') AS {header}" for name, header in _GEO_COLUMNS.items()
    )
    formatted_df = panel.with_cells(transform(CELLS, plain_decimal)).rows
    extract = Store(spark, output_dir).extract("wide_snapshot")
    extract.replace(
        formatted_df.selectExpr("zip_code AS RegionName", *geo_exprs, *month_exprs)
    )
    if not populated_months:
        return spark.createDataFrame([], _summarize_panel(panel).schema)

    multiline = not panel.rows.where(
        concat_ws("", *_GEO_COLUMNS).rlike(r"[\r\n]")
    ).isEmpty()
    snapshot_df = read_wide_csv(
        spark, *extract.paths(), csv_format.download_options(multiline)
    )
    return _summarize_panel(
        build_zip_panel(snapshot_df, months=list(month_columns(snapshot_df.columns)))
    )


def _summarize_panel(panel: Panel) -> DataFrame:
    return build_histories(panel).select(
        "zip_code",
        *_GEO_COLUMNS,
        lit(len(panel.months)).cast("long").alias("months"),
        size(VALUES).cast("long").alias("observations"),
        array_min(MONTHS).alias("first_month"),
        array_max(MONTHS).alias("last_month"),
        element_at(VALUES, -1).alias("last_value"),
        aggregate(VALUES, lit(0.0), lambda total, value: total + value).alias(
            "value_total"
        ),
    )
