"""Unpivot the four wide downloads into long tables with one row per region and month."""

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    lit,
    size,
    try_divide,
)

from hearthline.functions.text import pad_code
from hearthline.operators.panel import CELLS, Panel
from hearthline.sources.inputs import (
    CURRENT_DOWNLOADS,
    LIST_PRICES,
    PRICE_CUTS,
    SALE_PRICES,
    ZIP_VALUES,
    read_download,
)
from hearthline.sources.store import Store
from hearthline.sources.wide import month_columns, to_panel

ZIP_LONG_COLUMNS = ("zip_code", "state", "metro", "county", "month", "home_value")

LONG_TABLES = {
    ZIP_VALUES: "zip_values_long",
    SALE_PRICES: "sale_price_long",
    LIST_PRICES: "list_price_long",
    PRICE_CUTS: "price_cut_long",
}
MARKET_MEASURES = {
    SALE_PRICES: "median_sale_price",
    LIST_PRICES: "median_list_price",
    PRICE_CUTS: "price_cut_share",
}


def build_zip_panel(
    wide: DataFrame, floor: float = -math.inf, months: Sequence[date] | None = None
) -> Panel:
    """Convert a zip download to a panel. `zip_number` is the numeric code, used as a tiebreaker."""
    id_columns = {
        "zip_code": pad_code(col("region_name")),
        "zip_number": col("region_name").try_cast("long"),
        "state": col("state"),
        "metro": col("metro"),
        "county": col("county_name"),
    }
    return to_panel(wide, id_columns, floor, months)


def build_market_panel(
    wide: DataFrame, floor: float = -math.inf, months: Sequence[date] | None = None
) -> Panel:
    """Convert a metro download to a panel, including the national row."""
    id_columns = {
        "metro": col("region_name"),
        "region_type": col("region_type"),
        "state": col("state_name"),
    }
    return to_panel(wide, id_columns, floor, months)


def to_long(wide: DataFrame, download: str = ZIP_VALUES) -> DataFrame:
    """Unpivot the named download to one row per finite value, keeping zeros and negatives."""
    if download in MARKET_MEASURES:
        return build_market_panel(wide).long(MARKET_MEASURES[download])
    return build_zip_panel(wide).long("home_value").select(*ZIP_LONG_COLUMNS)


def write_long_table(store: Store, wide: DataFrame, download: str) -> DataFrame:
    """Overwrite a download's long table. The source revises history, so it is never appended to."""
    return store.table(LONG_TABLES[download]).replace(to_long(wide, download))


def zip_values_long(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the long table of home values by zip and month."""
    return _load(spark, input_dir, output_dir, ZIP_VALUES)


def sale_price_long(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the long table of median sale prices by metro and month."""
    return _load(spark, input_dir, output_dir, SALE_PRICES)


def list_price_long(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the long table of median list prices by metro and month."""
    return _load(spark, input_dir, output_dir, LIST_PRICES)


def price_cut_long(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the long table of the share of listings with a price cut, by metro and month."""
    return _load(spark, input_dir, output_dir, PRICE_CUTS)


def null_cell_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each download's null rate and the row count it will have after unpivoting."""

    def profile_download(download: str) -> DataFrame:
        wide = read_download(spark, input_dir, download)
        months = list(month_columns(wide.columns))
        panel = to_panel(wide, {"region": col("region_name")}, months=months)
        cell_count = count("*") * len(months)
        non_null_count = coalesce(F.sum(size(array_compact(CELLS))), lit(0))
        return panel.rows.agg(
            lit(download).alias("dataset"),
            count("*").alias("regions"),
            lit(len(months)).cast("long").alias("months"),
            cell_count.alias("cells"),
            non_null_count.alias("observations"),
            try_divide(cell_count - non_null_count, cell_count).alias("null_share"),
        )

    return reduce(DataFrame.unionByName, map(profile_download, CURRENT_DOWNLOADS))


def _load(
    spark: SparkSession, input_dir: str, output_dir: str | None, download: str
) -> DataFrame:
    wide = read_download(spark, input_dir, download)
    return write_long_table(Store(spark, output_dir), wide, download)
