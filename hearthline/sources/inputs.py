"""Input readers. Each table is `NAME.parquet` or `NAME.csv`, either a file or a folder of files.

An optional `inputs.json` in the input folder can override any table's path. It can also mark a CSV
as multiline (line breaks inside quotes), which prevents splitting a file across tasks:

    {"zip_values": {"path": "Zip_values_month.csv", "multiline": true}}

Paths are relative to the input folder. The extension determines the format unless `format` is set.
"""

import hashlib
import json
import re
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthline.files import StoragePath
from hearthline.functions.text import pad_code
from hearthline.sources import csv_format
from hearthline.sources.wide import LayoutError, month_columns, read_wide_csv

CATALOG_FILE = "inputs.json"

ZIP_VALUES = "zip_values"
PRIOR_ZIP_VALUES = "zip_values_prior"
SALE_PRICES = "metro_sale_prices"
LIST_PRICES = "metro_list_prices"
PRICE_CUTS = "metro_price_cuts"
CURRENT_DOWNLOADS = (ZIP_VALUES, SALE_PRICES, LIST_PRICES, PRICE_CUTS)
VALUE_FEED = "value_feed"

CORE_COUNTIES_SCHEMA = "county_name string, county_label string"
FEED_SCHEMA = (
    "update_id bigint, region_name bigint, state string, metro string, county_name string, "
    "month_end date, home_value double, published_at timestamp_ntz, received_at timestamp_ntz"
)


@dataclass(frozen=True)
class InputTable:
    """Location, format and read options of an input table."""

    name: str
    path: str
    file_format: str = "parquet"
    multiline: bool = False

    @property
    def is_csv(self) -> bool:
        return self.file_format == "csv"

    @property
    def options(self) -> dict:
        return csv_format.download_options(self.multiline) if self.is_csv else {}

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.load(self.path, self.file_format, schema, **self.options)


def table_path(input_dir: str, name: str, file_format: str = "parquet") -> str:
    return f"{input_dir}/{name}.{file_format}"


def locate_table(spark: SparkSession, input_dir: str, name: str) -> InputTable:
    """Resolve a table from `inputs.json`, falling back to the default CSV path, then Parquet."""
    catalog = StoragePath(spark, f"{input_dir}/{CATALOG_FILE}")
    entry = json.loads(catalog.read_text()).get(name, {}) if catalog.exists() else {}
    path = (
        f"{input_dir}/{entry['path']}"
        if "path" in entry
        else table_path(input_dir, name, "csv")
    )
    if "path" not in entry and not StoragePath(spark, path).exists():
        path = table_path(input_dir, name)
    inferred_format = "csv" if re.search(r"(?i)\.csv(\.\w+)?/?$", path) else "parquet"
    return InputTable(
        name, path, entry.get("format", inferred_format), entry.get("multiline", False)
    )


def read_download(
    spark: SparkSession, input_dir: str, name: str = ZIP_VALUES
) -> DataFrame:
    """Read a wide download (one row per region, one column per month), rejecting other layouts."""
    source = locate_table(spark, input_dir, name)
    if source.is_csv:
        return read_wide_csv(spark, source.path, source.options)
    wide_df = spark.read.parquet(source.path)
    month_columns(wide_df.columns)
    return wide_df


def read_downloads(
    spark: SparkSession, input_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read downloads to be joined or stored by region, raising `LayoutError` on duplicate keys."""
    downloads = {name: read_download(spark, input_dir, name) for name in names}

    def select_region_keys(name: str) -> DataFrame:
        region = col("region_name").cast("string")
        region = pad_code(region) if name in (ZIP_VALUES, PRIOR_ZIP_VALUES) else region
        return downloads[name].select(
            lit(name).alias("download"), region.alias("region")
        )

    counts_df = (
        reduce(DataFrame.union, map(select_region_keys, names))
        .groupBy("download", "region")
        .count()
    )
    for name, region, count in (
        counts_df.where("count > 1").orderBy("download", "region").take(1)
    ):
        raise LayoutError(f"{name} has the region_name {region!r} in {count} rows")
    return downloads


def read_core_counties(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the manually maintained lookup of the focus metro's core counties and display names."""
    return locate_table(spark, input_dir, "core_counties").read(
        spark, CORE_COUNTIES_SCHEMA
    )


def read_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read zip values released after the current download, one row per delivered update."""
    return locate_table(spark, input_dir, VALUE_FEED).read(spark, FEED_SCHEMA)


def compute_fingerprint(df: DataFrame) -> str:
    """Hash the path, size and modification time of each input file of `df` to detect changes."""
    files = (
        StoragePath(df.sparkSession, unquote(file)) for file in sorted(df.inputFiles())
    )
    metadata_json = json.dumps(
        [(file.path, file.size(), file.modified()) for file in files]
    )
    return hashlib.sha256(metadata_json.encode()).hexdigest()
