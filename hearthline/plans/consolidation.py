"""Build the four long tables from overlapping downloads that keep their original file names."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, when

from hearthline.functions.text import pad_code
from hearthline.operators.versions import latest_per_key
from hearthline.plans.archive import build_file_report, parse_headers, parse_lines
from hearthline.plans.long_tables import LONG_TABLES, MARKET_MEASURES
from hearthline.scratch import materialize
from hearthline.session import run_concurrently
from hearthline.sources.inputs import LIST_PRICES, PRICE_CUTS, SALE_PRICES, ZIP_VALUES
from hearthline.sources.store import Store
from hearthline.sources.text_files import read_download_lines

TABLES_BY_PREFIX = {
    "home_value_": LONG_TABLES[ZIP_VALUES],
    "sale_price_": LONG_TABLES[SALE_PRICES],
    "list_price_": LONG_TABLES[LIST_PRICES],
    "price_cut_": LONG_TABLES[PRICE_CUTS],
}
SKIPPED_TABLE = "skipped_files"

_OUTPUT_COLUMNS = (
    "region",
    "month",
    "amount",
    "state",
    "metro",
    "county",
    "file_name",
    "downloaded_on",
)


def consolidate_downloads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tables_by_prefix: Mapping[str, str] = TABLES_BY_PREFIX,
) -> DataFrame:
    """Overwrite the four long tables with each region's history from its latest archived download.

    Files are routed to tables by longest prefix match on the file name. Files with no matching
    prefix or with an invalid header are listed in `skipped_files`.
    """
    if unknown_tables := set(tables_by_prefix.values()) - set(LONG_TABLES.values()):
        raise ValueError(
            f"not among the long tables: {', '.join(sorted(unknown_tables))}"
        )
    store = Store(spark, output_dir)
    lines_df = read_download_lines(spark, input_dir)
    headers_df = materialize(parse_headers(lines_df))
    target_table = _target_table(tables_by_prefix)

    is_zip = col("target_table") == LONG_TABLES[ZIP_VALUES]
    valid_df = (
        parse_lines(lines_df.where(target_table.isNotNull()), headers_df)
        .where(col("reason").isNull())
        .drop("series", "reason", "line_text")
        .withColumn("target_table", target_table)
        .withColumn(
            "region", when(is_zip, pad_code(col("region"))).otherwise(col("region"))
        )
    )
    order_cols = ["downloaded_on", "file_name", "line_no"]
    latest_df = materialize(
        latest_per_key(valid_df, ["target_table", "region"], order_cols)
    )

    status = when(target_table.isNull(), "unmapped").otherwise(col("status"))
    skipped_df = (
        build_file_report(lines_df, headers_df)
        .withColumn("status", status)
        .where("status != 'ok'")
    )
    _, *stored_dfs = run_concurrently(
        spark,
        lambda: store.table(SKIPPED_TABLE).replace(skipped_df),
        *(
            partial(_replace_long_table, store, latest_df, download)
            for download in LONG_TABLES
        ),
    )
    return reduce(DataFrame.union, stored_dfs)


def _target_table(tables_by_prefix: Mapping[str, str]) -> Column:
    target_table = lit(None).cast("string")
    for prefix, table_name in sorted(tables_by_prefix.items()):
        target_table = when(col("file_name").startswith(prefix), table_name).otherwise(
            target_table
        )
    return target_table


def _replace_long_table(store: Store, winners: DataFrame, download: str) -> DataFrame:
    """Overwrite one table using its own column names, and read it back in the common schema."""
    table_name = LONG_TABLES[download]
    column_mapping = {"region": "zip_code", "amount": "home_value"}
    if download in MARKET_MEASURES:
        column_mapping = {
            "region": "metro",
            "metro": "parent_metro",
            "amount": MARKET_MEASURES[download],
        }
    values_df = winners.where(col("target_table") == table_name).select(
        "*", inline("values")
    )
    table_cols = (
        col(name).alias(column_mapping.get(name, name))
        for name in (*_OUTPUT_COLUMNS, "region_type")
    )
    stored_df = store.table(table_name).replace(values_df.select(*table_cols))
    output_cols = (
        col(column_mapping.get(name, name)).alias(name) for name in _OUTPUT_COLUMNS
    )
    return stored_df.select(lit(table_name).alias("target_table"), *output_cols)
