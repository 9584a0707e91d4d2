"""Read and reshape wide-format downloads: a few ID columns, then one column per month."""

import math
import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, transform

from hearthline.functions.dates import month_range
from hearthline.functions.numeric import finite
from hearthline.operators.panel import CELLS, Panel
from hearthline.sources import csv_format
from hearthline.sources.small_scans import tasks_for_small_scan

# Maps the publisher's ID column names to the names used after loading.
ID_COLUMNS = {
    "RegionID": "region_id",
    "SizeRank": "size_rank",
    "RegionName": "region_name",
    "RegionType": "region_type",
    "StateName": "state_name",
    "State": "state",
    "City": "city",
    "Metro": "metro",
    "CountyName": "county_name",
}

_MONTH_COLUMN_PATTERN = re.compile(
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}|m[0-9]{4}_[0-9]{2}_[0-9]{2}"
)


class LayoutError(ValueError):
    """Raised when a download's schema does not consist of ID columns and month columns."""


def month_columns(names: list[str]) -> dict[date, str]:
    """Map each month to its column, named like `2012-01-31` or `m2012_01_31`.

    Every non-ID column must be a month, so that schema drift can't go unnoticed.
    """
    if "region_name" not in names:
        raise LayoutError("the download has no region name column")
    non_id_columns = [name for name in names if name not in ID_COLUMNS.values()]
    if not non_id_columns:
        raise LayoutError("the download has no month columns")
    months = {_parse_month(name): name for name in non_id_columns}
    if len(months) < len(non_id_columns):
        raise LayoutError("the download has a month twice")
    return dict(sorted(months.items()))


def read_wide_csv(
    spark: SparkSession, path: str, options: Mapping = csv_format.READ_OPTIONS
) -> DataFrame:
    """Read a CSV download with a schema built from its header: IDs as strings, months as doubles.

    Schema inference would read the data twice and lose the leading zeros of zip codes. By default
    files are split between tasks at line boundaries, so multiline fields are not supported.
    """
    header = spark.read.csv(path, **options).columns
    names = [ID_COLUMNS.get(name, name) for name in header]
    months = set(month_columns(names).values())
    schema = ", ".join(
        f"`{name}` {'double' if name in months else 'string'}" for name in header
    )
    return spark.read.csv(path, schema, **options).toDF(*names)


def to_panel(
    wide_df: DataFrame,
    ids: Mapping[str, Column],
    floor: float = -math.inf,
    months: Sequence[date] | None = None,
) -> Panel:
    """Pack the month columns into one array per row, keeping the finite values above `floor`.

    `ids` are the columns that describe a region, with the key first. Only the columns for `months`
    are read, and months missing from the download are null. By default the panel covers every
    calendar month from the download's first to its last.
    """
    columns = month_columns(wide_df.columns)
    months = month_range(columns) if months is None else tuple(months)
    elements = ", ".join(
        f"`{columns[month]}`" if month in columns else "NULL" for month in months
    )
    panel_df = wide_df.select(
        *(column.alias(name) for name, column in ids.items()),
        expr(f"array({elements})").cast("array<double>").alias(CELLS),
    )
    if num_tasks := tasks_for_small_scan(wide_df, len(months) / len(columns)):
        panel_df = panel_df.repartition(num_tasks, next(iter(ids)))
    return Panel(panel_df, months).with_cells(
        transform(CELLS, lambda value: finite(value, floor))
    )


def get_covering_months(*wide_dfs: DataFrame) -> tuple[date, ...]:
    """Return the contiguous range of months that covers all the given downloads."""
    return month_range(month for df in wide_dfs for month in month_columns(df.columns))


def with_source_column_names(wide_df: DataFrame) -> DataFrame:
    """Rename the columns of a loaded download to match the publisher's CSV header."""
    source_names = {loaded_name: name for name, loaded_name in ID_COLUMNS.items()}
    source_names |= {
        name: str(month) for month, name in month_columns(wide_df.columns).items()
    }
    return wide_df.toDF(*(source_names[name] for name in wide_df.columns))


def _parse_month(name: str) -> date:
    if _MONTH_COLUMN_PATTERN.fullmatch(name):
        with suppress(ValueError):
            return date.fromisoformat(name.removeprefix("m").replace("_", "-"))
    raise LayoutError(f"column {name!r} is neither an ID nor a month")
