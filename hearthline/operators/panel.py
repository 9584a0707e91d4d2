"""Monthly panels that store each region's history as an array in a single row.

Downloads have one row per region, and it is cheaper to keep that layout for as long as possible:
months are compared by array index instead of with a shuffle and a sort, and a join moves eight
bytes per month instead of a full row with all its geography columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    exists,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    zip_with,
)

from hearthline.functions.dates import MONTHS_PER_YEAR, date_array, month_diff
from hearthline.operators.joins import (
    LookupTable,
    broadcast_if_small,
    hint_shuffle_join,
)
from hearthline.session import max_group_histories

CELLS = "cells"
MONTH_INDEX = "slot"


@dataclass(frozen=True)
class Panel:
    """One row per region, with a `cells` array holding a value or null for each of `months`."""

    rows: DataFrame
    months: tuple[date, ...]

    def with_rows(self, rows: DataFrame) -> Panel:
        """Return a panel with the given rows and the same months."""
        return Panel(rows, self.months)

    def with_columns(self, **columns: Column) -> Panel:
        return self.with_rows(self.rows.withColumns(columns))

    def with_cells(self, cells: Column) -> Panel:
        return self.with_rows(self.rows.withColumn(CELLS, cells))

    def where(self, condition: Column) -> Panel:
        return self.with_rows(self.rows.where(condition))

    def with_known(self, *names: str) -> Panel:
        """Drop regions with a null in any of the named columns."""
        return reduce(Panel.where, map(isnotnull, names), self)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Panel:
        return self.with_rows(func(self.rows))

    def clustered_by(self, key: str, num_regions: int | None = None) -> Panel:
        """Repartition by `key` before exploding, so later windows by `key` need no shuffle.

        Spark would size partitions by the compact rows, although each task sorts exploded rows.
        The partition count is therefore based on `num_regions`, which is counted if not given.
        """
        num_regions = self.rows.count() if num_regions is None else num_regions
        return self.with_rows(self.rows.repartition(self._tasks_for(num_regions), key))

    def ranged_by(
        self,
        *keys: str,
        num_regions: int | None = None,
        max_partition_rows: float = math.inf,
    ) -> Panel:
        """Range-partition before exploding, for output whose sort order starts with `keys`.

        If `num_regions` is given, partitions are sized as in `clustered_by`, or smaller if they
        could otherwise exceed `max_partition_rows` exploded rows.
        """
        if num_regions is None:
            return self.with_rows(self.rows.repartitionByRange(*keys))
        num_partitions = max(
            self._tasks_for(num_regions),
            math.ceil(num_regions * len(self.months) / max_partition_rows),
        )
        return self.with_rows(self.rows.repartitionByRange(num_partitions, *keys))

    def restricted_to(self, keys_df: DataFrame) -> Panel:
        """Keep the regions in `keys_df`. A small key set is broadcast to filter before shuffling."""
        return self.with_rows(
            self.rows.join(
                broadcast_if_small(keys_df.distinct()), keys_df.columns, "left_semi"
            )
        )

    def lookup(self, key: str) -> LookupTable:
        """Return a lookup table of each region's `cells`, with `key` as the join key."""
        return LookupTable(
            self.rows.select(key, CELLS), fixed_bytes={CELLS: 8 * len(self.months)}
        )

    def observed(self) -> DataFrame:
        """Return the regions with at least one non-null value."""
        return self.rows.where(exists(CELLS, lambda value: value.isNotNull()))

    def in_cohorts(self, label_col: str, cohorts: Mapping[str, Column]) -> Panel:
        """Return one row per region and matching cohort, labeled in `label_col`.

        Overlapping cohorts can then be aggregated in one pass over the data.
        """
        labels = array(
            *(when(condition, label) for label, condition in cohorts.items())
        )
        return self.with_rows(
            self.rows.withColumn(label_col, explode(labels))
        ).with_known(label_col)

    def steps(self, compare: Callable[[Column, Column], Column]) -> Panel:
        """Replace each value with the month-over-month result of `compare(current, previous)`."""
        lagged_cells = F.slice(array_prepend(CELLS, None), 1, len(self.months))
        return self.with_cells(
            zip_with(CELLS, lagged_cells, lambda curr, prev: compare(curr, prev))
        )

    def at_slots(self, month_indices: Iterable[int]) -> DataFrame:
        """Explode to one row per region and given index into `months`. Read values with `cell`."""
        index_array = expr(f"array({', '.join(map(str, month_indices))})").cast(
            "array<int>"
        )
        return self.rows.withColumn(MONTH_INDEX, explode(index_array))

    def by_month(self) -> DataFrame:
        """Explode to one row per region and month, including nulls. Read values with `cell`."""
        return _explode_months(self.rows, self.months)

    def long(self, value_col: str) -> DataFrame:
        """Convert to long format, with one row per region and month with a non-null value."""
        long_df = self.by_month().withColumn(value_col, cell())
        return long_df.where(col(value_col).isNotNull()).drop(CELLS, MONTH_INDEX)

    def aggregate_years(
        self, keys: Sequence[str], agg_func: Callable[[Column], Column]
    ) -> DataFrame:
        """Aggregate by `keys` and month. Each row's `cells` holds twelve results starting at `slot`.

        Grouping in 12-month chunks hashes and shuffles a twelfth as many keys as long format would.
        """

        def slice_year(start: Column) -> Column:
            return struct(
                start.alias(MONTH_INDEX),
                F.slice(CELLS, start + 1, MONTHS_PER_YEAR).alias("_year"),
            )

        start_indices = sequence(
            lit(0), lit(max(len(self.months) - 1, 0)), lit(MONTHS_PER_YEAR)
        )
        monthly_aggs = array(
            *(agg_func(get("_year", offset)) for offset in range(MONTHS_PER_YEAR))
        )
        years_df = self.rows.select(
            *keys, inline(F.transform(start_indices, slice_year))
        )
        return years_df.groupBy(MONTH_INDEX, *keys).agg(monthly_aggs.alias(CELLS))

    def month_at(self, month_index: Column) -> Column:
        """Return the month for an index into `cells`."""
        return get(date_array(self.months), month_index.cast("int"))

    def slot_of(self, month: Column) -> Column:
        """Return the `cells` index of a date's calendar month. Assumes consecutive months."""
        return month_diff(month, lit(self.months[0])).cast("int")

    def _tasks_for(self, num_regions: int) -> int:
        spark = self.rows.sparkSession
        num_partitions = math.ceil(num_regions / max_group_histories(spark))
        return max(num_partitions, spark.sparkContext.defaultParallelism)


def cell(offset: int = 0, series: str = CELLS) -> Column:
    """Return the value `offset` months after an exploded row's month, or null if out of range."""
    return get(series, col(MONTH_INDEX) + offset)


def align_series(panels: Mapping[str, Panel], key: str, how: str = "full") -> DataFrame:
    """Join panels with the same months on `key`, then explode to one row per region and month.

    Read each panel's values with `cell(series=name)`. A full join keeps regions from any panel.
    """
    (months,) = {panel.months for panel in panels.values()}
    series_dfs = [
        panel.rows.select(key, col(CELLS).alias(name)) for name, panel in panels.items()
    ]
    joined_df = reduce(
        lambda left, right: left.join(hint_shuffle_join(right), key, how), series_dfs
    )
    return _explode_months(joined_df, months)


def _explode_months(df: DataFrame, months: Sequence[date]) -> DataFrame:
    return df.select("*", posexplode(date_array(months)).alias(MONTH_INDEX, "month"))
