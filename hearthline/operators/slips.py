"""Repair data-entry spikes, which unlike real level shifts revert at the next observation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    get,
    least,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    try_element_at,
)

from hearthline.functions.numeric import log_distance
from hearthline.operators.evaluation import if_else, with_column_barrier
from hearthline.operators.panel import CELLS, Panel


def repair_spikes(panel: Panel, threshold: float) -> Panel:
    """Replace each spike in a panel of positive values with the geometric mean of its neighbors.

    A spike differs by more than `threshold` from both the previous and next non-null values, while
    those two are less than half as far apart in log space. Level shifts of any size are preserved.
    """

    def repair_if_spike(point: Column, index: Column) -> Column:
        prev_value, next_value = (
            get("_points", index + offset)["value"] for offset in (-1, 1)
        )
        deviation = least(
            log_distance(point["value"], prev_value),
            log_distance(point["value"], next_value),
        )
        is_spike = (deviation > math.log1p(threshold)) & (
            2 * log_distance(prev_value, next_value) < deviation
        )
        repair = struct(point["slot"], sqrt(prev_value) * sqrt(next_value))
        return if_else(is_spike, repair, lit(None))

    indexed_cells = transform(
        CELLS, lambda value, i: struct(i.alias("slot"), value.alias("value"))
    )
    points = F.filter(indexed_cells, lambda point: point["value"].isNotNull())
    repairs = map_from_entries(array_compact(transform("_points", repair_if_spike)))
    df = with_column_barrier(
        with_column_barrier(panel.rows, "_points", points), "_repairs", repairs
    )
    repaired_cells = transform(
        CELLS, lambda value, i: coalesce(try_element_at("_repairs", i), value)
    )
    return panel.with_rows(
        df.withColumn(CELLS, repaired_cells).drop("_points", "_repairs")
    )
