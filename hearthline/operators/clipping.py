"""Sigma clipping: iteratively remove values far from their group's mean until convergence."""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from hearthline.operators.groups import apply_by_group_size
from hearthline.operators.joins import LookupTable
from hearthline.operators.panel import CELLS, Panel
from hearthline.scratch import materialize, materialize_step
from hearthline.session import max_group_histories

_RESULT_SCHEMA = (
    "total long, kept long, rounds long, lower_limit double, upper_limit double"
)
# Values between these quantiles form a group's core, which is rarely clipped.
_CORE_QUANTILES = (0.02, 0.98)


def sigma_clip_limits(panel: Panel, key: str, num_stddevs: float) -> DataFrame:
    """Clip each group at `num_stddevs` population standard deviations from its mean.

    `key` must be a string column. Returns each group's `total` and `kept` value counts, the number
    of `rounds` that removed values, and the final limits.
    """

    def clip_group(group: pa.Table) -> pa.Table:
        values = group[CELLS].combine_chunks().flatten().drop_null().to_numpy()
        limits = (
            [{key: group[key][0].as_py(), **_sigma_clip_local(values, num_stddevs)}]
            if len(values)
            else []
        )
        return pa.Table.from_pylist(limits)

    def clip_small_groups(df: DataFrame, _: Sequence[str]) -> DataFrame:
        groups = df.select(key, CELLS).groupBy(key)
        return groups.applyInArrow(clip_group, f"{key} string, {_RESULT_SCHEMA}")

    def clip_large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        def clip() -> DataFrame:
            materialized = panel.with_rows(materialize(df.select(*keys, CELLS)))
            return _sigma_clip_distributed(materialized, *keys, num_stddevs)

        return materialize_step(df.sparkSession, clip)

    max_group_size = max_group_histories(panel.rows.sparkSession)
    return apply_by_group_size(
        panel.rows, [key], clip_small_groups, clip_large_groups, max_group_size
    )


def _sigma_clip_local(values: np.ndarray, num_stddevs: float) -> dict:
    remaining, rounds = values, 0
    while True:
        mean = remaining.mean()
        max_deviation = num_stddevs * remaining.std()
        inliers = remaining[np.abs(remaining - mean) <= max_deviation]
        if len(inliers) in (0, len(remaining)):
            limits = {
                "lower_limit": mean - max_deviation,
                "upper_limit": mean + max_deviation,
            }
            return {
                "total": len(values),
                "kept": len(remaining),
                "rounds": rounds,
                **limits,
            }
        remaining, rounds = inliers, rounds + 1


def _sigma_clip_distributed(panel: Panel, key: str, num_stddevs: float) -> DataFrame:
    """Clip all unconverged groups together, using one aggregation per pass.

    A group's remaining values are those between its `floor` and `ceiling`. Each pass reads a
    summary in which each group's core is pre-aggregated into one row. The summary is rebuilt only
    when a limit would clip part of a core.
    """
    values = panel.long("value")
    initial_state = {"floor": -math.inf, "ceiling": math.inf, "total": 0, "rounds": 0}
    groups = materialize(panel.rows.select(key).distinct())
    active = groups.withColumns(
        {name: lit(value) for name, value in initial_state.items()}
    )
    converged, rebuild_summary = [], True
    while rebuild_summary is not None:
        bounds = LookupTable(active.select(key, *initial_state))
        if rebuild_summary:
            remaining = bounds.join(values, [key]).where(
                "value BETWEEN floor AND ceiling"
            )
            summary = materialize(
                _summarize_values(remaining.select(key, "value"), key)
            )
        pass_result = materialize(
            _run_clip_pass(bounds.join(summary, [key]), key, num_stddevs)
        )
        converged.append(pass_result.where("NOT removes"))
        active = pass_result.where("removes").withColumn("rounds", col("rounds") + 1)
        rebuild_summary = active.agg(bool_or("cuts_core")).first()[0]
    return reduce(DataFrame.unionByName, converged).selectExpr(
        key, "total", "kept", "bigint(rounds) AS rounds", "lower_limit", "upper_limit"
    )


def _summarize_values(values: DataFrame, key: str) -> DataFrame:
    """Aggregate each group into one row for its core and one per distinct tail value.

    Sums are centered on the approximate median for numerical stability.
    """
    low, high = _CORE_QUANTILES
    quantiles = percentile_approx("value", [low, 0.5, high], accuracy=500)
    group_quantiles = values.groupBy(key).agg(quantiles.alias("cuts"))
    value, (core_low, center, core_high) = col("value"), (
        col("cuts")[i] for i in range(3)
    )
    tail_value = when(~value.between(core_low, core_high), value)
    return (
        LookupTable(materialize(group_quantiles))
        .join(values, [key])
        .groupBy(key, center.alias("center"), tail_value.alias("outside"))
        .agg(
            F.count("*").alias("count"),
            F.sum(value - center).alias("sum"),
            F.sum((value - center) * (value - center)).alias("squares"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )


def _run_clip_pass(summary: DataFrame, key: str, num_stddevs: float) -> DataFrame:
    count = F.sum("count")
    is_core = col("outside").isNull()
    mean_offset = F.sum("sum") / count
    max_deviation = num_stddevs * sqrt(
        greatest(F.sum("squares") / count - mean_offset * mean_offset, lit(0.0))
    )
    lower = col("center") + mean_offset - max_deviation
    upper = col("center") + mean_offset + max_deviation
    core_low, core_high = (
        F.max(when(is_core, col(bound))) for bound in ("low", "high")
    )
    min_value, max_value = F.min("low"), F.max("high")
    return (
        summary.where("low >= floor AND high <= ceiling")
        .groupBy(key, "center", "rounds")
        .agg(
            greatest(F.max("total"), count).alias("total"),
            count.alias("kept"),
            lower.alias("lower_limit"),
            upper.alias("upper_limit"),
            greatest(F.max("floor"), lower).alias("floor"),
            least(F.min("ceiling"), upper).alias("ceiling"),
            (
                (min_value < max_value) & ((min_value < lower) | (max_value > upper))
            ).alias("removes"),
            ((core_low < lower) | (core_high > upper))
            .eqNullSafe(True)
            .alias("cuts_core"),
        )
    )
