"""Per-state outlier limits for monthly changes, and price trends adjusted for zip coverage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, log

from hearthline.operators.clipping import sigma_clip_limits
from hearthline.operators.joins import SHARD, with_shard
from hearthline.operators.panel import CELLS, Panel
from hearthline.plans.staging import read_staged_panel
from hearthline.session import max_group_histories
from hearthline.settings import DEFAULTS, Settings

_EQUATIONS_SCHEMA = (
    "state string, zips array<long>, links array<double>, deviations array<double>"
)
_EFFECTS_SCHEMA = "state string, slot long, zips long, base_slot long, effect double"


def clipped_swing_limits(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each state's outlier limits for monthly log changes using sigma clipping."""
    staged = read_staged_panel(spark, input_dir, settings).with_known("state")
    changes = staged.steps(lambda value, previous: log(value / previous))
    limits = sigma_clip_limits(changes, "state", settings.clip_deviations)
    return limits.withColumnRenamed("total", "changes")


def constant_mix_index(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each state's price index by least squares, with a fixed effect for every zip.

    Months are comparable only when connected through shared zips, so each month is indexed to the
    earliest month in its connected component.
    """
    staged = read_staged_panel(spark, input_dir, settings).with_known("state")
    return fit_month_effects(staged).select(
        "state",
        staged.month_at(col("slot")).alias("month"),
        "zips",
        staged.month_at(col("base_slot")).alias("base_month"),
        (exp("effect") * 100).alias("index_100"),
    )


def fit_month_effects(staged: Panel) -> DataFrame:
    """Estimate each state's month effects in `ln(value) = zip effect + month effect`.

    Demeaning by zip eliminates the zip effects, leaving one normal equation per month. The
    equations are sums over zips, so they are partially aggregated per shard of a state. The size
    of the system that one task solves depends only on the number of months.
    """
    max_group_size = max_group_histories(staged.rows.sparkSession)
    sharded = with_shard(
        staged.rows.select("state", "zip_code", CELLS), ["state"], max_group_size
    )
    equations = sharded.groupBy("state", SHARD).applyInArrow(
        _accumulate_equations, _EQUATIONS_SCHEMA
    )
    return equations.groupBy("state").applyInArrow(_solve_equations, _EFFECTS_SCHEMA)


def _accumulate_equations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    zip_counts = link_weights = demeaned_sums = 0
    for batch in batches:
        log_values = np.log(_column_to_matrix(batch, CELLS))
        is_observed = ~np.isnan(log_values)
        weights = is_observed / np.maximum(is_observed.sum(axis=1, keepdims=True), 1)
        zip_counts += is_observed.sum(axis=0)
        link_weights += weights.T @ is_observed
        demeaned_sums += np.nansum(
            log_values - np.nansum(log_values * weights, axis=1, keepdims=True), axis=0
        )
    partial_sums = {
        "zips": [zip_counts],
        "links": [link_weights.ravel()],
        "deviations": [demeaned_sums],
    }
    yield pa.record_batch({"state": batch["state"][:1], **partial_sums})


def _solve_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    zip_counts = link_weights = demeaned_sums = 0
    for batch in batches:
        zip_counts += _column_to_matrix(batch, "zips").sum(axis=0)
        link_weights += (
            _column_to_matrix(batch, "links").sum(axis=0).reshape(len(zip_counts), -1)
        )
        demeaned_sums += _column_to_matrix(batch, "deviations").sum(axis=0)

    base_indices = _earliest_connected_month(link_weights > 0)
    free_indices = np.flatnonzero(base_indices < np.arange(len(zip_counts)))
    effects = np.zeros(len(zip_counts))
    effects[free_indices] = np.linalg.solve(
        (np.diag(zip_counts) - link_weights)[np.ix_(free_indices, free_indices)],
        demeaned_sums[free_indices],
    )

    month_indices = np.flatnonzero(zip_counts)
    columns = {
        "slot": month_indices,
        "zips": zip_counts[month_indices],
        "base_slot": base_indices[month_indices],
        "effect": effects[month_indices],
    }
    yield pa.record_batch(
        {"state": pa.repeat(batch["state"][0], len(month_indices)), **columns}
    )


def _earliest_connected_month(adjacency: np.ndarray) -> np.ndarray:
    """Return the index of the earliest month in each month's connected component."""
    earliest = np.arange(len(adjacency))
    while True:
        neighbor_min = np.where(adjacency, earliest, earliest[:, None]).min(axis=1)
        if (neighbor_min >= earliest).all():
            return earliest
        earliest = np.minimum(earliest, neighbor_min)


def _column_to_matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, with null elements as NaN."""
    return batch[name].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
