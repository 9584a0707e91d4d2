"""Lag and rolling metrics over each region's observations, computed without a shuffle.

A history is a row with two parallel arrays, the observed months and their values, oldest first.
Offsets count observations rather than calendar months, so they skip over gaps.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    explode_outer,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from hearthline.functions.dates import MONTHS_PER_YEAR, date_array
from hearthline.functions.numeric import log_distance
from hearthline.operators.evaluation import if_else, with_column_barrier
from hearthline.operators.panel import CELLS, Panel

MONTHS = "observed_months"
VALUES = "observed_values"
REVISED_MONTHS = "revised_months"
_ARRAYS = (MONTHS, VALUES)
_POSITION = "_position"


def build_histories(
    panel: Panel, predicate: Callable[[Column], Column] = isnotnull
) -> DataFrame:
    """Add a history to each panel row, containing the values that satisfy `predicate`."""
    cells = arrays_zip(date_array(panel.months).alias(MONTHS), col(CELLS).alias(VALUES))
    df = panel.rows.withColumn(
        "_points", F.filter(cells, lambda cell: predicate(cell[VALUES]))
    )
    return df.withColumns({name: col("_points")[name] for name in _ARRAYS}).drop(
        "_points"
    )


def explode_observations(df: DataFrame, value_col: str) -> DataFrame:
    """Explode each history into one row per observation, with its `month` and value."""
    # A plain explode makes Catalyst add a non-empty filter that recomputes each history.
    exploded = df.select("*", posexplode_outer(VALUES).alias(_POSITION, value_col))
    return exploded.where(col(_POSITION).isNotNull()).withColumn(
        "month", earlier_month(0)
    )


def explode_observations_with_peak(df: DataFrame, value_col: str) -> DataFrame:
    """Apply `explode_observations` and add `peak`, the running maximum including the current value.

    The maximum before every twelfth observation is precomputed, so each row scans at most twelve
    values.
    """
    block_starts = sequence(lit(0), size(VALUES), lit(MONTHS_PER_YEAR))
    peaks = transform(
        block_starts, lambda length: array_max(F.slice(VALUES, 1, length))
    )
    prefix_max = get("_peaks", (col(_POSITION) / MONTHS_PER_YEAR).cast("int"))
    offset = col(_POSITION) % MONTHS_PER_YEAR
    block_max = array_max(F.slice(VALUES, col(_POSITION) - offset + 1, offset + 1))
    exploded = explode_observations(with_column_barrier(df, "_peaks", peaks), value_col)
    return exploded.withColumn("peak", greatest(prefix_max, block_max))


def get_latest_observations(df: DataFrame, value_col: str) -> DataFrame:
    """Return the latest observation of each history, with the columns of `explode_observations`."""
    latest = with_column_barrier(df, _POSITION, size(VALUES) - 1)
    return latest.where(col(_POSITION) >= 0).withColumns(
        {"month": earlier_month(0), value_col: earlier_value(0)}
    )


def get_affected_observations(
    df: DataFrame, value_col: str, changed_col: str, steps: int
) -> DataFrame:
    """Return the observations whose metrics may depend on the months in array `changed_col`.

    A metric may use the current value, the previous `steps` observations and the first observation.
    """
    first_month = get(MONTHS, 0)

    def position_if_affected(month: Column, position: Column) -> Column:
        window_start = get(MONTHS, greatest(position - steps, lit(0)))
        is_affected = exists(
            changed_col,
            lambda m: (m <= first_month) | ((window_start <= m) & (m <= month)),
        )
        return if_else((month >= col("_since")) & is_affected, position, lit(None))

    positions = array_compact(transform(MONTHS, position_if_affected))
    df = with_column_barrier(df, "_since", array_min(changed_col))
    affected = df.withColumn(_POSITION, explode_outer(positions)).drop("_since")
    return affected.where(col(_POSITION).isNotNull()).withColumns(
        {"month": earlier_month(0), value_col: earlier_value(0)}
    )


def earlier_value(steps: int) -> Column:
    """Return the value `steps` observations before the current one, or null if there is none."""
    return get(VALUES, col(_POSITION) - steps)


def earlier_month(steps: int) -> Column:
    """Return the month of `earlier_value(steps)`."""
    return get(MONTHS, col(_POSITION) - steps)


def first_value() -> Column:
    """Return the oldest value in the history."""
    return get(VALUES, 0)


def last_stable_value() -> Column:
    """Return the last value before the current observation that was not immediately reverted.

    A value is reverted if the next one is closer, in log distance, to the previous stable value
    than to it.
    """

    def update_stable_value(acc: Column, pair: Column) -> Column:
        is_reverted = log_distance(pair["next"], acc) < log_distance(
            pair["next"], pair["value"]
        )
        return if_else(is_reverted, acc, pair["value"])

    values, next_values = (F.slice(VALUES, start, col(_POSITION)) for start in (1, 2))
    pairs = arrays_zip(values.alias("value"), next_values.alias("next"))
    return aggregate(pairs, first_value(), update_stable_value)


def trailing_mean(window: int) -> Column:
    """Return the mean of the current observation and up to `window - 1` preceding ones."""
    terms = (
        f"coalesce(get({VALUES}, {_POSITION} - {lag}), 0)"
        for lag in reversed(range(window))
    )
    return expr(" + ".join(terms)) / least(col(_POSITION) + 1, lit(window))


def apply_history_revisions(df: DataFrame, revisions_col: str) -> DataFrame:
    """Merge each row's array of `make_revision` structs into its history, which may be null.

    A revision upserts its month, or deletes it if the value is null. A month may appear at most
    once per array. The `REVISED_MONTHS` output column lists the revised months.
    """

    def slice_or_empty(name: str, start: Column, length: Column) -> Column:
        return coalesce(F.slice(name, start, length), array()).alias(name)

    # Most revisions are recent, so only rebuild the history from the earliest revised month onward.
    prefix_length = array_size(F.filter(MONTHS, lambda month: month < col("_earliest")))
    tail = arrays_zip(
        *(slice_or_empty(name, col("_settled") + 1, size(name)) for name in _ARRAYS)
    )
    unchanged = F.filter(
        tail, lambda existing: ~array_contains(REVISED_MONTHS, existing[MONTHS])
    )
    upserts = F.filter(revisions_col, lambda revision: revision[VALUES].isNotNull())
    merged_arrays = {
        name: concat(slice_or_empty(name, lit(1), col("_settled")), col("_tail")[name])
        for name in _ARRAYS
    }
    df = with_column_barrier(df, REVISED_MONTHS, col(revisions_col)[MONTHS])
    df = with_column_barrier(df, "_earliest", array_min(REVISED_MONTHS))
    return (
        df.withColumn("_settled", prefix_length)
        .withColumn("_tail", sort_array(concat(unchanged, upserts)))
        .withColumns(merged_arrays)
        .drop(revisions_col, "_earliest", "_settled", "_tail")
    )


def make_revision(month: Column, value: Column) -> Column:
    """Build a revision struct for `apply_history_revisions`."""
    return struct(month.alias(MONTHS), value.alias(VALUES))
