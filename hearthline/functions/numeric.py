"""Arithmetic on prices. Division by zero returns null regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
    zip_with,
)


def finite(value: Column, floor: float = -math.inf) -> Column:
    """Return `value` if it is finite and strictly greater than `floor`, otherwise null.

    Spark orders NaN above infinity, so the upper bound excludes both.
    """
    return when((value > floor) & (value < math.inf), value)


def growth_rate(value: Column, prior: Column) -> Column:
    """Return the change from `prior` to `value` as a fraction of `prior`."""
    return try_divide(value - prior, prior)


def abs_change_ratio(value: Column, previous: Column) -> Column:
    """Return the absolute relative change from `previous` to `value`.

    This is not equivalent to `abs(growth_rate(...))`: floating-point rounding puts the two on
    opposite sides of a 60% threshold for a change from 100,000 to 160,000, which must be flagged.
    """
    return F.abs(try_divide(value, previous) - 1)


def relative_delta(value: Column, base: Column) -> Column:
    """Return the absolute difference between `value` and `base` as a fraction of `base`."""
    return try_divide(F.abs(value - base), base)


def drawdown_from_peak(value: Column, peak: Column) -> Column:
    """Return the drawdown of `value` from `peak` as a zero or negative fraction."""
    return try_divide(value, peak) - 1


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two values, halving each first to avoid overflow."""
    return low / 2 + high / 2


def clamp(value: Column, limit: float) -> Column:
    """Clamp a non-null value to the range `[-limit, limit]`."""
    return least(greatest(value, lit(-limit)), lit(limit))


def log_change(value: Column, earlier: Column) -> Column:
    """Return the log ratio of two positive values."""
    return log(value / earlier)


def log_distance(left: Column, right: Column) -> Column:
    """Return the absolute log ratio of two positive values, so halving and doubling score alike."""
    return F.abs(log_change(left, right))


def percentage_point_diff(share: Column, baseline: Column) -> Column:
    """Return the difference between two fractions in percentage points."""
    return (share - baseline) * 100


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    diffs = zip_with(left, right, lambda x, y: x - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Unlike variance, this is exact."""
    return F.min(value) < F.max(value)
