"""Date and timestamp helpers. A calendar month is represented by its month-end date."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    dayofmonth,
    hour,
    lit,
    make_timestamp_ntz,
    split,
)

MONTHS_PER_YEAR = 12


def month_number(day: date) -> int:
    """Return a sequential index of the date's calendar month, for month arithmetic."""
    return day.year * MONTHS_PER_YEAR + day.month - 1


def month_end(month_index: int) -> date:
    """Return the month-end date for an index produced by `month_number`."""
    year, month = divmod(month_index + 1, MONTHS_PER_YEAR)
    return date(year, month + 1, 1) - timedelta(days=1)


def shift_month(day: date, months: int) -> date:
    """Shift `day` by `months` calendar months and return the month-end date."""
    return month_end(month_number(day) + months)


def month_range(months: Iterable[date]) -> tuple[date, ...]:
    """Sort `months` and fill any gaps with month-end dates, leaving the input dates unchanged."""
    input_dates = set(months)
    dates_by_index = {month_number(month): month for month in input_dates}
    if len(dates_by_index) < len(input_dates):
        duplicate_month = min(input_dates - set(dates_by_index.values()))
        raise ValueError(f"more than one column for the month {duplicate_month:%Y-%m}")
    month_indices = range(min(dates_by_index), max(dates_by_index) + 1)
    return tuple(dates_by_index.get(index, month_end(index)) for index in month_indices)


def month_diff(end: Column, start: Column) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    years = F.year(end) - F.year(start)
    return (years * MONTHS_PER_YEAR + F.month(end) - F.month(start)).cast("long")


def date_array(dates: Iterable[date]) -> Column:
    """Build a literal date array, sent to the JVM in one call rather than one per date."""
    text = ",".join(day.isoformat() for day in dates)
    return (split(lit(text), ",") if text else array()).cast("array<date>")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. `date_trunc` would apply the session time zone."""
    parts = (
        F.year(timestamp),
        F.month(timestamp),
        dayofmonth(timestamp),
        hour(timestamp),
    )
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def seconds_between(end: Column, start: Column) -> Column:
    """Return the exact number of seconds between two TIMESTAMP_NTZ values."""
    return (end - start).cast("decimal(20,6)")
