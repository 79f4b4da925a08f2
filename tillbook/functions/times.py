"""Date and time arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` convert through the session time zone, so their results shift
around daylight saving transitions. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    hour,
    lit,
    make_dt_interval,
    month,
    trunc,
)


def day_of(time_col: str) -> Column:
    """Extract the date from a timestamp column."""
    return col(time_col).cast("date")


def month_of(time_col: str) -> Column:
    """Truncate a timestamp or date column to the first day of the month."""
    return trunc(day_of(time_col), "month")


def truncate_to_hour(time_col: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return day_of(time_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time_col)
    )


def year_and_month(time_col: str) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a timestamp or date column."""
    return [F.year(time_col).alias("year"), month(time_col).alias("month")]


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a literal for comparison with timestamp columns."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours for timestamp arithmetic."""
    return make_dt_interval(hours=lit(hours))


def in_year(time_col: str, year: int) -> Column:
    """Check whether a timestamp falls in ``year``.

    Unlike ``year()``, a range predicate can be pushed down to the Parquet scan.
    """
    start = start_of_day(date(year, 1, 1))
    end = start_of_day(date(year + 1, 1, 1))
    return (col(time_col) >= start) & (col(time_col) < end)


def days_between(start: str, end: str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(day_of(end), day_of(start))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference from ``start`` to ``end`` in whole seconds."""
    return (end - start).cast("long")
