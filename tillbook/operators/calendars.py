"""Helpers for time series with at most one row per calendar period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    sequence,
    when,
)


def fill_missing_periods(df: DataFrame, period_col: str, step: str) -> DataFrame:
    """Fill gaps between the first and last period of a time series with rows of zeros.

    ``df`` has one row per date in ``period_col``, and ``step`` is an interval such as
    ``"1 day"``. The row count is bounded by the date range, so an unpartitioned window is safe.
    """
    interval = expr(f"INTERVAL {step}")
    gap_end = coalesce(
        lead(period_col).over(Window.orderBy(period_col)) - interval, period_col
    )
    is_original = col("_filled") == col(period_col)
    return (
        df.withColumn("_until", gap_end)
        .withColumn("_filled", explode(sequence(period_col, "_until", interval)))
        .select(
            col("_filled").alias(period_col),
            *(
                when(is_original, col(name)).otherwise(0).alias(name)
                for name in df.columns
                if name != period_col
            ),
        )
    )


def previous_month_value(value_col: str, per: str) -> Column:
    """Return ``value_col`` for the month before ``month_start``, or null if that month is missing.

    Assumes at most one row per month for each value of the partition column ``per``.
    """
    window = Window.partitionBy(per).orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    return when(is_consecutive, lag(value_col).over(window))
