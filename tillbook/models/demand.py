"""Daily demand forecasts: a per-category level times seasonality shared by all categories.

A single category's sales are too sparse to separate weekly and yearly seasonality from noise.
Seasonality is therefore estimated from marketplace-wide totals, which stay small at one row per day.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    lit,
    percentile,
    posexplode,
)

from tillbook.functions.money import or_zero, total
from tillbook.functions.times import day_of
from tillbook.plans.entities import get_categorized_units, get_dated_orders
from tillbook.sources.marketplace import Marketplace
from tillbook.workspace import materialize

FORECAST_START = date(2024, 10, 1)
WEEK = 7
YEAR = 52 * WEEK
# Exponential decay half-lives, in days, for the sales level and for a category's share.
LEVEL_HALF_LIFE = 3 * WEEK
SHARE_HALF_LIFE = 13 * WEEK
# Yearly decay of seasonal weights; last year has the same weight as the non-seasonal baseline.
SEASON_DECAY = 0.5
# A day at this multiple of 90th-percentile sales is as likely a bulk order as real demand.
BULK_FACTOR = 3


def weighted_level(history: np.ndarray) -> float:
    """Return the mean of a daily series of whole weeks, exponentially weighted by week."""
    weeks = history.reshape(-1, WEEK).mean(axis=1)
    return np.average(
        weeks[::-1], weights=0.5 ** (np.arange(len(weeks)) * WEEK / LEVEL_HALF_LIFE)
    )


def forecast_daily_totals(history: np.ndarray, horizon_days: int) -> np.ndarray:
    """Forecast the days right after ``history`` from its level and weekly and yearly seasonality."""
    history = np.trim_zeros(history, "f")
    if len(history) < WEEK:
        return np.full(horizon_days, history.mean() if len(history) else 0.0)

    history = history[len(history) % WEEK :]
    weekday_factors = (history.reshape(-1, WEEK).sum(axis=0) + 1) / (
        history.sum() / WEEK + 1
    )
    offsets = np.arange(horizon_days)

    yearly_factors = [np.ones(horizon_days)]
    weights = [1.0]
    for years_back, origin in enumerate(
        range(len(history) - YEAR, LEVEL_HALF_LIFE, -YEAR)
    ):
        # The level can only be estimated for periods with sales.
        if history[origin - LEVEL_HALF_LIFE : origin].any():
            weekly = history[origin : origin + YEAR].reshape(-1, WEEK).mean(axis=1)
            yearly_factors.append(
                weekly[offsets % YEAR // WEEK] / weighted_level(history[:origin])
            )
            weights.append(SEASON_DECAY**years_back)
    seasonality = np.average(yearly_factors, axis=0, weights=weights)
    return weighted_level(history) * weekday_factors[offsets % WEEK] * seasonality


def forecast_demand(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    start: date = FORECAST_START,
    horizon_days: int = 4 * WEEK,
) -> DataFrame:
    """Return daily forecast and actual units from ``start`` for each category sold before it."""
    category = "product_category_name"
    offset = col("offset")
    units = col("units")
    daily_sales = materialize(
        get_categorized_units(items, get_dated_orders(orders), products)
        .groupBy(category, datediff(day_of("purchased_at"), lit(start)).alias("offset"))
        .agg(count("*").alias("units"))
        .filter(offset < horizon_days)
    )

    # Each window partition holds at most one row per calendar day.
    category_window = Window.partitionBy(category)
    median, p90 = (
        percentile(units, quantile).over(category_window) for quantile in (0.5, 0.9)
    )
    weight = 1 / (1 + (units / (BULK_FACTOR * p90)) ** 4)
    training = daily_sales.filter(offset < 0).withColumn(
        "units", median + weight * (units - median)
    )

    totals = dict(training.groupBy(offset).agg(F.sum(units)).collect())
    history = np.zeros(-min(totals, default=0))
    history[list(totals)] = list(totals.values())
    last_day = max(totals, default=0)
    recent_units = sum(
        n * 2 ** ((day - last_day) / SHARE_HALF_LIFE) for day, n in totals.items()
    )
    daily_factors = forecast_daily_totals(history, horizon_days) / (recent_units or 1)

    return (
        training.groupBy(category)
        .agg(
            total(units * 2 ** ((offset - last_day) / SHARE_HALF_LIFE)).alias(
                "recent_units"
            )
        )
        .select("*", posexplode(lit(daily_factors.tolist())).alias("offset", "factor"))
        .join(daily_sales, [category, "offset"], "left")
        .select(
            category,
            date_add(lit(start), "offset").alias("day"),
            or_zero(units).alias("actual_units"),
            (col("recent_units") * col("factor")).alias("forecast_units"),
        )
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, *, start: date = FORECAST_START
) -> DataFrame:
    """Forecast daily units per category four weeks ahead, alongside actual sales.

    Trains only on days before ``start``. Returns one row per category and day, for stock planning.
    """
    shop = Marketplace.in_folder(spark, data_dir)
    return forecast_demand(shop.orders, shop.items, shop.products, start)
