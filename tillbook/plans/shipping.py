"""Shipping reports: carrier handover delays and delivery times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillbook.functions.money import ratio, total
from tillbook.functions.times import days_between
from tillbook.operators.frames import filter_non_null
from tillbook.operators.joins import lookup, spread_join
from tillbook.plans.entities import get_customer_orders, order_ratings, get_order_times
from tillbook.sources.marketplace import Marketplace


def _get_handover_times(orders: DataFrame) -> DataFrame:
    return get_order_times(orders).select("order_id", "handed_over_at")


def compute_handover_delays(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the calendar days from shipping deadline to carrier handover for each item."""
    delay = days_between("shipping_limit_date", "handed_over_at")
    outcome = (
        when(delay > 0, "late")
        .when(delay == 0, "on_time")
        .when(delay < 0, "early")
        .otherwise("unknown")
    )
    return lookup(items, _get_handover_times(orders), "order_id").select(
        "order_id",
        "order_item_id",
        "seller_id",
        "shipping_limit_date",
        "handed_over_at",
        delay.alias("delay_days"),
        outcome.alias("outcome"),
    )


def build_seller_scorecard(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate late handovers and review scores per seller.

    Each seller-order pair counts once, regardless of item count, and uses the earliest shipping
    deadline among its items.
    """
    shipments = (
        filter_non_null(items, "seller_id", "order_id")
        .groupBy("seller_id", "order_id")
        .agg(F.min("shipping_limit_date").alias("deadline"))
    )
    order_outcomes = _get_handover_times(orders).join(
        order_ratings(reviews), "order_id", "full"
    )
    delay = days_between("deadline", "handed_over_at")
    return (
        spread_join(shipments, order_outcomes, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            count("*").alias("total_orders"),
            count(delay).alias("judged_orders"),
            count_if(delay > 0).alias("late_orders"),
            ratio(count_if(delay > 0), count(delay)).alias("late_share"),
            total("review_count").alias("review_count"),
            ratio(F.sum("score_sum"), F.sum("review_count")).alias("avg_review_score"),
        )
    )


def summarize_delivery_times(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of delivery days, and the late share, per country.

    Orders are pre-aggregated by duration in whole days, so each window partition holds only one
    row per distinct duration, even for the largest country.
    """
    delay = days_between("promised_at", "delivered_at")
    duration_counts = (
        get_customer_orders(orders, customers)
        .withColumn("days", days_between("purchased_at", "delivered_at"))
        .filter(col("days") >= 0)
        .groupBy("customer_country", "days")
        .agg(
            count("*").alias("orders"),
            count(delay).alias("promised"),
            count_if(delay > 0).alias("late"),
        )
    )
    country_window = Window.partitionBy("customer_country")
    cumulative_counts = duration_counts.withColumns(
        {
            "running": F.sum("orders").over(country_window.orderBy("days")),
            "overall": F.sum("orders").over(country_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            when(col("running") * 100 >= col("overall") * percent, col("days"))
        )

    return cumulative_counts.groupBy("customer_country").agg(
        F.sum("orders").alias("delivered_orders"),
        ratio(F.sum(col("days") * col("orders")), F.sum("orders")).alias("avg_days"),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
        ratio(F.sum("late"), F.sum("promised")).alias("late_share"),
    )


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the carrier handover delay for each order item.

    The delay is in calendar days from the seller's shipping deadline to the order's handover. The
    outcome is early, on_time, late or unknown.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return compute_handover_delays(marketplace.items, marketplace.orders)


def seller_service_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late handovers and order review scores, with one row per seller.

    The late share covers only orders with both a shipping deadline and a handover time.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return build_seller_scorecard(
        marketplace.items, marketplace.orders, marketplace.reviews
    )


def delivery_time_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery times and late deliveries per country.

    The mean, median and 90th percentile of calendar days from purchase to delivery help set
    realistic delivery estimates. Deliveries dated before their purchase are excluded.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return summarize_delivery_times(marketplace.orders, marketplace.customers)
