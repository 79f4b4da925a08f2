"""Order reports: counts by country, month and status, totals, fulfillment funnel and backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    max_by,
    posexplode,
    struct,
    when,
)

from tillbook.functions.money import item_revenue, or_zero
from tillbook.functions.times import day_of, seconds_between, year_and_month
from tillbook.operators.calendars import fill_missing_periods
from tillbook.operators.frames import cast_decimals_to_double, filter_non_null
from tillbook.operators.joins import salted_join
from tillbook.plans.entities import (
    COUNTRY,
    count_customer_country_rows,
    order_ratings,
    get_order_times,
)
from tillbook.sources.delimited import publish_report
from tillbook.sources.marketplace import Marketplace

CANCELED_STATUSES = ("canceled", "unavailable")


def count_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count distinct orders per customer country, sorted by count descending.

    Orders with no matching customer are dropped. An order matching two countries counts in both.
    """
    # Deduplicate first, since the join fans out for customers with multiple countries.
    distinct_orders = orders.select("order_id", "customer_trx_id").distinct()
    return (
        salted_join(
            distinct_orders,
            count_customer_country_rows(customers),
            "customer_trx_id",
            source=orders,
        )
        .groupBy(*COUNTRY)
        .agg(count_distinct("order_id").alias("total_orders"))
        .orderBy(desc("total_orders"), *COUNTRY)
    )


def count_by_month(orders: DataFrame) -> DataFrame:
    """Count distinct orders per purchase month, sorted by year ascending, then month descending."""
    return (
        filter_non_null(orders, "order_purchase_timestamp")
        .groupBy(*year_and_month("order_purchase_timestamp"))
        .agg(count_distinct("order_id").alias("total_orders"))
        .orderBy("year", desc("month"))
    )


def summarize_orders(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each order's basket size, value and latest valid review score.

    Items and reviews are aggregated to one row per order before joining, to avoid fan-out. Ties
    on the review answer timestamp resolve to the lowest score.
    """
    basket_aggs = {
        "total_items": count("*"),
        "total_products": count_distinct("product_id"),
        "total_sellers": count_distinct("seller_id"),
        "order_value": F.sum(item_revenue()),
    }
    baskets = items.groupBy("order_id").agg(
        *(expr.alias(name) for name, expr in basket_aggs.items())
    )
    recency = struct("review_answer_timestamp", -col("review_score"))
    ratings = order_ratings(
        reviews, max_by("review_score", recency).alias("latest_score")
    )
    return (
        get_order_times(orders)
        .join(baskets, "order_id", "left")
        .join(ratings, "order_id", "left")
        .select(
            "order_id",
            "purchased_at",
            *(or_zero(name).alias(name) for name in (*basket_aggs, "review_count")),
            "latest_score",
        )
    )


def compute_order_funnel(orders: DataFrame) -> DataFrame:
    """Compute the order count and mean duration in hours of each funnel step, by purchase month.

    Steps with out-of-order timestamps are included in the counts but excluded from the means.
    """

    def mean_hours(start: str, end: str) -> Column:
        seconds = seconds_between(col(start), col(end))
        return avg(when(seconds >= 0, seconds)) / 3600

    return (
        filter_non_null(get_order_times(orders), "purchased_at")
        .groupBy(*year_and_month("purchased_at"))
        .agg(
            count("*").alias("total_orders"),
            count("approved_at").alias("approved_orders"),
            count("handed_over_at").alias("shipped_orders"),
            count("delivered_at").alias("delivered_orders"),
            mean_hours("purchased_at", "approved_at").alias("avg_hours_to_approve"),
            mean_hours("approved_at", "handed_over_at").alias("avg_hours_to_ship"),
            mean_hours("handed_over_at", "delivered_at").alias("avg_hours_to_deliver"),
        )
    )


def track_backlog(orders: DataFrame) -> DataFrame:
    """Count opened, closed and open orders per day, excluding canceled and unavailable orders."""
    is_canceled = count_if(col("order_status").isin(*CANCELED_STATUSES)) > 0
    non_canceled = filter_non_null(
        get_order_times(orders, is_canceled.alias("called_off")), "purchased_at"
    ).filter(~col("called_off"))
    open_date = day_of("purchased_at")
    delivery_date = day_of("delivered_at")
    close_date = when(delivery_date < open_date, open_date).otherwise(delivery_date)
    events = non_canceled.select(
        posexplode(array(open_date, close_date)).alias("is_closing", "day")
    )
    daily = (
        filter_non_null(events, "day")
        .groupBy("day")
        .agg(
            F.sum(1 - col("is_closing")).alias("opened_orders"),
            F.sum("is_closing").alias("closed_orders"),
        )
    )
    # The unpartitioned window is safe: it has one row per calendar day, regardless of order volume.
    backlog = F.sum(col("opened_orders") - col("closed_orders")).over(
        Window.orderBy("day")
    )
    return fill_missing_periods(daily, "day", "1 day").withColumn(
        "open_orders", backlog
    )


def orders_by_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the number of distinct orders per customer country.

    Shows where demand comes from, with one row per distinct spelling of a country and its code,
    sorted by order count descending.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return publish_report(
        count_by_country(marketplace.orders, marketplace.customers),
        "orders_by_country",
        output_dir,
    )


def orders_by_year_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the number of distinct orders per purchase month.

    Orders with a null purchase timestamp are excluded, and months without orders are omitted.
    """
    report = count_by_month(Marketplace.in_folder(spark, data_dir).orders)
    return publish_report(report, "orders_by_year_month", output_dir)


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per status, without normalizing status values."""
    orders = Marketplace.in_folder(spark, data_dir).orders
    return orders.groupBy("order_status").agg(count("*").alias("order_rows"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order's basket size, value and latest valid review score.

    Returns one row per order id, including orders without items or reviews, as a base table for
    order-level analysis.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return cast_decimals_to_double(
        summarize_orders(marketplace.orders, marketplace.items, marketplace.reviews)
    )


def order_funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly order funnel across approval, shipment and delivery.

    Counts and mean hours per step identify bottlenecks by month and step.
    """
    return compute_order_funnel(Marketplace.in_folder(spark, data_dir).orders)


def open_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily backlog of undelivered orders.

    An order is open from purchase until delivery; canceled and unavailable orders are excluded.
    Returns one row per calendar day, with no gaps.
    """
    return track_backlog(Marketplace.in_folder(spark, data_dir).orders)
