"""Seller totals, rankings and trends. Sellers are identified by ``seller_id`` in order items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, struct, unix_date

from tillbook.functions.money import MONEY_PLACES, ratio, rounded_mean, total
from tillbook.functions.times import day_of, month_of, year_and_month
from tillbook.operators.calendars import previous_month_value
from tillbook.operators.frames import cast_decimals_to_double, filter_non_null
from tillbook.operators.joins import salted_join
from tillbook.operators.ordered import dense_rank
from tillbook.plans.entities import get_dated_orders, priced, with_category
from tillbook.sources.delimited import publish_report
from tillbook.sources.marketplace import Marketplace


def sum_by_seller(items: DataFrame) -> DataFrame:
    """Aggregate exact ``revenue``, distinct ``orders``, ``units`` and ``priced_units`` per seller.

    The distinct count makes Spark shuffle by seller and order, reducing skew from large sellers.
    """
    per_seller = priced(items).groupBy("seller_id")
    return per_seller.agg(
        F.sum("revenue").alias("revenue"),
        count_distinct("order_id").alias("orders"),
        count("*").alias("units"),
        count("revenue").alias("priced_units"),
    )


def round_totals(seller_aggregates: DataFrame) -> DataFrame:
    """Round seller revenue to the cent for reporting and add the mean revenue per priced unit."""
    avg_revenue = rounded_mean(col("revenue"), col("priced_units"), MONEY_PLACES)
    return seller_aggregates.select(
        "seller_id",
        F.round("revenue", MONEY_PLACES).alias("total_revenue"),
        col("orders").alias("total_orders"),
        col("units").alias("total_items_sold"),
        avg_revenue.alias("avg_revenue_per_item"),
    )


def rank_sellers(seller_aggregates: DataFrame) -> DataFrame:
    """Dense-rank sellers by rounded revenue, then order count. Ties on both share a rank."""
    totals = round_totals(seller_aggregates)
    ranked = dense_rank(
        totals, highest=["total_revenue", "total_orders"], key="seller_id"
    )
    return ranked.select("rank", *totals.columns)


def _sum_sales_by_period(
    period: Column, orders: DataFrame, items: DataFrame
) -> DataFrame:
    return (
        salted_join(
            filter_non_null(priced(items), "seller_id"),
            get_dated_orders(orders),
            "order_id",
        )
        .groupBy("seller_id", period)
        .agg(
            total("revenue").alias("total_revenue"),
            count_distinct("order_id").alias("total_orders"),
        )
    )


def rank_sellers_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rank sellers within each month and add their rank in the previous calendar month."""
    ranked = dense_rank(
        _sum_sales_by_period(
            month_of("purchased_at").alias("month_start"), orders, items
        ),
        highest=["total_revenue", "total_orders"],
        key="seller_id",
        within=["month_start"],
    )
    return ranked.select(
        *year_and_month("month_start"),
        "seller_id",
        "total_revenue",
        "total_orders",
        "rank",
        previous_month_value("rank", per="seller_id").alias("previous_rank"),
    )


def compute_rolling_revenue(
    orders: DataFrame, items: DataFrame, days: int = 30
) -> DataFrame:
    """Compute revenue and distinct orders over the trailing ``days`` per seller and sales date.

    An order has a single date, so daily distinct counts are additive and the window needs only one
    row per seller and calendar day.
    """
    daily_sales = _sum_sales_by_period(
        day_of("purchased_at").alias("day"), orders, items
    )
    window = (
        Window.partitionBy("seller_id")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return daily_sales.select(
        "seller_id",
        "day",
        col("total_revenue").alias("day_revenue"),
        F.sum("total_revenue").over(window).alias(f"revenue_{days}d"),
        F.sum("total_orders").over(window).alias(f"orders_{days}d"),
    )


def measure_concentration(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the seller count, top seller's revenue share and Herfindahl index per category.

    Only sellers with positive revenue are included. The index is the sum of squared revenue
    shares: 1 for a single seller, near 0 for many small ones.
    """
    revenue = col("revenue")
    category_revenue = F.sum(revenue)
    return (
        with_category(filter_non_null(priced(items), "seller_id"), products)
        .groupBy("product_category_name", "seller_id")
        .agg(F.sum(revenue).alias("revenue"))
        .filter(revenue > 0)
        .groupBy("product_category_name")
        .agg(
            count("*").alias("total_sellers"),
            category_revenue.alias("total_revenue"),
            min_by("seller_id", struct(-revenue, "seller_id")).alias("top_seller_id"),
            ratio(F.max(revenue), category_revenue).alias("top_seller_share"),
            ratio(F.sum(F.pow(revenue, 2)), F.pow(category_revenue, 2)).alias(
                "herfindahl_index"
            ),
        )
    )


def seller_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every seller's revenue, orders, units and mean revenue per unit."""
    return cast_decimals_to_double(
        round_totals(sum_by_seller(Marketplace.in_folder(spark, data_dir).items))
    )


def seller_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return all sellers ranked by revenue, then by order count.

    Revenue includes freight and covers all years. Ranks are dense: ties share a rank and there are
    no gaps. Items with a null ``seller_id`` are ranked as one seller.
    """
    report = rank_sellers(sum_by_seller(Marketplace.in_folder(spark, data_dir).items))
    return publish_report(report, "seller_ranking", output_dir)


def seller_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products sold by each seller, ignoring null product IDs."""
    items = Marketplace.in_folder(spark, data_dir).items
    return items.groupBy("seller_id").agg(
        count_distinct("product_id").alias("total_products")
    )


def seller_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's monthly rank alongside their rank in the previous month.

    Ranks by revenue, then order count. The previous rank is null after a month without sales.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return cast_decimals_to_double(
        rank_sellers_by_month(marketplace.orders, marketplace.items)
    )


def seller_rolling_revenue(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Report each seller's daily revenue with rolling revenue and order counts.

    Returns one row per seller and day with sales. The window covers ``days`` calendar days up to
    and including that day, which smooths out weekly seasonality.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return cast_decimals_to_double(
        compute_rolling_revenue(marketplace.orders, marketplace.items, days)
    )


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated each category's revenue is among its sellers.

    A high top-seller share or Herfindahl index indicates heavy dependence on a single seller.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return cast_decimals_to_double(
        measure_concentration(marketplace.items, marketplace.products)
    )
