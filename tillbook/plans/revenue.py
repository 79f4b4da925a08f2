"""Revenue reports. Revenue includes freight and covers orders of every status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    lag,
    lit,
    row_number,
    when,
)

from tillbook.functions.money import MONEY_PLACES, ratio, multiply_amount, total
from tillbook.functions.text import UNKNOWN, fill_unknown
from tillbook.functions.times import month_of, year_and_month
from tillbook.operators.calendars import fill_missing_periods
from tillbook.operators.frames import cast_decimals_to_double, filter_non_null
from tillbook.operators.joins import lookup, salted_join
from tillbook.plans.entities import (
    count_product_category_rows,
    get_customer_orders,
    get_dated_orders,
    count_order_rows,
    order_revenue,
    priced,
    with_category,
    with_revenue,
)
from tillbook.sources.delimited import publish_report
from tillbook.sources.marketplace import Marketplace

REPORT_YEAR = 2024


def category_sales(
    items: DataFrame,
    orders: DataFrame,
    categories: DataFrame,
    unknown_label: str = UNKNOWN,
) -> DataFrame:
    """Aggregate ``revenue`` and ``units`` per category and order, weighted by source row counts.

    An item counts once per pair of matching order and product rows. Weighting by the row counts
    in ``orders`` and ``categories`` gives the same totals as plain joins without the fan-out.
    Items are aggregated by order and product first, since a product can join to several categories.
    """
    weight = col("order_rows") * coalesce("product_rows", lit(1))
    order_product_sales = (
        salted_join(priced(items), orders, "order_id")
        .groupBy("order_id", "product_id", "order_rows")
        .agg(
            F.sum("revenue").alias("revenue"),
            count("*").alias("units"),
            F.min("purchased_at").alias("purchased_at"),
        )
    )
    return (
        lookup(order_product_sales, categories, "product_id", source=items)
        .withColumn(
            "product_category_name",
            fill_unknown("product_category_name", unknown_label),
        )
        .groupBy("product_category_name", "order_id")
        .agg(
            F.sum(multiply_amount(col("revenue"), weight)).alias("revenue"),
            F.sum(col("units") * weight).alias("units"),
            F.min("purchased_at").alias("purchased_at"),
        )
    )


def rank_categories(totals: DataFrame) -> DataFrame:
    """Round category revenue to the cent and sort by it in descending order."""
    rounded = totals.withColumn("total_revenue", F.round("total_revenue", MONEY_PLACES))
    return rounded.orderBy(desc("total_revenue"), "product_category_name")


def sum_by_category(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    unknown_label: str = UNKNOWN,
) -> DataFrame:
    """Aggregate revenue, units and distinct orders per category for the given ``orders``.

    An order with items in two categories counts in both.
    """
    sales = category_sales(
        items,
        count_order_rows(orders),
        count_product_category_rows(products),
        unknown_label,
    )
    return rank_categories(
        sales.groupBy("product_category_name").agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("units").alias("total_items_sold"),
            count("*").alias("total_orders"),
        )
    )


def sum_by_month(dated_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate order count and revenue per ``month_start``. Expects one row per dated order."""
    return (
        with_revenue(dated_orders, items)
        .groupBy(month_of("purchased_at").alias("month_start"))
        .agg(count("*").alias("total_orders"), F.sum("revenue").alias("total_revenue"))
    )


def measure_growth(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute monthly revenue, growth and year-to-date totals, including months with no orders."""
    months = fill_missing_periods(
        sum_by_month(get_dated_orders(orders), items), "month_start", "1 month"
    )
    # An unpartitioned window is safe here: there is one row per month regardless of order volume.
    month_window = Window.orderBy("month_start")

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = lag("total_revenue", lag_months).over(month_window)
        return ratio(col("total_revenue") - prior_revenue, prior_revenue)

    ytd_window = month_window.partitionBy(F.year("month_start"))
    return months.select(
        *year_and_month("month_start"),
        "total_orders",
        "total_revenue",
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
        F.sum("total_revenue").over(ytd_window).alias("year_to_date_revenue"),
    )


def build_cube(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of revenue, units and exact distinct orders by year, country and category.

    A null dimension marks a subtotal. An order has one year and one country, so order counts are
    additive across both. It can span several categories, so all-category subtotals count it only
    under its first one. The cube's eight-fold expansion therefore applies to pre-aggregated rows
    instead of items.
    """
    dimensions = ["year", "customer_country", "product_category_name"]
    order_dims = filter_non_null(
        get_customer_orders(orders, customers), "purchased_at"
    ).select("order_id", F.year("purchased_at").alias("year"), "customer_country")
    # Pre-aggregate to one row per order and category to limit skew from large orders.
    order_category_sales = (
        with_category(priced(items), products)
        .groupBy("order_id", "product_category_name")
        .agg(F.sum("revenue").alias("revenue"), count("*").alias("units"))
    )
    category_row_number = row_number().over(
        Window.partitionBy("order_id").orderBy("product_category_name")
    )
    base_aggregates = (
        order_category_sales.join(order_dims, "order_id")
        .withColumn("is_first", category_row_number == 1)
        .groupBy(*dimensions)
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            count("*").alias("orders"),
            count_if("is_first").alias("first_orders"),
        )
    )
    is_category_rollup = grouping("product_category_name") == 1
    distinct_orders = when(is_category_rollup, F.sum("first_orders")).otherwise(
        F.sum("orders")
    )
    return base_aggregates.cube(*dimensions).agg(
        total("revenue").alias("total_revenue"),
        F.sum("units").alias("total_items_sold"),
        distinct_orders.alias("total_orders"),
    )


def revenue_by_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Write and return one year's revenue, units and orders per product category.

    Revenue is rounded to the cent and sorted in descending order. Unmatched or uncategorized
    products are grouped under ``Unknown``. Source rows are not deduplicated;
    ``revenue_reconciliation`` shows the effect of duplicates.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    report = sum_by_category(
        marketplace.orders_in(year), marketplace.items, marketplace.products
    )
    return publish_report(report, "revenue_by_category", output_dir)


def revenue_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue of each order that has items."""
    return cast_decimals_to_double(
        order_revenue(Marketplace.in_folder(spark, data_dir).items)
    )


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue with month-over-month and year-over-year growth.

    Returns one row per month from the first order to the last, with year-to-date revenue.
    Growth is null when there is no prior-period revenue to compare against.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return cast_decimals_to_double(
        measure_growth(marketplace.orders, marketplace.items)
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by year, country and category, including all subtotals.

    A null year, country or category marks a total across that dimension, so a dashboard can look
    up any slice. Distinct order counts are exact at every level.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return cast_decimals_to_double(
        build_cube(
            marketplace.orders,
            marketplace.customers,
            marketplace.items,
            marketplace.products,
        )
    )
