"""Row-level extracts of the typed and joined data behind the reports, for drill-down analysis.

Like the standard reports, extracts retain duplicates, so their totals reconcile. A row with several
identical join matches appears once, with the match count in a ``..._rows`` column. This avoids
quadratic fan-out when a join key is duplicated in both tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, count, desc_nulls_last

from tillbook.functions.money import item_revenue, or_zero, ratio
from tillbook.functions.scores import has_valid_score
from tillbook.functions.text import fill_unknown
from tillbook.functions.times import year_and_month
from tillbook.operators.frames import cast_decimals_to_double, filter_non_null
from tillbook.operators.joins import lookup, salted_join
from tillbook.operators.ordered import sort_skewed
from tillbook.plans.entities import (
    count_product_category_rows,
    count_customer_country_rows,
    count_order_rows,
    priced,
)
from tillbook.plans.revenue import REPORT_YEAR
from tillbook.sources.marketplace import Marketplace

_ITEM_ID_COLUMNS = ("order_id", "order_item_id", "product_id")


def item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's seller, product and price, reading only those columns."""
    items = Marketplace.in_folder(spark, data_dir).items
    return cast_decimals_to_double(items.select("seller_id", "product_id", "price"))


def item_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's revenue: price plus freight, or null if either is missing."""
    items = Marketplace.in_folder(spark, data_dir).items
    return cast_decimals_to_double(
        items.select(*_ITEM_ID_COLUMNS, item_revenue().alias("revenue"))
    )


def item_freight_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's free-shipping flag and its freight as a share of revenue."""
    return Marketplace.in_folder(spark, data_dir).items.select(
        *_ITEM_ID_COLUMNS,
        (col("freight_value") == 0).alias("free_shipping"),
        ratio("freight_value", item_revenue()).alias("freight_share"),
    )


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows with non-null purchase and delivery timestamps."""
    time_cols = ("order_purchase_timestamp", "order_delivered_customer_date")
    orders = Marketplace.in_folder(spark, data_dir).orders
    return filter_non_null(orders, *time_cols).select(
        "order_id", "order_status", *time_cols
    )


def orders_in_year(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the order rows with a purchase timestamp in ``year``."""
    orders = Marketplace.in_folder(spark, data_dir).orders_in(year)
    return orders.select("order_id", "order_status", "order_purchase_timestamp")


def purchase_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar year and month that each order row is reported under."""
    orders = Marketplace.in_folder(spark, data_dir).orders
    return orders.select("order_id", *year_and_month("order_purchase_timestamp"))


def order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all order rows by status (nulls first), then purchase time descending (nulls last)."""
    orders = Marketplace.in_folder(spark, data_dir).orders
    return sort_skewed(
        orders.select("order_status", "order_purchase_timestamp", "order_id"),
        asc_nulls_first("order_status"),
        desc_nulls_last("order_purchase_timestamp"),
        "order_id",
    )


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting category of each product row."""
    category = fill_unknown("product_category_name").alias("product_category_name")
    return Marketplace.in_folder(spark, data_dir).products.select(
        "product_id", category
    )


def order_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order rows to their customers' countries."""
    marketplace = Marketplace.in_folder(spark, data_dir)
    countries = count_customer_country_rows(marketplace.customers)
    return salted_join(marketplace.orders, countries, "customer_trx_id").select(
        "order_id", *countries.columns
    )


def items_in_year(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the items ordered in ``year``, with their purchase timestamp in that year."""
    marketplace = Marketplace.in_folder(spark, data_dir)
    sales = salted_join(
        priced(marketplace.items),
        count_order_rows(marketplace.orders_in(year)),
        "order_id",
    )
    return cast_decimals_to_double(
        sales.select(*_ITEM_ID_COLUMNS, "revenue", "purchased_at", "order_rows")
    )


def item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join items to each of their product's categories, keeping unknown products."""
    marketplace = Marketplace.in_folder(spark, data_dir)
    return lookup(
        marketplace.items,
        count_product_category_rows(marketplace.products),
        "product_id",
    ).select(
        *_ITEM_ID_COLUMNS,
        fill_unknown("product_category_name").alias("product_category_name"),
        or_zero("product_rows").alias("product_rows"),
    )


def item_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join items to each valid review score for their order, keeping unmatched items."""
    marketplace = Marketplace.in_folder(spark, data_dir)
    score_counts = (
        marketplace.reviews.filter(has_valid_score())
        .groupBy("order_id", "review_score")
        .agg(count("*").alias("review_rows"))
    )
    return lookup(marketplace.items, score_counts, "order_id").select(
        *_ITEM_ID_COLUMNS, "review_score", or_zero("review_rows").alias("review_rows")
    )
