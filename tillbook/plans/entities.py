"""Deduplicated order, product and buyer tables, built from sources that may have duplicate ids.

Duplicates are resolved consistently by taking the earliest timestamp and the minimum attribute
value, so joins to these tables never fan out. Spark prunes unselected aggregates, so each job
computes only the columns it uses.

The standard reports count duplicates instead. They join to the ``count_..._rows`` results, which
collapse duplicates into one row with a count to use as a weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct

from tillbook.functions.money import item_revenue, or_zero, total
from tillbook.functions.scores import has_valid_score
from tillbook.functions.text import UNKNOWN, fill_unknown
from tillbook.operators.frames import filter_non_null
from tillbook.operators.joins import lookup, salted_join

ORDER_TIMES = {
    "purchased_at": "order_purchase_timestamp",
    "approved_at": "order_approved_at",
    "handed_over_at": "order_delivered_carrier_date",
    "delivered_at": "order_delivered_customer_date",
    "promised_at": "order_estimated_delivery_date",
}
COUNTRY = ("customer_country", "customer_country_code")
_CUSTOMER_DETAILS = ("subscriber_id", "customer_country", "age", "gender")


def get_order_times(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per order with the five ``ORDER_TIMES`` timestamps and any ``extra_aggs``."""
    time_aggs = (
        expr(f"min({column}) AS {name}") for name, column in ORDER_TIMES.items()
    )
    return (
        filter_non_null(orders, "order_id")
        .groupBy("order_id")
        .agg(*time_aggs, *extra_aggs)
    )


def get_dated_orders(orders: DataFrame) -> DataFrame:
    """Return ``order_id`` and ``purchased_at`` for orders with a purchase timestamp."""
    return filter_non_null(
        get_order_times(orders).select("order_id", "purchased_at"), "purchased_at"
    )


def get_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each order's timestamps with its customer's subscriber id, country, age and gender."""
    min_aggs = [expr(f"min({name}) AS {name}") for name in _CUSTOMER_DETAILS]
    details = (
        filter_non_null(customers, "customer_trx_id")
        .groupBy("customer_trx_id")
        .agg(*min_aggs)
    )
    return get_order_times(
        lookup(orders, details, "customer_trx_id"), *min_aggs
    ).withColumn("customer_country", fill_unknown("customer_country"))


def buyer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``order_id``, ``subscriber_id`` and ``purchased_at`` where all three are non-null."""
    valid_orders = filter_non_null(
        get_customer_orders(orders, customers), "subscriber_id", "purchased_at"
    )
    return valid_orders.select("order_id", "subscriber_id", "purchased_at")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each order's latest update by ``changed_at``, then by highest ``update_id``."""
    payload = struct(*updates.drop("order_id").columns)
    latest = max_by(payload, struct("changed_at", "update_id")).alias("latest")
    per_order = filter_non_null(updates, "order_id").groupBy("order_id")
    return per_order.agg(latest).select("order_id", "latest.*")


def priced(items: DataFrame) -> DataFrame:
    """Add ``revenue`` to each item. Apply before a join to shuffle one amount instead of two."""
    return items.withColumn("revenue", item_revenue())


def order_revenue(items: DataFrame) -> DataFrame:
    """Return ``order_id`` and total ``revenue`` for every order that has items."""
    per_order = filter_non_null(items, "order_id").groupBy("order_id")
    return per_order.agg(total(item_revenue()).alias("revenue"))


def with_revenue(unique_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``revenue`` to deduplicated orders, defaulting to 0 for orders without priced items."""
    joined = unique_orders.join(order_revenue(items), "order_id", "left")
    return joined.withColumn("revenue", or_zero("revenue"))


def order_ratings(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate valid reviews per order into ``review_count``, ``score_sum`` and ``extra_aggs``."""
    return (
        filter_non_null(reviews.filter(has_valid_score()), "order_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("review_count"),
            F.sum("review_score").alias("score_sum"),
            *extra_aggs,
        )
    )


def buyers(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Return each buyer's order count, revenue, and first and last purchase timestamps."""
    return (
        with_revenue(buyer_orders(orders, customers), items)
        .groupBy("subscriber_id")
        .agg(
            count("*").alias("total_orders"),
            F.sum("revenue").alias("total_revenue"),
            F.min("purchased_at").alias("first_purchase"),
            F.max("purchased_at").alias("last_purchase"),
        )
    )


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Return one row per product with its category and maximum weight and volume."""
    volume = (
        col("product_length_cm") * col("product_height_cm") * col("product_width_cm")
    )
    return (
        filter_non_null(products, "product_id")
        .groupBy("product_id")
        .agg(
            fill_unknown(F.min("product_category_name")).alias("product_category_name"),
            (F.max("product_weight_gr") / 1000).alias("weight_kg"),
            F.max(volume).alias("volume_cm3"),
        )
    )


def with_category(
    items: DataFrame, products: DataFrame, *, source: DataFrame | None = None
) -> DataFrame:
    """Add ``product_category_name`` to item rows; those of unknown products are kept."""
    joined = lookup(items, _categories(products), "product_id", source=source)
    return joined.fillna({"product_category_name": UNKNOWN})


def categorize_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add categories like :func:`with_category`, for unskewed tables with few rows per product."""
    joined = totals.join(_categories(products), "product_id", "left")
    return joined.fillna({"product_category_name": UNKNOWN})


def get_categorized_units(
    items: DataFrame, unique_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Join items to deduplicated orders and add each item's product category."""
    return with_category(
        salted_join(items, unique_orders, "order_id"), products, source=items
    )


def count_order_rows(orders: DataFrame) -> DataFrame:
    """Return each order's earliest purchase timestamp and its row count as ``order_rows``."""
    purchased_at = F.min("order_purchase_timestamp").alias("purchased_at")
    grouped = filter_non_null(orders, "order_id").groupBy("order_id")
    return grouped.agg(purchased_at, count("*").alias("order_rows"))


def count_product_category_rows(products: DataFrame) -> DataFrame:
    """Count rows per product and category as ``product_rows``."""
    grouped = filter_non_null(products, "product_id").groupBy(
        "product_id", "product_category_name"
    )
    return grouped.agg(count("*").alias("product_rows"))


def count_customer_country_rows(customers: DataFrame) -> DataFrame:
    """Count rows per customer id and country as ``customer_rows``."""
    grouped = filter_non_null(customers, "customer_trx_id").groupBy(
        "customer_trx_id", *COUNTRY
    )
    return grouped.agg(count("*").alias("customer_rows"))


def _categories(products: DataFrame) -> DataFrame:
    return deduplicate_products(products).select("product_id", "product_category_name")
