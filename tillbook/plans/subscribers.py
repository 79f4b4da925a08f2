"""Build one marketing profile per subscriber from per-order customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, struct

from tillbook.functions.money import ratio
from tillbook.operators.frames import filter_non_null
from tillbook.operators.joins import lookup
from tillbook.plans.entities import buyer_orders, get_categorized_units, order_ratings
from tillbook.sources.marketplace import Marketplace
from tillbook.sources.stored import replace_table
from tillbook.workspace import output_folder, stage

ADDRESS_COLUMNS = ("customer_country", "customer_city", "customer_postal_code")


def current_addresses(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each subscriber's address from their latest purchase.

    All ``ADDRESS_COLUMNS`` come from the same row. Ties go to the smallest address, nulls last.
    """
    purchases = filter_non_null(orders, "customer_trx_id").groupBy("customer_trx_id")
    latest_purchases = purchases.agg(F.max("order_purchase_timestamp").alias("latest"))
    recency_key = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - latest")
    sort_columns = (recency_key, *map(F.col, ADDRESS_COLUMNS))
    nulls_last_key = struct(
        *(key for col in sort_columns for key in (col.isNull(), col))
    )
    return (
        lookup(
            filter_non_null(customers, "subscriber_id"),
            latest_purchases,
            "customer_trx_id",
        )
        .groupBy("subscriber_id")
        .agg(min_by(struct(*ADDRESS_COLUMNS), nulls_last_key).alias("address"))
        .select("subscriber_id", "address.*")
    )


def build_profiles(marketplace: Marketplace) -> DataFrame:
    """Build profiles with address, order count, last purchase, top category and mean score."""
    orders = stage(
        buyer_orders(marketplace.orders, marketplace.customers), "buyer_orders"
    )
    order_stats = (
        orders.join(order_ratings(marketplace.reviews), "order_id", "left")
        .groupBy("subscriber_id")
        .agg(
            count("*").alias("total_orders"),
            F.max("purchased_at").alias("last_purchased_at"),
            ratio(F.sum("score_sum"), F.sum("review_count")).alias("avg_review_score"),
        )
    )
    category = "product_category_name"
    favourite_categories = (
        get_categorized_units(marketplace.items, orders, marketplace.products)
        .groupBy("subscriber_id", category)
        .count()
        .groupBy("subscriber_id")
        .agg(
            min_by(category, struct(-F.col("count"), category)).alias(
                "favourite_category"
            )
        )
    )
    metric_columns = [
        "total_orders",
        "last_purchased_at",
        "favourite_category",
        "avg_review_score",
    ]
    return (
        current_addresses(marketplace.customers, marketplace.orders)
        .join(order_stats, "subscriber_id", "left")
        .join(favourite_categories, "subscriber_id", "left")
        .select("subscriber_id", *ADDRESS_COLUMNS, *metric_columns)
        .fillna({"total_orders": 0})
    )


def subscriber_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one marketing profile per subscriber, including those with no orders.

    The address comes from the latest purchase. The favourite category has the most units purchased.
    """
    profiles = build_profiles(Marketplace.in_folder(spark, data_dir))
    return replace_table(
        profiles, output_folder(spark, output_dir, "subscriber_profiles")
    )
