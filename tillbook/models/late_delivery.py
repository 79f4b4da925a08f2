"""Purchase-time prediction of the risk that an order will arrive after its promised date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, count, isnotnull, weekofyear, when

from tillbook.functions.money import or_zero
from tillbook.functions.times import days_between, start_of_day
from tillbook.models.learning import (
    CUT_OFF,
    build_feature_array,
    log_size,
    predict_probability,
)
from tillbook.operators.frames import filter_non_null
from tillbook.operators.joins import spread_join
from tillbook.plans.entities import get_customer_orders
from tillbook.sources.marketplace import Marketplace
from tillbook.workspace import stage

# Pseudo-count that shrinks the target encoding of keys with few orders towards the global mean.
PRIOR_ORDERS = 5
# Delays beyond roughly this many days are log-scaled, so a mistyped date cannot skew an encoding.
TYPICAL_DELAY_LIMIT_DAYS = 20


def build_delivery_dataset(
    orders: DataFrame, customers: DataFrame, cut_off: date
) -> DataFrame:
    """Return delivered orders for training and scoring; only training rows have a ``known_slip``.

    Only orders both purchased and delivered before ``cut_off`` may be used for training.
    """
    cut_off_ts = start_of_day(cut_off)
    delay = days_between("promised_at", "delivered_at")
    is_training = (col("purchased_at") < cut_off_ts) & (
        col("delivered_at") < cut_off_ts
    )
    damped_delay = TYPICAL_DELAY_LIMIT_DAYS * asinh(delay / TYPICAL_DELAY_LIMIT_DAYS)
    return (
        filter_non_null(
            get_customer_orders(orders, customers),
            "purchased_at",
            "delivered_at",
            "promised_at",
        )
        .filter(is_training | (col("purchased_at") >= cut_off_ts))
        .select(
            "order_id",
            "customer_country",
            weekofyear("purchased_at").alias("week"),
            days_between("purchased_at", "promised_at").alias("promised_days"),
            (delay > 0).alias("is_late"),
            when(is_training, damped_delay).alias("known_slip"),
        )
    )


def with_target_encoding(
    df: DataFrame, keys: Sequence[str], mean_delay: float
) -> DataFrame:
    """Add ``<key>_record``: the smoothed mean excess delay of the other orders with that key.

    Mean delay is far less noisy than a late rate. Training orders use leave-one-out encoding to
    prevent target leakage.
    """
    excess = col("known_slip") - mean_delay
    smoothed_count = col("orders") - excess.isNotNull().cast("int") + PRIOR_ORDERS
    encoding = or_zero((col("excess") - or_zero(excess)) / smoothed_count)
    encoded = df
    for key in keys:
        sums = df.groupBy(key).agg(
            F.sum(excess).alias("excess"), count(excess).alias("orders")
        )
        encoded = spread_join(encoded, sums, key, "left").select(
            *encoded.columns, encoding.alias(f"{key}_record")
        )
    return encoded


def predict_late_deliveries(
    orders: DataFrame, customers: DataFrame, items: DataFrame, cut_off: date = CUT_OFF
) -> DataFrame:
    """Return ``is_late`` and ``late_probability`` for delivered orders placed from ``cut_off`` on.

    The features are the promised lead time, the seller count, and target encodings of the order's
    country, week of year and sellers (both the slowest and their mean).
    """
    deliveries = stage(build_delivery_dataset(orders, customers, cut_off), "deliveries")
    mean_delay = deliveries.agg(or_zero(avg("known_slip"))).first()[0]

    sellers = (
        filter_non_null(items, "seller_id").select("order_id", "seller_id").distinct()
    )
    delays = deliveries.select("order_id", "known_slip")
    shipments = stage(spread_join(sellers, delays, "order_id"), "shipments")
    seller_features = (
        with_target_encoding(shipments, ["seller_id"], mean_delay)
        .groupBy("order_id")
        .agg(
            F.max("seller_id_record").alias("slowest_seller"),
            avg("seller_id_record").alias("mean_seller"),
            count("*").alias("sellers"),
        )
    )

    enriched = with_target_encoding(
        deliveries, ["customer_country", "week"], mean_delay
    ).join(seller_features, "order_id", "left")
    encodings = [
        "customer_country_record",
        "week_record",
        "slowest_seller",
        "mean_seller",
    ]
    features = build_feature_array(
        [*map(or_zero, encodings), log_size("sellers"), log_size("promised_days")]
    )
    examples = stage(
        enriched.select("order_id", "is_late", "known_slip", features), "examples"
    )
    is_training = isnotnull("known_slip")
    return predict_probability(
        examples.filter(is_training),
        examples.filter(~is_training),
        "is_late",
        "late_probability",
    ).select("order_id", "is_late", "late_probability")


def late_delivery_model(
    spark: SparkSession, data_dir: str, *, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict at purchase time which orders will reach the customer after the promised date.

    Trains on orders delivered before ``cut_off`` and scores the delivered orders placed on or after
    it, alongside the actual outcome.
    """
    shop = Marketplace.in_folder(spark, data_dir)
    return predict_late_deliveries(shop.orders, shop.customers, shop.items, cut_off)
