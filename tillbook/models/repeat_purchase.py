"""Predict the probability that an existing buyer makes a repeat purchase."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, datediff, explode, lit, when

from tillbook.functions.times import day_of
from tillbook.models.learning import (
    CUT_OFF,
    build_feature_array,
    log_size,
    predict_probability,
)
from tillbook.plans.entities import buyer_orders, with_revenue
from tillbook.sources.marketplace import Marketplace
from tillbook.workspace import stage


def build_buyer_features(
    purchases: DataFrame, dates: list[date], horizon_days: int
) -> DataFrame:
    """Build purchase history features and a ``bought_again`` label per buyer and ``as_of`` date."""
    age_days = datediff("as_of", day_of("purchased_at"))
    is_past = age_days > 0
    features = [
        count_if(is_past),
        count_if(age_days.between(1, 90)),
        count_if(age_days.between(1, 365)),
        F.min(when(is_past, age_days)),
        F.max(when(is_past, age_days)),
        avg(when(is_past, col("revenue"))),
    ]
    recency_years = F.min(when(is_past, age_days)) / 365
    return (
        purchases.withColumn("as_of", explode(lit(dates)))
        .groupBy("subscriber_id", "as_of")
        .agg(
            count_if(is_past).alias("prior_orders"),
            (count_if(age_days.between(1 - horizon_days, 0)) > 0).alias("bought_again"),
            build_feature_array([*map(log_size, [*features, recency_years])]),
        )
        .filter(col("prior_orders") > 0)
    )


def predict_repeat_purchases(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    cut_off: date = CUT_OFF,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each buyer's ``repeat_probability`` for the ``horizon_days`` starting at ``cut_off``.

    The model is trained on a buyer snapshot from one horizon earlier, so all training labels are
    known by the cutoff.
    """
    train_date = cut_off - timedelta(days=horizon_days)
    purchases = with_revenue(buyer_orders(orders, customers), items)
    features = stage(
        build_buyer_features(purchases, [train_date, cut_off], horizon_days), "buyers"
    )
    train_df, test_df = (
        features.filter(col("as_of") == day) for day in (train_date, cut_off)
    )
    return predict_probability(
        train_df, test_df, "bought_again", "repeat_probability"
    ).select("subscriber_id", "prior_orders", "bought_again", "repeat_probability")


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, *, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict which existing buyers will order again within 90 days.

    Returns one row per buyer with an order before ``cut_off``, including the actual outcome.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return predict_repeat_purchases(
        marketplace.orders, marketplace.customers, marketplace.items, cut_off
    )
