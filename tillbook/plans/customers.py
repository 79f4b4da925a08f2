"""Customer segmentation, RFM, retention and demographics. Buyers are keyed by ``subscriber_id``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    months_between,
    unix_date,
    when,
)

from tillbook.functions.money import TOTAL_TYPE, ratio, total
from tillbook.functions.times import day_of, days_between, month_of, year_and_month
from tillbook.operators.frames import cast_decimals_to_double, filter_non_null
from tillbook.operators.ordered import running_total
from tillbook.plans.entities import (
    buyer_orders,
    buyers,
    get_customer_orders,
    with_revenue,
)
from tillbook.sources.marketplace import Marketplace
from tillbook.workspace import materialize

PLAUSIBLE_AGE_RANGE = (1, 120)
AGE_BAND_YEARS = 10


def with_purchase_metrics(buyer_totals: DataFrame) -> DataFrame:
    """Add average order value and average days between orders (null for one-time buyers)."""
    avg_gap = ratio(
        days_between("first_purchase", "last_purchase"), col("total_orders") - 1
    )
    return buyer_totals.withColumns(
        {
            "avg_order_value": ratio("total_revenue", "total_orders"),
            "avg_days_between_orders": avg_gap,
        }
    )


def segment_buyers(
    buyer_totals: DataFrame, frequent_days: int = 60, high_value: float = 150
) -> DataFrame:
    """Segment buyers by purchase frequency and flag those with a high average order value."""
    segment = (
        when(col("total_orders") == 1, "one_time")
        .when(col("avg_days_between_orders") <= frequent_days, "frequent")
        .otherwise("occasional")
    )
    # Compare as decimals so rounding cannot exclude an average exactly at the threshold.
    is_high_value = col("total_revenue") >= col("total_orders") * lit(
        Decimal(str(high_value))
    )
    return with_purchase_metrics(buyer_totals).select(
        "subscriber_id",
        "total_orders",
        "avg_order_value",
        "avg_days_between_orders",
        segment.alias("segment"),
        is_high_value.alias("high_value"),
    )


def compute_rfm_scores(buyer_totals: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score recency, frequency and spend by the exact fraction of buyers ranked strictly lower.

    Scoring needs only each bucket's upper bound. These few cut points are computed from value
    counts and applied as literals, which avoids sorting or joining the buyers.
    """
    measures = {
        "recency": unix_date(day_of("last_purchase")),
        "frequency": col("total_orders"),
        "monetary": col("total_revenue"),
    }
    rfm_values = materialize(
        buyer_totals.select(
            "subscriber_id", *(expr.alias(name) for name, expr in measures.items())
        )
    )
    value_counts = (
        rfm_values.select(*(col(name).cast(TOTAL_TYPE) for name in measures))
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    bucket = F.expr(f"1 + {num_buckets} * (running - count) DIV overall").cast("int")
    cut_points = (
        running_total(value_counts, "count", order_by=["value"], within=["measure"])
        .groupBy("measure", bucket.alias("grade"))
        .agg(F.max("value").alias("best"))
        .collect()
    )

    def build_score_column(measure: str) -> Column:
        upper_bounds = sorted(
            (row.grade, row.best) for row in cut_points if row.measure == measure
        )
        cases = [
            when(col(measure) <= lit(bound), score) for score, bound in upper_bounds
        ]
        return coalesce(*cases, lit(num_buckets)).alias(f"{measure}_score")

    last_day = max(
        (int(row.best) for row in cut_points if row.measure == "recency"), default=0
    )
    return rfm_values.select(
        "subscriber_id",
        (last_day - col("recency")).alias("recency_days"),
        col("frequency").alias("total_orders"),
        col("monetary").alias("total_revenue"),
        *map(build_score_column, measures),
    )


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month.

    Both windows have at most one row per calendar month in each partition.
    """
    active_months = (
        buyer_orders(orders, customers)
        .select("subscriber_id", month_of("purchased_at").alias("month_start"))
        .distinct()
        .withColumn(
            "cohort_month",
            F.min("month_start").over(Window.partitionBy("subscriber_id")),
        )
    )
    months_since = months_between("month_start", "cohort_month").cast("int")
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_buyers"))
        .withColumn(
            "cohort_size",
            F.max("active_buyers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", ratio("active_buyers", "cohort_size"))
    )


def split_new_and_returning(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Split monthly buyer counts and revenue between new and returning buyers.

    A buyer is new throughout the month of their first order. The window input has one row per buyer
    and calendar month.
    """
    first_month = F.min("month_start").over(Window.partitionBy("subscriber_id"))
    is_new = col("is_new")
    revenue = col("revenue")
    return (
        with_revenue(buyer_orders(orders, customers), items)
        .groupBy("subscriber_id", month_of("purchased_at").alias("month_start"))
        .agg(F.sum(revenue).alias("revenue"))
        .withColumn("is_new", col("month_start") == first_month)
        .groupBy(*year_and_month("month_start"))
        .agg(
            count_if(is_new).alias("new_buyers"),
            count_if(~is_new).alias("returning_buyers"),
            total(when(is_new, revenue)).alias("new_revenue"),
            total(when(~is_new, revenue)).alias("returning_revenue"),
        )
    )


def measure_conversion(customers: DataFrame) -> DataFrame:
    """Compute the conversion rate and average days to first order per subscription month.

    A first order that predates the subscription counts as a conversion but is excluded from the
    average.
    """
    subscribers = (
        filter_non_null(customers, "subscriber_id")
        .groupBy("subscriber_id")
        .agg(
            F.min("subscribe_date").alias("joined"),
            F.min("first_order_date").alias("ordered"),
        )
    )
    days_to_convert = days_between("joined", "ordered")
    return subscribers.groupBy(month_of("joined").alias("subscribe_month")).agg(
        count("*").alias("subscribers"),
        count("ordered").alias("converted"),
        ratio(count("ordered"), count("*")).alias("conversion_rate"),
        avg(when(days_to_convert >= 0, days_to_convert)).alias(
            "avg_days_to_first_order"
        ),
    )


def sum_by_age_and_gender(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate orders and revenue by ten-year age band (null if out of range) and gender."""
    age = col("age")
    age_band = when(age.between(*PLAUSIBLE_AGE_RANGE), age - age % AGE_BAND_YEARS)
    return (
        with_revenue(get_customer_orders(orders, customers), items)
        .groupBy(age_band.alias("age_band"), "gender")
        .agg(count("*").alias("total_orders"), F.sum("revenue").alias("total_revenue"))
        .withColumn("avg_order_value", ratio("total_revenue", "total_orders"))
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    frequent_days: int = 60,
    high_value: float = 150.0,
) -> DataFrame:
    """Segment buyers by order count, average order value and purchase frequency.

    Buyers with one order are ``one_time``. Repeat buyers are ``frequent`` if they average at most
    ``frequent_days`` between orders, and ``occasional`` otherwise. Buyers with an average order
    value of at least ``high_value`` are flagged as high value.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    buyer_totals = buyers(marketplace.orders, marketplace.customers, marketplace.items)
    return segment_buyers(buyer_totals, frequent_days, high_value)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend for campaign targeting.

    Each score is the buyer's quintile, with 5 being best. Ties receive the same score.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return cast_decimals_to_double(
        compute_rfm_scores(
            buyers(marketplace.orders, marketplace.customers, marketplace.items)
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of each monthly cohort that orders again in each later month.

    Returns one row per first-order month and month offset, for comparing retention between newer
    and older cohorts.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return compute_cohort_retention(marketplace.orders, marketplace.customers)


def new_and_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue from new and returning buyers."""
    marketplace = Marketplace.in_folder(spark, data_dir)
    return cast_decimals_to_double(
        split_new_and_returning(
            marketplace.orders, marketplace.customers, marketplace.items
        )
    )


def subscriber_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the subscriber conversion rate and time to first order.

    Returns one row per subscription month. Missing or unparseable dates are grouped under null.
    """
    return measure_conversion(Marketplace.in_folder(spark, data_dir).customers)


def revenue_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders and revenue by customer age band and gender.

    Bands are ten years wide. Every order is counted exactly once, with missing attributes and
    out-of-range ages grouped under null.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return cast_decimals_to_double(
        sum_by_age_and_gender(
            marketplace.orders, marketplace.customers, marketplace.items
        )
    )
