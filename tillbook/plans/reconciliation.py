"""Reconciliation of reported revenue against actual sales, for sign-off.

The category report excludes items with an unmatched or undated order, counts an item once for
each duplicate order or product row, and ignores order status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillbook.functions.money import ratio, multiply_amount, total
from tillbook.functions.times import in_year
from tillbook.operators.frames import cast_decimals_to_double, filter_non_null
from tillbook.operators.joins import lookup, salted_join
from tillbook.plans.entities import (
    categorize_totals,
    get_categorized_units,
    get_dated_orders,
    get_latest_updates,
    get_order_times,
    priced,
)
from tillbook.plans.orders import CANCELED_STATUSES
from tillbook.plans.revenue import REPORT_YEAR
from tillbook.sources.marketplace import Marketplace


def build_revenue_bridge(
    items: DataFrame, orders: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Build a units and revenue bridge from all item rows to the category report for ``year``.

    Deductions are negative, so the last step equals the sum of the preceding steps.
    """
    rows_in_year = count_if(in_year("order_purchase_timestamp", year)).alias(
        "order_rows"
    )
    product_row_counts = products.groupBy("product_id").agg(
        count("*").alias("product_rows")
    )
    enriched_items = lookup(
        priced(items), get_order_times(orders, rows_in_year), "order_id"
    )
    enriched_items = lookup(
        enriched_items, product_row_counts, "product_id", source=items
    )

    order_rows = col("order_rows")
    product_rows = coalesce("product_rows", lit(1))
    is_dated = isnotnull("purchased_at")
    # Signed number of times an item is counted in each step.
    weights = {
        "all_items": lit(1),
        "unknown_order": when(order_rows.isNull(), -1),
        "undated_order": when((order_rows == 0) & ~is_dated, -1),
        "other_years": when((order_rows == 0) & is_dated, -1),
        "repeated_order_rows": when(order_rows > 1, order_rows - 1),
        "repeated_product_rows": order_rows * (product_rows - 1),
        "reported": order_rows * product_rows,
    }

    def build_step(position: int, name: str) -> Column:
        return struct(
            lit(position).alias("position"),
            lit(name).alias("step"),
            total(weights[name]).alias("units"),
            total(multiply_amount(col("revenue"), weights[name])).alias("revenue"),
        )

    steps = array(
        *(build_step(position, name) for position, name in enumerate(weights, start=1))
    )
    return enriched_items.agg(steps.alias("steps")).select(inline("steps"))


def decompose_revenue_change(
    items: DataFrame, orders: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Split year-over-year category revenue change into volume, price, new and dropped effects."""
    is_current_year = in_year("purchased_at", year)
    orders_in_scope = get_dated_orders(orders).filter(
        is_current_year | in_year("purchased_at", year - 1)
    )
    prior_revenue, current_revenue = (
        when(period, col("revenue")) for period in (~is_current_year, is_current_year)
    )
    per_product = (
        salted_join(
            filter_non_null(priced(items), "revenue"),
            orders_in_scope,
            "order_id",
            source=items,
        )
        .groupBy("product_id")
        .agg(
            F.sum(prior_revenue).alias("before"),
            F.sum(current_revenue).alias("after"),
            ratio(count(current_revenue), count(prior_revenue)).alias("unit_growth"),
        )
    )
    prior_total = col("before")
    current_total = col("after")
    revenue_at_prior_prices = when(
        current_total.isNotNull(), prior_total * col("unit_growth")
    )
    return (
        categorize_totals(per_product, products)
        .groupBy("product_category_name")
        .agg(
            total(prior_total).alias("revenue_before"),
            total(current_total).alias("revenue_after"),
            total(revenue_at_prior_prices - prior_total).alias("volume_effect"),
            total(current_total - revenue_at_prior_prices).alias("price_effect"),
            total(when(prior_total.isNull(), current_total)).alias("new_effect"),
            total(when(current_total.isNull(), -prior_total)).alias("dropped_effect"),
        )
    )


def order_outcomes(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each order's current ``purchased_at`` and its ``called_off`` and ``returned`` flags.

    The latest update takes precedence. An order with no updates is ``called_off`` if any of its
    exported rows has a canceled or unavailable status.
    """
    state_cols = ["order_id", "order_status", "order_purchase_timestamp"]
    latest_updates = get_latest_updates(
        updates.select(*state_cols, "changed_at", "update_id")
    ).select(*state_cols)
    unchanged_orders = salted_join(
        filter_non_null(orders, "order_id"), latest_updates, "order_id", "left_anti"
    )
    status = col("order_status")
    is_canceled = count_if(status.isin(*CANCELED_STATUSES)) > 0
    return (
        latest_updates.unionByName(unchanged_orders.select(*state_cols))
        .groupBy("order_id")
        .agg(
            F.min("order_purchase_timestamp").alias("purchased_at"),
            is_canceled.alias("called_off"),
            (~is_canceled & (count_if(status == "returned") > 0)).alias("returned"),
        )
    )


def compute_net_revenue_by_category(
    outcomes: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum the given orders' revenue per category, gross and net of cancellations and returns."""
    revenue = col("revenue")
    lost_revenue = col("called_off_revenue") + col("returned_revenue")
    return (
        get_categorized_units(priced(items), outcomes, products)
        .groupBy("product_category_name")
        .agg(
            total(revenue).alias("gross_revenue"),
            total(when(col("called_off"), revenue)).alias("called_off_revenue"),
            total(when(col("returned"), revenue)).alias("returned_revenue"),
        )
        .withColumn("net_revenue", col("gross_revenue") - lost_revenue)
        .withColumn("lost_share", ratio(lost_revenue, "gross_revenue"))
    )


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Reconcile the revenue of all items sold with one year's reported revenue.

    The first step covers all item rows and the last equals the total of ``revenue_by_category``.
    Each intermediate step is one adjustment, and together they explain the full difference.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return cast_decimals_to_double(
        build_revenue_bridge(
            marketplace.items, marketplace.orders, marketplace.products, year
        )
    )


def net_revenue_by_category(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Report one year's revenue per category, net of canceled and returned orders.

    An order's status and date come from its latest update. Duplicate order and product rows do
    not cause double counting.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    outcomes = order_outcomes(marketplace.orders, marketplace.updates).filter(
        in_year("purchased_at", year)
    )
    return cast_decimals_to_double(
        compute_net_revenue_by_category(
            outcomes, marketplace.items, marketplace.products
        )
    )


def revenue_change_bridge(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Break down each category's year-over-year revenue change.

    Products sold in both years contribute a volume effect, at prior-year revenue per unit, and a
    price effect. The others are new or dropped. The four effects sum to the total change.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return cast_decimals_to_double(
        decompose_revenue_change(
            marketplace.items, marketplace.orders, marketplace.products, year
        )
    )
