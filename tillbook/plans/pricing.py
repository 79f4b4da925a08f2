"""Price and freight charge reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expm1,
    lit,
    ln,
    sqrt,
    var_pop,
    when,
)

from tillbook.functions.money import MONEY_PLACES, or_zero, ratio, rounded_mean
from tillbook.functions.times import month_of, year_and_month
from tillbook.operators.calendars import previous_month_value
from tillbook.operators.frames import cast_decimals_to_double, filter_non_null
from tillbook.operators.joins import salted_join, spread_join
from tillbook.operators.ordered import running_total
from tillbook.plans.entities import (
    deduplicate_products,
    categorize_totals,
    get_dated_orders,
)
from tillbook.sources.marketplace import Marketplace
from tillbook.workspace import stage


def median_prices(items: DataFrame) -> DataFrame:
    """Compute each product's exact ``median_price`` and its number of ``priced_items``.

    The median is derived from cumulative counts of distinct prices, so no single task holds all
    of a product's prices.
    """
    counts = (
        filter_non_null(items, "product_id", "price")
        .groupBy("product_id", "price")
        .count()
    )
    cumulative = running_total(
        counts, "count", order_by=["price"], within=["product_id"]
    )
    at_or_above_lower_median = col("running") * 2 >= col("overall")
    at_or_below_upper_median = (col("running") - col("count")) * 2 <= col("overall")
    return (
        cumulative.filter(at_or_above_lower_median & at_or_below_upper_median)
        .groupBy("product_id")
        .agg(avg("price").alias("median_price"), F.max("overall").alias("priced_items"))
    )


def flag_outliers(items: DataFrame, factor: float = 5, min_items: int = 5) -> DataFrame:
    """Return items priced above ``median * factor`` or below ``median / factor`` for their product.

    Products with fewer than ``min_items`` priced items or a non-positive median are skipped.
    """
    price = col("price")
    median = col("median_price")
    multiplier = lit(Decimal(str(factor)))
    eligible_medians = median_prices(items).filter(
        (col("priced_items") >= min_items) & (median > 0)
    )
    direction = when(price > median * multiplier, "high").when(
        price * multiplier < median, "low"
    )
    labeled_items = salted_join(items, eligible_medians, "product_id").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "median_price",
        direction.alias("direction"),
    )
    return filter_non_null(labeled_items, "direction")


def correlate_freight_with_weight(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute freight per kilogram and the freight-weight correlation for each category.

    Weight is constant per product, so items are pre-aggregated to per-product moments before the
    join. The moments are pooled as deviations from the category means, which is numerically stable
    when weights or charges have low variance.
    """
    category = "product_category_name"
    freight = col("freight_value")
    kg, units = col("weight_kg"), col("units")
    product_moments = stage(
        items.filter(freight >= 0)
        .groupBy("product_id")
        .agg(
            count("*").alias("units"),
            F.sum(freight).alias("charged"),
            var_pop(freight).alias("variance"),
            F.min(freight).alias("cheapest"),
            F.max(freight).alias("dearest"),
        )
        .join(
            deduplicate_products(products)
            .select("product_id", category, kg)
            .filter(kg > 0),
            "product_id",
        ),
        "freight_moments",
    )
    category_means = product_moments.groupBy(category).agg(
        F.sum(units).alias("total_items"),
        ratio(F.sum(units * kg), F.sum(units)).alias("avg_weight_kg"),
        ratio(F.sum("charged"), F.sum(units)).alias("avg_freight"),
        ratio(F.sum("charged"), F.sum(units * kg)).alias("freight_per_kg"),
    )

    weight_deviation = kg - col("avg_weight_kg")
    freight_deviation = ratio("charged", units) - col("avg_freight")
    weight_sum_squares = F.sum(units * weight_deviation * weight_deviation)
    freight_sum_squares = F.sum(
        units * (freight_deviation * freight_deviation + col("variance"))
    )
    denominator = sqrt(weight_sum_squares) * sqrt(freight_sum_squares)
    both_vary = (F.min(kg) < F.max(kg)) & (F.min("cheapest") < F.max("dearest"))
    correlation = when(
        both_vary,
        ratio(F.sum(units * weight_deviation * freight_deviation), denominator),
    )
    return (
        spread_join(product_moments, category_means, category)
        .groupBy(*category_means.columns)
        .agg(correlation.alias("weight_freight_correlation"))
    )


def compute_price_index(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute a chained monthly ``price_index`` (base 100) per category, adjusted for product mix.

    Only products sold in two consecutive months are compared. ``price_change`` is the geometric
    mean of their price ratios, minus one. In a month with no matched products it is null and the
    index is carried forward.
    """
    category = "product_category_name"
    paid_items = filter_non_null(items, "product_id").filter(col("price") > 0)
    monthly = (
        salted_join(paid_items, get_dated_orders(orders), "order_id")
        .groupBy("product_id", month_of("purchased_at").alias("month_start"))
        .agg(avg(ln("price")).alias("level"))
    )
    # In both windows, each partition has at most one row per calendar month.
    log_change = col("level") - previous_month_value("level", per="product_id")
    cumulative_window = Window.partitionBy(category).orderBy("month_start")
    return (
        categorize_totals(monthly.withColumn("change", log_change), products)
        .groupBy(category, "month_start")
        .agg(count("change").alias("matched_products"), avg("change").alias("change"))
        .select(
            category,
            *year_and_month("month_start"),
            "matched_products",
            expm1("change").alias("price_change"),
            (100 * exp(or_zero(F.sum("change").over(cumulative_window)))).alias(
                "price_index"
            ),
        )
    )


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts and the mean unit price in a single row, even for empty input."""
    return Marketplace.in_folder(spark, data_dir).items.agg(
        count("*").alias("total_items"),
        count("price").alias("priced_items"),
        ratio(F.sum("price"), count("price")).alias("avg_price"),
    )


def product_mean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's mean price and freight, rounded exactly to the cent."""
    means = (
        rounded_mean(F.sum(column), count(column), MONEY_PLACES).alias(name)
        for name, column in (("avg_price", "price"), ("avg_freight", "freight_value"))
    )
    items = Marketplace.in_folder(spark, data_dir).items
    return cast_decimals_to_double(
        filter_non_null(items, "product_id").groupBy("product_id").agg(*means)
    )


def price_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 5.0
) -> DataFrame:
    """Flag items priced far from their product's median as likely data entry errors.

    An item is ``high`` above ``median * factor`` and ``low`` below ``median / factor``.
    Products with fewer than five priced items are skipped.
    """
    return cast_decimals_to_double(
        flag_outliers(Marketplace.in_folder(spark, data_dir).items, factor)
    )


def freight_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freight per kilogram and the freight-weight correlation for each category.

    Only items with positive weight and non-negative freight are included. A weak correlation
    suggests incorrect weights or flat-rate charges.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return correlate_freight_with_weight(marketplace.items, marketplace.products)


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track like-for-like prices per category, to separate price increases from volume growth."""
    marketplace = Marketplace.in_folder(spark, data_dir)
    return compute_price_index(
        marketplace.items, marketplace.orders, marketplace.products
    )
