"""Product reports: units sold, revenue and ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count_if, desc, lit, when

from tillbook.functions.money import (
    MONEY_PLACES,
    item_revenue,
    or_zero,
    ratio,
    rounded_mean,
    multiply_amount,
    total,
)
from tillbook.functions.scores import SCORE_PLACES, has_valid_score
from tillbook.functions.text import UNKNOWN, fill_unknown
from tillbook.functions.times import day_of, in_year
from tillbook.operators.frames import (
    cast_decimals_to_double,
    filter_non_null,
    union_all,
)
from tillbook.operators.joins import lookup, salted_join, spread_join
from tillbook.operators.ordered import (
    dense_rank,
    replicate_rows,
    running_total,
    sort_skewed,
)
from tillbook.plans.entities import (
    deduplicate_products,
    categorize_totals,
    count_product_category_rows,
    get_dated_orders,
    order_ratings,
    priced,
)
from tillbook.plans.revenue import REPORT_YEAR
from tillbook.sources.delimited import publish_report
from tillbook.sources.marketplace import Marketplace
from tillbook.workspace import materialize, stage


def _sales_aggregates() -> list[Column]:
    revenue = F.round(F.sum("revenue"), MONEY_PLACES)
    return [F.count("*").alias("quantity_sold"), revenue.alias("total_revenue")]


def _rating_aggregates() -> list[Column]:
    count = when(col("product_id").isNotNull(), total("review_count"))
    mean = rounded_mean(F.sum("score_sum"), count, SCORE_PLACES)
    return [mean.alias("avg_review_score"), count.alias("review_count")]


def _best_seller_sort_order() -> list[Column]:
    return [desc("quantity_sold"), desc("total_revenue"), asc("product_id")]


def sum_sales(items: DataFrame) -> DataFrame:
    """Aggregate units and revenue (rounded to the cent) per product. Null ids form one group."""
    return priced(items).groupBy("product_id").agg(*_sales_aggregates())


def sum_sales_with_ratings(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate units, revenue and rating for each product sold.

    Reviews are order-level, so each item is attributed all valid reviews of its order: two items
    and two reviews count as four. Reviews are pre-aggregated per order, so sales and ratings are
    computed in a single pass over the items. Items with a null product id have no rating.
    """
    rated_items = lookup(priced(items), order_ratings(reviews), "order_id")
    return rated_items.groupBy("product_id").agg(
        *_sales_aggregates(), *_rating_aggregates()
    )


def build_scorecard(
    items: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    unknown_label: str = UNKNOWN,
) -> DataFrame:
    """Return product sales and ratings, best seller first, repeated per matching catalogue row."""
    category = "product_category_name"
    rated_sales = sum_sales_with_ratings(items, reviews)
    categorized = rated_sales.join(
        count_product_category_rows(products), "product_id", "left"
    ).select(
        "product_id",
        fill_unknown(category, unknown_label).alias(category),
        *rated_sales.drop("product_id").columns,
        coalesce("product_rows", lit(1)).alias("entries"),
    )
    replicated = replicate_rows(categorized, "entries", source=products)
    return sort_skewed(
        replicated, *_best_seller_sort_order(), category, source=products
    )


def get_best_sellers(items: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products by units, breaking ties by revenue, then lowest id."""
    return sum_sales(items).orderBy(*_best_seller_sort_order()).limit(count)


def get_top_product(
    items: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the scorecard's first row, joining only the top product's orders to the reviews."""
    top_sales = materialize(get_best_sellers(items, 1))
    top_row = top_sales.first()
    is_top_product = col("product_id") == (top_row.product_id if top_row else None)
    return _enrich_top_products(
        top_sales,
        items.filter(is_top_product),
        products.filter(is_top_product),
        reviews,
    )


def get_top_product_per_group(
    group_col: str, items: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Like :func:`get_top_product`, but per ``group_col``, which must exist in all three tables."""
    row_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy(*_best_seller_sort_order())
    )
    sales = priced(items).groupBy(group_col, "product_id").agg(*_sales_aggregates())
    top_sales = stage(
        sales.withColumn("place", row_number).filter("place = 1"), "winners"
    )
    filtered_dfs = (
        salted_join(df, top_sales, [group_col, "product_id"], "left_semi")
        for df in (items, products)
    )
    return _enrich_top_products(top_sales, *filtered_dfs, reviews, group_col)


def _enrich_top_products(
    top_sales: DataFrame,
    items: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    *group_cols: str,
) -> DataFrame:
    """Add category and rating to ``top_sales``. Items and products must be filtered to match it."""
    key_cols = [*group_cols, "product_id"]
    units_per_order = stage(
        items.groupBy(*key_cols, "order_id").count(), "winning_orders"
    )
    valid_reviews = reviews.filter(has_valid_score())
    ratings = salted_join(
        valid_reviews, units_per_order, [*group_cols, "order_id"]
    ).selectExpr(
        *key_cols, "count AS review_count", "count * review_score AS score_sum"
    )
    categories = products.select(
        *key_cols, fill_unknown("product_category_name").alias("category")
    )
    return (
        union_all([top_sales, categories, ratings])
        .groupBy(*key_cols)
        .agg(
            fill_unknown(F.min("category")).alias("product_category_name"),
            F.max("quantity_sold").alias("quantity_sold"),
            F.max("total_revenue").alias("total_revenue"),
            *_rating_aggregates(),
        )
    )


def _sum_exact_sales(items: DataFrame) -> DataFrame:
    return (
        filter_non_null(items, "product_id")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("quantity_sold"),
            total(item_revenue()).alias("total_revenue"),
        )
    )


def get_best_sellers_per_category(
    items: DataFrame, products: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top ``count`` products in each category, with their share of its units sold."""
    category = "product_category_name"
    sales = materialize(categorize_totals(_sum_exact_sales(items), products))
    category_units = sales.groupBy(category).agg(
        F.sum("quantity_sold").alias("category_units")
    )
    position = F.row_number().over(
        Window.partitionBy(category).orderBy(*_best_seller_sort_order())
    )
    # Spark applies this limit per task before the shuffle, so no task receives an entire category.
    top_sales = sales.withColumn("position", position).filter(col("position") <= count)
    return top_sales.join(category_units, category).select(
        category,
        "position",
        "product_id",
        "quantity_sold",
        "total_revenue",
        ratio("quantity_sold", "category_units").alias("unit_share"),
    )


def classify_by_revenue(
    items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products as A, B or C by the cumulative revenue share of higher-ranked products.

    Only products with positive revenue are included. Products with equal revenue are grouped, so
    they get the same share and class.
    """
    product_revenue = materialize(
        _sum_exact_sales(items).filter(col("total_revenue") > 0).drop("quantity_sold")
    )
    revenue_groups = product_revenue.groupBy("total_revenue").agg(
        F.sum("total_revenue").alias("step")
    )
    cumulative = running_total(revenue_groups, "step", order_by=[desc("total_revenue")])
    scaled_preceding_revenue = multiply_amount(col("running") - col("step"), lit(100))
    abc_class = (
        when(
            scaled_preceding_revenue < multiply_amount(col("overall"), lit(a_percent)),
            "A",
        )
        .when(
            scaled_preceding_revenue < multiply_amount(col("overall"), lit(b_percent)),
            "B",
        )
        .otherwise("C")
    )
    return spread_join(product_revenue, cumulative, "total_revenue").select(
        "product_id",
        "total_revenue",
        ratio("running", "overall").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def find_unsold(
    products: DataFrame, items: DataFrame, orders: DataFrame, year: int
) -> DataFrame:
    """Return catalogue products unsold in ``year``, with all-time units and last sale date."""
    sales_history = (
        lookup(items, get_dated_orders(orders), "order_id")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("units"),
            count_if(in_year("purchased_at", year)).alias("units_in_year"),
            F.max(day_of("purchased_at")).alias("last_sold_on"),
        )
    )
    return (
        deduplicate_products(products)
        .join(sales_history, "product_id", "left")
        .filter(or_zero("units_in_year") == 0)
        .select(
            "product_id",
            "product_category_name",
            or_zero("units").alias("total_items_sold"),
            "last_sold_on",
        )
    )


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the units and revenue of every product sold."""
    return cast_decimals_to_double(
        sum_sales(Marketplace.in_folder(spark, data_dir).items)
    )


def product_sales_and_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and ratings, with exactly one row per product sold."""
    marketplace = Marketplace.in_folder(spark, data_dir)
    return cast_decimals_to_double(
        sum_sales_with_ratings(marketplace.items, marketplace.reviews)
    )


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean score and count of the valid order reviews attributed to each product."""
    rated_sales = product_sales_and_ratings(spark, data_dir)
    return rated_sales.select("product_id", "avg_review_score", "review_count")


def product_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return units, revenue, rating and category of every product sold.

    Sorted best seller first. The rating is the mean valid review score of the orders containing
    the product, weighted by units.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    report = build_scorecard(
        marketplace.items, marketplace.products, marketplace.reviews
    )
    return publish_report(report, "product_scorecard", output_dir)


def top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product with the most units sold, with its revenue, category and rating.

    Ties are broken by highest revenue, then lowest id.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return cast_decimals_to_double(
        get_top_product(marketplace.items, marketplace.products, marketplace.reviews)
    )


def best_selling_products(
    spark: SparkSession, data_dir: str, *, count: int = 50
) -> DataFrame:
    """List the products with the most units sold, without sorting the whole catalogue."""
    return cast_decimals_to_double(
        get_best_sellers(Marketplace.in_folder(spark, data_dir).items, count)
    )


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank all products sold by units, then revenue; ties share a rank."""
    sales = sum_sales(Marketplace.in_folder(spark, data_dir).items)
    ranked = dense_rank(
        sales, highest=["quantity_sold", "total_revenue"], key="product_id"
    )
    return cast_decimals_to_double(ranked.select("rank", *sales.columns))


def top_products_per_category(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """List the best-selling products of every category.

    Returns the top ``count`` by units, then revenue, each with its share of the category's units.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return cast_decimals_to_double(
        get_best_sellers_per_category(marketplace.items, marketplace.products, count)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share, to help prioritize inventory.

    Class A covers the first 80% of revenue, B the next 15% and C the rest. Products without
    positive revenue are excluded.
    """
    return cast_decimals_to_double(
        classify_by_revenue(Marketplace.in_folder(spark, data_dir).items)
    )


def unsold_products(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """List products with no sales in ``year``, which the sales reports do not show.

    Includes all-time units and the last sale date to support delisting decisions.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return find_unsold(
        marketplace.products, marketplace.items, marketplace.orders, year
    )
