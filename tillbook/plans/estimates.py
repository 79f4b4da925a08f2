"""Approximate aggregations using fixed-size sketches to avoid the shuffle cost of exact results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from tillbook.functions.money import or_zero
from tillbook.functions.times import year_and_month
from tillbook.operators.frames import filter_non_null, union_all
from tillbook.plans.entities import buyer_orders, get_categorized_units, with_category
from tillbook.plans.overview import headline_ids
from tillbook.sources.marketplace import Marketplace
from tillbook.sources.stored import replace_table
from tillbook.workspace import output_folder

# HyperLogLog sketches of 2^14 one-byte registers have a standard error of 0.8%.
SKETCH_BITS = 14
PERCENTILES = (25, 50, 75, 90, 99)
SKETCH_MERGE_BUCKETS = 512


def estimate_headline_counts(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Estimate distinct orders, customers and sellers, counting null as one distinct id."""
    sketch = hll_sketch_agg("id", SKETCH_BITS).alias("sketch")
    has_null = F.max(isnull("id").cast("int")).alias("missing")
    estimate = hll_sketch_estimate(hll_union_agg("sketch")) + or_zero(F.max("missing"))
    return union_all(
        _group_by_merge_bucket(ids)
        .agg(sketch, has_null)
        .agg(lit(metric), estimate)
        .toDF("metric", "estimate")
        for metric, ids in headline_ids(orders, customers, items).items()
    )


def sketch_buyers(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute exact ``units`` and a ``buyers`` HLL sketch (up to 16 KB) per category and month."""
    sales = get_categorized_units(items, buyer_orders(orders, customers), products)
    return sales.groupBy("product_category_name", *year_and_month("purchased_at")).agg(
        count("*").alias("units"),
        hll_sketch_agg("subscriber_id", SKETCH_BITS).alias("buyers"),
    )


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into units and distinct buyers per category by month, year and all time."""
    category_col = "product_category_name"
    grouping_sets = [
        [category_col, "year", "month"],
        [category_col, "year"],
        [category_col],
    ]
    return sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("units").alias("total_items_sold"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )


def estimate_price_quantiles(
    items: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles per category as observed prices within ``rank_error`` of each rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    prices = percentile_approx(
        col("price").cast("double"), fractions, round(1 / rank_error)
    )
    price_by_percentile = map_from_arrays(lit(list(percentiles)), "prices")
    return (
        with_category(filter_non_null(items, "price"), products)
        .groupBy("product_category_name")
        .agg(count("*").alias("priced_items"), prices.alias("prices"))
        .select("*", explode(price_by_percentile).alias("percentile", "approx_price"))
        .select("product_category_name", "percentile", "priced_items", "approx_price")
    )


def find_heavy_hitters(items: DataFrame, k: int = 1000) -> DataFrame:
    """Find products with at least ``1 / k`` of all units sold, without counting every product.

    The first pass builds a frequent-items sketch with ``10 * k`` counters. Its error is at most a
    third of the threshold, so every heavy hitter is among the top ``2 * k`` candidates. The second
    pass computes exact counts for those candidates.
    """
    sales = filter_non_null(items, "product_id").select("product_id")
    partial_sketches = _group_by_merge_bucket(sales).agg(
        expr(f"approx_top_k_accumulate(product_id, {10 * k})").alias("sketch"),
        count("*").alias("units"),
    )
    top_products = expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {2 * k})")
    # Spark cannot combine zero sketches, so group by a constant to return no rows on empty input.
    candidates = (
        partial_sketches.groupBy(lit("all"))
        .agg(top_products.alias("leaders"), F.sum("units").alias("total_items"))
        .select(explode("leaders.item").alias("product_id"), "total_items")
    )
    return (
        sales.join(broadcast(candidates), "product_id")
        .groupBy("product_id")
        .agg(
            count("*").alias("approx_quantity"),
            F.max("total_items").alias("total_items"),
        )
        .filter(col("approx_quantity") * k >= col("total_items"))
    )


def _group_by_merge_bucket(df: DataFrame) -> GroupedData:
    """Group partitions into ``SKETCH_MERGE_BUCKETS`` so no single task merges every sketch."""
    return df.withColumn("lane", spark_partition_id() % SKETCH_MERGE_BUCKETS).groupBy(
        "lane"
    )


def approx_overview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct orders, customers and sellers without shuffling their ids.

    The standard error is 0.8%. As in ``overview_counts``, null counts as one distinct id.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return estimate_headline_counts(
        marketplace.orders, marketplace.customers, marketplace.items
    )


def approx_buyers_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly buyer sketches per category and merge them to estimate longer periods.

    A null month marks a yearly total, and a null year an all-time total. Unit counts are exact.
    Distinct buyer counts per period have a standard error of 0.8%.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    sketches = sketch_buyers(
        marketplace.orders,
        marketplace.customers,
        marketplace.items,
        marketplace.products,
    )
    folder = output_folder(spark, output_dir, "buyer_sketches")
    return roll_up_buyers(replace_table(sketches, folder))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of unit prices per category.

    Each estimate is an observed price with a rank error of at most 0.05%.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return estimate_price_quantiles(marketplace.items, marketplace.products)


def approx_best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that account for at least 0.1% of all units sold.

    A sketch selects the candidates to avoid shuffling every product id. Their counts are exact.
    """
    return find_heavy_hitters(Marketplace.in_folder(spark, data_dir).items)
