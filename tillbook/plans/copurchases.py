"""Market basket analysis: association rules, product families, centrality and frequent itemsets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    size,
    sort_array,
)

from tillbook.functions.money import ratio, total
from tillbook.operators.baskets import Baskets
from tillbook.operators.centrality import page_rank
from tillbook.operators.components import connected_components
from tillbook.operators.frames import filter_non_null
from tillbook.operators.itemsets import frequent_sets
from tillbook.operators.joins import spread_join
from tillbook.plans.entities import with_category
from tillbook.sources.marketplace import Marketplace
from tillbook.workspace import stage


def order_baskets(items: DataFrame) -> Baskets:
    """Build one basket of distinct products per order."""
    return Baskets(items, "order_id", "product_id")


def compute_product_associations(baskets: Baskets) -> DataFrame:
    """Compute lift and confidence in both directions for product pairs in at least two baskets."""
    item_counts = stage(baskets.item_counts(), "product_baskets")
    pairs = spread_join(baskets.repeated_pairs(), item_counts, "item")
    pairs = spread_join(
        pairs, item_counts.toDF("partner", "partner_baskets"), "partner"
    )
    confidence = ratio("together", "baskets")
    return pairs.select(
        col("item").alias("product_a"),
        col("partner").alias("product_b"),
        col("together").alias("pair_orders"),
        confidence.alias("confidence_a_to_b"),
        ratio("together", "partner_baskets").alias("confidence_b_to_a"),
        (confidence * baskets.count / col("partner_baskets")).alias("lift"),
    )


def find_product_families(baskets: Baskets) -> DataFrame:
    """Find connected components of repeated co-purchases, labelled by their minimum product id."""
    components = connected_components(baskets.spanning_pairs())
    nodes = baskets.members.select(col("item").alias("node")).distinct()
    labels = stage(
        nodes.join(components, "node", "left").select(
            col("node").alias("product_id"),
            coalesce("component", "node").alias("component"),
        ),
        "families",
    )
    component_stats = labels.groupBy("component").agg(
        F.min("product_id").alias("group_id"), count("*").alias("group_size")
    )
    return spread_join(labels, component_stats, "component").drop("component")


def rank_by_centrality(
    baskets: Baskets, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the degree and weighted PageRank of each co-purchased product."""
    ranked = baskets.partner_counts().join(
        page_rank(baskets, iterations, damping), "item"
    )
    return ranked.toDF("product_id", "linked_products", "score")


def mine_category_sets(
    items: DataFrame,
    products: DataFrame,
    inverse_support: int = 1000,
    min_orders: int = 5,
) -> DataFrame:
    """Mine category sets with at least ``1 / inverse_support`` support and ``min_orders`` orders.

    Each order is reduced to its distinct categories, so basket size is bounded by the number of
    categories regardless of unit count. Identical baskets are mined as one weighted row.
    """
    baskets = stage(
        with_category(filter_non_null(items, "order_id"), products)
        .groupBy("order_id")
        .agg(sort_array(collect_set("product_category_name")).alias("items"))
        .groupBy("items")
        .count(),
        "category_baskets",
    )
    order_count = baskets.agg(total("count")).first()[0]
    return frequent_sets(
        baskets, max(min_orders, math.ceil(order_count / inverse_support))
    ).select(
        array_join("items", " | ").alias("categories"),
        size("items").alias("set_size"),
        col("count").alias("total_orders"),
        ratio("count", lit(order_count)).alias("support"),
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of products that are repeatedly bought in the same order.

    A pair must occur in at least two orders. Confidence is the fraction of one product's orders
    that contain the other. Lift above 1 means the pair co-occurs more often than expected by
    chance, making it a candidate for bundling.
    """
    return compute_product_associations(
        order_baskets(Marketplace.in_folder(spark, data_dir).items)
    )


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families for bundling and warehouse placement.

    A family is a connected component of the graph linking products with at least two shared orders.
    Its id is its minimum product id. An isolated product forms its own family.
    """
    return find_product_families(
        order_baskets(Marketplace.in_folder(spark, data_dir).items)
    )


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by co-purchase centrality to select anchor products for promotions.

    The score is PageRank after ten iterations, with edges weighted by shared order count. Products
    that were never co-purchased are excluded.
    """
    return rank_by_centrality(
        order_baskets(Marketplace.in_folder(spark, data_dir).items)
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent category itemsets of any size.

    An itemset is frequent if it has at least 0.1% support and occurs in at least five orders.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return mine_category_sets(marketplace.items, marketplace.products)
