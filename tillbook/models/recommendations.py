"""Product recommendations from association rules over consecutive purchases.

A buyer's distinct products, ordered by first purchase, form a sequence. Two products that are
adjacent in enough sequences form a rule. A product's score for a buyer is its popularity (the share
of all buyers who own it) plus the confidence of each rule leading to it from a product they own.

The cost is linear in the number of purchases, even if they are skewed towards one buyer: a purchase
has at most two neighbours, so the confidences of a product's rules sum to less than two.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, row_number, sequence, when

from tillbook.functions.money import total
from tillbook.functions.times import start_of_day
from tillbook.models.learning import CUT_OFF
from tillbook.operators.frames import symmetrize_edges, filter_non_null, union_all
from tillbook.operators.joins import salted_join, spread_join
from tillbook.operators.ordered import number_runs
from tillbook.plans.entities import buyer_orders
from tillbook.sources.marketplace import Marketplace
from tillbook.workspace import stage

# Minimum support (buyer count) and confidence (share of the antecedent's buyers) for a rule.
MIN_BUYERS = 2
MIN_CONFIDENCE = 0.02
# Pseudo-count added to a product's buyer count to down-weight chance co-occurrences.
PRIOR_BUYERS = 10


def build_purchase_sequences(purchases: DataFrame) -> DataFrame:
    """Return one row per ``subscriber_id`` and ``product_id``, with its sequence ``step``."""
    first_purchases = (
        filter_non_null(purchases, "subscriber_id", "product_id")
        .groupBy("subscriber_id", "product_id")
        .agg(F.min("purchased_at").alias("time"), F.min("order_item_id").alias("line"))
    )
    sequences = number_runs(
        first_purchases,
        "step",
        of=["product_id"],
        order_by=["time", "line", "product_id"],
        within=["subscriber_id"],
    )
    return sequences.drop("time", "line")


def rank_by_popularity(sequences: DataFrame) -> DataFrame:
    """Return each product's ``buyers`` count, buyer share (``popularity``) and rank (``place``)."""
    total_buyers = max(sequences.filter(col("step") == 1).count(), 1)
    buyer_counts = sequences.groupBy("product_id").agg(F.count("*").alias("buyers"))
    sort_keys = [desc("buyers"), "product_id"]
    return number_runs(
        buyer_counts, "place", of=["product_id"], order_by=sort_keys
    ).withColumn("popularity", col("buyers") / total_buyers)


def mine_association_rules(
    sequences: DataFrame,
    ranking: DataFrame,
    min_buyers: int = MIN_BUYERS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return rules from an ``owned`` product to a ``product_id``, each with its ``confidence``."""
    previous = sequences.selectExpr(
        "subscriber_id", "step + 1 AS step", "product_id AS owned"
    )
    pairs = sequences.join(previous, ["subscriber_id", "step"]).select(
        "owned", "product_id"
    )
    pair_counts = (
        symmetrize_edges(pairs, "owned", "product_id")
        .groupBy("owned", "product_id")
        .agg(F.count("*").alias("together"))
        .filter(col("together") >= min_buyers)
    )
    confidence = col("together") / (col("buyers") + PRIOR_BUYERS)
    return (
        spread_join(
            pair_counts, ranking.selectExpr("product_id AS owned", "buyers"), "owned"
        )
        .select("owned", "product_id", confidence.alias("confidence"))
        .filter(col("confidence") >= min_confidence)
    )


def recommend(purchases: DataFrame, count: int = 10, **thresholds: float) -> DataFrame:
    """Return each buyer's exact top ``count`` unpurchased products without scoring every product.

    A product that no rule leads to is scored by popularity alone. For a buyer who owns ``n``
    products, the best of those are among the ``n + count`` most popular. The ``thresholds`` are
    passed to :func:`mine_association_rules`.
    """
    sequences = stage(build_purchase_sequences(purchases), "chains")
    ranking = stage(rank_by_popularity(sequences), "popularity")
    rules = spread_join(
        mine_association_rules(sequences, ranking, **thresholds), ranking, "product_id"
    )
    rule_candidates = spread_join(
        sequences.withColumnRenamed("product_id", "owned"), rules, "owned"
    )

    step = col("step")
    ranks = sequence(when(step == 1, 1).otherwise(step + count), step + count)
    popular_candidates = spread_join(
        sequences.select("subscriber_id", explode(ranks).alias("place")),
        ranking,
        "place",
    )

    # Decimal sums are order-independent, so tie-breaking is deterministic across runs.
    score = F.max("popularity") + total(col("confidence").cast("decimal(8,7)"))
    scored = (
        union_all([rule_candidates.drop("step"), popular_candidates, sequences])
        .groupBy("subscriber_id", "product_id")
        .agg(score.alias("score"), F.count("step").alias("owned"))
        .filter(col("owned") == 0)
    )
    rank_window = Window.partitionBy("subscriber_id").orderBy(
        desc("score"), "product_id"
    )
    # Spark applies this limit in every task before the shuffle, so heavy buyers cause no skew.
    return scored.select(
        "subscriber_id", row_number().over(rank_window).alias("position"), "product_id"
    ).filter(col("position") <= count)


def recommend_products(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    cut_off: date = CUT_OFF,
    **thresholds: float,
) -> DataFrame:
    """Train on orders before ``cut_off`` and recommend ten new products to each of their buyers."""
    training = buyer_orders(orders, customers).filter(
        col("purchased_at") < start_of_day(cut_off)
    )
    return recommend(salted_join(items, training, "order_id"), **thresholds)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: date = CUT_OFF,
    min_buyers: int = MIN_BUYERS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend to every buyer ten products that they have not bought yet.

    Trains only on orders before ``cut_off``, so later ones can be used to measure the hit rate. A
    rule links one product to another if at least ``min_buyers`` buyers, and a ``min_confidence``
    share of the first product's buyers, bought them consecutively.
    """
    shop = Marketplace.in_folder(spark, data_dir)
    thresholds = {"min_buyers": min_buyers, "min_confidence": min_confidence}
    return recommend_products(
        shop.orders, shop.customers, shop.items, cut_off, **thresholds
    )
