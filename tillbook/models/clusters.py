"""Customer segmentation by clustering purchase behaviour instead of using fixed thresholds."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    ceil,
    count,
    explode,
    floor,
    lit,
    stddev_pop,
)

from tillbook.models.learning import build_feature_array, log_size, fit_best_kmeans
from tillbook.plans.customers import with_purchase_metrics
from tillbook.plans.entities import buyers
from tillbook.sources.marketplace import Marketplace
from tillbook.workspace import materialize, stage

FEATURE_COLUMNS = ("total_orders", "avg_order_value", "avg_days_between_orders")
# The grid is unbounded, but log-scaled features occupy few of its cells.
CELLS_PER_DEVIATION = 6
# Each summary row carries at most 1 / SUMMARY_PARTS of the total weight.
SUMMARY_PARTS = 10_000


def summarize_points(points: DataFrame, num_features: int) -> DataFrame:
    """Aggregate the standardised ``features`` of all rows into a weighted summary of bounded size.

    The rows in each grid cell are replaced by their mean, with their count as its ``weight``.
    Spark's k-means initialisation ignores weights, so dense cells are split into lower-weight rows.
    """
    features = [F.col("features")[i] for i in range(num_features)]
    cell_keys = (floor(feature * CELLS_PER_DEVIATION) for feature in features)
    cells = points.groupBy(*cell_keys).agg(
        count("*").alias("rows"),
        array_to_vector(array(*map(avg, features))).alias("mean"),
    )
    num_parts = ceil(F.col("rows") * SUMMARY_PARTS / points.count()).cast("int")
    weights = array_repeat(F.col("rows") / num_parts, num_parts)
    return cells.select("mean", explode(weights).alias("weight"))


def cluster_buyers(
    buyer_totals: DataFrame, clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each buyer a ``cluster`` by k-means on log-scaled, standardised ``FEATURE_COLUMNS``.

    The iterations run on a summary of all buyers, so their cost does not grow with the data.
    """
    metrics = stage(
        with_purchase_metrics(buyer_totals).select("subscriber_id", *FEATURE_COLUMNS),
        "habits",
    )
    log_features = [log_size(column) for column in FEATURE_COLUMNS]
    means, stddevs = metrics.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return metrics.withColumn("cluster", lit(0))

    z_scores = [
        (col - mean) / std
        for col, mean, std in zip(log_features, means, stddevs)
        if std
    ]
    points = metrics.select("*", build_feature_array(z_scores))
    summary = materialize(summarize_points(points, len(z_scores)).orderBy("mean"))
    column_params = {
        "featuresCol": "mean",
        "weightCol": "weight",
        "predictionCol": "cluster",
    }
    model = fit_best_kmeans(summary, num_runs, k=clusters, tol=0.01, **column_params)
    assignments = model.transform(
        points.withColumn("mean", array_to_vector("features"))
    )
    return assignments.select(*metrics.columns, "cluster")


def customer_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 5
) -> DataFrame:
    """Cluster customers by order count, average order value and purchase frequency.

    Returns one row per buyer. Unlike ``customer_segments``, this needs no thresholds; the cluster
    ids are arbitrary.
    """
    shop = Marketplace.in_folder(spark, data_dir)
    return cluster_buyers(buyers(shop.orders, shop.customers, shop.items), clusters)
