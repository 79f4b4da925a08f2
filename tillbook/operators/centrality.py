"""PageRank on the item co-occurrence graph, without materializing item pairs.

An item contributes the same amount to every other item in each of its baskets. Contributions can
therefore be summed once per basket (keyed by ``pot``), with each member receiving the total. An
extra ``pot`` per item subtracts its self-contribution. Each iteration costs two joins on the
membership rows, regardless of basket size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from tillbook.operators.baskets import Baskets
from tillbook.operators.joins import spread_join
from tillbook.workspace import stage

# Iterations between checkpoints share one query plan, which shuffles the edges only once.
CHECKPOINT_INTERVAL = 5


def page_rank(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Compute each connected ``item``'s PageRank ``score``, weighting edges by shared baskets."""
    basket_ids = _with_surrogate_id(baskets.sizes.filter(col("size") > 1), "pot")
    members = spread_join(baskets.members, basket_ids, "basket")
    nodes = _with_surrogate_id(
        members.groupBy("item").agg(
            F.sum(col("size") - 1).alias("mates"), count("*").alias("baskets")
        ),
        "node",
    )
    basket_edges = spread_join(members, nodes, "item").selectExpr(
        "node", "pot", "mates", "1 AS draws"
    )
    correction_edges = nodes.selectExpr(
        "node", "-1 - node AS pot", "mates", "-baskets AS draws"
    )
    edges = stage(basket_edges.unionByName(correction_edges), "routes")

    initial_score = 1 / max(nodes.count(), 1)
    contribution_sum = F.sum(col("score") / col("mates")).alias("amount")
    incoming_score = F.sum(col("amount") * col("draws"))
    new_score = ((1 - damping) * initial_score + damping * incoming_score).alias(
        "score"
    )
    scores = nodes.select("node", lit(initial_score).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = (
            spread_join(edges, scores, "node").groupBy("pot").agg(contribution_sum)
        )
        scores = spread_join(edges, contributions, "pot").groupBy("node").agg(new_score)
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = stage(scores, "scores")
    return nodes.join(scores, "node").select("item", "score")


def _with_surrogate_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a compact surrogate ID and stage the result, since recomputing could change the IDs."""
    return stage(df.withColumn(id_col, monotonically_increasing_id()), f"{id_col}s")
