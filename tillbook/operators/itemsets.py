"""Level-wise mining of frequent itemsets of any size (Agrawal and Srikant, 1994).

An itemset can only be frequent if its prefix is. Candidates are generated by extending each
frequent itemset with every later item in the same basket, then counted. This needs only counts and
joins, whereas FP-growth would collect all baskets containing a given item into one task's tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, posexplode, size

from tillbook.operators.frames import union_all
from tillbook.operators.joins import spread_join
from tillbook.workspace import stage


def frequent_sets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the sorted ``items`` and ``count`` of each itemset in at least ``min_count`` baskets.

    Each row of ``baskets`` holds sorted, distinct ``items`` and the ``count`` of such baskets.
    """
    prefixes = baskets.select(
        F.slice("items", 1, 0).alias("items"), col("items").alias("later"), "count"
    )
    levels = []
    while True:
        candidates = prefixes.select(
            "*", posexplode("later").alias("place", "item")
        ).select(
            concat("items", array("item")).alias("items"),
            F.slice("later", col("place") + 2, size("later")).alias("later"),
            "count",
        )
        support_counts = candidates.groupBy("items").agg(F.sum("count").alias("count"))
        levels.append(
            stage(support_counts.filter(col("count") >= min_count), "frequent_sets")
        )
        if levels[-1].isEmpty():
            return union_all(levels)
        prefixes = stage(
            spread_join(candidates, levels[-1], "items", "left_semi"), "growing_sets"
        )
