"""Exact candidate generation for cross-group similarity joins, using prefix and positional filters.

With elements sorted by ascending frequency, two similar sets must have overlapping prefixes (Xiao
et al., 2008). An element found in only one group cannot produce a pair and is treated as the
rarest. As a result, a passage common to many documents yields no candidates unless it makes up most
of their content, and no pairs are generated within a group, however large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    row_number,
    size,
)

from tillbook.operators.joins import spread_join
from tillbook.workspace import stage


def candidates_between_groups(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return id pairs (``a``, ``b``) from rows of ``id``, ``group`` and distinct ``elements``.

    The candidates include every pair of sets from different groups whose Jaccard similarity is at
    least ``threshold_pct`` percent.
    """
    exploded = sets.select(
        "id",
        "group",
        size("elements").alias("size"),
        explode("elements").alias("element"),
    )
    cross_group_elements = (
        exploded.groupBy("element")
        .agg(
            count("*").alias("holders"),
            (F.min("group") != F.max("group")).alias("contested"),
        )
        .filter("contested")
        .drop("contested")
    )
    # Positional filter: the overlap is at most the length of the suffix starting at the first
    # shared element. This gives an upper bound ("reach") on the size of a matching set.
    suffix_length = row_number().over(
        Window.partitionBy("id").orderBy(desc("holders"), "element")
    )
    prefixes = stage(
        spread_join(exploded, cross_group_elements, "element")
        .withColumn("rest", suffix_length.cast("long"))
        .filter(100 * col("rest") >= threshold_pct * col("size").cast("long"))
        .withColumn(
            "reach",
            floor(col("rest") * (100 + threshold_pct) / threshold_pct) - col("size"),
        )
        .select("element", "id", "group", "size", "reach"),
        "prefixes",
    )

    index_prefixes = prefixes.filter(col("reach") >= col("size"))
    group_bounds = index_prefixes.groupBy("element", "group").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    probe_prefixes = prefixes.toDF("element", "a", "a_group", "a_size", "a_reach")
    within_size_bounds = col("a_size").between(col("size"), col("reach")) & expr(
        "size <= a_reach"
    )
    candidate_groups = (
        spread_join(probe_prefixes, group_bounds, "element")
        .filter(within_size_bounds & (col("group") != col("a_group")))
        .drop("size", "reach")
    )
    pairs = spread_join(index_prefixes, candidate_groups, ["element", "group"]).filter(
        within_size_bounds
    )
    return pairs.select("a", col("id").alias("b")).distinct()
