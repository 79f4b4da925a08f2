"""Connected components by iterative contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

Each phase merges every node into the node with the lowest hash within two hops. The graph shrinks
by a constant factor per phase, so a path of a million edges takes about ten phases. Phases use
only min aggregations and joins, so no task collects a hub's neighbours or an entire component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from tillbook.operators.frames import symmetrize_edges
from tillbook.operators.joins import spread_join
from tillbook.workspace import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` in a two-column undirected edge list.

    The label is the ID of an arbitrary node in the component.
    """
    edges = stage(
        symmetrize_edges(edge_list.toDF("node", "neighbour"), "node", "neighbour"),
        "edges",
    )
    phase_labels: list[DataFrame] = []
    while not edges.isEmpty():
        phase_labels.append(
            stage(_choose_leaders(edges, seed=len(phase_labels)), "leaders")
        )
        edges = stage(_contract_edges(edges, phase_labels[-1]), "edges")

    # Propagate labels back from the last (smallest) phase, so the work shrinks with the graph.
    labels = phase_labels.pop() if phase_labels else edges.toDF("node", "component")
    for previous_labels in reversed(phase_labels):
        final_labels = labels.toDF("component", "final")
        labels = spread_join(previous_labels, final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def get_priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("id")
        )

    one_hop = edges.groupBy("neighbour").agg(
        F.min(least(get_priority("node"), get_priority("neighbour"))).alias("best")
    )
    two_hop = spread_join(edges, one_hop, "neighbour").groupBy("node")
    return two_hop.agg(F.min("best")["id"].alias("component"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    source_labelled = spread_join(edges, leaders, "node").select(
        "component", "neighbour"
    )
    labelled = spread_join(
        source_labelled, leaders.toDF("neighbour", "other"), "neighbour"
    )
    cross_edges = labelled.filter(col("component") != col("other")).select(
        "component", "other"
    )
    return cross_edges.distinct().toDF("node", "neighbour")
