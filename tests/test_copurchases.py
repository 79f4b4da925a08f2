"""Test basket analysis against brute-force results, above and below the basket size threshold."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import col, floor, lit

from tests.support import assert_same_rows, collect_rows, sql_records
from tillbook.operators.baskets import Baskets
from tillbook.operators.components import connected_components
from tillbook.operators.frames import create_small_df
from tillbook.plans import copurchases


def group_into_baskets(rows):
    baskets = defaultdict(set)
    for basket_id, item in rows:
        if basket_id is not None and item is not None:
            baskets[basket_id].add(item)
    return list(baskets.values())


def count_item_pairs(baskets):
    return Counter(pair for basket in baskets for pair in permutations(basket, 2))


def families(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return [(node, min(members), len(members)) for node, members in components.items()]


def expected_components(baskets):
    repeated_pairs = [
        pair for pair, weight in count_item_pairs(baskets).items() if weight >= 2
    ]
    return families(set().union(*baskets), repeated_pairs)


def expected_ranks(baskets):
    edge_weights = count_item_pairs(baskets)
    weighted_degree = Counter()
    degree = Counter()
    for (item, _), weight in edge_weights.items():
        weighted_degree[item] += weight
        degree[item] += 1
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(10):
        next_scores = dict.fromkeys(weighted_degree, 0.15 / len(weighted_degree))
        for (item, neighbor), weight in edge_weights.items():
            next_scores[neighbor] += (
                0.85 * scores[item] * weight / weighted_degree[item]
            )
        scores = next_scores
    return [(item, degree[item], score) for item, score in scores.items()]


@pytest.fixture(scope="module")
def purchases():
    """Return rows for small, large overlapping and identical baskets, plus duplicates and nulls."""
    rng = random.Random(5)
    items = [f"p{i:03}" for i in range(150)]
    baskets = [
        rng.sample(items, size) for size in [1, 2, 2, 3, 4] * 25 + [9, 12, 12, 20, 60]
    ]
    baskets.append(baskets[-3])
    rows = [(f"o{i}", item) for i, basket in enumerate(baskets) for item in basket]
    return rows + rows[:40] + [(None, "p001"), ("o1", None), ("alone", "hermit")]


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("small", [1, 4])
def test_results_are_independent_of_basket_size_threshold(spark, purchases, small):
    df = create_small_df(spark, purchases, "order_id string, product_id string")
    baskets = Baskets(df, "order_id", "product_id", small=small)
    item_sets = group_into_baskets(purchases)
    expected_pairs = [
        (a, b, n)
        for (a, b), n in count_item_pairs(item_sets).items()
        if a < b and n >= 2
    ]
    assert baskets.count == len(item_sets)
    assert_same_rows(collect_rows(baskets.repeated_pairs()), expected_pairs)
    components = families(
        set().union(*item_sets), collect_rows(baskets.spanning_pairs())
    )
    assert_same_rows(components, expected_components(item_sets))
    assert_same_rows(
        collect_rows(copurchases.rank_by_centrality(baskets)), expected_ranks(item_sets)
    )


def test_large_basket_avoids_pair_explosion(spark):
    """A self-join of the large basket would produce 90 billion rows."""
    size = 300_000
    large_basket_df = spark.range(size).select(
        lit(-1).cast("long").alias("basket"), "id"
    )
    small_baskets_df = spark.range(size - 4, size + 2).select(
        floor(col("id") / 2), "id"
    )
    baskets = Baskets(large_basket_df.union(small_baskets_df), "basket", "id")
    expected = [(size - 4, size - 3, 2), (size - 2, size - 1, 2)]
    assert_same_rows(collect_rows(baskets.repeated_pairs()), expected)
    degrees_df = baskets.partner_counts().groupBy("partners").count()
    assert dict(collect_rows(degrees_df)) == {size - 1: size, 1: 2}


def test_overlapping_large_baskets_avoid_pair_explosion(spark):
    """The products shared by the two baskets would produce 5 billion pairs."""
    overlap = 100_000
    basket_a_df = spark.range(2 * overlap).selectExpr("'a' AS basket", "id")
    basket_b_df = spark.range(overlap, 3 * overlap).selectExpr("'b' AS basket", "id")
    baskets = Baskets(basket_a_df.union(basket_b_df), "basket", "id")
    degrees_df = baskets.partner_counts().groupBy("partners").count()
    assert dict(collect_rows(degrees_df)) == {
        2 * overlap - 1: 2 * overlap,
        3 * overlap - 1: overlap,
    }
    group_sizes_df = (
        copurchases.find_product_families(baskets).groupBy("group_size").count()
    )
    assert dict(collect_rows(group_sizes_df)) == {1: 2 * overlap, overlap: overlap}


def test_connected_components_of_long_path_star_and_single_edge(spark):
    edges = [(n, n + 1) for n in range(3000)] + [(5000, n) for n in range(5001, 5400)]
    edges += [(9001, 9000), (9000, 9001), (7, 3)]
    labels = collect_rows(
        connected_components(create_small_df(spark, edges, "a int, b int"))
    )
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes)
    assert len({label for _, label in labels}) == 3
    assert_same_rows(families(nodes, labels), families(nodes, edges))


def load_order_baskets(data_dir, item_col):
    return group_into_baskets(
        (r["order_id"], r[item_col]) for r in sql_records(data_dir, "order_item_facts")
    )


def test_copurchase_groups(spark, data_dir):
    groups_df = copurchases.copurchase_groups(spark, data_dir)
    assert_same_rows(
        collect_rows(groups_df),
        expected_components(load_order_baskets(data_dir, "product_id")),
    )


def test_product_centrality(spark, data_dir):
    ranks = collect_rows(copurchases.copurchase_rank(spark, data_dir))
    assert_same_rows(ranks, expected_ranks(load_order_baskets(data_dir, "product_id")))
    assert sum(score for *_, score in ranks) == pytest.approx(1)


def test_frequent_category_sets(spark, data_dir):
    baskets = load_order_baskets(data_dir, "product_category_name")
    expected, candidates = [], {
        (category,) for basket in baskets for category in basket
    }
    while candidates:
        counts = {
            itemset: sum(basket.issuperset(itemset) for basket in baskets)
            for itemset in candidates
        }
        frequent = sorted(
            itemset
            for itemset, n in counts.items()
            if n >= 5 and n * 1000 >= len(baskets)
        )
        expected += [
            (" | ".join(k), len(k), counts[k], counts[k] / len(baskets))
            for k in frequent
        ]
        candidates = {
            a + b[-1:] for a, b in combinations(frequent, 2) if a[:-1] == b[:-1]
        }
    assert max(size for _, size, *_ in expected) > 1
    assert_same_rows(
        collect_rows(copurchases.frequent_category_sets(spark, data_dir)), expected
    )
