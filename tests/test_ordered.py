"""Compare range-partitioned ranks and running totals with Spark's single-task window functions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    lit,
    spark_partition_id,
    when,
)

from tests.support import (
    assert_same_rows,
    max_partition_share,
    executed_plan,
    collect_rows,
)
from tillbook.operators.frames import create_small_df
from tillbook.operators.ordered import (
    dense_rank,
    replicate_rows,
    number_runs,
    running_total,
    sort_skewed,
)
from tillbook.session import session_settings

pytestmark = pytest.mark.usefixtures("spread_out")
GROUPINGS = [(), ("team",)]


@pytest.fixture(scope="module")
def players(spark):
    """Return a skewed DataFrame where one team and one score each span several range partitions."""
    choice = random.Random(3).choice
    teams = ["big"] * 12 + [None] * 3 + list("abcde")
    scores = [7] * 20 + [None] * 6 + list(range(-5, 15))
    rows = [
        (i, choice(teams), choice(scores), choice([-2, 0, 1, 5])) for i in range(600)
    ]
    return create_small_df(spark, rows, "id int, team string, score int, weight bigint")


@pytest.mark.parametrize("within", GROUPINGS)
def test_dense_rank(players, within):
    window = Window.partitionBy(*within).orderBy(desc_nulls_last("score"))
    ranked_df = dense_rank(players, highest=["score"], key="id", within=within)
    assert_same_rows(
        collect_rows(ranked_df),
        collect_rows(players.select("*", F.dense_rank().over(window))),
    )


@pytest.mark.parametrize("within", GROUPINGS)
def test_number_runs_starts_new_run_when_value_reappears(players, within):
    state_by_group, expected = {}, []
    for row in sorted(collect_rows(players)):
        group = row[1] if within else None
        previous_score, run_number = state_by_group.get(group, ("none yet", 0))
        state_by_group[group] = (row[2], run_number + (row[2] != previous_score))
        expected.append((*row, state_by_group[group][1]))
    numbered_df = number_runs(
        players, "run", of=["score"], order_by=["id"], within=within
    )
    assert_same_rows(collect_rows(numbered_df), expected)


@pytest.mark.parametrize("within", GROUPINGS)
def test_running_total(players, within):
    order_by = [desc("score"), "id"]
    window = Window.partitionBy(*within)
    expected_df = players.select(
        "*",
        F.sum("weight").over(window.orderBy(*order_by)),
        F.sum("weight").over(window),
    )
    totals_df = running_total(players, "weight", order_by=order_by, within=within)
    assert_same_rows(collect_rows(totals_df), collect_rows(expected_df))


def test_dense_rank_distributes_tied_rows_across_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        tied_df = spark.range(20_000).withColumn("score", lit(1))
        ranked_df = dense_rank(tied_df, highest=["score"], key="id")
        assert "SinglePartition" not in executed_plan(ranked_df)
        partition_counts = collect_rows(
            ranked_df.groupBy(spark_partition_id(), "rank").count()
        )
    assert {rank for _, rank, _ in partition_counts} == {1}
    assert max(count for *_, count in partition_counts) < 20_000 / 5


def test_sort_skewed_distributes_duplicate_rows_across_partitions(spark):
    value = when(col("id") % 2 == 0, 7).otherwise(col("id")).alias("value")
    df = spark.range(20_000, numPartitions=16).select(value)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        sorted_rows = collect_rows(
            sort_skewed(df, "value").select("value", spark_partition_id())
        )
    assert [value for value, _ in sorted_rows] == sorted(
        value for (value,) in collect_rows(df)
    )
    assert (
        max(Counter(partition_id for _, partition_id in sorted_rows).values())
        < 20_000 / 4
    )


@pytest.mark.usefixtures("spread_out")
def test_replicate_rows_produces_exact_counts_across_partitions(spark):
    counts = {"one": 1, "chunk": 1000, "more": 1001, "hot": 200_500}
    counts_df = create_small_df(
        spark, list(counts.items()), "name string, copies bigint"
    )
    replicated_df = replicate_rows(counts_df, "copies", source=counts_df)
    assert dict(collect_rows(replicated_df.groupBy("name").count())) == counts
    assert max_partition_share(replicated_df) < 0.25
