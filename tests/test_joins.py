"""Tests that skew-aware joins preserve join semantics and split hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, when, xxhash64

from tests.support import (
    assert_same_rows,
    max_partition_share,
    executed_plan,
    logged_events,
    collect_rows,
)
from tillbook.operators.frames import create_small_df
from tillbook.operators.joins import lookup, salted_join, spread_join
from tillbook.session import session_settings

pytestmark = pytest.mark.usefixtures("spread_out")
JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]


@pytest.fixture(scope="module")
def sides(spark):
    left = [("a", 1), ("a", 1), ("b", 2), (None, 3), ("z", 4)]
    right = [("a", 5), ("a", 6), ("b", 7), (None, 8)]
    return create_small_df(spark, left, "k string, l int"), create_small_df(
        spark, right, "k string, r int"
    )


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows share one join key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(60_000, numPartitions=8).select(
        key.alias("k"), xxhash64("id").alias("v")
    )


@pytest.fixture(scope="module")
def copies(spark):
    """Return a DataFrame where a third of the rows are identical and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(60_000, numPartitions=32).select(key.alias("k"))


@pytest.mark.parametrize("join", [spread_join, salted_join])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_skew_joins_match_builtin_join(sides, join, how):
    left_df, right_df = sides
    joined_df = join(left_df, right_df, "k", how)
    expected_df = left_df.join(right_df, "k", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(collect_rows(joined_df), collect_rows(expected_df))


def test_rejects_mismatched_join_key_types(spark):
    int_key_df = spark.range(1).select(col("id").cast("int"))
    with pytest.raises(TypeError, match="same type"):
        spread_join(spark.range(1), int_key_df, "id")


def test_rejects_unsupported_join_type(sides):
    with pytest.raises(ValueError, match="full"):
        spread_join(*sides, "k", "full")


@pytest.mark.usefixtures("small_partitions")
def test_spread_join_splits_hot_key_when_builtin_join_does_not(lopsided):
    max_df = lopsided.groupBy("k").agg(F.max("v").alias("top"))

    def get_aggregation_plan(joined_df):
        return executed_plan(
            joined_df.groupBy("k").agg(count_if(col("v") < col("top")))
        )

    assert "skew=true" not in get_aggregation_plan(lopsided.join(max_df, "k", "left"))
    assert "skew=true" in get_aggregation_plan(
        spread_join(lopsided, max_df, "k", "left")
    )


@pytest.mark.usefixtures("small_partitions")
def test_chained_joins_on_same_key_both_split_skewed_partitions(lopsided):
    max_df = lopsided.groupBy("k").agg(F.max("v").alias("top"))
    min_df = lopsided.groupBy("k").agg(F.min("v").alias("bottom"))
    joined_df = spread_join(
        spread_join(lopsided, max_df, "k", "left"), min_df, "k", "left"
    )
    assert executed_plan(joined_df).count("skew=true") == 2


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("first_key", [0, 1])
def test_salting_preserves_join_results(spark, copies, how, first_key):
    right_df = spark.range(2 * first_key, 900).select(
        floor(col("id") / 2).alias("k"), "id"
    )
    joined_df = salted_join(copies, right_df, "k", how)
    assert "_salt" in executed_plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(copies.join(right_df, "k", how))
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_duplicate_rows_and_null_keys_are_split_with_or_without_aqe(
    spark, copies, adaptive
):
    settings = {
        "spark.sql.adaptive.enabled": adaptive,
        "spark.sql.shuffle.partitions": "32",
    }
    lookup_df = spark.range(60_000).selectExpr("id AS k", "-id AS detail")
    with session_settings(spark, settings):
        assert max_partition_share(copies.join(lookup_df, "k", "left")) > 0.3
        assert max_partition_share(lookup(copies, lookup_df, "k")) < 0.1


def test_skips_salting_for_uniform_keys_and_broadcast_joins(spark, copies):
    uniform_df = spark.range(100_000).toDF("k")
    assert "_salt" not in executed_plan(
        lookup(uniform_df, uniform_df, "k").groupBy().count()
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        plan = executed_plan(lookup(copies, spark.range(9).toDF("k"), "k"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_hot_key_detection_task_result_size_does_not_grow_with_partitions(
    spark, tmp_path_factory
):
    keys_df = spark.range(70_000_000, numPartitions=4).toDF("k")

    def measure_mean_result_bytes(num_partitions):
        settings = {"spark.sql.shuffle.partitions": str(num_partitions)}
        log_dir = tmp_path_factory.mktemp("log")
        with session_settings(spark, settings), logged_events(spark, log_dir) as events:
            lookup(keys_df, keys_df, "k")
        tasks = [event for event in events if event.get("Task Type") == "ResultTask"]
        return sum(task["Task Metrics"]["Result Size"] for task in tasks) / len(tasks)

    assert measure_mean_result_bytes(400) < 1.2 * measure_mean_result_bytes(100)
