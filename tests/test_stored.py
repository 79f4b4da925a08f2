"""Tests for incrementally updated tables, including batch replays and interrupted commits."""

import pytest

from tests.support import (
    FORCE_SHUFFLE_CONF,
    Stopped,
    assert_same_rows,
    collect_rows,
    stop_before_commit,
)
from tillbook.operators.frames import create_small_df
from tillbook.session import session_settings
from tillbook.sources.stored import (
    AppendedTable,
    MergedTable,
    sum_by_key,
    replace_table,
    upsert_by_key,
)

TOTALS = "k string, n bigint"


@pytest.fixture(params=["rewritten", "folded on reading"])
def totals(request, spark, tmp_path):
    """Create a table with 20,000 keys in either copy-on-write or merge-on-read mode."""
    rewrite_threshold = 1 << 30 if request.param == "rewritten" else 0
    table = MergedTable(
        spark, str(tmp_path), TOTALS, sum_by_key("k"), rewrite_threshold, max_waiting=2
    )
    table.create(spark.range(20_000).selectExpr("md5(string(id)) AS k", "0 AS n"))
    return table


def make_increments(spark):
    return create_small_df(spark, [("a", 1), (None, 10)], TOTALS)


def read_nonzero_totals(table):
    return dict(collect_rows(table.read().filter("n != 0")))


def test_each_batch_is_merged_exactly_once(spark, totals):
    for batch_id in (1, 2, 2, 1, 3, 4, 4):
        totals.merge(make_increments(spark), batch_id)
    totals.create(make_increments(spark))
    assert read_nonzero_totals(totals) == {"a": 4, None: 40}
    assert totals.read().count() == 20_002


def test_uncommitted_batch_is_invisible_and_can_be_retried(spark, totals):
    for batch_id in (1, 2, 3):
        totals_before = read_nonzero_totals(totals)
        with stop_before_commit(), pytest.raises(Stopped):
            totals.merge(make_increments(spark), batch_id)
        assert read_nonzero_totals(totals) == totals_before
        totals.merge(make_increments(spark), batch_id)
    assert read_nonzero_totals(totals) == {"a": 3, None: 30}


def test_small_batch_does_not_rewrite_large_table(spark, totals, tmp_path):
    totals.merge(make_increments(spark), 1)
    assert (tmp_path / "copy-1").exists() == (totals.rewrite_below > 0)


def test_upsert_applies_latest_update_or_delete(spark):
    target_df = create_small_df(
        spark, [("kept", 1), ("replaced", 1), ("removed", 1)], TOTALS
    )
    changes_df = create_small_df(
        spark,
        [("replaced", 2, False, 1), ("replaced", 3, True, 2), ("removed", 4, False, 1)],
        f"{TOTALS}, keep boolean, batch_id bigint",
    )
    assert dict(collect_rows(upsert_by_key("k")(target_df, changes_df))) == {
        "kept": 1,
        "replaced": 3,
    }


@pytest.mark.parametrize("partition_by", [None, "n"])
def test_append_overwrites_replayed_batch(spark, tmp_path, partition_by):
    table = AppendedTable(spark, str(tmp_path / "log"), TOTALS, partition_by)
    assert table.read().count() == 0
    for batch_id in (0, 1, 1):
        table.append(make_increments(spark), batch_id)
    assert_same_rows(
        collect_rows(table.read()), collect_rows(make_increments(spark)) * 2
    )
    assert_same_rows(
        collect_rows(table.read(before=1)), collect_rows(make_increments(spark))
    )


def test_filtered_read_prunes_partitions(spark, tmp_path):
    table = AppendedTable(spark, str(tmp_path), TOTALS, "n")
    table.append(make_increments(spark), 0)
    pruned_df = table.read(
        partitions_of=create_small_df(spark, [(10,), (11,)], "n bigint")
    )
    assert collect_rows(pruned_df) == [(None, 10)]
    assert all("/n=10/" in path for path in pruned_df.inputFiles())


@pytest.mark.parametrize(("tasks", "files"), [(8, 1), (96, 3)])
def test_skewed_partition_of_duplicates_is_split_across_tasks(
    spark, tmp_path, tasks, files
):
    duplicates_df = spark.range(9_600, numPartitions=tasks).selectExpr(
        "'a' AS k", "1 AS n"
    )
    with session_settings(
        spark, {**FORCE_SHUFFLE_CONF, "spark.sql.shuffle.partitions": "64"}
    ):
        written_df = replace_table(duplicates_df, str(tmp_path), ["n"])
    assert (len(written_df.inputFiles()), written_df.count()) == (files, 9_600)
