"""Tests for exact deduplication: reference SQL parity and the sort's plan and partitioning."""

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    documents,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    max_partition_share,
    executed_plan,
    collect_rows,
)
from tillbook.llm import exact_dedup
from tillbook.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tillbook.session import session_settings
from tillbook.workspace import stage


def test_duplicate_groups_match_reference_sql(spark):
    variants = [
        "a b",
        "a  b",
        "a\tb",
        "a \r\n b",
        " a b",
        "a b ",
        "A b",
        "a\u00a0b",
        "ab",
    ]
    same_prefix = [generate_text(1, 500) + suffix for suffix in "xyx"]
    docs = documents(
        spark, enumerate([*EDGE_CASE_TEXTS * 2, *variants, *same_prefix, *["hot"] * 60])
    )
    assert_equals_sql(find_exact_duplicates(docs), EXACT_DUPLICATES_SQL, documents=docs)


def test_keeps_one_row_per_group_and_sorts_null_ids_last(spark):
    docs = documents(
        spark, [(2, "a"), (2, "a"), (None, "a"), (None, "b"), (None, "b"), (7, None)]
    )
    actual_df = find_exact_duplicates(docs).drop("text_sha256")
    expected = [(2, 2, 3, True), (2, 2, 3, False), (None, 2, 3, False), (7, 7, 1, True)]
    assert_same_rows(
        collect_rows(actual_df),
        [*expected, (None, None, 2, True), (None, None, 2, False)],
    )
    expected_df = documents(spark, [(2, "a"), (None, "b"), (7, None)])
    assert_same_rows(
        collect_rows(drop_exact_duplicates(docs)), collect_rows(expected_df)
    )


def test_hot_key_is_spread_across_partitions_in_one_shuffle(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        exact_dedup, "stage", lambda *args: staged_dfs.append(args[0]) or stage(*args)
    )
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 2 = 1, 'hot', string(id)) AS text"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        hot_key_df = find_exact_duplicates(docs).filter("doc_id % 2 = 1")
    counts_df = hot_key_df.groupBy("keep_id", "group_size", "kept").count()
    assert_same_rows(
        collect_rows(counts_df), [(1, 3000, True, 1), (1, 3000, False, 2999)]
    )
    assert max_partition_share(staged_dfs[0]) < 0.15
    assert executed_plan(staged_dfs[0]).count("Exchange ") == 1


@pytest.mark.parametrize("operator", [find_exact_duplicates, drop_exact_duplicates])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).count() == 0
