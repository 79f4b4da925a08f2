"""Tests for warehouse table contents after reruns, failures and incremental refreshes."""

from datetime import datetime

import pytest

from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    records,
    collect_rows,
    sample_dir,
    stop_before_commit,
    write_tables,
)
from tillbook.plain_sql import plain_sql
from tillbook.plans import warehouse
from tillbook.plans.entities import get_dated_orders
from tillbook.sources.marketplace import Marketplace


def test_fact_rebuild_drops_stale_partitions_and_keeps_null_dates(
    spark, messy_dir, tmp_path
):
    warehouse.order_item_facts(spark, sample_dir("sf0.001"), str(tmp_path))
    facts_df = warehouse.order_item_facts(spark, messy_dir, str(tmp_path))
    assert_matches_sql(facts_df, messy_dir, plain_sql("order_item_facts"))
    assert (tmp_path / "year=2024" / "month=1").is_dir()
    assert not (tmp_path / "year=2022").exists()
    assert not facts_df.filter("year IS NULL").isEmpty()


def test_merge_handles_out_of_order_and_duplicate_batches(spark, messy_dir, tmp_path):
    shop = Marketplace.from_parquet(spark, messy_dir)
    table = warehouse.current_orders(spark, str(tmp_path))
    warehouse.initialize_orders_table(table, shop.orders)
    first, second, third, fourth = warehouse.split_by_arrival_time(shop.updates, 4)
    for batch in (fourth, second, third, second, first):
        warehouse.merge_updates(table, batch)
    assert_matches_sql(
        table.read().drop("changed_at"), messy_dir, plain_sql("orders_upsert")
    )


@pytest.mark.parametrize("commits", [0, 2])
def test_upsert_resumes_after_failure(spark, messy_dir, tmp_path, commits):
    with stop_before_commit(after=commits), pytest.raises(Stopped):
        warehouse.orders_upsert(spark, messy_dir, str(tmp_path))
    result_df = warehouse.orders_upsert(spark, messy_dir, str(tmp_path), batches=2)
    assert_matches_sql(result_df, messy_dir, plain_sql("orders_upsert"))


def test_merge_requires_initialized_table(spark, messy_dir, tmp_path):
    updates_df = Marketplace.from_parquet(spark, messy_dir).updates
    with pytest.raises(ValueError, match="started"):
        warehouse.merge_updates(
            warehouse.current_orders(spark, str(tmp_path)), updates_df
        )


def test_refresh_rewrites_only_changed_month_partitions(spark, tmp_path):
    now = datetime(2024, 12, 20)
    data_dir = write_tables(
        tmp_path / "in",
        shop_orders=records(
            "order_id order_purchase_timestamp",
            ("stays", "2024-01-05 10:00"),
            ("moves", "2024-02-05 10:00"),
            ("blanked", "2024-03-05 10:00"),
            ("bystander", "2024-03-06 10:00"),
        ),
        order_items=records(
            "order_id price freight_value",
            ("moves", "7", "1"),
            ("bystander", "2", "0.5"),
        ),
        order_updates=records(
            "update_id changed_at received_at order_id order_purchase_timestamp",
            (1, now, now, "stays", "2024-01-09 10:00"),
            (2, now, now, "moves", "2024-04-05 10:00"),
            (3, now, now, "blanked", None),
        ),
    )
    shop = Marketplace.from_parquet(spark, data_dir)
    report_dir = tmp_path / "report"
    dated_orders_df = get_dated_orders(shop.orders)
    warehouse.write_monthly_revenue(dated_orders_df, shop.items, str(report_dir))
    original_files = set(report_dir.rglob("*.parquet"))

    for _ in range(2):
        updated_orders_df = warehouse.apply_purchase_time_updates(
            dated_orders_df, shop.updates
        )
        warehouse.refresh_monthly_revenue(
            updated_orders_df, shop.items, str(report_dir)
        )
        report_df = warehouse.read_monthly_revenue(spark, str(report_dir))
        actual = collect_rows(
            report_df.select("month", "total_orders", "total_revenue")
        )
        assert_same_rows(actual, [(1, 1, 0), (3, 1, 2.5), (4, 1, 8)])
    assert {path.parent.name for path in original_files if path.exists()} == {"month=1"}


def test_refresh_handles_reverted_purchase_month_change(spark, tmp_path):
    def run_refresh(*months, rebuild):
        now = datetime(2024, 12, 20)
        changes = [
            (n, now, "o1", f"2024-{month}-05 10:00") for n, month in enumerate(months)
        ]
        data_dir = write_tables(
            tmp_path / str(len(months)),
            shop_orders=records(
                "order_id order_purchase_timestamp", ("o1", "2024-02-05 10:00")
            ),
            order_updates=records(
                "update_id changed_at order_id order_purchase_timestamp", *changes
            ),
        )
        report_dir = str(tmp_path / "report")
        report_df = warehouse.monthly_revenue_refresh(
            spark, data_dir, report_dir, rebuild=rebuild
        )
        return sorted(
            collect_rows(report_df.select("month", "orders_before", "orders_after"))
        )

    assert run_refresh("04", rebuild=True) == [(2, 1, 0), (4, 0, 1)]
    assert run_refresh("04", "02", rebuild=False) == [(2, 0, 1), (4, 1, 0)]
