"""Tests that streaming matches batch results regardless of order, batch boundaries and restarts."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.plain_python import read_export_files, one_line_records, parse_record
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    build_raw_table,
    records,
    collect_rows,
    stop_before_commit,
)
from tillbook.jobs import all_jobs
from tillbook.plain_sql import plain_sql
from tillbook.plans.conform import conform_dataset
from tillbook.sources.marketplace import Marketplace
from tillbook.streaming.changes import HourlyChanges, OverdueOrders
from tillbook.streaming.ingest import OrderIngest
from tillbook.streaming.job import stream_tables
from tillbook.streaming.reports import CategoryRevenue, MonthlyOrders, SellerRanking
from tillbook.streaming.review_match import ReviewMatch
from tillbook.tables import ALL_TABLES, ORDERS, ORDER_UPDATES

BATCHES = 3


@pytest.fixture(scope="module")
def shuffled_dir(messy_dir, tmp_path_factory):
    """Write the messy tables in random row order, split into one file per micro-batch."""
    output_dir = tmp_path_factory.mktemp("shuffled")
    for table in ALL_TABLES:
        arrow_table = pq.read_table(table.parquet_path(messy_dir))
        indices = random.Random(2).sample(range(len(arrow_table)), len(arrow_table))
        table_dir = Path(table.parquet_path(str(output_dir)))
        table_dir.mkdir()
        for part in range(BATCHES):
            pq.write_table(
                arrow_table.take(indices[part::BATCHES]), table_dir / f"{part}.parquet"
            )
    return str(output_dir)


def run_with_restart(spark, make_job, data_dir):
    """Fail after writing the second batch but before Spark commits it, then resume as a new job."""
    initial_job = make_job()
    original_store = initial_job.store

    def store_then_fail(batch, batch_id):
        original_store(batch, batch_id)
        if batch_id == 1:
            raise Stopped

    initial_job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="Stopped"):
        initial_job.catch_up(stream_tables(spark, data_dir, files_per_batch=1))
    resumed_job = make_job()
    resumed_job.catch_up(stream_tables(spark, data_dir, files_per_batch=1))
    return resumed_job


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (MonthlyOrders, plain_sql("orders_by_year_month")),
        (SellerRanking, plain_sql("seller_ranking")),
        (ReviewMatch, plain_sql("stream_order_review_match", "streaming")),
        (OverdueOrders, plain_sql("stream_overdue_orders", "streaming")),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_result_is_correct_after_batch_replay(
    spark, shuffled_dir, tmp_path, kind, statement
):
    job = run_with_restart(spark, lambda: kind(spark, str(tmp_path)), shuffled_dir)
    assert_matches_sql(job.result(), shuffled_dir, statement)


def test_category_revenue_deduplicates_orders_across_batches(
    spark, shuffled_dir, tmp_path
):
    shop = Marketplace.from_parquet(spark, shuffled_dir)
    job = CategoryRevenue(spark, str(tmp_path), shop.orders_in(2024), shop.products)
    with stop_before_commit(after=1), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.catch_up(stream_tables(spark, shuffled_dir, files_per_batch=1))
    result_df = job.catch_up(stream_tables(spark, shuffled_dir, files_per_batch=1))
    assert_matches_sql(result_df, shuffled_dir, plain_sql("revenue_by_category"))


def test_hourly_changes_quarantines_late_updates_exactly_once(
    spark, shuffled_dir, tmp_path
):
    job = run_with_restart(
        spark, lambda: HourlyChanges(spark, str(tmp_path)), shuffled_dir
    )
    statement = plain_sql("stream_hourly_order_changes", "streaming")
    assert_matches_sql(job.result(), shuffled_dir, statement)
    updates = collect_rows(Marketplace.from_parquet(spark, shuffled_dir).updates)
    late_updates = {row for row in updates if row[2] - row[1] > timedelta(hours=24)}
    assert_same_rows(collect_rows(job.late_updates.read()), late_updates)


def test_small_batch_is_written_to_a_single_file(spark, messy_dir, tmp_path):
    job = HourlyChanges(spark, str(tmp_path))
    job.catch_up(stream_tables(spark, messy_dir))
    assert len(job.late_updates.read().inputFiles()) == 1


def test_ingest_writes_each_record_exactly_once(spark, shuffled_dir, tmp_path):
    job = run_with_restart(
        spark, lambda: OrderIngest(spark, str(tmp_path)), shuffled_dir
    )
    expected_report, expected_orders = [], []
    for file_name, lines in read_export_files(shuffled_dir, "Orders").items():
        raw_records = one_line_records(lines)
        parsed = [
            parse_record(record, ORDERS) for record in raw_records if len(record) == 8
        ]
        accepted = [row for row in parsed if row[0] and row[3]]
        counts = (
            len(accepted),
            len(raw_records) - len(parsed),
            len(parsed) - len(accepted),
        )
        expected_report.append((file_name, *counts, max(row[3] for row in accepted)))
        expected_orders += accepted
    assert_same_rows(collect_rows(job.result()), expected_report)
    assert_same_rows(
        collect_rows(job.orders.read().select(*ORDERS.columns)), expected_orders
    )


def test_overdue_alerts_update_as_files_arrive(spark, tmp_path):
    feed_dir = Path(ORDER_UPDATES.parquet_path(str(tmp_path)))
    feed_dir.mkdir()
    job = OverdueOrders(spark, str(tmp_path / "job"))

    def write_updates(*changes):
        file_index = len(list(feed_dir.iterdir()))
        rows = [
            (
                10 * file_index + offset,
                datetime(2025, 1, 1) + timedelta(hours=hour),
                order_id,
                status,
            )
            for offset, (hour, order_id, status) in enumerate(changes)
        ]
        updates = records("update_id changed_at order_id order_status", *rows)
        pq.write_table(
            build_raw_table(ORDER_UPDATES, updates), feed_dir / f"{file_index}.parquet"
        )

    def run_and_get_overdue_ids():
        return {
            row.order_id
            for row in job.catch_up(stream_tables(spark, str(tmp_path))).collect()
        }

    write_updates(
        (10, "idle", "approved"), (10, "slow", "approved"), (106, "slow", "shipped")
    )
    assert run_and_get_overdue_ids() == set()

    write_updates((107, None, "created"))
    with stop_before_commit(after=2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_and_get_overdue_ids()
    assert run_and_get_overdue_ids() == {"idle"}

    write_updates((20, "idle", "canceled"), (9, "slow", "approved"))
    assert run_and_get_overdue_ids() == {"slow"}


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("stream_orders_by_year_month", plain_sql("orders_by_year_month")),
        ("stream_seller_ranking", plain_sql("seller_ranking")),
        ("stream_revenue_by_category", plain_sql("revenue_by_category")),
        (
            "stream_order_review_match",
            plain_sql("stream_order_review_match", "streaming"),
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_streams_read_typed_tables(spark, messy_dir, tmp_path, name, statement):
    conform_dataset(spark, messy_dir, str(tmp_path))
    assert_matches_sql(all_jobs()[name](spark, str(tmp_path)), messy_dir, statement)


def test_delimited_stream_infers_columns_and_fails_on_header_mismatch(spark, tmp_path):
    export_dir = tmp_path / "Orders.csv"
    export_dir.mkdir()
    (export_dir / "1.csv").write_text(
        " Order_Purchase_Timestamp ;Order_ID\n2024-01-05 10:00;o1\n"
    )
    stream_df = stream_tables(spark, str(tmp_path)).raw(ORDERS)
    assert stream_df.columns == ["order_purchase_timestamp", "order_id"]
    (export_dir / "2.csv").write_text(
        "Order_ID;Order_Purchase_Timestamp\no2;2024-01-05 10:00\n"
    )
    with pytest.raises(StreamingQueryException, match="2.csv"):
        stream_df.writeStream.format("noop").trigger(
            availableNow=True
        ).start().awaitTermination()
