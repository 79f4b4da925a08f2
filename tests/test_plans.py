"""Tests for physical plan properties that affect performance on a cluster."""

import pytest

from tests.support import executed_plan, logged_events, sample_dir
from tillbook.plans import conform, extracts, products, sellers
from tillbook.session import session_settings


@pytest.fixture
def full_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.mark.usefixtures("full_plans")
def test_year_filter_is_pushed_down_for_raw_and_typed_tables(spark, tmp_path):
    conform.conform_dataset(spark, sample_dir("sf0.001"), str(tmp_path))
    for data_dir in (sample_dir("sf0.001"), str(tmp_path)):
        plan = executed_plan(extracts.orders_in_year(spark, data_dir))
        assert "GreaterThanOrEqual(order_purchase_timestamp,2024" in plan


@pytest.mark.usefixtures("full_plans")
def test_type_parsing_preserves_column_pruning(spark):
    plan = executed_plan(sellers.seller_assortment(spark, sample_dir("sf0.001")))
    assert "ReadSchema: struct<product_id:string,seller_id:string>" in plan


def test_top_n_limit_is_applied_before_shuffle(spark):
    data_dir = sample_dir("sf0.001")
    assert "TakeOrderedAndProject" in executed_plan(
        products.best_selling_products(spark, data_dir)
    )
    plan = executed_plan(products.top_products_per_category(spark, data_dir))
    assert "row_number(), 5, Partial" in plan


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    ("job", "step"),
    [
        (sellers.seller_ranking, "rangepartitioning("),
        (products.product_scorecard, "products.parquet"),
    ],
)
def test_report_does_not_recompute_expensive_step(spark, tmp_path, job, step):
    with logged_events(spark, tmp_path) as events:
        job(spark, sample_dir("sf0.001"))
    start_events = [
        event for event in events if event["Event"].endswith("SQLExecutionStart")
    ]
    assert (
        sum(event["physicalPlanDescription"].count(step) for event in start_events) == 1
    )
