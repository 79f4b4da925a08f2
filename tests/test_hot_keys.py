"""End-to-end job tests on skewed tables where one key holds at least a third of the rows."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tests.support import max_partition_share, executed_plan, collect_rows
from tillbook.jobs import all_jobs
from tillbook.tables import CORE_TABLES

pytestmark = pytest.mark.usefixtures("spread_out")
JOBS = all_jobs()
ROWS = 90_000
HOT_ROWS = ROWS // 3


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Write skewed tables where every third row has the key ``hot`` in its ID columns."""
    data_dir = str(tmp_path_factory.mktemp("hot"))
    column_overrides = {
        "order_item_id": col("id"),
        "order_purchase_timestamp": lit("2024-05-06 07:08"),
        "customer_country": lit("Aland"),
        "product_category_name": lit("Toys"),
        "price": col("id"),
        "freight_value": lit("0.50"),
        "review_score": lit("4"),
    }
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    for table in CORE_TABLES:
        columns = (
            column_overrides.get(name, key if name.endswith("_id") else lit(None)).cast(
                "string"
            )
            for name in table.columns
        )
        df = spark.range(ROWS, numPartitions=8).select(*columns).toDF(*table.columns)
        df.write.parquet(table.parquet_path(data_dir))
    return data_dir


def test_duplicate_keys_multiply_totals_without_join_explosion(spark, hot_dir):
    """Naive joins would produce 27 trillion rows."""
    unique_rows = ROWS - HOT_ROWS
    (category,) = JOBS["revenue_by_category"](spark, hot_dir).collect()
    assert (category.total_items_sold, category.total_orders) == (
        HOT_ROWS**3 + unique_rows,
        1 + unique_rows,
    )
    assert collect_rows(JOBS["orders_by_country"](spark, hot_dir)) == [
        ("Aland", None, 1 + unique_rows)
    ]

    scorecard_df = JOBS["product_scorecard"](spark, hot_dir)
    assert scorecard_df.count() == ROWS
    assert scorecard_df.first().review_count == HOT_ROWS**2
    assert JOBS["top_product"](spark, hot_dir).collect() == [scorecard_df.first()]


@pytest.mark.parametrize(
    "name",
    ["order_destinations", "items_in_year", "item_categories", "item_review_scores"],
)
def test_extracts_do_not_fan_out_on_duplicate_keys(spark, hot_dir, name):
    extract_df = JOBS[name](spark, hot_dir)
    counts_df = extract_df.agg(count("*"), F.sum(extract_df.columns[-1]))
    assert collect_rows(counts_df) == [(ROWS, HOT_ROWS**2 + ROWS - HOT_ROWS)]


@pytest.mark.parametrize(
    "name",
    [
        "customer_segments",
        "delivery_performance",
        "price_outliers",
        "product_sales_and_ratings",
        "revenue_cube",
        "seller_rolling_revenue",
    ],
)
def test_hot_key_is_salted(spark, hot_dir, name):
    plan = executed_plan(JOBS[name](spark, hot_dir))
    assert re.search(r"hashpartitioning\(\w+_id#\d+, _salt", plan)


@pytest.mark.usefixtures("small_partitions")
@pytest.mark.parametrize(
    "name", ["delivery_performance", "item_categories", "order_destinations"]
)
def test_hot_key_is_split_across_partitions(spark, hot_dir, name):
    assert max_partition_share(JOBS[name](spark, hot_dir)) < 0.15


def test_salting_preserves_column_pruning(spark, hot_dir):
    plan = executed_plan(JOBS["unsold_products"](spark, hot_dir, year=2023))
    assert "_salt" in plan
    assert "ReadSchema: struct<order_id:string,product_id:string>" in plan
