"""Test that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import (
    assert_matches_sql,
    collect_rows,
    sample_dir,
    sql_records,
    write_tables,
)
from tillbook.operators.frames import filter_non_null
from tillbook.plain_sql import plain_sql
from tillbook.plans import estimates
from tillbook.plans.entities import with_category
from tillbook.sources.marketplace import Marketplace


@pytest.fixture(params=["large sample", "messy"])
def data_dir(request, messy_dir):
    """Use the messy dataset and the largest sample, since sketches are exact on small inputs."""
    return messy_dir if request.param == "messy" else sample_dir("sf0.1")


def test_approx_overview_counts_are_within_tolerance(spark, data_dir):
    exact = {
        row["metric"]: row["value"] for row in sql_records(data_dir, "overview_counts")
    }
    estimated = dict(collect_rows(estimates.approx_overview_counts(spark, data_dir)))
    assert estimated == pytest.approx(exact, rel=0.03)


def test_counts_distinct_buyers_at_each_rollup_level(spark, data_dir, tmp_path):
    buyers = defaultdict(list)
    for fact in sql_records(data_dir, "order_item_facts"):
        category = fact["product_category_name"]
        year = fact["year"]
        month = fact["month"]
        if year and fact["subscriber_id"]:
            for period in ((year, month), (year, None), (None, None)):
                buyers[category, *period].append(fact["subscriber_id"])

    estimated = collect_rows(
        estimates.approx_buyers_by_category(spark, data_dir, str(tmp_path))
    )
    assert len(estimated) == len(buyers)
    for *key, units, distinct_count in estimated:
        assert units == len(buyers[tuple(key)])
        assert distinct_count == pytest.approx(
            len(set(buyers[tuple(key)])), rel=0.05, abs=2
        )
    assert estimates.roll_up_buyers(spark.read.parquet(str(tmp_path))).count() == len(
        buyers
    )


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    marketplace = Marketplace.from_parquet(spark, data_dir)
    prices = defaultdict(list)
    priced_df = with_category(
        filter_non_null(marketplace.items, "price"), marketplace.products
    )
    for category, price in sorted(
        collect_rows(priced_df.select("product_category_name", "price"))
    ):
        prices[category].append(float(price))

    estimated = collect_rows(estimates.approx_price_quantiles(spark, data_dir))
    assert len(estimated) == 5 * len(prices)
    for category, percentile, count, price in estimated:
        min_rank = bisect_left(prices[category], price) + 1
        max_rank = bisect_right(prices[category], price)
        tolerance = 0.001 * count + 1
        assert count == len(prices[category])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_best_seller_at_start_of_input_is_not_evicted(spark, tmp_path):
    products = ["early"] * 30 + ["just short"] * 29 + [f"p{n}" for n in range(29_941)]
    data_dir = write_tables(
        tmp_path, order_items=[{"product_id": name} for name in products]
    )
    best_sellers_df = estimates.approx_best_selling_products(spark, data_dir)
    assert collect_rows(best_sellers_df) == [("early", 30, 30_000)]


def test_best_sellers_match_sql_when_cardinality_exceeds_sketch_size(spark):
    data_dir = sample_dir("sf0.1")
    best_sellers_df = estimates.approx_best_selling_products(spark, data_dir)
    assert_matches_sql(
        best_sellers_df, data_dir, plain_sql("approx_best_selling_products")
    )
