"""Tests for price and freight metrics on small, hand-verifiable inputs."""

import pytest

from tests.support import assert_same_rows, records, collect_rows, write_tables
from tillbook.plans import pricing


def test_correlation_is_numerically_stable_for_close_values(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        products=records(
            "product_id product_weight_gr", ("a", "90000000"), ("b", "90000001")
        ),
        order_items=records(
            "product_id freight_value", *[("a", "800000.01"), ("b", "800000.02")] * 3
        ),
    )
    (row,) = pricing.freight_by_weight(spark, data_dir).collect()
    assert row.weight_freight_correlation == pytest.approx(1, abs=1e-9)


def test_price_index_ignores_product_mix_changes(spark, tmp_path):
    orders = [(f"m{month}", f"2024-0{month}-15 12:00") for month in (1, 2, 3, 5)]
    sales = [
        ("m1", "cheap", "10"),
        ("m2", "cheap", "11"),
        ("m2", "dear", "500"),
        ("m3", "dear", "250"),
        ("m5", "dear", "900"),
    ]
    data_dir = write_tables(
        tmp_path,
        shop_orders=records("order_id order_purchase_timestamp", *orders),
        order_items=records("order_id product_id price", *sales),
    )
    index_df = pricing.category_price_index(spark, data_dir)
    assert_same_rows(
        collect_rows(index_df.select("month", "price_change", "price_index")),
        [(1, None, 100.0), (2, 0.1, 110.0), (3, -0.5, 55.0), (5, None, 55.0)],
    )


def test_price_exactly_at_threshold_is_not_an_outlier(spark, tmp_path):
    prices = ["0.13", "0.14", "0.69", "0.71", "3.50", "3.51"]
    data_dir = write_tables(
        tmp_path, order_items=[{"product_id": "p", "price": p} for p in prices]
    )
    outliers_df = pricing.price_outliers(spark, data_dir).select(
        "price", "median_price", "direction"
    )
    assert_same_rows(
        collect_rows(outliers_df), [(0.13, 0.7, "low"), (3.51, 0.7, "high")]
    )
