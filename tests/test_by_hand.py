"""Boundary tests for the analytics jobs, using synthetic rows and hand-computed results."""

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, records, collect_rows, write_tables
from tillbook.jobs import all_jobs

JOBS = all_jobs()
NEW_YEAR = datetime(2024, 1, 1)


@pytest.fixture
def expect(spark, tmp_path):
    def assert_job_output(job_name, expected, condition="true", **tables):
        result_df = JOBS[job_name](spark, write_tables(tmp_path / job_name, **tables))
        assert_same_rows(collect_rows(result_df.filter(condition)), expected)

    return assert_job_output


def build_purchase_tables(*rows):
    """Build tables with one single-item order per (buyer, timestamp, seller/product, price) row."""
    columns = "subscriber_id order_purchase_timestamp seller_id price"
    facts = [
        {**fact, "order_id": f"o{n}", "customer_trx_id": f"c{n}", "freight_value": "0"}
        | {"product_id": fact["seller_id"]}
        for n, fact in enumerate(records(columns, *rows))
    ]
    return dict.fromkeys(["shop_orders", "customer_list", "order_items"], facts)


# Orders are exactly 60 calendar days apart for buyer "a" and 61 for "b", across a year boundary.
BUYERS = build_purchase_tables(
    ("a", "2023-12-31 00:00", "x", "100.01"),
    ("a", "2024-02-29 23:59", "x", "199.99"),
    ("b", "2023-12-01 23:59", "y", "149.99"),
    ("b", "2024-01-31 00:00", "y", "150"),
    ("c", "2024-01-01 00:00", "z", "150"),
)


def test_delivery_performance_compares_calendar_days(expect):
    deadlines = ["2023-12-31 23:59", "2024-01-01 23:59", "2024-01-02 00:00"]
    outcomes = [(1, "late"), (0, "on_time"), (-1, "early")]
    expect(
        "delivery_performance",
        [
            ("lost", None, None, None, None, None, "unknown"),
            *(
                ("o", None, None, datetime.fromisoformat(deadline), NEW_YEAR, *outcome)
                for deadline, outcome in zip(deadlines, outcomes)
            ),
        ],
        shop_orders=records(
            "order_id order_delivered_carrier_date",
            ("o", "2024-01-01 00:00"),
            ("o", deadlines[2]),
        ),
        order_items=records(
            "order_id shipping_limit_date", *zip("ooo", deadlines), ("lost", "")
        ),
    )


def test_customer_segment_thresholds_are_inclusive(expect):
    expected = [
        ("a", 2, 150.0, 60.0, "frequent", True),
        ("b", 2, 149.995, 61.0, "occasional", False),
        ("c", 1, 150.0, None, "one_time", True),
    ]
    expect("customer_segments", expected, **BUYERS)


def test_rfm_scores_count_only_strictly_lower_ranked_customers(expect):
    expected = [
        ("a", 0, 2, 300, 4, 2, 4),
        ("b", 29, 2, 299.99, 2, 2, 2),
        ("c", 59, 1, 150, 1, 1, 1),
    ]
    expect("customer_rfm_scores", expected, **BUYERS)


def test_cohort_retention_uses_calendar_months(expect):
    december = [
        (date(2023, 12, 1), *row)
        for row in [(0, 2, 2, 1), (1, 1, 2, 0.5), (2, 1, 2, 0.5)]
    ]
    expect("cohort_retention", [*december, (date(2024, 1, 1), 0, 1, 1, 1)], **BUYERS)


def test_monthly_ranking_allows_ties_and_lags_one_calendar_month(expect):
    expected = [
        (2023, 12, "y", 149.99, 1, 1, None),
        (2023, 12, "x", 100.01, 1, 2, None),
        (2024, 1, "y", 150, 1, 1, 1),
        (2024, 1, "z", 150, 1, 1, None),
        (2024, 2, "x", 199.99, 1, 1, None),
    ]
    expect("seller_monthly_ranking", expected, **BUYERS)


def test_abc_class_thresholds_are_inclusive(expect):
    sales = build_purchase_tables(
        *(("", "", *sale) for sale in zip("pqrs", ["40", "40", "15", "5"]))
    )
    expected = [
        ("p", 40, 0.8, "A"),
        ("q", 40, 0.8, "A"),
        ("r", 15, 0.95, "B"),
        ("s", 5, 1, "C"),
    ]
    expect("product_abc_classes", expected, **sales)


def test_preserves_large_and_high_precision_amounts(expect):
    sales = build_purchase_tables(
        ("", "2024-01-01 00:00", "huge", "1e18"), ("", "", "fine", "0.0049996")
    )
    expect(
        "seller_ranking",
        [(1, "huge", 1e18, 1, 1, 1e18), (2, "fine", 0, 1, 1, 0)],
        **sales,
    )
    expect(
        "product_abc_classes",
        [("huge", 1e18, 1.0, "A"), ("fine", 0.0049996, 1, "C")],
        **sales,
    )
    expect(
        "conform_dataset",
        [("Order_Items", "price", 0, 0, 2)],
        "column_name = 'price'",
        **sales,
    )


def test_revenue_bridge_decomposes_change_into_four_effects(expect):
    before = "2023-12-31 23:59"
    after = "2024-01-01 00:00"
    sales = [(before, "p", "10"), (before, "old", "7"), (after, "new", "5")]
    sales += [(after, "p", "12")] * 3
    tables = build_purchase_tables(
        *(("", *sale) for sale in [*sales, ("2025-01-01 00:00", "p", "99")])
    )
    expect("revenue_change_bridge", [("Unknown", 17, 41, 20, 6, 5, -7)], **tables)


BASKET = {
    "shop_orders": records(
        "order_id order_status order_purchase_timestamp customer_trx_id",
        ("o1", "delivered", "2024-01-01 00:00", "c1"),
        ("o1", "canceled", "2024-01-02 00:00", "c1"),
        ("o2", "delivered", "2023-12-31 23:59", "c2"),
    ),
    "customer_list": records(
        "customer_trx_id subscriber_id customer_city",
        *[
            ("c1", "a", None),
            ("c1", "a", "Ulm"),
            ("c2", "a", "Aachen"),
            (None, "b", "Bonn"),
        ],
    ),
    "order_items": records(
        "order_id order_item_id product_id price freight_value",
        *[
            ("o1", 1, "p", "10", "1"),
            ("o1", 1, "p", "10", "1"),
            ("o1", 2, "q", "5", None),
        ],
        *[("o2", 1, "q", "3", "0"), ("lost", None, None, "2", "0")],
    ),
    "products": records(
        "product_id product_category_name", ("p", "Toys"), ("p", "Toys")
    ),
    "order_reviews": records(
        "order_id review_score review_answer_timestamp",
        *[("o1", score, "2024-02-01 00:00") for score in "540"],
        ("o1", "1", None),
    ),
}


def test_order_totals_avoid_join_fanout_between_items_and_reviews(expect):
    expect(
        "order_totals",
        [("o1", NEW_YEAR, 3, 2, 0, 22, 3, 4)],
        "order_id = 'o1'",
        **BASKET,
    )


def test_revenue_cube_counts_multi_category_order_once_in_total(expect):
    cells = [("Toys", 22, 2, 1), ("Unknown", 3, 2, 2), (None, 25, 4, 2)]
    totals_filter = "year IS NULL AND customer_country IS NULL"
    expect(
        "revenue_cube", [(None, None, *cell) for cell in cells], totals_filter, **BASKET
    )


def test_reconciliation_steps_sum_to_reported_total(expect):
    steps = {
        "all_items": (5, 27),
        "unknown_order": (-1, -2),
        "undated_order": (0, 0),
        "other_years": (-1, -3),
        "repeated_order_rows": (3, 22),
        "repeated_product_rows": (4, 44),
        "reported": (10, 88),
    }
    expected = [(n, step, *steps[step]) for n, step in enumerate(steps, start=1)]
    expect("revenue_reconciliation", expected, **BASKET)


def test_net_revenue_excludes_orders_with_any_canceled_row(expect):
    expected = [("Toys", 22, 22, 0, 0, 1), ("Unknown", 0, 0, 0, 0, None)]
    expect("net_revenue_by_category", expected, **BASKET)


def test_profile_uses_latest_address_and_breaks_category_ties_by_name(expect):
    expected = [
        ("a", None, "Ulm", None, 2, NEW_YEAR, "Toys", 10 / 3),
        ("b", None, "Bonn", None, 0, None, None, None),
    ]
    expect("subscriber_profiles", expected, **BASKET)


def test_exact_duplicates_count_as_duplicate_keys_but_not_conflicts(expect):
    expected = [("Orders", 3, 0, 2, 1, 1, 2), ("Order_Items", 5, 1, 3, 1, 0, 2)]
    expect(
        "repeated_key_audit", expected, "dataset IN ('Orders', 'Order_Items')", **BASKET
    )


def test_join_coverage_counts_unmatched_rows_and_fanout(expect):
    expected = [
        ("items_to_orders", 5, 0, 1, 1, 3, 7),
        ("items_to_products", 5, 1, 2, 0, 2, 4),
    ]
    expect("join_coverage_audit", expected, "link LIKE 'items%'", **BASKET)


def test_timeline_audit_compares_with_previous_non_null_timestamp(expect):
    orders = records(
        "order_id order_purchase_timestamp order_delivered_carrier_date",
        ("early", "2024-01-01 00:00", "2023-12-31 23:59:59"),
        ("equal", "2024-01-01 00:00", "2024-01-01 00:00"),
    )
    expect(
        "order_timeline_audit",
        [("early", "handover", "purchase", 1)],
        shop_orders=orders,
    )


def test_reverting_to_earlier_status_creates_new_version(expect):
    next_day = datetime(2024, 1, 2)
    changes = [
        (1, NEW_YEAR, "new"),
        (2, NEW_YEAR, None),
        (3, next_day, "new"),
        (4, next_day, "new"),
    ]
    duplicated_changes = [(*change, "o") for change in changes * 2]
    updates = records("update_id changed_at order_status order_id", *duplicated_changes)
    expected = [
        ("o", 1, "new", NEW_YEAR, NEW_YEAR, False),
        ("o", 2, None, NEW_YEAR, next_day, False),
        ("o", 3, "new", next_day, None, True),
    ]
    expect("order_status_history", expected, order_updates=updates)


def test_column_statistics_use_parsed_values(expect):
    items = records(
        "order_id price freight_value shipping_limit_date",
        ("a", "1.50", "1000000000000", "2024-01-01 00:00"),
        ("A", " 1.5", "1000000000001", "2024-01-01 00:00:00"),
        ("", "0", "1000000000002", "soon"),
        ("a", "-0", "n/a", None),
    )
    expected = [
        ("order_id", 1, 2, 2, *[None] * 6),
        ("price", 0, 2, 2, 0, 1.5, 0.75, 0.75**0.5, None, None),
        ("freight_value", 1, 3, 1, 1e12, 1e12 + 2, 1e12 + 1, 1.0, None, None),
        ("shipping_limit_date", 2, 1, 2, *[None] * 4, NEW_YEAR, NEW_YEAR),
    ]
    expected = [("Order_Items", *column_stats) for column_stats in expected]
    expect("column_statistics", expected, "distinct_values > 0", order_items=items)


def test_canonical_spelling_is_most_frequent_with_lexicographic_tiebreak(expect):
    categories = [
        "toys",
        "toys",
        "toys",
        "Toys ",
        "Toys ",
        "art",
        "ART",
        "Tools",
        "",
        None,
    ]
    expect(
        "label_spelling_audit",
        [
            ("product_category_name", "Toys ", 2, "toys"),
            ("product_category_name", "art", 1, "ART"),
        ],
        products=records("product_category_name", *zip(categories)),
        shop_orders=records("order_status", ("TOYS",)),
    )


def test_near_miss_audit_excludes_exact_matches(expect):
    expect(
        "near_miss_id_audit",
        [
            ("Order_Items", "order_id", " ab", 2, "Ab"),
            ("Order_Reviews", "order_id", "CD", 1, "cd"),
        ],
        shop_orders=records("order_id", *zip(["ab", "Ab", "cd", "cd", None])),
        order_items=records("order_id", *zip([" ab", " ab", "Ab", "a b", "ef", None])),
        order_reviews=records("order_id", ("CD",), ("cd",)),
    )
