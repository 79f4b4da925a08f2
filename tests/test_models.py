"""Tests that models beat baselines on held-out data, score every row and avoid data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from itertools import pairwise
from statistics import median

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    records,
    collect_rows,
    sample_dir,
    sql_records,
    write_tables,
)
from tillbook.models import recommendations
from tillbook.models.clusters import (
    FEATURE_COLUMNS,
    customer_clusters,
    summarize_points,
)
from tillbook.models.complaints import complaint_terms, review_complaint_topics
from tillbook.models.demand import category_demand_forecast, forecast_daily_totals
from tillbook.models.freight import freight_model
from tillbook.models.late_delivery import late_delivery_model
from tillbook.models.repeat_purchase import repeat_purchase_model
from tillbook.models.review_text import low_review_text_model
from tillbook.operators.frames import create_small_df
from tillbook.plans.entities import buyer_orders, get_order_times
from tillbook.sources.marketplace import Marketplace
from tillbook.tables import ALL_TABLES

CUTOFF = datetime(2024, 7, 1)


@pytest.fixture(scope="module")
def large_dir():
    return sample_dir("sf0.1")


@cache
def dated_facts(data_dir):
    return [
        fact
        for fact in sql_records(data_dir, "order_item_facts")
        if fact["purchased_at"]
    ]


def area_under_curve(rows):
    """Compute ROC AUC from rows whose last two columns are the label and the score."""
    labels = np.array([row[-2] for row in rows])
    ranks = pd.Series([row[-1] for row in rows]).rank().to_numpy()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_scored(result_df, expected, highest=1.0):
    rows = collect_rows(result_df)
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0 <= row[-1] <= highest for row in rows)


def write_modified_sample(tmp_path, **overrides):
    """Write a copy of the sf0.01 sample, applying a per-row override to the given tables."""
    source_dir = sample_dir("sf0.01")
    tables = {
        t.name: pq.read_table(t.parquet_path(source_dir)).to_pylist()
        for t in ALL_TABLES
    }
    for name, override_fn in overrides.items():
        tables[name] = [{**row, **override_fn(row)} for row in tables[name]]
    return write_tables(tmp_path, **tables)


def override_from_cutoff(time_column, start="2024-07-01", **values):
    return lambda row: values if start <= (row[time_column] or "") < "2026" else {}


@pytest.mark.parametrize(
    ("model", "least"),
    [
        (late_delivery_model, 0.65),
        (low_review_text_model, 0.85),
        (repeat_purchase_model, 0.75),
    ],
)
def test_classifiers_meet_minimum_auc_on_holdout(spark, large_dir, model, least):
    assert area_under_curve(collect_rows(model(spark, large_dir))) >= least
    assert area_under_curve(collect_rows(model(spark, sample_dir("sf0.01")))) >= least


@pytest.mark.parametrize(
    ("model", "key", "changes"),
    [
        (
            late_delivery_model,
            ["order_id"],
            {
                "shop_orders": override_from_cutoff(
                    "order_delivered_customer_date",
                    order_delivered_customer_date="2025-06-01 00:00",
                )
            },
        ),
        (
            low_review_text_model,
            ["review_id", "order_id"],
            {
                "order_reviews": override_from_cutoff(
                    "review_creation_date", review_score="1"
                )
            },
        ),
        (
            freight_model,
            ["order_id", "order_item_id", "product_id"],
            {
                "order_items": override_from_cutoff(
                    "shipping_limit_date", freight_value="999"
                )
            },
        ),
        (
            repeat_purchase_model,
            ["subscriber_id"],
            {
                "shop_orders": override_from_cutoff(
                    "order_purchase_timestamp", order_id=None
                )
            },
        ),
        (
            category_demand_forecast,
            ["product_category_name", "day"],
            {
                "shop_orders": override_from_cutoff(
                    "order_purchase_timestamp", "2024-10-01", order_id=None
                )
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_future_data_does_not_leak_into_predictions(
    spark, tmp_path, model, key, changes
):
    def get_predictions(data_dir):
        result_df = model(spark, data_dir)
        rows = collect_rows(result_df.select(*key, result_df.columns[-1]))
        return {(*row[:-1], round(row[-1], 6)) for row in rows}

    assert get_predictions(sample_dir("sf0.01")) <= get_predictions(
        write_modified_sample(tmp_path, **changes)
    )


def test_every_delivered_holdout_order_is_scored(spark, messy_dir):
    orders = get_order_times(
        Marketplace.from_parquet(spark, messy_dir).orders
    ).collect()
    expected = [
        (o.order_id, o.delivered_at.date() > o.promised_at.date())
        for o in orders
        if o.delivered_at
        and o.promised_at
        and o.purchased_at
        and o.purchased_at >= CUTOFF
    ]
    assert_scored(late_delivery_model(spark, messy_dir), expected)


def test_every_holdout_review_with_comment_is_scored(spark, messy_dir):
    expected = [
        (r["review_id"], r["order_id"], r["review_score"] <= 2)
        for r in sql_records(messy_dir, "export_reviews")
        if r["review_score"] in range(1, 6) and r["review_comment_message_en"]
        if r["review_creation_date"] and r["review_creation_date"] >= CUTOFF
    ]
    assert_scored(low_review_text_model(spark, messy_dir), expected)


def test_every_existing_buyer_is_scored(spark, messy_dir):
    marketplace = Marketplace.from_parquet(spark, messy_dir)
    purchase_times = defaultdict(list)
    for _, buyer, purchased_at in collect_rows(
        buyer_orders(marketplace.orders, marketplace.customers)
    ):
        purchase_times[buyer].append(purchased_at)
    horizon_end = datetime(2024, 9, 29)
    expected = [
        (
            buyer,
            sum(t < CUTOFF for t in times),
            any(CUTOFF <= t < horizon_end for t in times),
        )
        for buyer, times in purchase_times.items()
        if min(times) < CUTOFF
    ]
    assert_scored(repeat_purchase_model(spark, messy_dir), expected)


def load_items_with_freight(spark, data_dir):
    items = collect_rows(Marketplace.from_parquet(spark, data_dir).items)
    return [
        (
            shipping_limit >= CUTOFF,
            (order_id, order_item_id, product_id, float(freight)),
        )
        for order_id, order_item_id, product_id, _, shipping_limit, _, freight in items
        if shipping_limit and freight is not None and freight >= 0
    ]


def test_every_holdout_item_has_freight_prediction(spark, messy_dir):
    expected = [
        item
        for is_holdout, item in load_items_with_freight(spark, messy_dir)
        if is_holdout
    ]
    assert_scored(freight_model(spark, messy_dir), expected, highest=100)


def test_freight_model_beats_median_baseline(spark, large_dir):
    baseline = median(
        item[-1]
        for is_holdout, item in load_items_with_freight(spark, large_dir)
        if not is_holdout
    )
    actual, predicted = np.array(
        [row[-2:] for row in collect_rows(freight_model(spark, large_dir))]
    ).T
    assert np.abs(actual - predicted).mean() <= 0.7 * np.abs(actual - baseline).mean()


def test_freight_model_fits_linear_rate_at_high_weights_despite_outliers(
    spark, tmp_path
):
    def make_item(kg, year, freight):
        shipping_limit = f"{year}-08-01 00:00"
        return {
            "product_id": str(kg),
            "shipping_limit_date": shipping_limit,
            "freight_value": str(freight),
        }

    weights = [*range(1, 61), 999, 1001]
    data_dir = write_tables(
        tmp_path,
        products=[
            {"product_id": str(kg), "product_weight_gr": f"{kg}e3"}
            for kg in [*weights, 1e9]
        ],
        order_items=[
            *(make_item(kg, 2023, 5 + 2 * kg) for kg in weights),
            *(
                make_item(1e9, 2023, 9),
                make_item(3, 2023, 1e6),
                make_item(999, 2024, 0),
                make_item(1001, 2024, 0),
            ),
        ],
    )
    predictions = sorted(
        row[-1] for row in collect_rows(freight_model(spark, data_dir))
    )
    assert predictions == pytest.approx([2003, 2007], rel=0.06)


def test_distant_points_fall_in_separate_grid_cells(spark):
    points_df = create_small_df(
        spark, [([0.0],), ([5.0],), ([50.0],)], "features array<double>"
    )
    means = summarize_points(points_df, 1).select("mean").distinct().collect()
    assert {mean[0] for (mean,) in means} == {0, 5, 50}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_within_cluster_variance_is_low(spark, size):
    buyers = customer_clusters(spark, sample_dir(size)).toPandas()
    features = np.log1p(buyers[list(FEATURE_COLUMNS)].fillna(0).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    squared_errors = (
        features - features.groupby(buyers.cluster).transform("mean")
    ) ** 2
    assert set(buyers.cluster) == set(range(5))
    assert squared_errors.to_numpy().sum() <= 0.3 * (features**2).to_numpy().sum()


def test_every_buyer_is_assigned_a_cluster(spark, messy_dir):
    expected = [
        tuple(row.values())[:4] for row in sql_records(messy_dir, "customer_segments")
    ]
    assert_scored(customer_clusters(spark, messy_dir), expected, highest=4)


def daily_units(data_dir):
    facts = dated_facts(data_dir)
    return Counter(
        (fact["product_category_name"], fact["purchased_at"].date()) for fact in facts
    )


def test_every_category_and_day_is_forecast(spark, messy_dir):
    units = daily_units(messy_dir)
    start = date(2024, 10, 1)
    days = [start + timedelta(days=offset) for offset in range(28)]
    categories = {category for category, day in units if day < start}
    expected = [
        (category, day, units[category, day]) for category in categories for day in days
    ]
    assert_scored(category_demand_forecast(spark, messy_dir), expected, highest=100)


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    units = daily_units(large_dir)
    last_week = date(2024, 9, 24)
    rows = collect_rows(category_demand_forecast(spark, large_dir))
    baseline_sse = sum(
        (
            actual
            - units[category, last_week + timedelta(days=(day - last_week).days % 7)]
        )
        ** 2
        for category, day, actual, _ in rows
    )
    assert (
        sum((actual - forecast) ** 2 for *_, actual, forecast in rows)
        <= 0.8 * baseline_sse
    )


def test_forecast_is_robust_to_bulk_order_outlier(spark, tmp_path):
    days = [str(date(2024, 9, 30) - timedelta(days=offset)) for offset in range(140)]
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            {"order_id": day, "order_purchase_timestamp": f"{day} 12:00"}
            for day in days
        ],
        order_items=[{"order_id": day} for day in days * 10 + [days[20]] * 700],
    )
    forecasts = [
        row[-1] for row in collect_rows(category_demand_forecast(spark, data_dir))
    ]
    assert forecasts == pytest.approx([10] * 28, rel=0.15)


def test_inactive_category_has_small_positive_forecast(spark, tmp_path):
    days = [str(date(2024, 9, 30) - timedelta(days=offset)) for offset in range(700)]
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            {"order_id": day, "order_purchase_timestamp": f"{day} 12:00"}
            for day in days
        ],
        order_items=[
            {"order_id": day, "product_id": str(day in days[500:])} for day in days
        ],
        products=[{"product_id": "True", "product_category_name": "idle"}],
    )
    forecast_df = category_demand_forecast(spark, data_dir).where(
        "product_category_name = 'idle'"
    )
    assert [0 < row[-1] < 0.05 for row in collect_rows(forecast_df)] == [True] * 28


@pytest.mark.parametrize("length", [30, 500])
def test_forecast_preserves_weekly_seasonality(length):
    series = np.resize([900.0, 800, 700, 700, 600, 0, 500], length + 10)
    assert forecast_daily_totals(series[:length], 10) == pytest.approx(
        series[length:], abs=0.5
    )


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for fact in dated_facts(large_dir):
        if fact["subscriber_id"] and fact["product_id"]:
            split = train if fact["purchased_at"] < CUTOFF else holdout
            split[fact["subscriber_id"]].add(fact["product_id"])
    popularity = Counter(product for products in train.values() for product in products)
    best_sellers = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )

    recommended = defaultdict(set)
    for buyer, _, product in collect_rows(
        recommendations.product_recommendations(spark, large_dir)
    ):
        recommended[buyer].add(product)
    assert recommended.keys() == train.keys()
    assert all(
        len(recommended[buyer] - purchased) == 10 for buyer, purchased in train.items()
    )

    def has_baseline_hit(buyer):
        candidates = [
            product
            for product in best_sellers[: len(train[buyer]) + 10]
            if product not in train[buyer]
        ]
        return not holdout[buyer].isdisjoint(candidates[:10])

    hits = sum(not holdout[buyer].isdisjoint(recommended[buyer]) for buyer in train)
    assert hits >= 1.1 * sum(map(has_baseline_hit, train))


@pytest.mark.usefixtures("spread_out")
def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(4)
    products = [f"p{i:02}" for i in range(60)]
    sizes = [1, 2, 3, 6] * 30 + [25, 40, 55, 60]
    histories = {
        f"b{n}": rng.choice(products, k, False).tolist() for n, k in enumerate(sizes)
    }
    histories |= {f"fan{n}": ["p00", products[1 + n % 45]] for n in range(100)}
    buyer_counts = Counter(
        product for history in histories.values() for product in history
    )
    pair_counts = Counter(
        frozenset(pair) for history in histories.values() for pair in pairwise(history)
    )

    def compute_confidence(antecedent, consequent):
        pair_count = pair_counts[frozenset((antecedent, consequent))]
        confidence = pair_count / (
            buyer_counts[antecedent] + recommendations.PRIOR_BUYERS
        )
        is_rule = (
            pair_count >= recommendations.MIN_BUYERS
            and confidence >= recommendations.MIN_CONFIDENCE
        )
        return round(Decimal(confidence), 7) if is_rule else 0

    def score(history, product):
        return buyer_counts[product] / len(histories) + float(
            sum(compute_confidence(p, product) for p in history)
        )

    expected = []
    for buyer, history in histories.items():
        ranked = sorted(
            (-score(history, product), product)
            for product in set(products) - set(history)
        )
        expected += [
            (buyer, rank, p) for rank, (_, p) in enumerate(ranked[:10], start=1)
        ]
    rows = [
        (buyer, product, datetime(2024, 1, 1) + timedelta(days=index // 2), index % 2)
        for buyer, history in histories.items()
        for index, product in enumerate([*history, None])
    ]
    purchases_df = create_small_df(
        spark,
        rows * 2,
        "subscriber_id string, product_id string, purchased_at timestamp_ntz, order_item_id int",
    )
    assert_same_rows(collect_rows(recommendations.recommend(purchases_df)), expected)


def test_recovers_topics_from_synthetic_complaints(spark, tmp_path):
    # Synthetic comments: three complaints and one compliment, all with the same filler words.
    comments = {
        "late": ("1", "the parcel came late"),
        "torn": ("2", "the box was torn and soaked"),
        "rude": ("1", "support was rude"),
        "vague": ("2", "📦 ..."),
        "happy": ("5", "the parcel came, the box was fine, and support too"),
    }
    reviews = [
        (review_id, score, f"{prefix} {text}")
        for review_id, (score, text) in comments.items()
        for prefix in ["Honestly,", "WELL:", ""] * 10
    ]
    columns = "review_id review_score review_comment_message_en"
    data_dir = write_tables(
        tmp_path, order_reviews=records(columns, *reviews, ("mute", "1", None))
    )
    topics_df = review_complaint_topics(spark, data_dir, topics=3)
    assert dict(
        Counter(collect_rows(topics_df.select("review_id", "topic_terms")))
    ) == {
        ("late", "came late"): 30,
        ("torn", "box torn, soaked"): 30,
        ("rude", "support rude"): 30,
        ("vague", "other"): 30,
    }


def test_rare_complaint_term_is_retained_in_large_corpus(spark):
    comments_df = spark.range(1_000_000).selectExpr(
        "1 AS review_score", "array(if(id < 3, 'mould', 'late')) AS terms"
    )
    assert {row.term for row in complaint_terms(comments_df).collect()} == {
        "mould",
        "late",
    }


def test_every_low_score_comment_is_assigned_one_topic(spark, data_dir):
    expected = [
        (r["review_id"], r["order_id"], r["review_score"])
        for r in sql_records(data_dir, "export_reviews")
        if r["review_score"] in (1, 2)
        if r["review_comment_title_en"] or r["review_comment_message_en"]
    ]
    assert_scored(
        review_complaint_topics(spark, data_dir).drop("topic_terms"), expected, 20
    )
