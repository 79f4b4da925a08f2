"""Compare each job with its reference SQL on sample, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_matches_sql,
    logged_events,
    sample_dir,
    find_unscalable_operators,
)
from tillbook.jobs import all_jobs
from tillbook.plain_sql import plain_sql
from tillbook.plans import revenue
from tillbook.session import session_settings

JOBS = all_jobs()
REFERENCE_QUERIES = {
    name: plain_sql(name, package)
    for package in ("plans", "streaming")
    for name in JOBS
    if (files(f"tillbook.{package}") / "sql" / f"{name}.sql").is_file()
}
# Streaming reports use the same reference query as their batch equivalents.
REFERENCE_QUERIES |= {
    f"stream_{job}": sql
    for job, sql in REFERENCE_QUERIES.items()
    if f"stream_{job}" in JOBS
}
ORDERED_JOBS = {
    "best_selling_products",
    "order_book",
    "orders_by_country",
    "orders_by_year_month",
    "product_scorecard",
    "revenue_by_category",
    "review_score_distribution",
    "seller_ranking",
}
EMPTY_INPUT_ROW_COUNTS = {
    "dataset_schema": 38,
    "column_statistics": 38,
    "approx_overview_counts": 3,
}


def check(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(
        result_df, data_dir, REFERENCE_QUERIES[name], ordered=name in ORDERED_JOBS
    )


@pytest.fixture(scope="module")
def spread_session(spark):
    session = spark.newSession()
    with session_settings(session, FORCE_SHUFFLE_CONF):
        yield session


@pytest.fixture(scope="module", params=REFERENCE_QUERIES)
def checks(request, spark, spread_session, messy_dir, empty_dir, tmp_path_factory):
    """Run one job's checks and return their futures and any unscalable plan operators.

    The checks run concurrently because each one leaves most cores idle.
    """
    log_dir = tmp_path_factory.mktemp("log")
    with logged_events(spark, log_dir) as events, ThreadPoolExecutor() as pool:
        futures = {
            "sample": pool.submit(check, spark, request.param, sample_dir("sf0.001")),
            "messy": pool.submit(check, spread_session, request.param, messy_dir),
            "empty": pool.submit(check, spark, request.param, empty_dir),
        }
    return futures, find_unscalable_operators(events)


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
def test_job_matches_reference_sql(checks, tables):
    futures, unscalable_operators = checks
    futures[tables].result()
    assert not unscalable_operators


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in REFERENCE_QUERIES]
)
def test_jobs_without_reference_sql_run_on_empty_tables(
    spark, empty_dir, tmp_path, name
):
    with logged_events(spark, tmp_path) as events:
        assert len(
            JOBS[name](spark, empty_dir).collect()
        ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert not find_unscalable_operators(events)


def test_detects_cross_join_upstream_of_checkpoint(
    spark, messy_dir, tmp_path, monkeypatch
):
    original_priced = revenue.priced
    monkeypatch.setattr(
        revenue, "priced", lambda df: original_priced(df).crossJoin(spark.range(2))
    )
    with logged_events(spark, tmp_path) as events:
        revenue.revenue_by_category(spark, messy_dir)
    assert find_unscalable_operators(events)
