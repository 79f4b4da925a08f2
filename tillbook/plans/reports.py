"""Standard reporting pipeline: reads five delimited exports and writes eight CSV reports."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.times import in_year
from tillbook.operators.frames import create_small_df
from tillbook.plans.entities import COUNTRY
from tillbook.plans.orders import count_by_country, count_by_month
from tillbook.plans.overview import (
    compute_headline_counts,
    describe_columns,
    profile_tables,
)
from tillbook.plans.products import build_scorecard, get_top_product
from tillbook.plans.revenue import REPORT_YEAR, sum_by_category
from tillbook.plans.reviews import count_by_score, summarize_scores
from tillbook.plans.sellers import rank_sellers, sum_by_seller
from tillbook.sources.delimited import write_and_count
from tillbook.sources.marketplace import Marketplace
from tillbook.tables import (
    CORE_TABLES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    Table,
)
from tillbook.workspace import run_concurrently, stage, tidying_up

# Input columns required by the eight reports.
REPORTED_COLUMNS = {
    ORDERS: ("order_id", "customer_trx_id", "order_purchase_timestamp"),
    CUSTOMERS: ("customer_trx_id", *COUNTRY),
    ITEMS: ("order_id", "product_id", "seller_id", "price", "freight_value"),
    PRODUCTS: ("product_id", "product_category_name"),
    REVIEWS: ("order_id", "review_score"),
}


def standard_reports(
    spark: SparkSession,
    marketplace: Marketplace,
    year: int = REPORT_YEAR,
    *,
    summaries: bool = False,
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders keyed by output name for the eight reports and three optional ``summaries``.

    Each table is parsed and typed once, then staged as Parquet in the shared directory. Builders
    can run concurrently, and each blocks only on its own input tables.
    """
    locks = {table: Lock() for table in CORE_TABLES}
    staged: dict[Table, DataFrame] = {}

    def stage_table(table: Table) -> DataFrame:
        with locks[table]:
            if table not in staged:
                projected = marketplace.typed(table).select(*REPORTED_COLUMNS[table])
                staged[table] = stage(projected, table.name)
        return staged[table]

    def stage_tables(*tables: Table) -> list[DataFrame]:
        return run_concurrently(spark, stage_table, tables)

    def build_profile_report() -> DataFrame:
        return profile_tables(
            marketplace, dict(zip(CORE_TABLES, stage_tables(*CORE_TABLES)))
        )

    def build_revenue_report() -> DataFrame:
        orders, *other_tables = stage_tables(ORDERS, ITEMS, PRODUCTS)
        return sum_by_category(
            orders.filter(in_year("order_purchase_timestamp", year)), *other_tables
        )

    builders = {
        "dataset_profile": build_profile_report,
        "overview_counts": lambda: compute_headline_counts(
            *stage_tables(ORDERS, CUSTOMERS, ITEMS)
        ),
        "orders_by_country": lambda: count_by_country(*stage_tables(ORDERS, CUSTOMERS)),
        "orders_by_year_month": lambda: count_by_month(stage_table(ORDERS)),
        "review_score_distribution": lambda: count_by_score(stage_table(REVIEWS)),
        "revenue_by_category": build_revenue_report,
        "product_scorecard": lambda: build_scorecard(
            *stage_tables(ITEMS, PRODUCTS, REVIEWS)
        ),
        "seller_ranking": lambda: rank_sellers(sum_by_seller(stage_table(ITEMS))),
    }
    if summaries:
        builders |= {
            "dataset_schema": lambda: describe_columns(spark, marketplace),
            "review_summary": lambda: summarize_scores(stage_table(REVIEWS)),
            "top_product": lambda: get_top_product(
                *stage_tables(ITEMS, PRODUCTS, REVIEWS)
            ),
        }
    return builders


def run_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    year: int = REPORT_YEAR,
    single_file: bool = False,
    multi_line: bool = True,
    summaries: bool = False,
) -> DataFrame:
    """Load the five delimited exports and save the eight standard reports as CSV.

    Each report overwrites its own directory under ``output_dir``, so an interrupted run can be
    safely rerun. With ``single_file``, each directory contains one file. Without ``multi_line``,
    every line break ends a record, even inside quotes. With ``summaries``, the schema, the review
    summary and the top product are also saved. Exports may omit columns that no report uses.
    Returns the row count (``rows``) of each ``report``.
    """
    exports = Marketplace.from_delimited(spark, input_dir, multi_line=multi_line)
    exports = exports.needing_only(REPORTED_COLUMNS)
    with tidying_up(spark):
        builders = standard_reports(spark, exports, year, summaries=summaries)

        def write_report(name: str) -> tuple[str, int]:
            report_dir = f"{output_dir}/{name}"
            return name, write_and_count(
                builders[name](), report_dir, single_file=single_file
            )

        row_counts = run_concurrently(spark, write_report, list(builders))
    return create_small_df(spark, row_counts, "report string, rows bigint")
