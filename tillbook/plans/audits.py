"""Data quality audits for duplicate keys, referential integrity and out-of-order timestamps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.money import or_zero, total
from tillbook.functions.times import seconds_between
from tillbook.operators.frames import union_all
from tillbook.sources.marketplace import Marketplace, empty_as_null
from tillbook.tables import (
    CORE_TABLES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    Table,
)

# Table relationships: {join key: {relationship name: (source, target)}}.
RELATIONSHIPS = {
    "customer_trx_id": {"orders_to_customers": (ORDERS, CUSTOMERS)},
    "order_id": {
        "orders_to_items": (ORDERS, ITEMS),
        "items_to_orders": (ITEMS, ORDERS),
        "reviews_to_orders": (REVIEWS, ORDERS),
    },
    "product_id": {"items_to_products": (ITEMS, PRODUCTS)},
}

# Timestamp column for each order lifecycle step, in the expected sequence.
ORDER_STEP_COLUMNS = {
    "purchase": "order_purchase_timestamp",
    "approval": "order_approved_at",
    "handover": "order_delivered_carrier_date",
    "delivery": "order_delivered_customer_date",
}


def audit_key(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return a one-row summary of a table's null, duplicate and conflicting keys.

    Raw rows are compared by a 64-bit fingerprint to avoid shuffling long comments. The collision
    probability for two different rows is about 1 in 10^19.
    """
    df = empty_as_null(raw_df)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    fingerprint = xxhash64(*df.columns, *map(isnull, df.columns))
    key_stats = df.groupBy(*table.key).agg(
        count("*").alias("rows"),
        (F.min(fingerprint) != F.max(fingerprint)).alias("differ"),
    )
    row_count = col("rows")
    has_key = expr(" AND ".join(f"{column} IS NOT NULL" for column in table.key))
    return key_stats.agg(
        lit(table.dataset).alias("dataset"),
        total(row_count).alias("total_rows"),
        total(when(~has_key, row_count)).alias("null_key_rows"),
        count_if(has_key).alias("distinct_keys"),
        count_if(has_key & (row_count > 1)).alias("repeated_keys"),
        count_if(has_key & col("differ")).alias("conflicting_keys"),
        or_zero(F.max(when(has_key, row_count))).alias("max_rows_per_key"),
    )


def audit_relationships(
    marketplace: Marketplace, key: str, relationships: Mapping[str, tuple[Table, Table]]
) -> DataFrame:
    """Count the source rows a join on ``key`` would drop, keep or fan out, per relationship.

    No join is executed: all metrics come from per-key row counts computed in a single shuffle.
    """
    tables = list(
        dict.fromkeys(table for pair in relationships.values() for table in pair)
    )
    key_counts = (
        union_all(
            marketplace.typed(table).select(key, lit(1).alias(table.name))
            for table in tables
        )
        .groupBy(key)
        .agg(*(count(table.name).alias(table.name) for table in tables))
    )

    def compute_coverage(name: str, source: Table, target: Table) -> Column:
        source_count = col(source.name)
        match_count = when(col(key).isNotNull(), col(target.name))
        return struct(
            lit(name).alias("link"),
            total(source_count).alias("source_rows"),
            total(when(match_count.isNull(), source_count)).alias("null_key_rows"),
            total(when(match_count == 0, source_count)).alias("unmatched_rows"),
            total(when(match_count == 1, source_count)).alias("single_match_rows"),
            total(when(match_count > 1, source_count)).alias("multi_match_rows"),
            total(source_count * match_count).alias("joined_rows"),
        )

    findings = array(
        *(compute_coverage(name, *pair) for name, pair in relationships.items())
    )
    return key_counts.agg(findings.alias("findings")).select(inline("findings"))


def audit_timelines(orders: DataFrame) -> DataFrame:
    """Return order steps timestamped before the closest preceding step that has a timestamp."""
    steps = [
        when(
            isnotnull(ts_col), struct(lit(name).alias("name"), col(ts_col).alias("at"))
        )
        for name, ts_col in ORDER_STEP_COLUMNS.items()
    ]

    def compare_to_previous(index: int) -> Column:
        step = steps[index]
        previous = coalesce(*reversed(steps[:index]))
        return struct(
            step["name"].alias("step"),
            previous["name"].alias("previous_step"),
            seconds_between(step["at"], previous["at"]).alias("seconds_early"),
        )

    comparisons = array(*map(compare_to_previous, range(1, len(steps))))
    return orders.select("order_id", inline(comparisons)).filter(
        col("seconds_early") > 0
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting keys, since duplicates inflate revenue.

    Returns one row per table. A key conflicts when its rows differ in any raw column value.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return union_all(audit_key(marketplace.raw(table), table) for table in CORE_TABLES)


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows a join drops or fans out for each table relationship.

    Source rows are classified as having a null key, no match, one match or multiple matches.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return union_all(
        audit_relationships(marketplace, key, relationships)
        for key, relationships in RELATIONSHIPS.items()
    )


def order_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order records whose timestamps are out of sequence.

    The expected sequence is purchase, approval, carrier handover, delivery. Returns one row per
    out-of-sequence step, with the number of seconds it is early by.
    """
    return audit_timelines(Marketplace.in_folder(spark, data_dir).orders)
