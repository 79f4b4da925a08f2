"""Warehouse tables for reporting, and the jobs that keep them in sync with the change feed."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
)

from tillbook.functions.money import TOTAL_TYPE, or_zero, total
from tillbook.functions.text import fill_unknown
from tillbook.functions.times import month_of, year_and_month
from tillbook.operators.frames import (
    cast_decimals_to_double,
    filter_non_null,
    union_all,
)
from tillbook.operators.joins import lookup, salted_join
from tillbook.operators.ordered import number_runs
from tillbook.plans.entities import (
    get_customer_orders,
    get_dated_orders,
    get_latest_updates,
    priced,
    with_category,
)
from tillbook.plans.revenue import sum_by_month
from tillbook.sources.marketplace import Marketplace
from tillbook.sources.stored import MergedTable, replace_partitions, replace_table
from tillbook.tables import ORDERS
from tillbook.workspace import output_folder, materialize, stage

_MONTH_COLUMNS = ("year", "month")
_MONTHLY_REVENUE_SCHEMA = (
    f"total_orders bigint, total_revenue {TOTAL_TYPE}, year int, month int"
)


def build_item_facts(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return exactly one row per unit sold, with its purchase time, buyer, country and category."""
    units = with_category(priced(items), products)
    return lookup(
        units, get_customer_orders(orders, customers), "order_id", source=items
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "revenue",
        "purchased_at",
        *year_and_month("purchased_at"),
        "subscriber_id",
        fill_unknown("customer_country").alias("customer_country"),
        "product_category_name",
    )


def apply_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each order, replacing all of that order's existing rows.

    Previously updated rows retain their change metadata and are ranked with the incoming updates,
    so the merge is idempotent and handles late or out-of-order updates.
    """
    changes = filter_non_null(updates, "order_id").select(*stored.columns)
    changed_ids = changes.select("order_id").distinct()
    prior_updates = filter_non_null(stored, "update_id").join(
        changed_ids, "order_id", "left_semi"
    )
    unchanged = salted_join(stored, changed_ids, "order_id", "left_anti")
    return unchanged.unionByName(get_latest_updates(changes.unionByName(prior_updates)))


def current_orders(spark: SparkSession, path: str) -> MergedTable:
    """Return the stored orders table. Rows that were never updated have a null ``update_id``."""
    schema = f"{ORDERS.typed_schema}, update_id bigint, changed_at timestamp_ntz"
    return MergedTable(spark, path, schema, apply_updates)


def initialize_orders_table(table: MergedTable, orders: DataFrame) -> None:
    """Write the initial snapshot, unless the table is already initialized."""
    table.create(orders.withColumns({"update_id": lit(None), "changed_at": lit(None)}))


def merge_updates(table: MergedTable, updates: DataFrame) -> None:
    """Atomically merge one batch of updates into an initialized orders table."""
    last_batch = table.last_batch()
    if last_batch is None:
        raise ValueError(f"No orders table has been started in {table.folder}.")
    table.merge(updates, last_batch + 1)


def split_by_arrival_time(updates: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split the change feed into ``batches`` equal ``received_at`` intervals, earliest first."""
    min_ts, max_ts = updates.agg(F.min("received_at"), F.max("received_at")).first()
    if min_ts is None:
        return
    interval = (max_ts - min_ts) / batches + timedelta(seconds=1)
    bounds = [
        lit(str(min_ts + interval * n)).cast("timestamp_ntz")
        for n in range(batches + 1)
    ]
    for start, end in zip(bounds, bounds[1:]):
        yield updates.filter((col("received_at") >= start) & (col("received_at") < end))


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per consecutive run of an order's status."""
    changes = filter_non_null(updates, "order_id").select(
        "order_id", "changed_at", "update_id", "order_status"
    )
    numbered = number_runs(
        changes.distinct(),
        "run",
        of=["order_status"],
        order_by=["changed_at", "update_id"],
        within=["order_id"],
    )
    # Also assign each change to the previous version, whose valid_to is the earliest such change.
    run = col("run")
    version = col("version")
    changed_at = col("changed_at")
    return (
        numbered.withColumn("version", explode(array(run, run - 1).cast("array<int>")))
        .filter(version > 0)
        .groupBy("order_id", "version")
        .agg(
            F.max(when(version == run, col("order_status"))).alias("order_status"),
            F.min(when(version == run, changed_at)).alias("valid_from"),
            F.min(when(version < run, changed_at)).alias("valid_to"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def apply_purchase_time_updates(
    dated_orders: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each order's latest purchase time and all ``months`` it has been assigned to.

    The latest update applies even if its timestamp is null. A null timestamp yields a null month.
    """
    ts_col = "order_purchase_timestamp"
    changes = (
        filter_non_null(updates, "order_id")
        .groupBy("order_id")
        .agg(
            max_by(ts_col, struct("changed_at", "update_id")).alias(ts_col),
            collect_set(struct(month_of(ts_col).alias("month")))["month"].alias(
                "months"
            ),
        )
    )
    latest_ts = when(isnotnull("months"), col(ts_col)).otherwise(col("purchased_at"))
    months = array_union(coalesce("months", array()), array(month_of("purchased_at")))
    return dated_orders.join(changes, "order_id", "full").select(
        "order_id", latest_ts.alias("purchased_at"), months.alias("months")
    )


def write_monthly_revenue(dated_orders: DataFrame, items: DataFrame, path: str) -> None:
    """Write order counts and revenue partitioned by month, overwriting any existing report."""
    totals = sum_by_month(dated_orders, items)
    report = totals.select(
        *year_and_month("month_start"), "total_orders", "total_revenue"
    )
    replace_table(report, path, _MONTH_COLUMNS)


def read_monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Read the monthly revenue table, excluding months with no orders."""
    return (
        spark.read.schema(_MONTHLY_REVENUE_SCHEMA)
        .parquet(path)
        .filter(col("total_orders") > 0)
    )


def refresh_monthly_revenue(orders: DataFrame, items: DataFrame, path: str) -> None:
    """Recompute only the month partitions that an order moved into or out of.

    ``orders`` is the output of :func:`apply_purchase_time_updates`. Months are recomputed rather
    than adjusted, so the refresh is idempotent. A month with no remaining orders is reset to zero
    in the same write.
    """
    orders = stage(orders, "redated_orders")
    changes = orders.filter(size("months") > 1).select(
        explode("months").alias("month_start")
    )
    affected_months = stage(
        filter_non_null(changes, "month_start").distinct(), "affected_months"
    )
    # Safe to collect: there is at most one row per calendar month.
    months = [month for (month,) in affected_months.collect()]
    affected_orders = stage(
        orders.filter(month_of("purchased_at").isin(months)), "affected_orders"
    )
    affected_items = salted_join(items, affected_orders, "order_id", "left_semi")
    recomputed = (
        union_all([affected_months, sum_by_month(affected_orders, affected_items)])
        .groupBy(*year_and_month("month_start"))
        .agg(*(total(name).alias(name) for name in ("total_orders", "total_revenue")))
    )
    replace_partitions(recomputed, path, _MONTH_COLUMNS)


def order_item_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a denormalized fact table of units sold, partitioned by year and month.

    Each row includes revenue, purchase time, buyer, country and category, so monthly reports need
    no joins. Rows without a purchase time go to a separate partition.
    """
    tables = Marketplace.in_folder(spark, data_dir)
    facts = build_item_facts(
        tables.items, tables.orders, tables.customers, tables.products
    )
    path = output_folder(spark, output_dir, "item_facts")
    return cast_decimals_to_double(replace_table(facts, path, _MONTH_COLUMNS))


def orders_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Upsert the change feed into the stored orders table in batches.

    The table is initialized from the exported orders, and each order's latest change replaces its
    rows. Rerunning with the same ``output_dir`` reuses the table without adding duplicates.
    """
    tables = Marketplace.in_folder(spark, data_dir)
    target = current_orders(spark, output_folder(spark, output_dir, "current_orders"))
    initialize_orders_table(target, tables.orders)
    for batch in split_by_arrival_time(tables.updates, batches):
        merge_updates(target, batch)
    return target.read().drop("changed_at")


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each order's status history with validity intervals (SCD Type 2).

    A version is valid from the change that set its status until the next status change, so the
    table supports point-in-time queries.
    """
    history = build_status_history(Marketplace.in_folder(spark, data_dir).updates)
    return replace_table(history, output_folder(spark, output_dir, "status_history"))


def monthly_revenue_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rebuild: bool = True,
) -> DataFrame:
    """Write monthly revenue, refresh months affected by the change feed, and compare the results.

    Returns one row per month, with order counts and revenue before and after applying new orders
    and purchase time updates. With ``rebuild=False``, refreshes the existing report in
    ``output_dir``.
    """
    tables = Marketplace.in_folder(spark, data_dir)
    path = output_folder(spark, output_dir, "monthly_revenue")
    dated_orders = get_dated_orders(tables.orders)
    if rebuild:
        write_monthly_revenue(dated_orders, tables.items, path)
    before = materialize(read_monthly_revenue(spark, path)).alias("before")
    refresh_monthly_revenue(
        apply_purchase_time_updates(dated_orders, tables.updates), tables.items, path
    )
    after = read_monthly_revenue(spark, path).alias("after")
    return cast_decimals_to_double(
        before.join(after, list(_MONTH_COLUMNS), "full").select(
            *_MONTH_COLUMNS,
            or_zero("before.total_orders").alias("orders_before"),
            or_zero("after.total_orders").alias("orders_after"),
            or_zero("before.total_revenue").alias("revenue_before"),
            or_zero("after.total_revenue").alias("revenue_after"),
        )
    )
