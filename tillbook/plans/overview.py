"""Dataset overview: table sizes, column types and headline metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructField

from tillbook.functions.money import item_revenue, ratio, total
from tillbook.operators.frames import union_with_labels, create_small_df
from tillbook.sources.delimited import publish_report
from tillbook.sources.marketplace import Marketplace
from tillbook.tables import CORE_TABLES, Table

_OUTPUT_TYPE_NAMES = {"decimal": "double", "timestamp_ntz": "timestamp"}


def profile_tables(
    marketplace: Marketplace, staged_tables: Mapping[Table, DataFrame] | None = None
) -> DataFrame:
    """Return each table's row count, column count and column names.

    Row counts come from ``staged_tables`` when provided, since those are cheaper to read.
    """

    def profile_table(table: Table) -> DataFrame:
        df = marketplace.typed(table)
        return (staged_tables[table] if staged_tables else df).agg(
            count("*").alias("rows"),
            lit(len(df.columns)).alias("columns"),
            lit(", ".join(df.columns)).alias("column_list"),
        )

    return union_with_labels(
        "dataset", {table.dataset: profile_table(table) for table in CORE_TABLES}
    )


def get_output_type(field: StructField) -> str:
    """Return the name of the data type used for a field in job output."""
    type_name = field.dataType.typeName()
    return _OUTPUT_TYPE_NAMES.get(type_name, type_name)


def describe_columns(spark: SparkSession, marketplace: Marketplace) -> DataFrame:
    """Return the position, name, type and nullability of every column in the five typed tables."""
    columns = [
        (table.dataset, position, field.name, get_output_type(field), field.nullable)
        for table in CORE_TABLES
        for position, field in enumerate(marketplace.typed(table).schema, start=1)
    ]
    schema = "dataset string, position int, column_name string, data_type string, nullable boolean"
    return create_small_df(spark, columns, schema)


def headline_ids(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> dict[str, DataFrame]:
    """Map each headline metric label to a DataFrame of the column to count, aliased as ``id``."""
    return {
        "Total Orders": orders.selectExpr("order_id AS id"),
        "Total Customers": customers.selectExpr("customer_trx_id AS id"),
        "Total Sellers": items.selectExpr("seller_id AS id"),
    }


def count_ids(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Count distinct order, customer and seller ids, both excluding and including null."""
    counts = (count("id").alias("without_null"), count("*").alias("with_null"))
    labeled_ids = headline_ids(orders, customers, items).items()
    return union_with_labels(
        "metric", {label: ids.distinct().agg(*counts) for label, ids in labeled_ids}
    )


def compute_headline_counts(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    *,
    count_null: bool = True,
) -> DataFrame:
    """Count distinct orders, customers and sellers. By default, null counts as one distinct id."""
    value = col("with_null" if count_null else "without_null")
    return count_ids(orders, customers, items).select("metric", value.alias("value"))


def dataset_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the size and column names of the five core tables.

    Duplicate and malformed rows are included, so row counts can be reconciled with the source
    system.
    """
    report = profile_tables(Marketplace.in_folder(spark, data_dir))
    return publish_report(report, "dataset_profile", output_dir)


def dataset_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the schema of the five typed tables, using job output types.

    Amounts are exact decimals internally but are listed as doubles to match the output.
    """
    return describe_columns(spark, Marketplace.in_folder(spark, data_dir))


def overview_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count_null: bool = True,
) -> DataFrame:
    """Save and return the number of distinct orders, customers and sellers.

    Customers are counted by ``customer_trx_id``. With ``count_null``, null counts as one distinct
    id in each table where it occurs.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    report = compute_headline_counts(
        marketplace.orders,
        marketplace.customers,
        marketplace.items,
        count_null=count_null,
    )
    return publish_report(report, "overview_counts", output_dir)


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headline counts with and without null ids, to show which are inflated by nulls."""
    marketplace = Marketplace.in_folder(spark, data_dir)
    return count_ids(marketplace.orders, marketplace.customers, marketplace.items)


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five core tables."""
    return profile_tables(Marketplace.in_folder(spark, data_dir)).select(
        "dataset", "rows"
    )


def sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time sales metrics in a single pass, as metric/value rows for a dashboard."""
    metrics = {
        "Units Sold": count("*"),
        "Total Revenue": total(item_revenue()),
        "Total Freight": total("freight_value"),
        "Revenue Per Unit": ratio(F.sum(item_revenue()), count(item_revenue())),
    }
    wide_metrics = Marketplace.in_folder(spark, data_dir).items.agg(
        *(expr.cast("double").alias(name) for name, expr in metrics.items())
    )
    return wide_metrics.unpivot([], list(metrics), "metric", "value")
