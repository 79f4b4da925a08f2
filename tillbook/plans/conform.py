"""Cast the exported tables to their declared types and report cast failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, expr

from tillbook.operators.frames import create_small_df
from tillbook.sources.delimited import read_csv, write_csv
from tillbook.sources.marketplace import Marketplace, cast_columns
from tillbook.sources.stored import replace_table
from tillbook.tables import CORE_TABLES, Table
from tillbook.workspace import output_folder, run_concurrently

_CAST_STATS_SCHEMA = (
    "dataset string, column_name string, "
    "missing_values bigint, unreadable_values bigint, typed_values bigint"
)


def write_typed_table(raw_df: DataFrame, table: Table, folder: str) -> list[tuple]:
    """Write the typed table to ``folder`` and return cast statistics for each converted column.

    Metrics are observed during the write, so the input is read and parsed only once.
    """
    columns = table.converted_columns
    non_empty_flags = {
        f"_filled_{name}": expr(f"string({name}) != ''") for name in columns
    }
    observation = Observation()
    typed_df = cast_columns(raw_df.withColumns(non_empty_flags), table.columns).observe(
        observation,
        count("*").alias("_rows"),
        *(count_if(flag).alias(flag) for flag in non_empty_flags),
        *(count(name).alias(name) for name in columns),
    )
    replace_table(typed_df.drop(*non_empty_flags), table.parquet_path(folder))
    stats = observation.get
    return [
        (
            table.dataset,
            name,
            stats["_rows"] - stats[flag],
            stats[flag] - stats[name],
            stats[name],
        )
        for name, flag in zip(columns, non_empty_flags)
    ]


def conform_tables(
    spark: SparkSession, marketplace: Marketplace, folder: str
) -> DataFrame:
    """Write all five typed tables and count missing, unparseable and typed values per column.

    Downstream jobs can use ``folder`` as their ``data_dir`` to skip parsing.
    """
    table_stats = run_concurrently(
        spark,
        lambda table: write_typed_table(marketplace.raw(table), table, folder),
        CORE_TABLES,
    )
    return create_small_df(
        spark, [row for stats in table_stats for row in stats], _CAST_STATS_SCHEMA
    )


def conform_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast and write the five tables, and report cast failures per column.

    Returns one row per converted column with its missing, unparseable and typed value counts. A
    spike in unparseable values is an early sign that an export's format has changed.
    """
    folder = output_folder(spark, output_dir, "typed_tables")
    return conform_tables(spark, Marketplace.in_folder(spark, data_dir), folder)


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows with their five time columns cast to timestamps."""
    return Marketplace.in_folder(spark, data_dir).orders


def typed_customer_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer row's subscription and first-order dates as date columns."""
    customers = Marketplace.in_folder(spark, data_dir).customers
    return customers.select(
        "customer_trx_id", "subscriber_id", "subscribe_date", "first_order_date"
    )


def typed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product rows with weight and dimensions cast to numeric types."""
    return Marketplace.in_folder(spark, data_dir).products


def typed_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's score as an integer, including out-of-range scores."""
    reviews = Marketplace.in_folder(spark, data_dir).reviews
    return reviews.select("review_id", "order_id", "review_score")


def export_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Export the typed reviews as CSV, overwriting existing output, and read the result back.

    Commas, quotes, line breaks and surrounding spaces in comments are preserved. Nulls are written
    as empty fields.
    """
    reviews = Marketplace.in_folder(spark, data_dir).reviews
    folder = output_folder(spark, output_dir, "reviews")
    write_csv(reviews, folder, single_file=single_file)
    return read_csv(spark, folder, reviews.schema)
