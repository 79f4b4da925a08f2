"""Per-shop summaries. Each folder of export files is one shop and is summarized independently."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from tillbook.functions.money import or_zero, total
from tillbook.operators.frames import cast_decimals_to_double, union_all
from tillbook.plans.intake import is_header, read_export_lines
from tillbook.plans.overview import get_output_type
from tillbook.plans.products import get_top_product_per_group
from tillbook.plans.reviews import summarize_scores
from tillbook.sources.delimited import write_csv
from tillbook.sources.headers import parse_by_header, parse_header
from tillbook.sources.lines import assemble_records
from tillbook.sources.marketplace import cast_columns
from tillbook.tables import CORE_TABLES, ITEMS, PRODUCTS, REVIEWS, Table
from tillbook.workspace import output_folder, run_concurrently, stage

# The shop key is the folder path with its trailing slash, so top-level files also get a key ('').
_SHOP_EXPR = "regexp_extract(file_name, '(?s)^(.*/)') AS shop"
_FOLDER_EXPR = "if(shop = '', NULL, left(shop, length(shop) - 1)) AS folder"


def load_shops(lines: DataFrame) -> dict[Table, DataFrame]:
    """Load the five typed tables for all shops, with a ``shop`` key. Missing columns are null."""
    records = assemble_records(lines).filter(~is_header())
    headers = lines.filter(is_header()).select(
        "file_name", parse_header("line_text").alias("names")
    )
    headers = stage(headers, "headers")

    def load_table(table: Table) -> DataFrame:
        table_records = records.filter(col("dataset") == table.dataset)
        df = parse_by_header(
            table_records, headers, list(table.columns), keep=[expr(_SHOP_EXPR)]
        )
        return stage(cast_columns(df, table.columns), table.name)

    return dict(
        zip(CORE_TABLES, run_concurrently(lines.sparkSession, load_table, CORE_TABLES))
    )


def describe_shops(lines: DataFrame, tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the column name, data type and table row count for each shop, table and column."""
    dfs = (
        df.select("shop", lit(table.dataset).alias("dataset"))
        for table, df in tables.items()
    )
    row_counts = union_all([lines.selectExpr(_SHOP_EXPR), *dfs]).groupBy("shop")
    row_counts = row_counts.pivot(
        "dataset", [table.dataset for table in tables]
    ).count()
    column_metadata = (
        struct(
            lit(table.dataset).alias("dataset"),
            or_zero(table.dataset).alias("rows"),
            lit(position).alias("position"),
            lit(field.name).alias("column_name"),
            lit(get_output_type(field)).alias("data_type"),
        )
        for table, df in tables.items()
        for position, field in enumerate(df.drop("shop").schema, start=1)
    )
    return row_counts.select("shop", inline(array(*column_metadata)))


def run_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each shop's schema, review summary and top product, loading the input once.

    Columns are resolved from each file's header, so files may omit columns that no summary uses.
    The three CSV reports overwrite previous output. Returns one row per ``folder``.
    """
    lines = read_export_lines(spark, data_dir)
    summary_dir = output_folder(spark, output_dir, "shop_summaries")
    tables = load_shops(lines)
    summary_builders = {
        "dataset_schema": lambda: describe_shops(lines, tables),
        "review_summary": lambda: summarize_scores(tables[REVIEWS], per=["shop"]),
        "top_product": lambda: get_top_product_per_group(
            "shop", tables[ITEMS], tables[PRODUCTS], tables[REVIEWS]
        ),
    }

    def write_summary(name: str) -> DataFrame:
        summary = stage(summary_builders[name](), name)
        write_csv(_replace_shop_with_folder(summary), f"{summary_dir}/{name}")
        return summary

    schema, scores, top_products = run_concurrently(
        spark, write_summary, list(summary_builders)
    )
    counts = (
        schema.filter("position = 1")
        .groupBy("shop")
        .agg(total("rows").alias("total_records"))
    )
    overview = counts.join(scores, "shop", "left").join(top_products, "shop", "left")
    return cast_decimals_to_double(
        _replace_shop_with_folder(overview).fillna(
            0, ["valid_reviews", "invalid_reviews"]
        )
    )


def _replace_shop_with_folder(df: DataFrame) -> DataFrame:
    return df.selectExpr(_FOLDER_EXPR, "*").drop("shop")
