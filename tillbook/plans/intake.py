"""Ingest delimited files from other shops as a DataFrame with one row per line.

Lines are parsed on the executors, so a file of any size can be split across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    regexp_extract,
    split,
    transform,
)

from tillbook.functions.money import or_zero
from tillbook.functions.text import clean_name, has_content, lower_case
from tillbook.sources import files
from tillbook.sources.headers import parse_by_header, parse_header, disambiguate_names
from tillbook.sources.inference import inferred_type
from tillbook.sources.lines import (
    SEPARATOR,
    split_fields,
    assemble_records,
    fields,
    number_lines,
    read_blocks,
    single_line_records,
)
from tillbook.sources.marketplace import Marketplace, cast_columns
from tillbook.sources.stored import replace_table
from tillbook.tables import CORE_TABLES, EXPORT_LINES, ITEMS, REVIEWS, Table
from tillbook.workspace import output_folder, run_concurrently, stage

HEADER_LINE = 1


def is_header() -> Column:
    """Return a predicate matching a file's header line, or the record that starts on it."""
    return col("line_no") == HEADER_LINE


def parse_single_line_records(lines: DataFrame, table: Table) -> DataFrame:
    """Parse a dataset's records, treating each non-blank line after the header as one record."""
    table_lines = lines.filter(col("dataset") == table.dataset)
    return single_line_records(table_lines.filter(~is_header()))


def parse_multiline_records(lines: DataFrame, table: Table) -> DataFrame:
    """Parse a dataset's records, allowing quoted fields to span multiple lines."""
    table_lines = lines.filter(col("dataset") == table.dataset)
    return assemble_records(table_lines).filter(~is_header())


def cast_records(records: DataFrame, table: Table) -> DataFrame:
    """Cast record fields to the table's schema by position, keeping ``file_name``.

    Amounts are not rounded. Missing trailing fields are null and extra fields are dropped.
    """
    column_types = table.columns_with_doubles
    parsed = records.select(
        "file_name", fields("record_text", column_types).alias("record")
    )
    return cast_columns(parsed.select("file_name", "record.*"), column_types)


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return the raw (``as_delivered``) and cleaned (``names``) column names of each header."""
    raw_names = split("line_text", SEPARATOR)
    return lines.filter(is_header()).select(
        "dataset",
        "file_name",
        raw_names.alias("as_delivered"),
        transform(raw_names, clean_name).alias("names"),
    )


def load_tables(lines: DataFrame) -> dict[Table, DataFrame]:
    """Load each dataset as a DataFrame of strings, with ``file_name`` and cleaned column names.

    Declared columns come first, followed by any extra columns found in the files. Columns are
    resolved case-insensitively against each file's header and are null if absent from it.
    """
    headers = extract_file_headers(lines).withColumn(
        "names", disambiguate_names("names", "file_name")
    )
    headers = stage(headers, "headers")
    header_columns = (
        headers.select("dataset", explode("names").alias("name"))
        .groupBy("dataset", lower_case(col("name")))
        .agg(F.min("name"))
        .collect()
    )

    def load_table(table: Table) -> DataFrame:
        name_map = {column: column for column in table.columns}
        name_map |= {
            key: name
            for dataset, key, name in sorted(header_columns)
            if dataset == table.dataset
        }
        columns = list(name_map.values())
        return parse_by_header(
            parse_single_line_records(lines, table),
            headers,
            columns,
            keep=["file_name"],
        )

    return {table: load_table(table) for table in CORE_TABLES}


def describe_files(lines: DataFrame) -> DataFrame:
    """Return each file's single-line record count and cleaned header (null if it has none)."""
    row_counts = lines.groupBy("dataset", "file_name").agg(
        count_if(~is_header() & has_content("line_text")).alias("rows")
    )
    return row_counts.join(
        extract_file_headers(lines), ["dataset", "file_name"], "left"
    ).select(
        *row_counts.columns,
        array_size("names").alias("columns"),
        array_join("names", ", ").alias("column_list"),
    )


def infer_file_types(records: DataFrame) -> DataFrame:
    """Count non-empty values and infer the data type for each header column of each file."""
    names = posexplode(parse_header("record_text")).alias("place", "column_name")
    values = posexplode(split_fields(col("record_text"))).alias("place", "value")
    column_stats = (
        records.filter(~is_header())
        .select("file_name", values)
        .filter(col("value") != "")
        .groupBy("file_name", "place")
        .agg(count("*").alias("filled"), inferred_type("value").alias("type"))
    )
    header_columns = records.filter(is_header()).select("file_name", names)
    return header_columns.join(column_stats, ["file_name", "place"], "left").select(
        "file_name",
        (col("place") + 1).alias("position"),
        "column_name",
        or_zero("filled").alias("filled_values"),
        coalesce("type", lit("string")).alias("inferred_type"),
    )


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines table in ``folder``, falling back to a recursive scan of its CSV exports."""
    if files.exists(spark, EXPORT_LINES.parquet_path(folder)):
        return Marketplace.from_parquet(spark, folder).raw(EXPORT_LINES)
    blocks = read_blocks(
        spark, folder, recursiveFileLookup="true", pathGlobFilter="*.csv"
    )
    lines = number_lines(blocks)
    dataset_pattern = "|".join(table.dataset for table in CORE_TABLES)
    dataset = regexp_extract("file_name", rf"/({dataset_pattern})\.csv(/[^/]+)?\z", 1)
    return lines.withColumn("dataset", dataset).filter(col("dataset") != "")


def load_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the input files into five tables and return a summary of each file.

    Each non-blank line after the header is treated as one record, even inside quotes. The summary
    lists each file's record count and cleaned column names.
    """
    lines = read_export_lines(spark, data_dir)
    folder = output_folder(spark, output_dir, "deliveries")
    table_dfs = load_tables(lines)
    run_concurrently(
        spark,
        lambda table: replace_table(table_dfs[table], table.parquet_path(folder)),
        CORE_TABLES,
    )
    return describe_files(lines)


def header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input file's column names before and after cleaning."""
    name_pairs = posexplode(arrays_zip("as_delivered", "names")).alias("place", "name")
    return (
        extract_file_headers(read_export_lines(spark, data_dir))
        .select("file_name", name_pairs)
        .select(
            "file_name",
            (col("place") + 1).alias("position"),
            col("name.as_delivered").alias("raw_name"),
            col("name.names").alias("column_name"),
        )
    )


def delivered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input item files into typed rows, tolerating malformed records.

    Fields are mapped by position: missing fields are null and extra fields are dropped. An
    unparseable value becomes null without affecting the rest of the row.
    """
    return cast_records(
        parse_single_line_records(read_export_lines(spark, data_dir), ITEMS), ITEMS
    )


def delivered_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input review files into typed rows, preserving multiline comments.

    Quoted fields keep their semicolons, line breaks and surrounding spaces. Fields are mapped to
    the schema by position.
    """
    return cast_records(
        parse_multiline_records(read_export_lines(spark, data_dir), REVIEWS), REVIEWS
    )


def delivered_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input file from all its values.

    The inferred type is the first of integer, long, double, date and timestamp that fits every
    non-empty value, falling back to string. Use this to profile a new shop's files before loading.
    """
    return infer_file_types(assemble_records(read_export_lines(spark, data_dir)))
