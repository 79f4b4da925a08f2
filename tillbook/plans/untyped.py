"""Load input files that have no declared schema into tables using schema inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from tillbook.functions.parsing import quoted
from tillbook.operators.frames import create_empty_df, union_all
from tillbook.operators.joins import salted_join
from tillbook.operators.ordered import dense_rank
from tillbook.plans.intake import infer_file_types, is_header, read_export_lines
from tillbook.sources import files
from tillbook.sources.headers import field_at, disambiguate_names
from tillbook.sources.inference import INFERRED_KINDS
from tillbook.sources.lines import split_fields, assemble_records
from tillbook.sources.stored import replace_table
from tillbook.tables import Kind
from tillbook.workspace import output_folder, run_concurrently, stage

_LINEAGE_COLUMNS = {"_file_name": "file_name", "_line_no": "line_no"}
# Maps each value column of the unpivoted output to (SQL type, *inferred types it holds).
_VALUE_COLUMN_TYPES = {
    "long_value": ("bigint", "integer", "long"),
    "double_value": ("double", "double"),
    "date_value": ("date", "date"),
    "timestamp_value": ("timestamp_ntz", "timestamp"),
    "string_value": ("string", "string"),
}
_CELL_SCHEMA = "file_name string, line_no bigint, position int, column_name string, inferred_type string"


def infer_file_schemas(records: DataFrame) -> DataFrame:
    """Infer each file's column ``names`` and ``types``, with one ``table`` number per schema."""
    fields = sort_array(
        collect_list(struct("position", "column_name", "inferred_type"))
    )
    schemas = (
        infer_file_types(records)
        .groupBy("file_name")
        .agg(
            fields["column_name"].alias("names"), fields["inferred_type"].alias("types")
        )
        .withColumn("names", disambiguate_names("names", *_LINEAGE_COLUMNS))
    )
    ranked = dense_rank(schemas, highest=["names", "types"], key="file_name")
    return ranked.withColumnRenamed("rank", "table")


def write_inferred_tables(lines: DataFrame, output_dir: str) -> list[DataFrame]:
    """Write and return one table per schema (``table-1``, ``table-2`` and so on).

    The ``files`` manifest maps each file to its table. Each record keeps its ``_file_name`` and
    ``_line_no``. Tables from a previous run are overwritten, or emptied if no longer needed.
    """
    spark = lines.sparkSession
    records = assemble_records(lines)
    manifest = replace_table(infer_file_schemas(records), f"{output_dir}/files")
    # Stage the records partitioned by table so that each write scans only its own partition.
    joined_df = salted_join(
        records.filter(~is_header()), manifest, "file_name", source=lines
    )
    staged_df = stage(
        joined_df.drop("names", "types"), "records", partition_by=["table"]
    )

    def write_table(schema: Row) -> DataFrame:
        typed_cols = (
            field_at(index)
            .cast(INFERRED_KINDS.get(inferred_type, Kind.TEXT).value)
            .alias(name)
            for index, (name, inferred_type) in enumerate(
                zip(schema.names, schema.types)
            )
        )
        table_df = (
            staged_df.filter(col("table") == schema.table)
            .withColumn("fields", split_fields(col("record_text")))
            .select(
                *(col(column).alias(name) for name, column in _LINEAGE_COLUMNS.items()),
                *typed_cols,
            )
        )
        return replace_table(table_df, f"{output_dir}/table-{schema.table}")

    schemas = manifest.drop("file_name").distinct().collect()
    stale_id = len(schemas) + 1
    while files.exists(spark, f"{output_dir}/table-{stale_id}"):
        replace_table(
            create_empty_df(spark, "_file_name string"),
            f"{output_dir}/table-{stale_id}",
        )
        stale_id += 1
    return run_concurrently(spark, write_table, schemas)


def list_cells(table: DataFrame) -> DataFrame:
    """Unpivot a table to one row per cell, with each value in the column matching its type."""
    type_labels = {kind.value: label for label, kind in INFERRED_KINDS.items()}

    def build_cell_struct(position: int, name: str, stored_type: str) -> Column:
        label = type_labels.get(stored_type, stored_type)
        return struct(
            lit(position).alias("position"),
            lit(name).alias("column_name"),
            lit(label).alias("inferred_type"),
            *(
                expr(
                    f"cast({quoted(name) if label in inferred_types else 'NULL'} AS {dtype})"
                ).alias(column)
                for column, (dtype, *inferred_types) in _VALUE_COLUMN_TYPES.items()
            ),
        )

    columns = enumerate(table.drop(*_LINEAGE_COLUMNS).dtypes, start=1)
    cells = array(
        *(build_cell_struct(position, *column) for position, column in columns)
    )
    return table.select(*_LINEAGE_COLUMNS, inline(cells)).withColumnsRenamed(
        _LINEAGE_COLUMNS
    )


def load_inferred_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each input file to a table, using a schema inferred from all of its values.

    Files with the same column names and types share a table. Returns the written data unpivoted
    to one row per record and column.
    """
    tables_dir = output_folder(spark, output_dir, "inferred_tables")
    tables = write_inferred_tables(read_export_lines(spark, data_dir), tables_dir)
    value_schema = ", ".join(
        f"{name} {dtype}" for name, (dtype, *_) in _VALUE_COLUMN_TYPES.items()
    )
    return union_all(
        [
            create_empty_df(spark, f"{_CELL_SCHEMA}, {value_schema}"),
            *map(list_cells, tables),
        ]
    )
