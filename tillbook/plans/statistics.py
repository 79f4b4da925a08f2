"""Data profiling: summary statistics for each typed column of an export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    sqrt,
    try_divide,
    when,
)

from tillbook.functions.money import or_zero, total
from tillbook.operators.frames import create_small_df, union_all
from tillbook.sources.marketplace import Marketplace, cast_columns
from tillbook.tables import CORE_TABLES, Kind, Table

_COLUMN_KEY = ["dataset", "column_name"]
_TEMPORAL_KINDS = (Kind.TIME, Kind.DATE)


def unpivot_table(raw_df: DataFrame, table: Table) -> DataFrame:
    """Unpivot to one row per cell, with the typed value in ``text``, ``number`` or ``time``."""
    kinds = table.columns_with_doubles

    def build_cell_struct(name: str, kind: Kind) -> Column:
        target = (
            "text"
            if kind is Kind.TEXT
            else "time" if kind in _TEMPORAL_KINDS else "number"
        )
        dtypes = {"text": "string", "number": "double", "time": "timestamp_ntz"}
        cast_exprs = (
            f"cast({name if c == target else 'NULL'} AS {dtypes[c]}) AS {c}"
            for c in dtypes
        )
        return expr(f"struct('{name}' AS column_name, {', '.join(cast_exprs)})")

    cells = inline(array(*map(build_cell_struct, kinds, kinds.values())))
    return cast_columns(raw_df, kinds).select(
        lit(table.dataset).alias("dataset"), cells
    )


def compute_column_stats(cells: DataFrame) -> DataFrame:
    """Compute each column's statistics from its distinct values and their counts.

    Counts are partially aggregated before the shuffle, so frequent values do not cause skew.
    """
    counts = cells.groupBy(cells.columns).agg(count("*").alias("rows"))
    number, frequency = col("number"), col("rows")
    is_null = expr("text IS NULL AND number IS NULL AND time IS NULL")
    numeric_count = F.sum(when(number.isNotNull(), frequency))
    # Use two-pass variance to avoid losing precision when values are large and the spread is small.
    means = counts.groupBy(*_COLUMN_KEY).agg(
        (F.sum(number * frequency) / numeric_count).alias("mean")
    )
    sum_squared_deviations = F.sum(frequency * (number - col("mean")) ** 2)
    return (
        counts.join(broadcast(means), _COLUMN_KEY)
        .groupBy(*_COLUMN_KEY)
        .agg(
            total(when(is_null, frequency)).alias("null_values"),
            count_if(~is_null).alias("distinct_values"),
            or_zero(F.max(when(~is_null, frequency))).alias("top_value_rows"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            F.max("mean").alias("avg_number"),
            sqrt(try_divide(sum_squared_deviations, numeric_count - 1)).alias(
                "stddev_number"
            ),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each typed column: null and distinct counts, range, mean and standard deviation.

    Duplicate rows are included. ``top_value_rows`` is the row count of the most frequent non-null
    value, which indicates data skew if the column is used as a key.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    stats = compute_column_stats(
        union_all(unpivot_table(marketplace.raw(t), t) for t in CORE_TABLES)
    )
    column_keys = [
        (table.dataset, name) for table in CORE_TABLES for name in table.columns
    ]
    columns_df = create_small_df(
        spark, column_keys, "dataset string, column_name string"
    )
    count_columns = ["null_values", "distinct_values", "top_value_rows"]
    return columns_df.join(stats, _COLUMN_KEY, "left").fillna(0, count_columns)
