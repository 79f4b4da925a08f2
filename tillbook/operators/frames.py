"""Utilities for creating, filtering and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import DecimalType, StructType


def filter_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union small named DataFrames in the given order, storing each name in ``label_col``."""
    combined = union_all(
        df.select(lit(name).alias(label_col), "*", lit(index).alias("_place"))
        for index, (name, df) in enumerate(dfs.items())
    )
    return combined.orderBy("_place").drop("_place")


def symmetrize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Emit each edge and its reverse, with ``src`` and ``dst`` swapped, in a single pass."""
    swapped = struct(col(dst).alias(src), col(src).alias(dst))
    return edges.select(
        inline(array(struct(src, dst), swapped)), *edges.drop(src, dst).columns
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Call only after all sums and comparisons are done."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = (
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*null_cols).filter(lit(False))


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=struct_type.names), struct_type
    )
