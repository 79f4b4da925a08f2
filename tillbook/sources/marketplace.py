"""Read marketplace tables from Parquet or delimited files and cast them to their schemas."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.functions.parsing import parse_sql, quoted
from tillbook.functions.times import in_year
from tillbook.operators.frames import create_empty_df
from tillbook.sources import files
from tillbook.sources.delimited import read_delimited
from tillbook.tables import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    ORDER_UPDATES,
    PRODUCTS,
    REVIEWS,
    Kind,
    Table,
)


def cast_columns(df: DataFrame, schema: Mapping[str, Kind]) -> DataFrame:
    """Cast the columns in ``schema`` and pass the others through. No rows are dropped.

    Strings are parsed, with empty and invalid values becoming null. Columns that already have the
    target type are left unchanged, which preserves predicate pushdown on typed tables.
    """
    missing = [name for name in schema if name not in df.columns]
    if missing:
        raise ValueError(f"Columns {missing} are missing; found {df.columns}.")

    def build_cast_expr(name: str, dtype: str) -> str:
        if name in schema and dtype == "string":
            return f"{parse_sql(name, schema[name])} AS {quoted(name)}"
        if name in schema and dtype != schema[name].value:
            return f"try_cast({quoted(name)} AS {schema[name].value}) AS {quoted(name)}"
        return quoted(name)

    return df.selectExpr(*(build_cast_expr(name, dtype) for name, dtype in df.dtypes))


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, leaving all other values unchanged."""
    return cast_columns(
        df, {name: Kind.TEXT for name, dtype in df.dtypes if dtype == "string"}
    )


def is_delimited(spark: SparkSession, data_dir: str, table: Table) -> bool:
    """Return whether ``table`` exists in ``data_dir`` only as a delimited export."""
    has_parquet = files.exists(spark, table.parquet_path(data_dir))
    return not has_parquet and files.exists(spark, table.delimited_path(data_dir))


class Marketplace:
    """A set of marketplace tables, each loaded lazily on first access."""

    def __init__(self, reader: Callable[[Table], DataFrame]):
        self._read = cache(reader)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Marketplace:
        """Load each table in ``data_dir`` from Parquet, falling back to its delimited export."""
        parquet = cls.from_parquet(spark, data_dir)
        delimited = cls.from_delimited(spark, data_dir)
        return cls(
            lambda table: (
                delimited if is_delimited(spark, data_dir, table) else parquet
            ).raw(table)
        )

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Marketplace:
        """Load the Parquet tables in ``data_dir``, whether raw or already typed."""
        return cls(lambda table: spark.read.parquet(table.parquet_path(data_dir)))

    @classmethod
    def from_delimited(
        cls, spark: SparkSession, data_dir: str, *, multi_line: bool = True
    ) -> Marketplace:
        """Load semicolon-separated exports from ``data_dir``, resolving columns by header name."""

        def read_table(table: Table) -> DataFrame:
            df = read_delimited(
                spark, table.delimited_path(data_dir), multi_line=multi_line
            )
            return df if df.columns else create_empty_df(spark, table.raw_schema)

        return cls(read_table)

    def raw(self, table: Table) -> DataFrame:
        """Return a table as stored, with lowercase column names."""
        df = self._read(table)
        names = [name.lower() for name in df.columns]
        return df if names == df.columns else df.toDF(*names)

    def typed(self, table: Table) -> DataFrame:
        """Return a table with its columns cast to their declared types."""
        return cast_columns(self.raw(table), table.columns)

    def needing_only(self, required: Mapping[Table, Collection[str]]) -> Marketplace:
        """Return the same tables, adding missing columns as null unless they are ``required``."""

        def add_missing_columns(table: Table) -> DataFrame:
            df = self.raw(table)
            missing = [
                name
                for name in table.columns
                if name not in (*df.columns, *required[table])
            ]
            return df.withColumns(dict.fromkeys(missing, lit(None).cast("string")))

        return Marketplace(add_missing_columns)

    def orders_in(self, year: int) -> DataFrame:
        """Return typed orders purchased in ``year``, pushing the filter down to the scan."""
        df = self.raw(ORDERS)
        ts_col = "order_purchase_timestamp"
        if dict(df.dtypes)[ts_col] == "string":
            # Valid timestamps sort as strings, so the scan can skip other years before parsing.
            df = df.filter(col(ts_col).between(f"{year:04}", f"{year + 1:04}"))
        return cast_columns(df, ORDERS.columns).filter(in_year(ts_col, year))

    @cached_property
    def orders(self) -> DataFrame:
        """Order rows; may contain duplicate IDs."""
        return self.typed(ORDERS)

    @cached_property
    def customers(self) -> DataFrame:
        """Subscriber details for each order, plus subscribers with no orders."""
        return self.typed(CUSTOMERS)

    @cached_property
    def items(self) -> DataFrame:
        """One row per unit sold."""
        return self.typed(ITEMS)

    @cached_property
    def products(self) -> DataFrame:
        """Product catalogue entries; may contain duplicate IDs."""
        return self.typed(PRODUCTS)

    @cached_property
    def reviews(self) -> DataFrame:
        """Order-level reviews, including those with invalid scores."""
        return self.typed(REVIEWS)

    @cached_property
    def updates(self) -> DataFrame:
        """The order change feed; each row is a full snapshot of the order after the change."""
        return self.typed(ORDER_UPDATES)
