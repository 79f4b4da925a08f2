"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import csv
import itertools
import json
import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillbook.plain_sql import plain_sql
from tillbook.sources import files
from tillbook.tables import ALL_TABLES, Kind, Table

# Disable automatic broadcast joins and AQE partition coalescing.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_ARROW_TYPES = {
    Kind.INTEGER: pa.int32(),
    Kind.LONG: pa.int64(),
    Kind.TIME: pa.timestamp("us"),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop_before_commit(after: int = 0):
    """Let ``after`` batches commit, then fail with the next batch written but not committed."""
    original_touch = files.touch
    call_counter = itertools.count()

    def commit_or_fail(spark, path):
        if next(call_counter) == after:
            raise Stopped
        original_touch(spark, path)

    return mock.patch.object(files, "touch", commit_or_fail)


def read_csv_output(folder: Path) -> list[dict]:
    """Read the records from a directory of CSV part files, in order, with Python's csv module."""
    rows = []
    for part_path in sorted(folder.glob("*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def build_raw_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the raw export schema; omitted columns are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[kind] if name in table.arrives_typed else pa.string())
        for name, kind in table.columns.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write all tables to ``folder`` as Parquet; tables not named in ``rows`` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            build_raw_table(table, rows.get(table.name, ())),
            table.parquet_path(str(folder)),
        )
    return str(folder)


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(table.parquet_path(data_dir))
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.name} AS FROM '{source}'")
        result = connection.sql(query)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def sql_records(data_dir: str, query_name: str) -> list[dict]:
    """Run one of the library's plain SQL queries and return its rows as dictionaries."""
    schema, rows = run_sql(data_dir, plain_sql(query_name))
    return [dict(zip((name for name, _ in schema), row)) for row in rows]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples, preserving order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], *, ordered=False
) -> None:
    """Assert that the rows are equal, within a floating-point tolerance."""
    actual, expected = list(actual), list(expected)
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, *, ordered=False
) -> None:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query's."""
    schema, expected_rows = run_sql(data_dir, query)
    assert df.dtypes == schema, f"{df.dtypes} != {schema}"
    assert_same_rows(collect_rows(df), expected_rows, ordered=ordered)


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def logged_events(spark, folder: Path) -> Iterator[list[dict]]:
    """Capture Spark's event log for the ``with`` block; the yielded list is populated on exit."""
    jvm, sc, events = spark._jvm, spark._jsc.sc(), []
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8") as log_file:
        events.extend(map(json.loads, log_file))


def find_unscalable_operators(events: Iterable[dict]) -> set[str]:
    """Return the Cartesian products, nested loop joins and Python operators in executed plans."""
    plans = " ".join(event.get("physicalPlanDescription", "") for event in events)
    return set(
        re.findall("CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plans)
    )


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of a DataFrame's rows in its largest partition."""
    row_counts = Counter(
        row[-1] for row in collect_rows(df.selectExpr("*", "spark_partition_id()"))
    )
    return max(row_counts.values()) / row_counts.total()


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
