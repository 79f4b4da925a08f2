"""Helpers for building small test corpora. All texts, addresses and labels are synthetic."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, collect_rows
from tillbook.operators.frames import create_empty_df, create_small_df

# Column names the operators use themselves, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = """
kept keep_id score spans span row content range run id group size words bucket trusted measures
label length ids offset sequence_id payload content_key verdict tokens host_words a.b
""".split()
_SYLLABLES = "ba de ki lo mu na pe ri so tu va we".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words. Texts with different seeds share no long n-grams."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " padded\u00a0with\u2003other \u0085 spaces  ",
    "İSTANBUL Straße ÉTÉ 東京 📦📦 \x00\x1c end",
    "x" * 30_000,
    generate_text(0, 20_000),
]


def table(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, adding columns whose names collide with the operators'."""
    df = (
        create_small_df(spark, rows, schema) if rows else create_empty_df(spark, schema)
    )
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.select("*", *(lit(name).alias(name) for name in extra_columns))


def documents(spark, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, list(rows), "doc_id long, text string")


def assert_equals_sql(actual_df: DataFrame, query: str, **tables: DataFrame) -> None:
    """Assert that ``actual_df`` matches a DuckDB query over ``tables`` on the query's columns."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        expected = connection.sql(query)
        assert_same_rows(
            collect_rows(actual_df.select(expected.columns)), expected.fetchall()
        )
