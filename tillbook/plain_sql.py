"""Reference implementations of the exact jobs, written in DuckDB SQL over the raw tables.

The queries live in ``sql`` directories next to the jobs. They are written for clarity rather than
scale, using global windows and self-joins. Tests compare the Spark jobs' output against them.
"""

from __future__ import annotations

from importlib.resources import files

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

_NUMBER_PATTERN = r"\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*"
CAST_SQL = {
    Kind.TEXT: "nullif({0}, '')",
    Kind.TIME: (
        "CASE WHEN {0} >= '0001' AND strftime(try_cast({0} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')"
        " IN ({0}, {0} || ':00') THEN try_cast({0} AS TIMESTAMP) END"
    ),
    Kind.DATE: (
        "CASE WHEN {0} >= '0001' AND strftime(try_cast({0} AS DATE), '%Y-%m-%d') = {0}"
        " THEN try_cast({0} AS DATE) END"
    ),
    Kind.INTEGER: r"try_cast(regexp_extract({0}, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER)",
    Kind.NUMBER: f"try_cast(regexp_extract({{0}}, '^{_NUMBER_PATTERN}$', 1) AS DOUBLE)",
    Kind.AMOUNT: f"try_cast(regexp_extract({{0}}, '^{_NUMBER_PATTERN}$', 1) AS DECIMAL(30, 10))",
}
_TYPED_VIEWS = {
    "order_rows": ORDERS,
    "customer_rows": CUSTOMERS,
    "item_rows": ITEMS,
    "product_rows": PRODUCTS,
    "review_rows": REVIEWS,
    "update_rows": ORDER_UPDATES,
}


def plain_sql(name: str, package: str = "plans") -> str:
    """Return the reference query ``name``, with CTEs for the typed tables and shared steps."""
    typed_ctes = (
        f"{view} AS ({_build_typed_select(table)})"
        for view, table in _TYPED_VIEWS.items()
    )
    ctes = ",\n".join([*typed_ctes, _read_sql_file("plans", "shared_steps")])
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql_file(package, name)})"


def _build_typed_select(table: Table) -> str:
    columns = (
        (
            name
            if name in table.arrives_typed
            else f"{CAST_SQL[kind].format(name)} AS {name}"
        )
        for name, kind in table.columns.items()
    )
    return f"SELECT {', '.join(columns)} FROM {table.name}"


def _read_sql_file(package: str, name: str) -> str:
    return (files(f"tillbook.{package}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
