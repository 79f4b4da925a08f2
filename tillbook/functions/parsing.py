"""Strict parsing of exported string columns. Invalid values become null instead of raising.

Spark's casts accept many formats that are invalid in an export (``2024-1-2``, ``NaN``, ``1d``), so
a regex validates the format and the cast validates the calendar date or numeric range. Neither
depends on the session time zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillbook.tables import Kind

# Accepted formats: yyyy-MM-dd, yyyy-MM-dd HH:mm[:ss], integers and decimals.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_INTEGER_PATTERN = r"\s*+[+-]?\d++\s*+"
_DECIMAL_PATTERN = r"\s*+[+-]?(?:\d++\.?\d*+|\.\d++)"
_PATTERNS_BY_KIND = {
    Kind.DATE: _DATE_PATTERN,
    Kind.TIME: _DATE_PATTERN + r" \d\d:\d\d(?::\d\d)?",
    Kind.INTEGER: _INTEGER_PATTERN,
    Kind.LONG: _INTEGER_PATTERN,
    Kind.NUMBER: _DECIMAL_PATTERN + r"(?:[eE][+-]?\d++)?\s*+",
    Kind.AMOUNT: _DECIMAL_PATTERN + r"(?:[eE][+-]?0*\d{1,3})?\s*+",
}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def parse_sql(name: str, kind: Kind) -> str:
    """Build the SQL for :func:`parse`, so a whole table can be cast in one ``selectExpr``."""
    column = quoted(name)
    if kind is Kind.TEXT:
        return f"CASE WHEN {column} != '' THEN {column} END"
    cast_sql = f"try_cast({column} AS {kind.value})"
    is_valid_sql = rf"{column} RLIKE r'\A{_PATTERNS_BY_KIND[kind]}\z'"
    if kind is Kind.NUMBER:
        is_valid_sql += f" AND abs({cast_sql}) < double('infinity')"
    if kind is Kind.AMOUNT:
        # Cast long exponents via double: expanding 1e-99999999 exactly would stall the task.
        cast_sql += f" ELSE try_cast({parse_sql(name, Kind.NUMBER)} AS {kind.value})"
    return f"CASE WHEN {is_valid_sql} THEN {cast_sql} END"


def parse(name: str, kind: Kind) -> Column:
    """Parse the string column ``name`` as ``kind``, returning null for empty or invalid values."""
    return expr(parse_sql(name, kind))
