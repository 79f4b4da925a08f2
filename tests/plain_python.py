"""Reference parser for export files, using Python's csv module and per-value type conversion."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq

from tillbook.tables import EXPORT_LINES, Kind, Table


def read_export_files(
    data_dir: str, dataset: str | None = None
) -> dict[str, dict[int, str]]:
    """Return the lines of each export file, keyed and sorted by line number."""
    lines_by_file = defaultdict(dict)
    lines = (
        pq.read_table(EXPORT_LINES.parquet_path(data_dir))
        .sort_by("line_no")
        .to_pylist()
    )
    for line in lines:
        if dataset in (None, line["dataset"]):
            lines_by_file[line["file_name"]][line["line_no"]] = line["line_text"]
    return lines_by_file


def one_line_records(lines: dict[int, str]) -> list[list[str]]:
    """Parse each non-blank line after the header as a separate record."""
    data_lines = [
        text for line_no, text in lines.items() if line_no != 1 and text.strip()
    ]
    return [next(csv.reader([text], delimiter=";")) for text in data_lines]


def multi_line_records(lines: dict[int, str]) -> list[list[str]]:
    """Parse the records after the header, allowing quoted fields to span lines."""
    data_lines = [text + "\n" for line_no, text in lines.items() if line_no != 1]
    return [
        row
        for row in csv.reader(data_lines, delimiter=";")
        if len(row) > 1 or "".join(row).strip()
    ]


def parse_record(record: list[str], table: Table) -> tuple:
    """Convert a record to the table's schema, padding missing fields and dropping extra ones."""
    padded = record + [""] * len(table.columns)
    return tuple(
        parse_value(text, kind) for text, kind in zip(padded, table.columns.values())
    )


def parse_value(text: str, kind: Kind):
    """Parse text as the given type, returning None if it is empty or malformed."""
    if kind is Kind.TEXT:
        return text or None
    if kind is Kind.TIME:
        return _parse_datetime_strict(text, "%Y-%m-%d %H:%M") or _parse_datetime_strict(
            text, "%Y-%m-%d %H:%M:%S"
        )
    if kind is Kind.DATE:
        parsed = _parse_datetime_strict(text, "%Y-%m-%d")
        return parsed and parsed.date()
    if kind in (Kind.INTEGER, Kind.LONG):
        limit = 2**31 if kind is Kind.INTEGER else 2**63
        int_match = re.fullmatch(r"[+-]?[0-9]+", text.strip())
        return int(text) if int_match and -limit <= int(text) < limit else None
    float_match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
    )
    return float(text) if float_match else None


def _parse_datetime_strict(text: str, fmt: str) -> datetime | None:
    try:
        parsed = datetime.strptime(text, fmt)
    except ValueError:
        return None
    return parsed if parsed.strftime(fmt) == text else None
