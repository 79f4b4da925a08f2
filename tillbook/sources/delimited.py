"""Read semicolon-separated exports and write comma-separated reports."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    expr,
    lit,
    min_by,
    struct,
)
from pyspark.sql.types import StructType

from tillbook.functions.text import BYTE_ORDER_MARK
from tillbook.operators.frames import cast_decimals_to_double
from tillbook.sources import files
from tillbook.sources.headers import parse_by_header, field_at, parse_header
from tillbook.sources.lines import (
    SEPARATOR,
    STANDARD_QUOTING,
    split_fields,
    assemble_records,
    has_unclosed_quote,
    number_lines,
    read_blocks,
    single_line_records,
)
from tillbook.workspace import output_folder, materialize, stage

# Matches a plain-text first line terminated by a bare carriage return.
_CR_LINE_ENDING_PATTERN = re.compile(r"\s*[^\x00-\x08\n\r\ufffd]+\r+(?![\r\n])")
_FIRST_LINE_BYTES = 1 << 16

_CSV_OUTPUT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    **STANDARD_QUOTING,
}


def clean_headers(df: DataFrame) -> DataFrame:
    """Strip byte-order marks and surrounding whitespace from column names."""
    names = [name.replace(BYTE_ORDER_MARK, "").strip() for name in df.columns]
    return df.toDF(*_merge_headers([names]))


def read_delimited(
    spark: SparkSession,
    path: str,
    *,
    separator: str = SEPARATOR,
    multi_line: bool = True,
) -> DataFrame:
    """Read a delimited UTF-8 file or directory as string columns with cleaned header names.

    Files of any size are read in splits. Each file is parsed using its own header (the first
    non-blank line), with nulls for columns that appear only in other files. Whitespace-only lines
    are skipped. Line endings may be LF or CRLF, or CR if all files use it. With ``multi_line``,
    quoted fields may contain line breaks.
    """
    blocks = read_blocks(spark, path, _detect_line_ending(spark, path))
    lines = single_line_records(blocks)
    text = col("record_text")
    first_row = lines.select(text).first()
    if first_row is None:
        return lines.select()

    layouts = (
        lines.groupBy("file_name")
        .agg(
            min_by(text, struct("block", "line_no")).alias("header"),
            count_if(text == first_row[0]).alias("like_first"),
            bool_or(lit(multi_line) & has_unclosed_quote(text, separator)).alias(
                "may_span"
            ),
        )
        .groupBy(parse_header("header", separator).alias("names"))
        .agg(
            F.min("file_name").alias("file_name"),
            bool_and(
                (col("header") == first_row[0])
                & expr("like_first = 1 AND NOT may_span")
            ).alias("is_plain"),
        )
        .collect()
    )
    columns = _merge_headers(
        row.names for row in sorted(layouts, key=lambda row: row.file_name)
    )
    if all(layout.is_plain for layout in layouts):
        # Skip line numbering: all records are single-line and the header can be filtered by value.
        parsed = lines.filter(text != first_row[0]).select(
            split_fields(text, separator).alias("fields")
        )
        return parsed.select(
            *(field_at(i).alias(name) for i, name in enumerate(columns))
        )
    return _parse_numbered_lines(number_lines(blocks), columns, separator, multi_line)


def write_csv(
    df: DataFrame, path: str, *, separator: str = ",", single_file: bool = False
) -> None:
    """Overwrite ``path`` with CSV that round-trips losslessly through :func:`read_csv`.

    Sort order is preserved across part files in filename order. ``single_file`` writes in a single
    task and is intended for results small enough to inspect manually.
    """
    output_df = df.coalesce(1) if single_file else df
    output_df.write.mode("overwrite").options(sep=separator, **_CSV_OUTPUT_OPTIONS).csv(
        path
    )


def write_and_count(df: DataFrame, path: str, *, single_file: bool = False) -> int:
    """Write with :func:`write_csv` and return the row count observed during the write."""
    observation = Observation()
    write_csv(
        df.observe(observation, F.count("*").alias("rows")),
        path,
        single_file=single_file,
    )
    return observation.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`. Each part file is read whole by a single task."""
    return (
        spark.read.schema(schema)
        .options(multiLine=True, **_CSV_OUTPUT_OPTIONS)
        .csv(path)
    )


def publish_report(
    report: DataFrame,
    name: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Materialize a report once, write it as CSV preserving row order, and return it.

    Amounts are written as exact decimals to avoid scientific notation such as ``1.2E7``.
    """
    result = materialize(report)
    write_csv(
        result,
        output_folder(report.sparkSession, output_dir, name),
        single_file=single_file,
    )
    return cast_decimals_to_double(result)


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    sample = files.read_first_bytes(spark, path, _FIRST_LINE_BYTES).decode(
        errors="replace"
    )
    return "\r" if _CR_LINE_ENDING_PATTERN.match(sample) else "\n"


def _merge_headers(headers: Iterable[Sequence[str]]) -> list[str]:
    """Return the case-insensitive union of column names, keeping the first casing seen."""
    canonical_names: dict[str, str] = {}
    for names in headers:
        duplicates = [
            name for name, count in Counter(map(str.lower, names)).items() if count > 1
        ]
        if any("\r" in name or "\n" in name for name in names):
            raise ValueError(
                "Some files end their lines in CR alone and others do not."
            )
        if duplicates:
            raise ValueError(f"Column names collide once cleaned: {duplicates}")
        for name in names:
            canonical_names.setdefault(name.lower(), name)
    return list(canonical_names.values())


def _parse_numbered_lines(
    lines: DataFrame, columns: Sequence[str], separator: str, multi_line: bool
) -> DataFrame:
    non_blank_lines = single_line_records(lines)
    names = parse_header(min_by("record_text", "line_no"), separator).alias("names")
    headers = non_blank_lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no"), names
    )
    headers = stage(headers, "headers")
    records = assemble_records(lines, separator) if multi_line else non_blank_lines
    data_records = records.join(headers, ["file_name", "line_no"], "left_anti")
    return parse_by_header(data_records, headers, columns, separator=separator)
