"""Parse delimited records from numbered lines without reading a whole file in a single task.

Whether a line starts a record depends on all preceding quotes. Each line containing a quote is
reduced to three flags, and each block is scanned speculatively for both initial states: outside
and inside a quoted field. One summary row per block resolves the actual state. Only lines that
belong to multiline records are then grouped together.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    from_csv,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.functions.money import or_zero
from tillbook.functions.text import has_content
from tillbook.workspace import stage

SEPARATOR = ";"
# Quotes inside quoted fields are escaped by doubling; backslashes are literal.
STANDARD_QUOTING = {"quote": '"', "escape": '"'}
RAGGED = "_ragged"
LINES_PER_BLOCK = 100_000

_BLOCK_KEY = ["file_name", "block"]
_LINE_KEY = ["file_name", "line_no"]
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


def fields(
    text: Column | str, names: Iterable[str], *, mark_ragged: bool = False
) -> Column:
    """Parse a record by position into a struct of strings; missing and empty fields are null.

    With ``mark_ragged``, an extra ``RAGGED`` field is set for records with the wrong field count.
    """
    options = {"sep": SEPARATOR, "mode": "PERMISSIVE", **STANDARD_QUOTING}
    if mark_ragged:
        names, options["columnNameOfCorruptRecord"] = [*names, RAGGED], RAGGED
    schema = StructType([StructField(name, StringType()) for name in names])
    return from_csv(text, schema.toDDL(), options)


def split_fields(text: Column, separator: str = SEPARATOR) -> Column:
    """Split a record into a variable-length array of unquoted fields."""
    sep = re.escape(separator)
    quoted_pattern = rf'\A"({_QUOTED_TEXT_PATTERN})"?\z'

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"')
        )
        return when(field.rlike(quoted_pattern), unescaped).otherwise(field)

    field_pattern = lit(f'{sep}((?:"{_QUOTED_TEXT_PATTERN}"?)?+[^{sep}]*+)')
    parsed = transform(
        regexp_extract_all(concat(lit(separator), text), field_pattern), unquote
    )
    return when(text.contains('"'), parsed).otherwise(split(text, sep))


def read_blocks(
    spark: SparkSession, path: str, line_sep: str = "\n", **options: str
) -> DataFrame:
    """Read text files as lines. Each file split is a ``block`` with increasing ``line_no``."""
    return (
        spark.read.options(**options)
        .text(path, lineSep=line_sep)
        .select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line_no"),
            col("value").alias("line_text"),
        )
    )


def number_lines(blocks: DataFrame) -> DataFrame:
    """Replace the blocks from :func:`read_blocks` with a consecutive ``line_no`` per file."""
    # Stage the input because a second read could produce different splits.
    blocks = stage(blocks, "lines")
    preceding = _file_window().rowsBetween(Window.unboundedPreceding, -1)
    offset = 1 + or_zero(F.sum("lines").over(preceding)) - col("first")
    block_sizes = blocks.groupBy(*_BLOCK_KEY).agg(
        count("*").alias("lines"), F.min("line_no").alias("first")
    )
    offsets = stage(block_sizes.select(*_BLOCK_KEY, offset.alias("shift")), "blocks")
    return blocks.join(offsets, _BLOCK_KEY, "left").select(
        "file_name", (col("line_no") + col("shift")).alias("line_no"), "line_text"
    )


def single_line_records(lines: DataFrame) -> DataFrame:
    """Return each non-blank line as a separate record in ``record_text``."""
    return lines.filter(has_content("line_text")).withColumn(
        "record_text", _strip_carriage_return("line_text")
    )


def assemble_records(
    lines: DataFrame, separator: str = SEPARATOR, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Reassemble records whose quoted fields contain line breaks.

    ``lines`` has ``file_name``, ``line_no`` and ``line_text``, plus optional file metadata columns.
    In the result, ``record_text`` replaces ``line_text`` and ``line_no`` is the record's first
    line. Blank lines between records are dropped. A field spans lines only if its closing quote is
    followed by a separator or the end of a line; after any other unclosed quote, lines are treated
    as separate records.
    """
    spans = _find_multiline_spans(
        _find_quote_transitions(lines, separator, lines_per_block)
    )
    span_lines = spans.withColumn("line_no", explode(sequence("first", "line_no")))
    span_lines = stage(span_lines, "spanned_lines")

    file_cols = lines.drop("line_no", "line_text").columns
    single_line = lines.filter(has_content("line_text")).join(
        span_lines, _LINE_KEY, "left_anti"
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    multiline = (
        lines.join(span_lines, _LINE_KEY)
        .groupBy(*file_cols, "first")
        .agg(array_join(sorted_lines, "\n"))
    )
    return (
        single_line.select(*file_cols, "line_no", "line_text")
        .union(multiline)
        .select(
            *file_cols,
            "line_no",
            _strip_carriage_return("line_text").alias("record_text"),
        )
    )


def has_unclosed_quote(text: Column, separator: str = SEPARATOR) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return text.contains('"') & text.rlike(rf"\A{_unclosed_quote_pattern(separator)}")


def _strip_carriage_return(text: str) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return rtrim(text, lit("\r"))


def _unclosed_quote_pattern(separator: str) -> str:
    sep = re.escape(separator)
    return rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^{sep}]*+{sep})*+"{_QUOTED_TEXT_PATTERN}\z'


def _find_quote_transitions(
    lines: DataFrame, separator: str, lines_per_block: int
) -> DataFrame:
    """Return transition flags for lines that can change the quote state, dropping their text.

    ``opens`` is true if a line that starts outside quotes ends inside them. For a line that starts
    inside quotes, ``stays_open`` is true if it ends inside them, and ``continues`` is true if it
    closes the current field properly.
    """
    text = col("line_text")
    sep = re.escape(separator)
    opens = has_unclosed_quote(text, separator)
    continues = text.rlike(rf'\A{_QUOTED_TEXT_PATTERN}"(?:{sep}|\r?\z)')
    reopens = text.rlike(
        rf'\A{_QUOTED_TEXT_PATTERN}"{sep}{_unclosed_quote_pattern(separator)}'
    )
    return lines.filter(
        text.contains('"') & ~text.rlike(rf"\A{_QUOTED_TEXT_PATTERN}\z")
    ).select(
        *_LINE_KEY,
        expr(f"line_no DIV {lines_per_block} AS block"),
        opens.alias("opens"),
        when(continues, reopens).otherwise(opens).alias("stays_open"),
        continues.alias("continues"),
    )


def _find_multiline_spans(transitions: DataFrame) -> DataFrame:
    """Return the start line (``first``) and end line (``line_no``) of each multiline record."""
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
    states = _accumulate_quote_state(transitions, block_window)
    continues = col("continues")
    initial_states = {"opens": False, "stays_open": True}
    for state_col, initial_state in initial_states.items():
        is_continuation = (
            lag(state_col, default=initial_state).over(block_window) & continues
        )
        start_line = when(col(state_col) & ~is_continuation, col("line_no"))
        states = states.withColumns(
            {
                f"{state_col}_first": F.max(start_line).over(
                    _cumulative_frame(block_window)
                ),
                f"{state_col}_ends": is_continuation & ~col(state_col),
            }
        )

    def resolve_column(suffix: str) -> Column:
        return expr(f"if(entered_open, stays_open_{suffix}, opens_{suffix})")

    exit_states = states.withColumn("next", lead("line_no").over(block_window)).filter(
        "next IS NULL"
    )
    preceding = _file_window().rowsBetween(Window.unboundedPreceding, -1)
    entry_states = (
        _accumulate_quote_state(exit_states, _file_window())
        .withColumn("entered_open", lag("opens", default=False).over(_file_window()))
        .select(
            *_BLOCK_KEY,
            "entered_open",
            F.max(resolve_column("first")).over(preceding).alias("carried"),
        )
    )
    span_ends = (
        states.filter("opens_ends OR stays_open_ends")
        .join(entry_states, _BLOCK_KEY)
        .filter(resolve_column("ends"))
    )
    return span_ends.select(
        *_LINE_KEY, coalesce(resolve_column("first"), "carried").alias("first")
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's ``opens`` and ``stays_open`` with the cumulative state over ``window``.

    A transition preserves the quote state, toggles it, or resets it to a fixed value. The result is
    the last reset value (or the initial state, if none) with all subsequent toggles applied.
    """
    opens = col("opens")
    stays_open = col("stays_open")
    toggle_count = col("flips")
    reset_state = when(opens == stays_open, opens.cast("long") - toggle_count)

    def ends_in_quotes(initial_state: int) -> Column:
        return (coalesce("forced", lit(initial_state)) + toggle_count) % 2 == 1

    return (
        transitions.withColumn(
            "flips", count_if(opens & ~stays_open).over(_cumulative_frame(window))
        )
        .withColumn(
            "forced",
            last(reset_state, ignorenulls=True).over(_cumulative_frame(window)),
        )
        .withColumns({"opens": ends_in_quotes(0), "stays_open": ends_in_quotes(1)})
        .drop("flips", "forced")
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_name").orderBy("block")


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
