"""Parse headers and resolve columns by name using each file's own header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    expr,
    lit,
    transform,
    when,
)

from tillbook.functions.text import clean_name, lower_case, remove_bom
from tillbook.operators.joins import lookup
from tillbook.sources.lines import SEPARATOR, split_fields


def parse_header(header: Column | str, separator: str = SEPARATOR) -> Column:
    """Split a header into names, stripping quotes, byte-order marks and surrounding whitespace."""
    return transform(split_fields(remove_bom(header), separator), clean_name)


def disambiguate_names(names: str, *reserved: str) -> Column:
    """Suffix each empty, duplicate or reserved name in an array with its 1-based position."""
    lower_names = transform(names, lower_case)

    def disambiguate(name: Column, index: Column) -> Column:
        lower_name = lower_case(name)
        needs_suffix = lower_name.isin("", *reserved) | (
            array_position(lower_names, lower_name) <= index
        )
        return when(needs_suffix, concat_ws("_", name, index + 1)).otherwise(name)

    return transform(names, disambiguate)


def field_at(index: int | str) -> Column:
    """Return the element of the ``fields`` array at ``index``, or null if missing or empty."""
    return expr(f"nullif(get(fields, {index}), '')")


def parse_by_header(
    records: DataFrame,
    headers: DataFrame,
    columns: Sequence[str],
    *,
    keep: Sequence[Column | str] = (),
    separator: str = SEPARATOR,
) -> DataFrame:
    """Select the ``keep`` columns, followed by ``columns`` parsed from ``record_text``.

    ``headers`` maps each ``file_name`` to its ``names``, which are matched case-insensitively.
    Columns missing from a header are null. Only files without a header are parsed by position.
    """
    lower_names = transform("names", lower_case)
    indices = transform(
        lit(list(columns)),
        lambda name: array_position(lower_names, lower_case(name)).cast("int") - 1,
    )
    joined = lookup(
        records, headers.select("file_name", indices.alias("places")), "file_name"
    )
    return joined.withColumn(
        "fields", split_fields(col("record_text"), separator)
    ).select(
        *keep,
        *(
            field_at(f"coalesce(places[{i}], {i})").alias(name)
            for i, name in enumerate(columns)
        ),
    )
