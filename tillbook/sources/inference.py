"""Schema inference over all values, using the same strict formats as declared schemas.

Each value is mapped to a bitmask of compatible types, so a column's type is a bitwise AND that
Spark partially aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_and, coalesce, col, lit, when

from tillbook.functions.parsing import parse, quoted
from tillbook.tables import Kind

# Candidate types, narrowest first.
INFERRED_KINDS = {
    "integer": Kind.INTEGER,
    "long": Kind.LONG,
    "double": Kind.NUMBER,
    "date": Kind.DATE,
    "timestamp": Kind.TIME,
}
_TYPE_BITS = {name: 1 << i for i, name in enumerate(INFERRED_KINDS)}


def inferred_type(name: str) -> Column:
    """Aggregate string column ``name`` to the narrowest type that fits all non-empty values."""
    mask = bit_and(_compatible_types_mask(name))
    candidates = (
        when(mask.bitwiseAND(bit) != 0, dtype) for dtype, bit in _TYPE_BITS.items()
    )
    return coalesce(*candidates, lit("string"))


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all values. Costs one extra scan."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    inferred_types = (
        df.agg(*map(inferred_type, string_columns)).first() if string_columns else ()
    )
    return df.withColumns(
        {
            name: col(quoted(name)).try_cast(INFERRED_KINDS[dtype].value)
            for name, dtype in zip(string_columns, inferred_types)
            if dtype in INFERRED_KINDS
        }
    )


def _compatible_types_mask(name: str) -> Column:
    def can_parse(kind: Kind) -> Column:
        return parse(name, kind).isNotNull()

    def mask(*dtypes: str) -> int:
        return sum(_TYPE_BITS[dtype] for dtype in dtypes)

    # Cheap checks select the only possible format, which avoids trying every parser.
    text = col(quoted(name))
    is_integer_literal = text.rlike(r"\A[+-]?\d++\z")
    numeric_mask = (
        when(~is_integer_literal, mask("double"))
        .when(can_parse(Kind.INTEGER), mask("integer", "long", "double"))
        .when(can_parse(Kind.LONG), mask("long", "double"))
        .otherwise(mask("double"))
    )
    return (
        when(
            text.contains(":"),
            when(can_parse(Kind.TIME), mask("timestamp")).otherwise(mask()),
        )
        .when(can_parse(Kind.NUMBER), numeric_mask)
        .when(text.contains("-") & can_parse(Kind.DATE), mask("date", "timestamp"))
        .when(can_parse(Kind.TEXT), mask())
    )
