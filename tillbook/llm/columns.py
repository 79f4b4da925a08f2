"""Column expressions for processing full texts. All run in the JVM in near-linear time."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    element_at,
    flatten,
    from_json,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sqrt,
    transform,
    zip_with,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def count_chars(char_class: str, text: Column) -> Column:
    """Count the characters of ``text`` in an ASCII character class, such as ``0-9``."""
    return octet_length(text) - octet_length(
        regexp_replace(text, f"[{char_class}]+", "")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than at each use inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return a prefix scan of an integer array (e.g. cumulative sum or max), starting from 0.

    Appending to an array copies it, so the input is scanned in blocks of about sqrt(n) elements,
    and each block is then combined with the carry from the preceding blocks.
    """

    def scan(block: Column) -> Column:
        return aggregate(
            block,
            array(lit(0)).cast("array<int>"),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def scan_blocks(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1
        starts = sequence(lit(1), size(values) + 1, block_size)
        return transform(starts, lambda start: scan(F.slice(values, start, block_size)))

    def propagate_carries(blocks: Column) -> Column:
        carries = scan(transform(blocks, lambda block: element_at(block, -1)))
        return zip_with(
            blocks,
            F.slice(carries, 1, size(blocks)),
            lambda block, carry: transform(
                F.slice(block, 2, size(block)), lambda x: combine(carry, x)
            ),
        )

    return flatten(let(let(numbers, scan_blocks), propagate_carries))


def large_literal(value: object, data_type: str) -> Column:
    """Build a large literal in a single JVM call, whereas ``lit`` makes one call per element.

    On in-memory rows Spark evaluates it before constant folding, so bind it outside any long loop.
    """
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)
