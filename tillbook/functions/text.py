"""Column expressions for normalizing labels and header names and for tokenizing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
)

UNKNOWN = "Unknown"
BYTE_ORDER_MARK = "\ufeff"


def fill_unknown(label: Column | str, default: str = UNKNOWN) -> Column:
    """Replace null labels with ``default``. Placeholders such as ``#N/A`` are left unchanged."""
    return coalesce(label, lit(default))


def has_content(text: str) -> Column:
    """Check whether a string column contains a non-whitespace character."""
    return col(text).rlike(r"\S")


def remove_bom(text: Column | str) -> Column:
    """Remove all byte-order marks, at any position in the string."""
    return replace(text, lit(BYTE_ORDER_MARK))


def clean_name(name: Column | str) -> Column:
    """Strip byte-order marks and surrounding whitespace from a header name."""
    return regexp_replace(remove_bom(name), r"(?U)\A\s+|\s+\z", "")


def lower_case(text: Column) -> Column:
    """Convert text to lowercase independently of the system locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_label(text: str) -> Column:
    """Normalize a label or ID by trimming spaces and converting to lowercase."""
    return lower_case(trim(text))


def comment_words() -> Column:
    """Tokenize a review's title and message into lowercase letter sequences, preserving order."""
    comment = concat_ws(" ", "review_comment_title_en", "review_comment_message_en")
    return regexp_extract_all(lower_case(comment), lit(r"\p{L}+"), 0)
