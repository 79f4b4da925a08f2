"""Pattern recognizers that find candidate PII spans, and the features used to classify them.

Recognizers favour recall, so their spans overlap and include order numbers, versions and checksums.
Patterns are possessive and anchored to the start of a character run, which keeps matching linear
and avoids stack overflows on any input. Offsets are in code points, and end offsets are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillbook.llm.columns import count_chars, let, running, total

# Keywords that typically precede each PII kind. Key order breaks ties between equal span starts.
CONTEXT_KEYWORDS = {
    "email": "mail|contact|write to",
    "ip": "ip|host|address|client|server|login",
    "card": "card|visa|amex|karte|carte|tarjeta|paid with",
    "phone": "phone|tel|call|mobile|cell|fax",
    "national_id": "ssn|social security|tax id|passport|national",
    "bank_account": "iban|account|konto|compte|cuenta",
    "birth_date": "born|birth|dob",
    "secret": "passw|pwd|secret|token|key|bearer|credential",
}
KINDS = tuple(CONTEXT_KEYWORDS)
_NON_PII_KEYWORDS = (
    "order|invoice|tracking|serial|isbn|sku|version|build|commit|checksum"
    r"|sha\d|md5|page|total|part"
)
_CONTEXT_WIDTH = 24
_MIN_CANDIDATE_LENGTH = 6


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        scaled = digit.cast("int") * (1 + position % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    passes_luhn = total(transform(digits, luhn_term)) % 10 == 0
    return count_chars("0-9", value).between(12, 19) & passes_luhn


def _is_phone(value: Column) -> Column:
    return count_chars("0-9", value).between(9, 15)


class PatternRecognizer(NamedTuple):
    """A regex for one PII kind. Matches validated by ``proof`` are certain and skip scoring."""

    kind: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


RECOGNIZERS = (
    PatternRecognizer(
        "email",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    PatternRecognizer("ip", r"\d(?<!\d\d)\d*+(?:\.\d++){3}", _is_ip),
    PatternRecognizer("card", r"\d(?:[ -]?\d)++", _is_card),
    PatternRecognizer("phone", r"\+\d[ ().\d-]+\d", _is_phone),
    PatternRecognizer(
        "email",
        r"(?<![\w.])[\w.]++ ?[\[(](?i:at)[\])] ?[\w-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[\w-]++)++",
    ),
    PatternRecognizer(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])"
    ),
    PatternRecognizer(
        "card", r"\d(?<!\d\d)(?:\d{12,18}|\d{3}(?:[ -]\d{4,6}){2,3})(?!\d)"
    ),
    PatternRecognizer(
        "phone",
        r"(?=[+(\d])(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\) ?|\d{2,5}[ .-])"
        r"\d{3,4}[ .-]?\d{3,5}(?!\d)",
    ),
    PatternRecognizer("national_id", r"\d(?<![\d-]\d)\d\d-\d\d-\d{4}(?![\d-])"),
    PatternRecognizer(
        "bank_account",
        r"[A-Z](?<!\w\w)[A-Z]\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?(?!\w)",
    ),
    PatternRecognizer(
        "birth_date", r"\d(?<!\d\d)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})(?!\d)"
    ),
    PatternRecognizer("secret", r"(?<![\w-])(?=AKIA|[A-Za-z_-]*+\d)[\w-]{16,}+"),
    PatternRecognizer("secret", r"""(?<=[:=] ?["']?)[^\s"',;]{6,}+"""),
)


def candidate_spans(text: Column) -> Column:
    """Return all candidate spans in a non-null text, each with ``start``, ``kind`` (an index into
    ``KINDS``), ``end``, a ``certain`` flag and ``features`` (null for certain spans).
    """
    # Skip plain prose: every pattern requires one of these characters or "AKIA".
    may_contain_pii = text.rlike(r"[0-9@:=(\[]") | text.contains("AKIA")
    matches = when(
        may_contain_pii,
        concat(*(_find_matches(text, recognizer) for recognizer in RECOGNIZERS)),
    )
    return transform(
        F.filter(
            coalesce(matches, array()),
            lambda match: match["certain"]
            | (F.length(match["value"]) >= _MIN_CANDIDATE_LENGTH),
        ),
        lambda match: struct(
            *(match[name].alias(name) for name in ("start", "kind", "end", "certain")),
            when(~match["certain"], _extract_features(match)).alias("features"),
        ),
    )


def _find_matches(text: Column, recognizer: PatternRecognizer) -> Column:
    """Find regex matches. Spark returns no offsets, so derive them from match and gap lengths."""

    def build_spans(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            running(segment_lengths, lambda acc, length: acc + length),
            lambda end, i: struct(
                (end - F.length(values[i])).alias("start"),
                lit(KINDS.index(recognizer.kind)).alias("kind"),
                end.alias("end"),
                (recognizer.proof(values[i]) if recognizer.proof else lit(False)).alias(
                    "certain"
                ),
                values[i].alias("value"),
                substring(gaps[i], -_CONTEXT_WIDTH, _CONTEXT_WIDTH).alias("before"),
                substring(gaps[i + 1], 1, 2).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(values, gaps)
        )
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def _extract_features(match: Column) -> Column:
    value = match["value"]
    left_context = match["before"]

    def is_preceded_by(keywords: str) -> Column:
        return left_context.rlike(f"(?i)(?<![a-z])(?:{keywords})")

    format_features = [
        match["kind"],
        F.length(value),
        *(
            count_chars(characters, value)
            for characters in ("0-9", "a-z", "A-Z", ".", ":", "/")
        ),
        regexp_count(value, lit(r"\d+")),
        F.length(regexp_extract(value, r"\d+", 0)),
        _is_card(value),
        value.rlike(r"^\p{XDigit}++$"),
        value.rlike(r"^[+(]"),
        value.rlike(r"^(?:AKIA|gh[pos]_|sk[_-]|xox[bp]-)"),
    ]
    context_features = [
        array(*map(is_preceded_by, CONTEXT_KEYWORDS.values()))[match["kind"]],
        is_preceded_by(_NON_PII_KEYWORDS),
        left_context.rlike(r"""[:=] ?["']?\z"""),
        left_context.rlike(r"[\w./+-]\z"),
        match["after"].rlike(r"^(?:[\w@]|[./-]\z)"),
    ]
    return array(
        *(feature.cast("int") for feature in format_features + context_features)
    )
