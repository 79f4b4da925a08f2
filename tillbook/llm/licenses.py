"""Detect licences using word automata built from templates with optional and replaceable regions.

A text matches a licence if it contains all of a template's required words, exactly and in order.
Case, punctuation and layout are ignored. The scan is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from tillbook.llm.batches import map_rows
from tillbook.llm.columns import null_to_empty
from tillbook.llm.license_templates import TEMPLATES

# Phrases that only mention a licence, mapped to their labels.
MENTIONS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
_PREFIX_WORDS = 5
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_SCAN_SCHEMA = (
    "doc_id long, n_words long, mentions array<struct<word:long,label:string>>,"
    " licenses array<string>, score double"
)

LICENSE_MENTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
mentions AS (
    SELECT doc_id, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER w = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER w = 'public'
                     AND lead(word, 2) OVER w = 'license' THEN 'gpl' END AS label
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN mentions USING (doc_id) GROUP BY ALL
"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    mentions: Mapping[str, str] = MENTIONS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions``, ``licenses`` and ``score`` for each row.

    ``templates`` are (label, markup) pairs, and ``licenses`` holds the sorted labels of those that
    match. ``mentions`` lists every occurrence of the given phrases by the position of its first
    ``word``. The score is 1 if a licence matches. Otherwise it is the largest fraction of a
    template's required words matched before the text diverges, which helps identify modified
    licences. A template is evaluated only if its first five required words occur in the text.

    Texts are never truncated. A null or empty text has no words, no labels and a score of 0. Rows
    are scanned independently, including duplicates and null ids. Other columns are ignored, and
    empty input gives an empty result.
    """
    automata = [(label, TokenAutomaton(markup)) for label, markup in templates]
    phrases = [
        (tokenize_lowercase(phrase.encode()), label)
        for phrase, label in mentions.items()
    ]
    keywords = {word for _, nfa in automata for word in nfa.opening}
    keywords.update(words[0] for words, _ in phrases)

    def scan(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        words = tokenize_lowercase(text)
        keyword_hits = keywords.intersection(words)
        occurrences = sorted(
            (i, label)
            for phrase, label in phrases
            if phrase[0] in keyword_hits
            for i, word in enumerate(words)
            if word == phrase[0] and words[i : i + len(phrase)] == phrase
        )
        scores = [
            (nfa.progress(words), label)
            for label, nfa in automata
            if nfa.opening <= keyword_hits
        ]
        matched_labels = sorted({label for score, label in scores if score == 1})
        yield doc_id, len(words), occurrences, matched_labels, (
            max(scores)[0] if scores else 0.0
        )

    return map_rows(
        docs.select("doc_id", null_to_empty("text").cast("binary")), scan, _SCAN_SCHEMA
    )


def tokenize_lowercase(text: bytes) -> list[bytes]:
    """Split UTF-8 text into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def _parse_max_words(region: str) -> int | None:
    """Parse a replaceable region's word limit from ``words=N`` or SPDX's length cap ``.{0,N}``."""
    if words_match := re.search(r";words=(\d+)", region):
        return int(words_match[1])
    if chars_match := re.search(r';match="\.\{\d+,(\d+)\}"', region):
        return (int(chars_match[1]) + 1) // 2
    return None


class TokenAutomaton:
    """A template compiled to a nondeterministic finite automaton (NFA), with states in a bitmask.

    State ``i`` expects the template's ``i``-th word. A replaceable region is a sequence of wildcard
    states, one per word the markup allows, or a single self-looping state if unbounded. Epsilon
    transitions lead from each wildcard state, and from the start of an optional region, to the
    region's end. Optional regions may be nested.
    """

    def __init__(self, markup: str) -> None:
        self._takes: dict[bytes, int] = {}
        self._takes_any = self._loops = self._mandatory = 0
        self._jumps: list[tuple[int, int]] = []
        state, open_regions, required_words = 1, [], []
        for part in re.split(r"(<<.*?>>)", markup, flags=re.DOTALL):
            if part.startswith("<<beginOptional"):
                open_regions.append(state)
            elif part == "<<endOptional>>" and open_regions:
                self._jumps.append((open_regions.pop(), state))
            elif part.startswith("<<var"):
                max_words = _parse_max_words(part)
                if max_words is None:
                    max_words, self._loops = 1, self._loops | state
                end = state << max_words
                self._takes_any |= end - state
                self._jumps.append((end - state, end))
                state = end
            elif part.startswith("<<"):
                raise ValueError(f"Unexpected {part} in a licence template")
            else:
                for word in tokenize_lowercase(part.encode()):
                    self._takes[word] = self._takes.get(word, 0) | state
                    if not open_regions:
                        self._mandatory |= state
                        required_words.append(word)
                    state <<= 1
        if open_regions or not required_words:
            raise ValueError(
                "A licence template needs mandatory words and closed optional regions"
            )
        self.opening = frozenset(required_words[:_PREFIX_WORDS])

    def progress(self, words: Sequence[bytes]) -> float:
        """Return the largest fraction of required words matched by any span; 1 is a full match."""
        start = self._after_jumps(1)
        active = visited = 0
        for word in words:
            matched = (active | start) & (self._takes.get(word, 0) | self._takes_any)
            visited |= matched
            active = matched and self._after_jumps(
                (matched << 1) | (matched & self._loops)
            )
        return (visited & self._mandatory).bit_count() / self._mandatory.bit_count()

    def _after_jumps(self, states: int) -> int:
        # Epsilon transitions go forward and are ordered by target, so one pass gives the closure.
        for sources, target in self._jumps:
            if states & sources:
                states |= target
        return states
