"""Segment host names into words with a unigram model, e.g. ``cheappills`` into ``cheap pills``.

The vocabulary table can be any size. It is joined to the substrings of each distinct host, so only
the few words that a host contains are passed to the Viterbi search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    least,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillbook.llm.batches import map_rows
from tillbook.llm.columns import let
from tillbook.operators.joins import spread_join
from tillbook.workspace import stage

# Longer runs of letters are split into several words or treated as one unknown word.
MAX_WORD_LENGTH = 24
# Costs in nats. An unknown word costs more than a rare one, but less than several rare fragments.
_UNKNOWN_WORD, _UNKNOWN_LETTER = 12.0, 2.0
_LETTERS = "[a-z]+"


def extract_alpha_tokens(text: Column | str) -> Column:
    """Lowercase ``text`` and extract its runs of ASCII letters."""
    return regexp_extract_all(lower(text), lit(_LETTERS), 0)


def unigram_costs(texts_df: DataFrame) -> DataFrame:
    """Return each ``word`` in a single-column table with its ``cost`` (negative log probability)."""
    words_df = texts_df.toDF("text").select(
        explode(extract_alpha_tokens("text")).alias("word")
    )
    counts_df = stage(words_df.groupBy("word").count(), "words")
    (total_count,) = counts_df.agg(F.sum("count")).first()
    return counts_df.select("word", log(lit(total_count) / col("count")).alias("cost"))


def segment_hosts(hosts_df: DataFrame, costs_df: DataFrame) -> DataFrame:
    """Segment each distinct ``host``, of any length, into its most likely ``host_words``.

    If a word appears more than once in ``costs_df``, its lowest cost is used.
    """
    # Substrings are keyed by host hash. A collision only adds candidates the host does not contain.
    keyed_hosts_df = (
        hosts_df.select("host").distinct().withColumn("key", xxhash64("host"))
    )
    runs = extract_alpha_tokens("host")
    substrings = array_distinct(flatten(transform(runs, _substrings)))
    candidates_df = keyed_hosts_df.select("key", explode(substrings).alias("word"))
    costs_desc = sort_array(collect_list(struct("cost", "word")), asc=False)
    lattices_df = (
        spread_join(candidates_df, costs_df, "word")
        .groupBy("key")
        .agg(costs_desc.alias("known"))
    )

    def segment(
        host: str, tokens: list[str], known_words: list[dict] | None
    ) -> Iterator[tuple]:
        word_costs = {entry["word"]: entry["cost"] for entry in known_words or ()}
        yield host, [word for token in tokens for word in viterbi(token, word_costs)]

    inputs_df = keyed_hosts_df.join(lattices_df, "key", "left").select(
        "host", runs, "known"
    )
    return map_rows(inputs_df, segment, "host string, host_words array<string>")


def viterbi(text: str, costs: Mapping[str, float]) -> list[str]:
    """Return the minimum-cost segmentation of ``text`` in linear time.

    Any substring can be treated as an unknown word. The cost per unknown letter is constant, so
    only the best start position for an unknown word needs to be tracked.
    """
    best_costs = [0.0]
    backpointers = [0]
    unknown_start = 0
    for end in range(1, len(text) + 1):
        unknown_cost = best_costs[unknown_start] + _UNKNOWN_LETTER * (
            end - unknown_start
        )
        candidates = (
            (best_costs[start] + costs.get(text[start:end], math.inf), start)
            for start in range(max(end - MAX_WORD_LENGTH, 0), end)
        )
        cost, start = min((unknown_cost + _UNKNOWN_WORD, unknown_start), *candidates)
        best_costs.append(cost)
        backpointers.append(start)
        if cost < unknown_cost:
            unknown_start = end

    words, end = [], len(text)
    while end:
        words.append(text[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def _substrings(run: Column) -> Column:
    """Return all candidate word substrings. Slicing binary avoids the scan that strings require."""

    def enumerate_substrings(data: Column) -> Column:
        def substrings_from(start: Column) -> Column:
            max_length = least(lit(MAX_WORD_LENGTH), length(data) - start + 1)
            lengths = sequence(lit(1), max_length)
            return transform(
                lengths, lambda n: substring(data, start, n).cast("string")
            )

        return flatten(transform(sequence(lit(1), length(data)), substrings_from))

    return let(run.cast("binary"), enumerate_substrings)
