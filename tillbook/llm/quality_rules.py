"""Quality rules based on repetition counts and a likelihood ratio of trusted to raw text.

Words, runs of punctuation and their bigrams are hashed into buckets, as in data selection by
importance resampling (Xie et al., 2023). One pass over the corpus computes bucket counts for the
trusted documents and for all documents, giving two multinomials. A document's score is the mean
log ratio of the two over its n-grams. Scoring needs no shuffle, and the log ratios are stored as
integer thousandths, so results never depend on summation order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from tillbook.llm.columns import (
    large_literal,
    count_chars,
    let,
    null_to_empty,
    total,
    split_words,
)
from tillbook.llm.corpus import broadcast_if_small
from tillbook.operators.joins import spread_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# In nats per n-gram. Trusted text scores slightly above 0, and menus or spam about -1 or lower.
MIN_SCORE = -0.3
# A text in more than this fraction of the rows is counted once, so it cannot dominate the corpus.
FREQUENT_DUPLICATE_SHARE = 1e-4
_UNITS_PER_NAT = 1000
_POSITIONS = 1 << 31

TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    FROM windows WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


@dataclass(frozen=True)
class LikelihoodRatio:
    """Each bucket's log ratio of trusted to raw probability, in thousandths of a nat."""

    log_ratios: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio over all n-grams of a text, or 0 if it has none."""

        def mean_log_ratio(buckets: Column, ratios: Column) -> Column:
            scaled_sum = aggregate(
                buckets, lit(0).cast("long"), lambda acc, i: acc + ratios[i]
            )
            return scaled_sum / greatest(size(buckets), lit(1)) / _UNITS_PER_NAT

        ngrams = _hashed_ngrams(text, len(self.log_ratios))
        return let(
            large_literal(self.log_ratios, "array<int>"),
            lambda ratios: let(ngrams, lambda buckets: mean_log_ratio(buckets, ratios)),
        )


def fit_likelihood_ratio(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    buckets: int = 1 << 16,
    smoothing: float = 2.0,
) -> LikelihoodRatio:
    """Fit log ratios from the n-gram counts of the documents in ``trusted_ids`` and all ``docs``.

    ``smoothing`` pseudo-counts shrink each trusted probability towards the raw one, limiting the
    effect of rare n-grams. Without trusted text, all log ratios are 0 and only the count-based
    rules reject documents. Null texts and null or duplicate ids in ``trusted_ids`` add no counts.
    """
    doc_id = col("doc_id").cast(docs.schema["doc_id"].dataType)
    trusted = trusted_ids.select(doc_id, lit(True).alias("trusted")).distinct()
    texts = spread_join(
        docs.select("doc_id", "text"), broadcast_if_small(trusted), "doc_id", "left"
    )
    counts = (
        _deduplicate_frequent_texts(texts, int(FREQUENT_DUPLICATE_SHARE * docs.count()))
        .select(
            "trusted",
            explode(_hashed_ngrams(null_to_empty("text"), buckets)).alias("bucket"),
        )
        .groupBy("bucket")
        .agg(count("trusted").alias("trusted"), count("*").alias("raw"))
        .collect()
    )
    trusted_share = sum(row.trusted for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    log_ratios = [0] * buckets
    for bucket, trusted_count, raw_count in counts:
        ratio = (trusted_count + smoothing) / (trusted_share * raw_count + smoothing)
        log_ratios[bucket] = round(_UNITS_PER_NAT * math.log(ratio))
    return LikelihoodRatio(tuple(log_ratios))


def evaluate_quality(
    docs: DataFrame, model: LikelihoodRatio, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, five counts, ``base_failed``, ``kept`` and ``score`` for each row.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram).
    A text fails the base rules if it has under 50 words or more than half of them are repeated.
    Otherwise it is kept if its score is greater than or equal to ``min_score``.

    Texts are not truncated. A null or empty text has zero counts and fails. Rows are evaluated
    independently, including duplicates and rows with null ids. Other columns are ignored, and
    empty input gives an empty result.
    """
    text = null_to_empty("text")

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>", text),
            "n_dup_lines": count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    metrics_df = docs.select(
        "doc_id",
        inline(transform(array(split_words(text)), compute_metrics)),
        model.score(text).alias("score"),
    )
    failed = _fails_base_rules(col("n_words"), col("n_repeat_words"))
    return metrics_df.select(
        *metrics_df.columns[:-1],
        failed.alias("base_failed"),
        (~failed & (col("score") >= min_score)).alias("kept"),
        "score",
    )


def drop_low_quality(
    docs: DataFrame, model: LikelihoodRatio, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` keeps, with all their columns unchanged."""
    text = null_to_empty("text")
    failed = let(
        split_words(text),
        lambda words: _fails_base_rules(size(words), _count_repeated_words(words)),
    )
    return docs.filter(~failed & (model.score(text) >= min_score))


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        lines, lambda non_blank: size(non_blank) - size(array_distinct(non_blank))
    )


def _deduplicate_frequent_texts(texts: DataFrame, max_copies: int) -> DataFrame:
    """Deduplicate texts that occur more than ``max_copies`` times.

    The copy with the lowest ``doc_id`` is kept, and is marked trusted if any copy is.
    """
    hashed = texts.withColumn("digest", xxhash64("text"))
    duplicate_groups = hashed.groupBy("digest").agg(
        count("*").alias("copies"),
        F.min("doc_id").alias("first"),
        F.max("trusted").alias("any"),
    )
    # Safe to broadcast: at most ``1 / FREQUENT_DUPLICATE_SHARE`` texts can have that many copies.
    duplicate_groups = broadcast(
        duplicate_groups.filter(col("copies") > max(max_copies, 1))
    )
    return (
        hashed.join(duplicate_groups, "digest", "left")
        .filter(col("first").isNull() | (col("first") == col("doc_id")))
        .select("text", coalesce("any", "trusted").alias("trusted"))
    )


def _fails_base_rules(n_words: Column, n_repeated: Column) -> Column:
    return (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words.cast("long")
    )


def _hashed_ngrams(text: Column, buckets: int) -> Column:
    def hash_ngram(*parts: Column) -> Column:
        return pmod(F.hash(*parts), lit(buckets))

    def hash_tokens(tokens: Column) -> Column:
        return concat(
            transform(tokens, lambda token: hash_ngram(token)),
            transform(
                F.slice(tokens, 2, size(tokens)),
                lambda token, i: hash_ngram(tokens[i], token),
            ),
        )

    return let(
        regexp_extract_all(text, lit(r"[^\s\p{Punct}]+|\p{Punct}+"), 0), hash_tokens
    )


def _candidate_repeat_positions(words: Column) -> Column:
    """Return the start positions of trigrams that may be duplicates, based on their hashes."""
    keys = transform(
        F.slice(words, 3, size(words)),
        lambda third_word, i: F.hash(words[i], words[i + 1], third_word) * _POSITIONS
        + i,
    )

    def find_candidate_keys(sorted_keys: Column) -> Column:
        match_indices = F.filter(
            sequence(lit(0), size(sorted_keys)),
            lambda i: get(sorted_keys, i) - get(sorted_keys, i - 1) < _POSITIONS,
        )
        pairs = transform(
            match_indices, lambda i: array(sorted_keys[i - 1], sorted_keys[i])
        )
        return array_distinct(flatten(pairs))

    candidate_keys = let(sort_array(keys), find_candidate_keys)
    return transform(candidate_keys, lambda key: pmod(key, lit(_POSITIONS)).cast("int"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Candidate trigrams are suffixed with their position and sorted, so duplicates are adjacent.
    """
    candidates = transform(
        _candidate_repeat_positions(words),
        lambda i: concat_ws(
            " ", words[i], words[i + 1], words[i + 2], i.cast("string")
        ),
    )

    def find_duplicates(sorted_candidates: Column) -> Column:
        return let(
            transform(sorted_candidates, lambda entry: substring_index(entry, " ", 3)),
            lambda trigrams: F.filter(
                sorted_candidates,
                lambda _, i: (trigrams[i] == get(trigrams, i - 1))
                | (trigrams[i] == get(trigrams, i + 1)),
            ),
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts, lambda start, i: least(lit(3), start - get(starts, i - 1))
            )
        )

    duplicates = let(sort_array(candidates), find_duplicates)
    starts = transform(
        duplicates, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    return let(sort_array(starts), count_covered_words)
