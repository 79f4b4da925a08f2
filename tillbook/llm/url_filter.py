"""URL filtering by explicit rules, falling back to naive Bayes on host and path tokens."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from tillbook.llm.batches import map_rows
from tillbook.llm.columns import null_to_empty
from tillbook.llm.corpus import bounded_sample
from tillbook.llm.host_words import extract_alpha_tokens, segment_hosts, unigram_costs
from tillbook.operators.joins import lookup
from tillbook.workspace import stage

ALLOW, BLOCK = "allow", "block"

URL_RULES_SQL = """
WITH rules (site, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY ALL
"""


class Rule(NamedTuple):
    """A verdict for a lower-case host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Word costs for host segmentation, the prior log odds of blocking, and per-token weights."""

    word_costs: DataFrame
    prior: float
    weights: Mapping[str, float]


def host_and_path(url: Column | str) -> list[Column]:
    """Extract the ``host`` (A-Z lowercased) and ``path``; both are empty without ``://``."""
    host, path = (
        regexp_extract(null_to_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [lowercase_host.alias("host"), path.alias("path")]


def fit_url_model(
    examples: DataFrame, texts: DataFrame, *, max_examples: int = 200_000
) -> UrlModel:
    """Fit word costs on all ``texts`` and examples, and token weights on at most ``max_examples``.

    ``texts`` has one column, and ``examples`` has a ``url`` and a boolean ``blocked`` label.
    Unlabelled examples are not used for the weights; without any labels, everything is allowed.
    """
    costs = unigram_costs(texts).union(unigram_costs(examples.select("url")))
    labelled = examples.filter(col("blocked").isNotNull()).select(
        "blocked", *host_and_path("url")
    )
    labelled = bounded_sample(labelled, max_examples)
    class_counts = count_if("blocked"), count_if(~col("blocked"))
    tokens = _with_tokens(labelled, costs).select(
        "blocked", explode("tokens").alias("token")
    )
    token_counts = tokens.groupBy("token").agg(*class_counts).collect()

    n_blocked, n_allowed = labelled.agg(*class_counts).first()
    blocked_total, allowed_total = (
        sum(row[i] + 1 for row in token_counts) for i in (1, 2)
    )
    weights = {
        token: math.log(
            (blocked_count + 1) / blocked_total * allowed_total / (allowed_count + 1)
        )
        for token, blocked_count, allowed_count in token_counts
    }
    return UrlModel(costs, math.log((n_blocked + 1) / (n_allowed + 1)), weights)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    *,
    block_threshold: float = 0.75,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``host_words`` and ``score``.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is
    blocked when its ``score``, the predicted block probability, is at least ``block_threshold``.
    Unseen tokens have zero weight, so a null or malformed URL gets the prior. Rows are classified
    independently, including duplicates and rows with null ids. Other columns are ignored, and empty
    input gives an empty result.
    """
    prior = model.prior
    weights = pages.sparkSession.sparkContext.broadcast(model.weights)

    def classify_row(
        page_id, host, path, rule, verdict, host_words, tokens
    ) -> Iterator[tuple]:
        log_odds = prior + sum(weights.value.get(token, 0.0) for token in tokens)
        score = 0.5 * (1 + math.tanh(log_odds / 2))
        verdict = verdict or (BLOCK if score >= block_threshold else ALLOW)
        yield page_id, host, path, rule, verdict, host_words, score

    tokenized = _with_tokens(
        pages.select("page_id", *host_and_path("url")), model.word_costs
    )
    return map_rows(
        tokenized.select(
            "page_id",
            "host",
            "path",
            _longest_matching_rule(rules),
            "host_words",
            "tokens",
        ),
        classify_row,
        "page_id long, host string, path string, rule string, verdict string,"
        " host_words array<string>, score double",
    )


def _with_tokens(urls: DataFrame, costs: DataFrame) -> DataFrame:
    segmented = lookup(urls, stage(segment_hosts(urls, costs), "hosts"), "host")
    return segmented.withColumn(
        "tokens", concat("host_words", extract_alpha_tokens("path"))
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def build_result(name: str | None, verdict: str | None) -> Column:
        return struct(*(lit(value).cast("string") for value in (name, verdict)))

    dotted_host = concat(lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    matches = (
        when(
            dotted_host.endswith(f".{host}") & col("path").startswith(path),
            build_result(host + path, verdict),
        )
        for verdict, host, path in sorted_rules
    )
    return inline(array(coalesce(*matches, build_result(None, None)))).alias(
        "rule", "verdict"
    )
