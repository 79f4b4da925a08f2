"""A quality classifier that combines a document's text features with site-level quality rates.

A logistic regression on style features gives each document a probability of being high quality.
These are summed per host and per path within a host. Empirical Bayes smoothing shrinks each host's
rate towards the corpus rate, and each path's towards its host's, using beta priors whose strength
is estimated from the between-group variance. The path posterior then replaces the classifier prior.

Texts are read once and never shuffled, and site totals are partially aggregated before the shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    size,
    tanh,
    try_divide,
    when,
)

from tillbook.llm.columns import count_chars, let, null_to_empty, split_words
from tillbook.llm.corpus import bounded_sample
from tillbook.llm.learners import fit_logistic
from tillbook.llm.quality_rules import count_duplicate_lines
from tillbook.operators.joins import lookup, salted_join, spread_join
from tillbook.workspace import stage

# Bounds on the prior strength, in pseudo-counts of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6


@dataclass(frozen=True)
class _TextModel:
    """Logistic regression coefficients and the prior log odds of the labelled documents."""

    prior: float
    intercept: float
    weights: tuple[float, ...]

    def log_odds(self, features: Column) -> Column:
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, lit(self.intercept))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    host: Column | str = "host",
    path: Column | str = "path",
    keep_threshold: float = 0.5,
    max_labelled: int = 100_000,
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path``, ``text_probability``, ``host_posterior``,
    ``path_posterior``, the combined ``probability`` and ``kept`` for each row.

    ``kept`` is true if ``probability`` is at least ``keep_threshold``. ``labels`` assigns some
    documents a ``quality`` of 0 or 1. The text model is trained on at most ``max_labelled`` of
    them; site statistics cover all documents and use the label where available. Posteriors are
    leave-one-out, so that a document is not counted twice.

    Texts are not truncated. A null text or one without words has probability 0, and a null host or
    path is treated as empty. Null labels are ignored and conflicting ones averaged; without any
    labels, the text probability is 0.5. Duplicate rows are each counted, and a null id matches no
    label. Other columns are ignored, and empty input gives an empty result.
    """
    doc_id = col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy(doc_id)
        .agg(avg("quality").alias("label"))
    )
    features_df = docs.select(
        "doc_id",
        null_to_empty(host).alias("host"),
        null_to_empty(path).alias("path"),
        _extract_text_features(null_to_empty("text")).alias("measures"),
    )
    features_df = stage(lookup(features_df, doc_labels, "doc_id"), "measures")

    model = _fit_text_model(features_df, max_labelled)
    log_odds = model.log_odds(col("measures"))
    scored = features_df.withColumn(
        "text_probability", _probability(log_odds)
    ).withColumn("good", coalesce("label", "text_probability"))
    site_log_odds = log(col("path_posterior") / (1 - col("path_posterior")))
    probability = _probability(log_odds - model.prior + site_log_odds)
    return _with_posteriors(scored).select(
        "doc_id",
        "host",
        "path",
        "text_probability",
        "host_posterior",
        "path_posterior",
        probability.alias("probability"),
        (probability >= keep_threshold).alias("kept"),
    )


def _extract_text_features(text: Column) -> Column:
    """Build log-scaled features for word count, word length, lexical diversity, duplicate lines,
    symbols, upper-case letters, digits and punctuation. Return null if the text has no words.
    """

    def build_features(words: Column) -> Column:
        n_words = size(words)
        counts = [
            length(text),
            size(array_distinct(words)),
            10 * count_duplicate_lines(text),
            *(
                count_chars(chars, text)
                for chars in ("#*$%&<>", "|", "A-Z", "!?", "0-9", ".,")
            ),
        ]
        return when(
            n_words > 0, array(log(n_words), *(log1p(n / n_words) for n in counts))
        )

    return let(split_words(text), build_features)


def _probability(log_odds: Column) -> Column:
    return when(col("measures").isNotNull(), (1 + tanh(log_odds / 2)) / 2).otherwise(
        0.0
    )


def _fit_text_model(features_df: DataFrame, max_labelled: int) -> _TextModel:
    labelled = features_df.filter("label IS NOT NULL AND measures IS NOT NULL")
    sample = bounded_sample(labelled, max_labelled).selectExpr(
        "array_prepend(measures, label)"
    )
    rows = sample.toArrow()[0].combine_chunks()
    if not len(rows):
        return _TextModel(0.0, 0.0, ())
    matrix = rows.flatten().to_numpy().reshape(len(rows), -1)
    labels, features = matrix[:, 0], matrix[:, 1:]
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    intercept, *weights = fit_logistic((features - mean) / scale, labels, ridge=0.1)
    weights = weights / scale
    prior = math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    return _TextModel(prior, float(intercept - weights @ mean), tuple(weights.tolist()))


def _with_posteriors(scored: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior quality rates of each row's host and path."""
    paths = scored.groupBy("host", "path")
    paths = stage(
        paths.agg(F.count("*").alias("n"), F.sum("good").alias("sum")), "paths"
    )
    hosts = paths.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("sum").alias("host_sum")
    )
    global_n, global_sum = paths.agg(F.sum("n"), F.sum("sum")).first()
    global_rate = lit(((global_sum or 0) + 1) / ((global_n or 0) + 2))

    sites = spread_join(paths, hosts, "host")
    path_n, path_sum, host_n, host_sum, doc_quality = map(
        col, ("n", "sum", "host_n", "host_sum", "good")
    )
    host_strength = _estimate_prior_strength(hosts, host_sum, host_n, global_rate)
    host_rate = _smoothed_rate(host_sum, host_n, global_rate, host_strength)
    path_strength = _estimate_prior_strength(sites, path_sum, path_n, host_rate)

    host_posterior = _smoothed_rate(
        host_sum - doc_quality, host_n - 1, global_rate, host_strength
    )
    path_posterior = _smoothed_rate(
        path_sum - doc_quality, path_n - 1, host_posterior, path_strength
    )
    return salted_join(scored, stage(sites, "sites"), ["host", "path"]).withColumns(
        {"host_posterior": host_posterior, "path_posterior": path_posterior}
    )


def _smoothed_rate(
    positives: Column, count: Column, prior_mean: Column, strength: float
) -> Column:
    rate = (positives + strength * prior_mean) / (count + strength)
    # Clamp the rate so that rounding to 0 or 1 cannot produce infinite log odds.
    return least(greatest(rate, lit(1e-12)), lit(1 - 1e-12))


def _estimate_prior_strength(
    groups: DataFrame, positives: Column, count: Column, prior_mean: Column
) -> float:
    """Estimate the prior strength by the method of moments; overdispersion weakens the prior."""
    dispersion = (positives - count * prior_mean) ** 2 / (
        count * prior_mean * (1 - prior_mean)
    )
    (correlation,) = groups.agg(
        try_divide(F.sum(dispersion - 1), F.sum(count - 1))
    ).first()
    return max(1 / max(correlation or 0.0, 1 / _STRONGEST_PRIOR) - 1, _WEAKEST_PRIOR)
