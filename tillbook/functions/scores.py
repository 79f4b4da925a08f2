"""Review score thresholds, predicates and aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, count

MIN_REVIEW_SCORE = 1
MAX_REVIEW_SCORE = 5
LOW_SCORE_THRESHOLD = 2
SCORE_PLACES = 4


def has_valid_score(
    min_score: int = MIN_REVIEW_SCORE, max_score: int = MAX_REVIEW_SCORE
) -> Column:
    """Check whether ``review_score`` is in the inclusive range; null if the score is null."""
    return col("review_score").between(min_score, max_score)


def has_low_score() -> Column:
    """Check whether ``review_score`` is at most ``LOW_SCORE_THRESHOLD``. Assumes a valid score."""
    return col("review_score") <= LOW_SCORE_THRESHOLD


def score_aggregates() -> list[Column]:
    """Aggregate valid reviews into ``total_reviews``, ``avg_score`` and ``low_score_share``."""
    return [
        count("*").alias("total_reviews"),
        avg("review_score").alias("avg_score"),
        avg(has_low_score().cast("int")).alias("low_score_share"),
    ]
