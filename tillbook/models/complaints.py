"""Complaint topics, found by clustering the comments of low-score reviews.

Comments are short and full of phrases that are just as common in positive reviews. Clustering
therefore uses only *complaint terms*: the unigrams and bigrams with high lift in low-score reviews.
The vocabulary stays in a DataFrame regardless of its size and is hashed into a fixed number of
features.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    NGram,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    get,
    isnotnull,
    lit,
    ln,
    monotonically_increasing_id,
    size,
    struct,
    unwrap_udt,
    when,
)

from tillbook.functions.scores import has_low_score, has_valid_score
from tillbook.functions.text import comment_words
from tillbook.models.learning import fit_best_kmeans
from tillbook.operators.joins import spread_join
from tillbook.sources.marketplace import Marketplace
from tillbook.workspace import stage

# Minimum document frequency in complaints, and minimum lift, for a complaint term.
MIN_COMPLAINTS = 3
MIN_LIFT = 3
NUM_FEATURES = 1 << 14
LABEL_TERMS = 3
# Bigrams make more informative topic labels than unigrams.
BIGRAM_WEIGHT = 2

_REVIEW_COLUMNS = ["review_id", "order_id", "review_score"]


def with_terms(reviews: DataFrame) -> DataFrame:
    """Add ``terms``: each comment's distinct unigrams and bigrams after stop word removal."""
    default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    stop_words = {part for word in default_stop_words for part in word.split("'")} - {
        "not",
        "no",
    }
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", stopWords=sorted(stop_words)
    )
    tokenized = remover.transform(reviews.withColumn("all_words", comment_words()))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    return with_bigrams.select(
        *reviews.columns, array_union("words", "pairs").alias("terms")
    )


def complaint_terms(comments: DataFrame) -> DataFrame:
    """Return each complaint ``term`` with its ``complaints`` count and log lift as ``weight``."""
    is_low = has_low_score()
    num_complaints, num_others = comments.agg(
        count_if(is_low), count_if(~is_low)
    ).first()
    # Expected complaint count given the term's rate in the other reviews, plus one for smoothing.
    expected_count = col("others") * (num_complaints / max(num_others, 1)) + 1
    lift = col("complaints") / expected_count
    return (
        comments.select("review_score", explode("terms").alias("term"))
        .groupBy("term")
        .agg(count_if(is_low).alias("complaints"), count_if(~is_low).alias("others"))
        .filter((col("complaints") >= MIN_COMPLAINTS) & (lift >= MIN_LIFT))
        .select("term", "complaints", ln(lift).alias("weight"))
    )


def find_topics(reviews: DataFrame, topics: int = 20, num_runs: int = 3) -> DataFrame:
    """Assign each low-score review with a comment to one of at most ``topics`` topics.

    Topics are numbered from 1 by descending size and labelled with their top terms. Comments
    without any complaint term go to topic 0, ``other``.
    """
    has_comment = coalesce(
        "review_comment_title_en", "review_comment_message_en"
    ).isNotNull()
    comments = with_terms(reviews.filter(has_valid_score() & has_comment))
    comments = stage(
        comments.select(
            monotonically_increasing_id().alias("row"), *_REVIEW_COLUMNS, "terms"
        ),
        "comments",
    )
    terms = stage(complaint_terms(comments), "complaint_terms")
    exploded = comments.filter(has_low_score()).withColumn(
        "term", explode_outer("terms")
    )
    complaints = stage(
        spread_join(exploded.drop("terms"), terms, "term", "left")
        .groupBy("row", *_REVIEW_COLUMNS)
        .agg(collect_list(when(isnotnull("weight"), col("term"))).alias("terms")),
        "complaints",
    )
    unmatched = complaints.filter(size("terms") == 0).select(
        *_REVIEW_COLUMNS, lit(0).alias("topic"), lit("other").alias("topic_terms")
    )

    # On a hash collision, the feature takes the name and weight of its most frequent term.
    hasher = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="terms", outputCol="present"
    )
    top_term_by_feature = dict(
        hasher.transform(terms.withColumn("terms", array("term")))
        .groupBy(unwrap_udt("present")["indices"][0])
        .agg(F.max(struct("complaints", "term", "weight")))
        .collect()
    )
    if not top_term_by_feature:
        return unmatched
    weights = np.zeros(NUM_FEATURES)
    weights[list(top_term_by_feature)] = [
        term.weight for term in top_term_by_feature.values()
    ]
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="present", outputCol="weighted"
    )
    weighted = scaler.transform(hasher.transform(complaints.filter(size("terms") > 0)))
    points = Normalizer(inputCol="weighted", outputCol="features").transform(weighted)
    model = fit_best_kmeans(
        points, num_runs, k=topics, tol=0.01, distanceMeasure="cosine"
    )

    topic_ids = (
        np.argsort(np.argsort(np.negative(model.summary.clusterSizes), kind="stable"))
        + 1
    )
    feature_names = {
        feature: term.term for feature, term in top_term_by_feature.items()
    }
    labels = [
        _build_topic_label(centroid, feature_names)
        for centroid in model.clusterCenters()
    ]
    assignments = model.transform(points).select(
        *_REVIEW_COLUMNS,
        get(lit(topic_ids.tolist()), "prediction").alias("topic"),
        get(lit(labels), "prediction").alias("topic_terms"),
    )
    return assignments.unionByName(unmatched)


def _build_topic_label(centroid: np.ndarray, terms: Mapping[int, str]) -> str:
    """Join a topic's top terms into a label, skipping any that repeat an already selected word."""
    scores = {
        term: centroid[i] * BIGRAM_WEIGHT ** term.count(" ")
        for i, term in terms.items()
    }
    min_score = max(scores.values()) / 3
    selected_terms = []
    seen_words = set()
    for term in sorted(scores, key=lambda term: (-scores[term], term)):
        if scores[term] >= min_score and seen_words.isdisjoint(term.split()):
            selected_terms.append(term)
            seen_words.update(term.split())
    return ", ".join(selected_terms[:LABEL_TERMS])


def review_complaint_topics(
    spark: SparkSession, data_dir: str, *, topics: int = 20
) -> DataFrame:
    """Extract complaint topics from low-score reviews and assign each comment to a topic.

    Returns one row per commented review scored 1 or 2, with its ``topic`` and the topic's top terms.
    """
    return find_topics(Marketplace.in_folder(spark, data_dir).reviews, topics)
