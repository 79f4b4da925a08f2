"""Classify low-score reviews using only their text."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tillbook.functions.scores import has_low_score, has_valid_score
from tillbook.functions.text import comment_words
from tillbook.functions.times import start_of_day
from tillbook.models.learning import CUT_OFF, get_single_class_rate
from tillbook.operators.frames import filter_non_null
from tillbook.sources.marketplace import Marketplace

# Number of hash buckets. Keeps the model size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 1 << 16
# Additive smoothing. Kept small because normalized term weights are well below 1.
SMOOTHING = 0.01


def with_term_features(reviews: DataFrame) -> DataFrame:
    """Add ``features``: the hashed, L2-normalized unigrams and bigrams of the full comment.

    Bigrams distinguish "not bad" from "not good". Normalization prevents overconfident predictions
    on long comments.
    """
    tokenized = reviews.withColumn("words", comment_words())
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    hasher = HashingTF(
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="present",
    )
    hashed = hasher.transform(
        with_bigrams.withColumn("terms", concat("words", "pairs"))
    )
    normalized = Normalizer(inputCol="present", outputCol="features").transform(hashed)
    return normalized.select(*reviews.columns, "features")


def predict_low_scores(reviews: DataFrame, cut_off: date = CUT_OFF) -> DataFrame:
    """Return ``is_low`` and ``low_probability`` for commented reviews from ``cut_off`` onwards.

    Uses naive Bayes, which trains in a single pass over the comments before the cutoff.
    """
    commented = filter_non_null(
        reviews.filter(has_valid_score()), "review_comment_message_en"
    )
    examples = with_term_features(commented.withColumn("is_low", has_low_score()))
    is_before_cutoff = col("review_creation_date") < start_of_day(cut_off)
    train_df = examples.filter(is_before_cutoff)
    test_df = examples.filter(~is_before_cutoff)

    single_class_rate = get_single_class_rate(train_df, "is_low")
    if single_class_rate is None:
        labelled = train_df.select(
            "features", col("is_low").cast("double").alias("label")
        )
        test_df = NaiveBayes(smoothing=SMOOTHING).fit(labelled).transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit(single_class_rate)
    return test_df.select(
        "review_id", "order_id", "is_low", probability.alias("low_probability")
    )


def low_review_text_model(
    spark: SparkSession, data_dir: str, *, cut_off: date = CUT_OFF
) -> DataFrame:
    """Train a classifier to detect low-score reviews from their title and message.

    Trains on reviews written before ``cut_off`` and scores the later ones that have a message.
    The output includes the actual label: whether the review score was 1 or 2.
    """
    return predict_low_scores(Marketplace.in_folder(spark, data_dir).reviews, cut_off)
