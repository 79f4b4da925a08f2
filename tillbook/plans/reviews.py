"""Review reports: score validation, score distributions and factors associated with low scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    isnull,
    when,
)

from tillbook.functions.money import rounded_mean
from tillbook.functions.parsing import parse
from tillbook.functions.scores import (
    MAX_REVIEW_SCORE,
    MIN_REVIEW_SCORE,
    SCORE_PLACES,
    has_valid_score,
    score_aggregates,
)
from tillbook.functions.text import comment_words
from tillbook.functions.times import days_between, year_and_month
from tillbook.operators.frames import cast_decimals_to_double
from tillbook.operators.joins import salted_join
from tillbook.plans.entities import get_order_times
from tillbook.sources.delimited import publish_report
from tillbook.sources.marketplace import Marketplace
from tillbook.sources.stored import replace_table
from tillbook.tables import REVIEWS, Kind
from tillbook.workspace import output_folder


def get_rejected_reviews(
    raw_reviews: DataFrame,
    lowest: int = MIN_REVIEW_SCORE,
    highest: int = MAX_REVIEW_SCORE,
) -> DataFrame:
    """Return the raw rows that fail score validation, with a rejection ``reason`` column."""
    score = parse("_score", Kind.INTEGER)
    reason = (
        when(parse("_score", Kind.TEXT).isNull(), "missing")
        .when(score.isNull(), "unreadable")
        .when(~score.between(lowest, highest), "out_of_range")
    )
    return (
        raw_reviews.withColumn("_score", col("review_score").cast("string"))
        .select(*raw_reviews.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def count_by_score(
    reviews: DataFrame, lowest: int = MIN_REVIEW_SCORE, highest: int = MAX_REVIEW_SCORE
) -> DataFrame:
    """Count valid reviews per observed score, sorted by score in ascending order."""
    return (
        reviews.filter(has_valid_score(lowest, highest))
        .groupBy("review_score")
        .agg(count("*").alias("total_reviews"))
        .withColumn("avg_score", col("review_score").cast("double"))
        .orderBy("review_score")
    )


def summarize_scores(
    reviews: DataFrame,
    lowest: int = MIN_REVIEW_SCORE,
    highest: int = MAX_REVIEW_SCORE,
    *,
    per: Sequence[str] = (),
) -> DataFrame:
    """Count valid and invalid reviews and average valid scores, optionally grouped by ``per``."""
    score = when(has_valid_score(lowest, highest), col("review_score"))
    return (
        reviews.select(*per, score.alias("score"))
        .groupBy(*per)
        .agg(
            count("score").alias("valid_reviews"),
            rounded_mean(F.sum("score"), count("score"), SCORE_PLACES).alias(
                "overall_avg_score"
            ),
            count_if(isnull("score")).alias("invalid_reviews"),
        )
    )


def score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate valid scores by days from promised to actual delivery (null if unknown)."""
    delays = get_order_times(orders).select(
        "order_id", days_between("promised_at", "delivered_at").alias("delay_days")
    )
    valid_df = reviews.filter(has_valid_score())
    return (
        salted_join(valid_df, delays, "order_id")
        .groupBy("delay_days")
        .agg(*score_aggregates())
    )


def score_words(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Aggregate valid review scores by comment word, counting each word once per review."""
    return (
        reviews.filter(has_valid_score())
        .select("review_score", explode(array_distinct(comment_words())).alias("word"))
        .groupBy("word")
        .agg(*score_aggregates())
        .filter(col("total_reviews") >= min_reviews)
    )


def valid_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the reviews with a valid score and quarantine the rest as raw rows for inspection.

    Rejected rows are written to ``output_dir`` with ``reason`` missing, unreadable or out_of_range.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    quarantine_dir = output_folder(spark, output_dir, "rejected_reviews")
    replace_table(get_rejected_reviews(marketplace.raw(REVIEWS)), quarantine_dir)
    return marketplace.reviews.filter(has_valid_score()).select(
        "review_id",
        "order_id",
        "review_score",
        "review_creation_date",
        "review_answer_timestamp",
    )


def review_score_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the number of valid reviews per score.

    Missing, unparseable and out-of-range scores are excluded; ``review_summary`` counts them.
    """
    report = count_by_score(Marketplace.in_folder(spark, data_dir).reviews)
    return publish_report(report, "review_score_distribution", output_dir)


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean score of valid reviews, and the count of invalid reviews."""
    return cast_decimals_to_double(
        summarize_scores(Marketplace.in_folder(spark, data_dir).reviews)
    )


def invalid_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews whose score is missing, unparseable or out of range."""
    return review_summary(spark, data_dir).select("invalid_reviews")


def comments_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per valid score: in total, with a title and with a message."""
    valid_df = Marketplace.in_folder(spark, data_dir).reviews.filter(has_valid_score())
    return valid_df.groupBy("review_score").agg(
        count("*").alias("total_reviews"),
        count("review_comment_title_en").alias("with_title"),
        count("review_comment_message_en").alias("with_message"),
    )


def review_score_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid review scores by creation month; null dates form one group."""
    valid_df = Marketplace.in_folder(spark, data_dir).reviews.filter(has_valid_score())
    return valid_df.groupBy(*year_and_month("review_creation_date")).agg(
        *score_aggregates()
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores by delivery delay relative to the promised date.

    Returns one row per delay in days (negative if early), with the mean score and the share of
    reviews scoring 1 or 2. Shows how customer satisfaction changes with each day of delay.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return score_by_delay(marketplace.orders, marketplace.reviews)


def review_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which comment words are associated with low or high scores.

    Returns one row per lowercased word in the title or message of at least five valid reviews.
    """
    return score_words(Marketplace.in_folder(spark, data_dir).reviews)
