"""Streaming join of orders and reviews, independent of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, floor, unix_date

from tillbook.functions.scores import has_valid_score
from tillbook.functions.times import day_of, hours_interval
from tillbook.operators.frames import filter_non_null, union_all
from tillbook.operators.joins import salted_join
from tillbook.sources.marketplace import Marketplace
from tillbook.sources.stored import AppendedTable
from tillbook.streaming.job import StreamJob, stream_tables
from tillbook.workspace import cached, output_folder, run_concurrently

REVIEW_DAYS = 30
_PURCHASE_COLUMNS = ["order_id", "purchased_at"]
_REVIEW_SCHEMA = "review_id string, review_score int, reviewed_at timestamp_ntz"


class ReviewMatch(StreamJob):
    """Joins each distinct purchase to the valid reviews written up to ``days`` days after it.

    Both sides are partitioned into periods as long as the join window, so a match can only be in
    the same or an adjacent period. Each micro-batch reads only those partitions and appends only
    new matches. ``days`` must not change between runs that share an output folder.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = REVIEW_DAYS):
        super().__init__(spark, folder)
        self.days = days
        purchase_schema = "order_id string, purchased_at timestamp_ntz"
        self._purchases = AppendedTable(
            spark,
            f"{folder}/purchases",
            f"{purchase_schema}, period int",
            partition_by="period",
        )
        self._reviews = AppendedTable(
            spark,
            f"{folder}/reviews",
            f"order_id string, {_REVIEW_SCHEMA}, period int",
            "period",
        )
        self.matches = AppendedTable(
            spark, f"{folder}/matches", f"{purchase_schema}, {_REVIEW_SCHEMA}"
        )

    def prepare(self, streams: Marketplace) -> DataFrame:
        purchases_df = streams.orders.select(
            "order_id", col("order_purchase_timestamp").alias("purchased_at")
        )
        reviews_df = streams.reviews.filter(has_valid_score()).select(
            "order_id",
            "review_id",
            "review_score",
            col("review_creation_date").alias("reviewed_at"),
        )
        events_df = union_all([purchases_df, reviews_df]).withColumn(
            "period",
            coalesce(self._period("purchased_at"), self._period("reviewed_at")),
        )
        return filter_non_null(events_df, "order_id", "period")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_purchases_df = (
            filter_non_null(batch_df, "purchased_at")
            .select(*_PURCHASE_COLUMNS, "period")
            .distinct()
        )
        new_reviews_df = filter_non_null(batch_df, "reviewed_at").drop("purchased_at")
        old_purchases_df = self._purchases.read(
            before=batch_id, partitions_of=_replicate_to_adjacent_period(batch_df, -1)
        )
        old_reviews_df = self._reviews.read(
            before=batch_id,
            partitions_of=_replicate_to_adjacent_period(batch_purchases_df, 1),
        )
        with cached(
            batch_purchases_df.join(old_purchases_df, _PURCHASE_COLUMNS, "left_anti")
        ) as new_purchases_df:
            matches_df = self._match(
                new_purchases_df, new_reviews_df.unionByName(old_reviews_df)
            ).unionByName(self._match(old_purchases_df, new_reviews_df))
            appends = [
                (self._purchases, new_purchases_df),
                (self._reviews, new_reviews_df),
                (self.matches, matches_df),
            ]
            run_concurrently(
                self.spark, lambda entry: entry[0].append(entry[1], batch_id), appends
            )

    def result(self) -> DataFrame:
        matches_df = self.matches.read()
        reviewed_df = matches_df.select(*_PURCHASE_COLUMNS).distinct()
        unmatched_df = (
            self._purchases.read()
            .select(*_PURCHASE_COLUMNS)
            .join(reviewed_df, _PURCHASE_COLUMNS, "left_anti")
        )
        return union_all([matches_df, unmatched_df])

    def _period(self, timestamp_col: str) -> Column:
        return floor(unix_date(day_of(timestamp_col)) / self.days).cast("int")

    def _match(self, purchases_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
        purchased_at = col("purchased_at")
        is_in_window = col("reviewed_at").between(
            purchased_at, purchased_at + hours_interval(24 * self.days)
        )
        return salted_join(
            reviews_df,
            _replicate_to_adjacent_period(purchases_df, 1),
            ["order_id", "period"],
        ).filter(is_in_window)


def _replicate_to_adjacent_period(df: DataFrame, offset: int) -> DataFrame:
    """Return each row twice: once in its own period and once in ``period + offset``."""
    return df.withColumn("period", explode(array("period", col("period") + offset)))


def stream_order_review_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: int = REVIEW_DAYS,
) -> DataFrame:
    """Join order and review streams to find orders reviewed within ``days`` days (30 by default).

    Returns one row per purchase and matching valid review. A purchase with no match yet has a
    single row with null review columns.
    """
    job = ReviewMatch(spark, output_folder(spark, output_dir, "review_match"), days)
    return job.catch_up(stream_tables(spark, data_dir))
