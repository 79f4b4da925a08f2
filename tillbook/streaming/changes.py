"""Streaming jobs that monitor the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from tillbook.functions.times import truncate_to_hour, hours_interval
from tillbook.operators.frames import filter_non_null
from tillbook.sources.marketplace import Marketplace
from tillbook.sources.stored import (
    AppendedTable,
    MergedTable,
    sum_by_key,
    upsert_by_key,
)
from tillbook.streaming.job import StreamJob, deduplicate_stream, stream_tables
from tillbook.tables import ORDER_UPDATES
from tillbook.workspace import output_folder

SETTLED_STATUSES = ("shipped", "delivered", "returned", "canceled", "unavailable")
LATE_AFTER_HOURS = 24
ALLOWED_HOURS = 96


class HourlyChanges(StreamJob):
    """Counts deduplicated changes per hour and status, also writing late ones to ``late_updates``.

    Lateness is derived from each update's ``changed_at`` and ``received_at`` timestamps, so it does
    not depend on processing order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = LATE_AFTER_HOURS
    ):
        super().__init__(spark, folder)
        self.late_after_hours = late_after_hours
        self.counts = MergedTable(
            spark,
            f"{folder}/counts",
            "hour_start timestamp_ntz, order_status string, changes bigint, late_changes bigint",
            sum_by_key("hour_start", "order_status"),
        )
        self.late_updates = AppendedTable(
            spark, f"{folder}/late", ORDER_UPDATES.typed_schema
        )

    def prepare(self, streams: Marketplace) -> DataFrame:
        is_late = col("received_at") > col("changed_at") + hours_interval(
            self.late_after_hours
        )
        # Updates with the same ID are exact duplicates. Only late updates retain all columns.
        return deduplicate_stream(
            streams.updates.select(
                "update_id",
                truncate_to_hour("changed_at").alias("hour_start"),
                "order_status",
                when(is_late, struct(*ORDER_UPDATES.columns)).alias("late"),
            )
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.hint("rebalance")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.late_updates.append(
            filter_non_null(batch_df, "late").select("late.*"), batch_id
        )
        counts_df = batch_df.groupBy("hour_start", "order_status").agg(
            count_if(isnull("late")).alias("changes"),
            count("late").alias("late_changes"),
        )
        self.counts.merge(counts_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class OverdueOrders(StreamJob):
    """Raises alerts for approved orders not shipped or closed within ``allowed_hours``.

    Deadlines are checked against the maximum event time seen in the feed. Approved orders stay in
    a small watch list until they are settled or event time passes their deadline. Every update
    re-evaluates its order, so a late update can retract an alert or raise one retroactively.
    """

    def __init__(
        self, spark: SparkSession, folder: str, allowed_hours: int = ALLOWED_HOURS
    ):
        super().__init__(spark, folder)
        self.allowed_hours = allowed_hours
        schema = (
            "order_id string, approved_at timestamp_ntz, "
            "deadline timestamp_ntz, settled_at timestamp_ntz"
        )
        self.alerts = MergedTable(
            spark, f"{folder}/alerts", schema, upsert_by_key("order_id")
        )
        self._watched = MergedTable(
            spark, f"{folder}/watched", schema, upsert_by_key("order_id")
        )
        self._clock = MergedTable(
            spark, f"{folder}/clock", "last_change timestamp_ntz", _advance_event_time
        )

    def prepare(self, streams: Marketplace) -> DataFrame:
        """Return a stream of the cumulative state of each order updated in a micro-batch."""
        status = col("order_status")
        changed_at = col("changed_at")
        return (
            streams.updates.groupBy("order_id")
            .agg(
                F.min(when(status == "approved", changed_at)).alias("approved_at"),
                F.min(when(status.isin(*SETTLED_STATUSES), changed_at)).alias(
                    "settled_at"
                ),
                F.max(changed_at).alias("last_change"),
            )
            .withColumn(
                "deadline", col("approved_at") + hours_interval(self.allowed_hours)
            )
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.hint("rebalance")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._clock.merge(batch_df.select("last_change"), batch_id)
        max_event_time = (
            self._clock.read().select(col("last_change").cast("string")).first()[0]
        )
        deadline = col("deadline")
        settled_at = col("settled_at")
        is_past_deadline = deadline < lit(max_event_time).cast("timestamp_ntz")
        is_sla_unmet = deadline.isNotNull() & (
            settled_at.isNull() | (settled_at > deadline)
        )

        updated_df = filter_non_null(batch_df, "order_id").drop("last_change")
        expired_df = (
            self._watched.read()
            .filter(is_past_deadline)
            .join(updated_df, "order_id", "left_anti")
        )
        changes_df = expired_df.unionByName(updated_df)
        # Merge alerts first: an order must not leave the watch list before its alert is committed.
        self.alerts.merge(
            changes_df.withColumn("keep", is_sla_unmet & is_past_deadline), batch_id
        )
        self._watched.merge(
            changes_df.withColumn("keep", is_sla_unmet & ~is_past_deadline), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _advance_event_time(clock: DataFrame, changes: DataFrame) -> DataFrame:
    event_times_df = clock.unionByName(changes.select("last_change"))
    return event_times_df.agg(F.max("last_change").alias("last_change"))


def stream_hourly_order_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    late_after_hours: int = LATE_AFTER_HOURS,
) -> DataFrame:
    """Count deduplicated order changes per hour and status.

    A change is late if it was received more than ``late_after_hours`` (one day by default) after
    it occurred. Late changes are counted separately and stored in full under ``output_dir``.
    """
    job = HourlyChanges(
        spark, output_folder(spark, output_dir, "hourly_changes"), late_after_hours
    )
    return job.catch_up(stream_tables(spark, data_dir))


def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    allowed_hours: int = ALLOWED_HOURS,
) -> DataFrame:
    """Raise an alert for each approved order that is not shipped or closed by its deadline.

    The deadline is ``allowed_hours`` (four days by default) after approval and is checked against
    the feed's maximum event time. An alert is retracted if a late update shows that the order was
    settled on time.
    """
    job = OverdueOrders(
        spark, output_folder(spark, output_dir, "overdue_orders"), allowed_hours
    )
    return job.catch_up(stream_tables(spark, data_dir))
