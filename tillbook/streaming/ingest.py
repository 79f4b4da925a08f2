"""Streaming ingestion and validation of order files from other shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when

from tillbook.operators.frames import union_all
from tillbook.plans.intake import parse_single_line_records
from tillbook.sources.lines import RAGGED, fields
from tillbook.sources.marketplace import Marketplace, cast_columns
from tillbook.sources.stored import AppendedTable
from tillbook.streaming.job import StreamJob, stream_tables
from tillbook.tables import EXPORT_LINES, ORDERS
from tillbook.workspace import output_folder

_LINEAGE_SCHEMA = "file_name string, line_no bigint"


class OrderIngest(StreamJob):
    """Appends valid, typed records to ``orders`` and rejected raw lines to ``quarantine``.

    A record is *malformed* unless it has exactly the eight order fields, and *invalid* if it lacks
    an order ID or a parseable purchase timestamp.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.orders = AppendedTable(
            spark, f"{folder}/orders", f"{_LINEAGE_SCHEMA}, {ORDERS.typed_schema}"
        )
        self.quarantine = AppendedTable(
            spark,
            f"{folder}/quarantine",
            f"{_LINEAGE_SCHEMA}, line_text string, reason string",
        )

    def prepare(self, streams: Marketplace) -> DataFrame:
        record = fields("record_text", ORDERS.columns, mark_ragged=True)
        parsed_df = parse_single_line_records(
            streams.raw(EXPORT_LINES), ORDERS
        ).withColumn("record", record)
        typed_df = cast_columns(
            parsed_df.select("file_name", "line_no", "line_text", "record.*"),
            ORDERS.columns,
        )
        is_invalid = isnull("order_id") | isnull("order_purchase_timestamp")
        reason = when(isnotnull(RAGGED), "malformed").when(is_invalid, "invalid")
        return typed_df.withColumn("reason", reason).drop(RAGGED)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.append(batch_df.filter(isnull("reason")), batch_id)
        self.quarantine.append(batch_df.filter(isnotnull("reason")), batch_id)

    def result(self) -> DataFrame:
        records_df = union_all([self.orders.read(), self.quarantine.read()])
        return records_df.groupBy("file_name").agg(
            count_if(isnull("reason")).alias("accepted_rows"),
            count_if(col("reason") == "malformed").alias("malformed_rows"),
            count_if(col("reason") == "invalid").alias("invalid_rows"),
            F.max("order_purchase_timestamp").alias("latest_purchase"),
        )


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest order files exactly once and return accepted and rejected record counts per file.

    Valid records are appended to ``orders`` and rejected records to ``quarantine``, both under
    ``output_dir``.
    """
    job = OrderIngest(spark, output_folder(spark, output_dir, "order_ingest"))
    return job.catch_up(stream_tables(spark, data_dir))
