"""Shared streaming components: file sources, exact deduplication and the base job class."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillbook.session import session_settings
from tillbook.sources import files
from tillbook.sources.delimited import clean_headers
from tillbook.sources.lines import SEPARATOR, STANDARD_QUOTING
from tillbook.sources.marketplace import Marketplace, is_delimited
from tillbook.tables import Table
from tillbook.workspace import stage, tidying_up

BYTES_PER_BATCH = 64 << 30

_EXPORT_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "multiLine": True,
    "enforceSchema": False,
    **STANDARD_QUOTING,
}
# State never expires, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Stateful streaming disables adaptive query execution (AQE). Re-enable it for the batch queries
# that write the output, or each would write one file per shuffle partition regardless of row count.
_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def stream_tables(
    spark: SparkSession, folder: str, *, files_per_batch: int | None = None
) -> Marketplace:
    """Read the tables in ``folder`` (delimited or Parquet, raw or typed) as streams.

    A table stored as a folder is monitored for new files. Its schema is inferred from existing
    files, falling back to the declared schema, and a file with a mismatched header fails the
    stream. A backlog is split into micro-batches by size, or by ``files_per_batch`` if given.
    """
    rate_limit = {"maxBytesPerTrigger": BYTES_PER_BATCH}
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}

    def to_stream_path(path: str) -> str:
        # Spark can only stream a single file if its path is a glob pattern.
        return f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path

    def read_stream(
        path: str, file_format: str, default_schema: str, **options
    ) -> DataFrame:
        has_files = bool(files.read_first_bytes(spark, path, 1))
        schema = (
            spark.read.load(path, file_format, **options).schema
            if has_files
            else default_schema
        )
        return spark.readStream.load(
            to_stream_path(path), file_format, schema, **options, **rate_limit
        )

    def read_table(table: Table) -> DataFrame:
        if is_delimited(spark, folder, table):
            csv_path = table.delimited_path(folder)
            return clean_headers(
                read_stream(csv_path, "csv", table.text_schema, **_EXPORT_CSV_OPTIONS)
            )
        return read_stream(table.parquet_path(folder), "parquet", table.raw_schema)

    return Marketplace(read_table)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. The state holds the timestamps of the earliest and latest
    batches containing the row, and the row is new while they are equal. Spark checkpoints the
    timestamp with each batch, so a replayed batch emits the same rows.
    """
    return (
        stream_df.withColumn("_batch", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class StreamJob(ABC):
    """Base class for jobs that update tables under ``folder`` and resume from checkpoints there."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, streams: Marketplace) -> DataFrame:
        """Build the streaming DataFrame that the job processes."""

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the data :meth:`store` needs, before it is staged."""
        return batch_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the job's tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last stored batch."""

    def start(
        self, streams: Marketplace, *, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that processes all available data and stops.

        Pass a trigger interval, such as ``every="1 minute"``, to keep it running instead.
        """
        writer = (
            self.prepare(streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        defaults = {
            k: v
            for k, v in _STATE_DEFAULTS.items()
            if self.spark.conf.get(k, None) is None
        }
        with session_settings(self.spark, defaults):
            return writer.trigger(**trigger).start()

    def catch_up(self, streams: Marketplace) -> DataFrame:
        """Process all available data and return the result."""
        self.start(streams).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with session_settings(batch_df.sparkSession, _BATCH_SETTINGS), tidying_up(
            self.spark
        ):
            # State is only committed when the batch is fully consumed. Staging does this exactly
            # once, however often the rows are reused and even if the batch was already written.
            self.store(stage(self.condense(batch_df), "batch"), batch_id)
