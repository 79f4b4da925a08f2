"""Parquet output tables that stay consistent when a job fails and is rerun."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, max_by, spark_partition_id, struct
from pyspark.sql.types import StructType

from tillbook.functions.parsing import quoted
from tillbook.operators.frames import create_empty_df
from tillbook.sources import files

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_BATCH_MARKER_PREFIX = "_batch-"
_TASKS_PER_FILE = 32


def replace_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table in ``folder`` and return a DataFrame that reads it back."""
    _overwrite(df, folder, partition_by, "static")
    stored_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    return stored_df.select(*map(quoted, df.columns))


def replace_partitions(df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    _overwrite(df, folder, partition_by, "dynamic")


def _overwrite(
    df: DataFrame, folder: str, partition_by: Sequence[str], mode: str
) -> None:
    if partition_by:
        # Rebalancing writes one file per small partition and splits large ones by size. Duplicate
        # rows barely add to that size, so also limit how many input tasks feed each file.
        grouped_df = df.withColumn(
            "_tasks", floor(spark_partition_id() / _TASKS_PER_FILE)
        )
        df = grouped_df.hint("rebalance", *partition_by, "_tasks").drop("_tasks")
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer.partitionBy(*partition_by).parquet(folder)


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    return df.select(
        *(col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema))
    )


@dataclass(frozen=True)
class AppendedTable:
    """An append-only table with idempotent writes: reusing a batch ID overwrites that batch.

    ``partition_by`` names an integer column that identifies a calendar period. When it is set,
    reads can prune partitions instead of scanning the full history.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition_by: str | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``."""
        df = _cast_to_schema(df, self.schema)
        if self.partition_by:
            batch_df = df.withColumn("batch_id", lit(batch_id))
            replace_partitions(batch_df, self.folder, [self.partition_by, "batch_id"])
        else:
            df.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")

    def read(
        self, *, before: int | None = None, partitions_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by batch and partition.

        ``before`` is an exclusive upper bound on the batch ID. ``partitions_of`` limits the read
        to the partition values present in that DataFrame.
        """
        partitions = files.list_names(self.spark, self.folder, "*=*")
        if partitions and partitions_of is not None:
            values = partitions_of.select(self.partition_by).distinct().collect()
            partitions = sorted(
                {f"{self.partition_by}={v}" for (v,) in values} & set(partitions)
            )
        if not partitions:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema}, batch_id bigint")
        df = reader.option("basePath", self.folder).parquet(
            *(f"{self.folder}/{partition}" for partition in partitions)
        )
        if before is not None:
            df = df.filter(col("batch_id") < before)
        return _cast_to_schema(df, self.schema)


@dataclass(frozen=True)
class MergedTable:
    """A table updated incrementally by merging each batch of changes exactly once.

    ``fold(target_df, changes_df)`` returns the merged table. The changes include a ``batch_id``
    column and may span several batches.

    Snapshots alternate between two folders (slots). A marker file written last commits each batch,
    so a failure at any point leaves the previous state readable. A table of up to
    ``rewrite_below`` bytes is rewritten on every batch. A larger one stores changes as deltas that
    are merged on read, and compacts them once they reach a fifth of its size or ``max_waiting``
    batches. The cost of a batch then scales with the batch size rather than the table size.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: str
    fold: MergeFunction
    rewrite_below: int = 16 << 20
    max_waiting: int = 200

    def last_batch(self) -> int | None:
        """Return the last committed batch ID, or ``None`` if the table has not been written."""
        return max(self._current()[1], default=None)

    def read(self) -> DataFrame:
        """Read the table as of the last commit. The result stays readable during the next merge."""
        return self._folded(*self._current())

    def create(self, df: DataFrame) -> None:
        """Write ``df`` unchanged as batch 0, unless the table already exists."""
        if self.last_batch() is None:
            self._rewrite(0, df, 0)

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge one batch. Batch IDs must increase; already committed batches are skipped."""
        slot, batch_ids = self._current()
        if batch_ids and batch_id <= batch_ids[-1]:
            return
        changes_df = changes_df.withColumn("batch_id", lit(batch_id).cast("long"))
        if self._worth_rewriting(slot, batch_ids):
            self._rewrite(1 - slot, self._folded(slot, batch_ids, changes_df), batch_id)
        else:
            changes_df.write.mode("overwrite").parquet(
                f"{self._waiting(slot)}/{batch_id}"
            )
            self._commit(slot, batch_id)

    def _current(self) -> tuple[int, list[int]]:
        """Return the slot with the latest commit and its batch IDs: snapshot first, then deltas."""
        committed = {}
        for slot in (1, 0):
            markers = files.list_names(
                self.spark, self._path(slot), f"{_BATCH_MARKER_PREFIX}*"
            )
            committed[slot] = sorted(
                int(name.removeprefix(_BATCH_MARKER_PREFIX)) for name in markers
            )
        return max(committed.items(), key=lambda entry: entry[1][-1:])

    def _folded(
        self, slot: int, batch_ids: list[int], changes_df: DataFrame | None = None
    ) -> DataFrame:
        if batch_ids:
            snapshot_df = self.spark.read.schema(self.schema).parquet(self._path(slot))
        else:
            snapshot_df = create_empty_df(self.spark, self.schema)
        if batch_ids[1:]:
            deltas_df = self.spark.read.parquet(
                *(f"{self._waiting(slot)}/{n}" for n in batch_ids[1:])
            )
            changes_df = (
                deltas_df if changes_df is None else deltas_df.unionByName(changes_df)
            )
        return (
            snapshot_df
            if changes_df is None
            else _cast_to_schema(self.fold(snapshot_df, changes_df), self.schema)
        )

    def _worth_rewriting(self, slot: int, batch_ids: list[int]) -> bool:
        if not batch_ids or len(batch_ids) > self.max_waiting:
            return True
        size = files.get_folder_size(self.spark, self._path(slot))
        return size <= max(
            self.rewrite_below,
            5 * files.get_folder_size(self.spark, self._waiting(slot)),
        )

    def _rewrite(self, slot: int, df: DataFrame, batch_id: int) -> None:
        _cast_to_schema(df, self.schema).write.mode("overwrite").parquet(
            self._path(slot)
        )
        self._commit(slot, batch_id)

    def _commit(self, slot: int, batch_id: int) -> None:
        files.touch(self.spark, f"{self._path(slot)}/{_BATCH_MARKER_PREFIX}{batch_id}")

    def _path(self, slot: int) -> str:
        return f"{self.folder}/copy-{slot}"

    def _waiting(self, slot: int) -> str:
        return f"{self._path(slot)}/_waiting"


def sum_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge_totals(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in target_df.columns if name not in keys
        ]
        return (
            target_df.unionByName(changes_df.select(*target_df.columns))
            .groupBy(*keys)
            .agg(*sums)
        )

    return merge_totals


def upsert_by_key(key: str) -> MergeFunction:
    """Return a merge function that upserts the latest change for each key.

    If that change's ``keep`` column is not true, the row is deleted instead.
    """

    def upsert(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*target_df.columns, "keep"), "batch_id").alias("row")
        latest_df = changes_df.groupBy(key).agg(latest_row).select("row.*")
        return target_df.join(latest_df, key, "left_anti").unionByName(
            latest_df.filter("keep").drop("keep")
        )

    return upsert
