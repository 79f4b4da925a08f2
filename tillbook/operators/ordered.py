"""Sorting, ranking, run numbering and running totals over groups of any size.

A window function sorts an entire group in one task. These operators range-partition the rows by
sort order instead. Each segment (a group's rows within one range) is numbered independently, and
segments that continue a group from an earlier range are then adjusted by an offset. Only the first
and last group of a range can span ranges, so there are at most two offsets per shuffle partition
and they are safe to broadcast.

For numbering and totals, ``order_by`` must be unique within each group, since rows with equal sort
keys cannot be split across ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from tillbook.functions.money import or_zero
from tillbook.session import fits_broadcast, shuffle_partitions
from tillbook.workspace import materialize

COPIES_PER_CHUNK = 1000

_RANGE_GROUP_COLUMNS = ["_range", "_group"]


def replicate_rows(df: DataFrame, count_col: str, *, source: DataFrame) -> DataFrame:
    """Replicate each row by the count in ``count_col``, then drop that column.

    Unless the ``source`` of the counts is small, copies are first repartitioned in chunks.
    """
    remaining = explode(sequence(col(count_col), lit(1), lit(-COPIES_PER_CHUNK)))
    chunks = df.withColumn(count_col, remaining)
    if not fits_broadcast(source):
        chunks = chunks.repartition(shuffle_partitions(df.sparkSession), *df.columns)
    copy_indices = sequence(lit(1), least(count_col, lit(COPIES_PER_CHUNK)))
    return chunks.withColumn(count_col, explode(copy_indices)).drop(count_col)


def sort_skewed(
    df: DataFrame, *order_by: Column | str, source: DataFrame | None = None
) -> DataFrame:
    """Sort a DataFrame whose sort keys may be heavily skewed.

    Spark sends rows with equal sort keys to one task. Adding the input partition ID as the last
    range key preserves their existing distribution. The partition count is fixed because
    duplicates compress so well that AQE would coalesce their partitions again. Falls back to a
    plain ``orderBy`` if ``df``, or the ``source`` it was replicated from, is small.
    """
    if fits_broadcast(df if source is None else source):
        return df.orderBy(*order_by)
    return (
        df.withColumn("_task", spark_partition_id())
        .repartitionByRange(shuffle_partitions(df.sparkSession), *order_by, "_task")
        .sortWithinPartitions(*order_by)
        .drop("_task")
    )


def number_runs(
    df: DataFrame,
    output_col: str,
    *,
    of: Sequence[str],
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, which starts at 1 in each group and increments when ``of`` changes."""
    segment_window = Window.partitionBy(*_RANGE_GROUP_COLUMNS).orderBy(*order_by)
    run_key = struct(*of)
    starts_run = ~run_key.eqNullSafe(lag(run_key).over(segment_window))
    numbered = materialize(
        _with_range_partitions(df, within, order_by).withColumns(
            {
                "_run": count_if(starts_run).over(_cumulative_frame(segment_window)),
                "_opening": first(run_key).over(_cumulative_frame(segment_window)),
            }
        )
    )

    group_window = Window.partitionBy("_group").orderBy("_range")
    continues_run = (
        col("_opening").eqNullSafe(lag(run_key).over(group_window)).cast("long")
    )
    cumulative_runs = F.sum(col("_run") - continues_run).over(
        _cumulative_frame(group_window)
    )
    offsets = (
        numbered.filter("_closes_piece")
        .select(
            *_RANGE_GROUP_COLUMNS, (cumulative_runs - col("_run")).alias("_carried")
        )
        .filter(col("_carried") != 0)
    )
    return numbered.join(broadcast(offsets), _RANGE_GROUP_COLUMNS, "left").select(
        *df.columns, (col("_run") + or_zero("_carried")).alias(output_col)
    )


def dense_rank(
    df: DataFrame, *, highest: Sequence[str], key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a dense ``rank`` by the ``highest`` columns, descending, nulls last. Ties share a rank.

    ``key`` uniquely identifies a row. It lets large ties span ranges and does not affect the rank.
    The result is sorted by group, rank and key.
    """
    sort_cols = [*(desc_nulls_last(column) for column in highest), col(key)]
    ranked = number_runs(df, "rank", of=highest, order_by=sort_cols, within=within)
    return ranked.withColumn("rank", col("rank").cast("int"))


def running_total(
    df: DataFrame,
    value_col: str,
    *,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum ``running`` and group total ``overall`` of non-null ``value_col``."""
    segment_window = Window.partitionBy(*_RANGE_GROUP_COLUMNS).orderBy(*order_by)
    partial_sums = materialize(
        _with_range_partitions(df, within, order_by).withColumns(
            {
                "_running": F.sum(value_col).over(_cumulative_frame(segment_window)),
                "_piece_total": F.sum(value_col).over(_unbounded_frame(segment_window)),
            }
        )
    )

    group_window = Window.partitionBy("_group").orderBy("_range")
    offsets = (
        partial_sums.filter("_closes_piece")
        .select(
            *_RANGE_GROUP_COLUMNS,
            (
                F.sum("_running").over(_cumulative_frame(group_window))
                - col("_running")
            ).alias("_carried"),
            F.sum("_running")
            .over(_unbounded_frame(group_window))
            .alias("_group_total"),
            count("*").over(_unbounded_frame(group_window)).alias("_pieces"),
        )
        .filter(col("_pieces") > 1)
    )
    return partial_sums.join(broadcast(offsets), _RANGE_GROUP_COLUMNS, "left").select(
        *df.columns,
        (col("_running") + or_zero("_carried")).alias("running"),
        coalesce("_group_total", "_piece_total").alias("overall"),
    )


def _with_range_partitions(
    df: DataFrame, within: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Tag rows with their range and group. Bounds are sampled, so materialize before reuse."""
    segment_window = Window.partitionBy(*_RANGE_GROUP_COLUMNS).orderBy(*order_by)
    return (
        df.repartitionByRange(*within, *order_by)
        .withColumns({"_range": spark_partition_id(), "_group": struct(*within)})
        .repartitionById(shuffle_partitions(df.sparkSession), "_range")
        .withColumn("_closes_piece", lead("_range").over(segment_window).isNull())
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
