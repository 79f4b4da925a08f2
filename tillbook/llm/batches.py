"""Arrow helpers for applying Python functions to rows of widely varying size in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 256


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` via ``mapInArrow``, limiting each input batch to ``max_bytes`` or one row."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(split_batches(batches, max_bytes))
        # Python workers are reused, and Arrow would otherwise keep the task's peak memory reserved.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and emit one output row per tuple it yields."""
    to_batches = make_row_batcher(schema)

    def flat_map_rows(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                yield from func(*values)

    return map_batches(df, lambda batches: to_batches(flat_map_rows(batches)), schema)


def make_row_batcher(schema: str) -> Callable[[Iterable[tuple]], Batches]:
    """Return an executor-side function that buffers tuples into Arrow batches.

    A batch is emitted once its estimated size reaches ``BATCH_BYTES`` or the input ends.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=arrow_schema
        )

    def to_batches(rows: Iterable[tuple]) -> Batches:
        buffer, size = [], 0
        for row in rows:
            buffer.append(row)
            size += _BYTES_PER_ROW + sum(
                len(value) for value in row if hasattr(value, "__len__")
            )
            if size >= BATCH_BYTES:
                yield to_batch(buffer)
                buffer, size = [], 0
        if buffer:
            yield to_batch(buffer)

    return to_batches


def split_batches(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """Recursively halve batches until each is at most ``max_bytes`` or a single row."""
    for batch in batches:
        if batch.nbytes <= max_bytes or batch.num_rows <= 1:
            yield batch
        else:
            midpoint = batch.num_rows // 2
            yield from split_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
