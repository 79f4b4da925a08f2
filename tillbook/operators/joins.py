"""Joins that handle skewed keys.

* :func:`salted_join` is for raw data, which may contain many exact duplicates. It detects hot keys
  from a sample and splits them by salting.
* :func:`spread_join` is for distinct rows, such as graph edges. It needs no sample and relies on
  adaptive query execution (AQE) to split skewed partitions. AQE uses compressed size, so it would
  miss skew caused by duplicates, which compress to almost nothing.

Use a plain join when both sides have one row per key.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillbook.functions.parsing import quoted
from tillbook.operators.frames import create_small_df
from tillbook.session import fits_broadcast, shuffle_partitions

SAMPLE_FRACTION = 0.01
# Hot key splits are sized so that this many fill an average shuffle partition.
SPLITS_PER_PARTITION = 4


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    source: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left equi-join, salting the hot keys of ``rows``.

    ``other`` should have few rows per key, since its hot key rows are replicated once per salt.
    Falls back to a plain join if there are no hot keys or either side is small enough to broadcast.

    Sampling is eager and affects only partitioning, never the result. If ``rows`` is expensive to
    compute, pass its upstream table as ``source`` to sample that instead.
    """
    keys = _validate_join_keys(rows, other, on, how)
    keys_df = (rows if source is None else source).select(*keys)
    hot_keys = (
        []
        if fits_broadcast(keys_df) or fits_broadcast(other)
        else _find_hot_keys(keys_df)
    )
    if not hot_keys:
        return rows.join(other, keys, how)

    # Safe to broadcast: at most ``SPLITS_PER_PARTITION`` rows per shuffle partition.
    hot_keys_df = broadcast(
        create_small_df(rows.sparkSession, hot_keys, "_hash bigint, _salts int")
    )
    num_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys_df, xxhash64(*keys) == col("_hash"), "left")
        return joined.withColumn("_salt", salt).drop("_hash", "_salts")

    # Salt by partition ID because, unlike a random number, it is stable across task retries.
    salted = with_salt(rows, spark_partition_id() % num_salts)
    replicated = with_salt(other, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup(
    rows: DataFrame, lookup_df: DataFrame, on: str, *, source: DataFrame | None = None
) -> DataFrame:
    """Left join ``lookup_df`` using :func:`salted_join`; unmatched rows get nulls."""
    return salted_join(rows, lookup_df, on, "left", source=source)


def spread_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left equi-join that lets AQE split the hot keys of ``rows``.

    AQE splits a skewed join partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join to a table just aggregated by the
    same key violates the first condition, and a later grouping by the key violates the second. In
    both cases, one task silently gets the entire hot key. Adding the key's hash to the join
    condition forces a dedicated shuffle on both sides that nothing else can reuse. A small side is
    still broadcast.
    """
    keys = _validate_join_keys(rows, other, on, how)
    aliases = {key: f"_other_{key}" for key in keys}
    # Different joins on the same key must not share a partitioning; repeats of the same join may.
    seed = zlib.crc32(repr((how, rows.columns, other.columns)).encode())
    key_pairs = zip(_with_hash(keys, seed), _with_hash(aliases.values(), seed))
    condition = expr(" AND ".join(f"{left} = {right}" for left, right in key_pairs))
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _validate_join_keys(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str
) -> list[str]:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A hot key of the left side cannot be split in a {how} join.")
    keys = [on] if isinstance(on, str) else list(on)
    mismatched = [
        key for key in keys if rows.schema[key].dataType != other.schema[key].dataType
    ]
    if mismatched:
        raise TypeError(
            f"Join keys must have the same type on both sides: {mismatched}"
        )
    return keys


def _find_hot_keys(keys_df: DataFrame) -> list[tuple[int, int]]:
    """Return ``(key hash, split count)`` for each key estimated to need more than one split."""
    total_splits = SPLITS_PER_PARTITION * shuffle_partitions(keys_df.sparkSession)
    hashes = keys_df.sample(SAMPLE_FRACTION, seed=1).select(
        xxhash64(*keys_df.columns).alias("hash")
    )
    counts = hashes.groupBy("hash").count()
    num_splits = ceil(
        col("count") * total_splits / counts.agg(F.sum("count")).scalar()
    ).alias("filled")
    # Safe to collect: fewer than ``total_splits`` keys can pass the filter and reach the driver.
    return [
        tuple(row)
        for row in counts.select("hash", num_splits).filter("filled > 1").collect()
    ]


def _with_hash(keys: Iterable[str], seed: int) -> list[str]:
    quoted_keys = [quoted(key) for key in keys]
    return [f"xxhash64({seed}, {', '.join(quoted_keys)})", *quoted_keys]
