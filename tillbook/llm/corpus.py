"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

MAX_BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``labels`` table from a corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Count a narrow id table and add a broadcast hint if it has at most ``MAX_BROADCAST_IDS`` rows.

    Broadcasting avoids shuffling the texts. A larger table falls back to a shuffle join.
    """
    return broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return ``df`` if it has at most ``max_rows`` rows, else a hash-based sample within that cap."""
    count = df.count()
    if count <= max_rows:
        return df
    # Sample below the cap so that the nondeterministic limit rarely drops any rows.
    return df.filter(pmod(xxhash64("*"), lit(count)) < 0.9 * max_rows).limit(max_rows)
