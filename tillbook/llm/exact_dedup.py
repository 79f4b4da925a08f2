"""Sort-based exact deduplication of a corpus.

Sampling yields one range bound per shuffle partition. Texts are range-partitioned, Spark's external
sort makes equal texts adjacent, and adjacent rows are compared in full, so equality never depends
on a hash alone. The texts are shuffled once.

Texts are sorted by prefix, then by digest, then by full content. This keeps the bounds short even
when millions of texts share a prefix. Bounds end in a salt, so a large duplicate group is spread
over as many partitions as it needs; its partial groups are then merged using one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    dense_rank,
    get,
    lit,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from tillbook.llm.columns import large_literal, let, null_to_empty
from tillbook.session import shuffle_partitions
from tillbook.workspace import stage

SAMPLES_PER_RANGE = 32
_PREFIX_BYTES = 16

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
      FROM documents)
WINDOW copies AS (PARTITION BY content)
"""


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts of any length are duplicates if they match after collapsing each whitespace run to one
    space; null is treated as empty. Exactly one row per group is kept, the one with the smallest
    id, even if that row is repeated. Null ids sort last. Columns other than ``doc_id`` and
    ``text`` are ignored, and empty input gives an empty result.
    """
    return _group_duplicates(docs, lit(True)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    return _group_duplicates(docs, struct("*")).filter("kept").select("carried.*")


def _group_duplicates(docs: DataFrame, payload: Column) -> DataFrame:
    bounds = _sample_range_bounds(docs)
    bounds_col = large_literal(bounds, "array<string>")
    partitioned_df = (
        _with_range_key(docs, payload)
        .withColumn(
            "range",
            let(col("key"), lambda key: _binary_search(bounds_col, len(bounds), key)),
        )
        .drop("key")
        .repartitionById(len(bounds), "range")
    )

    def is_split_at(bound_index: Column) -> Column:
        return get(bounds_col, bound_index).startswith(col("lead"))

    # The dense rank increments exactly when a row differs from the previous row in sort order.
    sort_window = Window.partitionBy("range").orderBy("lead", "content")
    run_window = Window.partitionBy("range", "run").orderBy(asc_nulls_last("doc_id"))
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    may_span_partitions = is_split_at(col("range")) | is_split_at(col("range") + 1)
    runs_df = stage(
        partitioned_df.withColumn("run", dense_rank().over(sort_window))
        .withColumn("content", when(may_span_partitions, col("content")))
        .withColumns(
            {
                "kept": row_number().over(run_window) == 1,
                "keep_id": F.min("doc_id").over(full_run_window),
                "group_size": F.count("*").over(full_run_window),
            }
        )
        .withColumns(
            {name: when(col("kept"), col(name)) for name in ("content", "carried")}
        )
        .drop("lead"),
        "runs",
    )

    # Only a partition's first and last runs can span partitions, which bounds the broadcast size.
    content_window = Window.partitionBy("content")
    boundary_runs_df = runs_df.filter(col("content").isNotNull()).select(
        "range",
        "run",
        F.min("keep_id").over(content_window).alias("joint_id"),
        F.sum("group_size").over(content_window).alias("joint_size"),
        row_number()
        .over(content_window.orderBy(asc_nulls_last("keep_id"), "range"))
        .alias("place"),
    )
    return runs_df.join(
        broadcast(boundary_runs_df), ["range", "run"], "left"
    ).withColumns(
        {
            "keep_id": coalesce("joint_id", "keep_id"),
            "group_size": coalesce("joint_size", "group_size"),
            "kept": col("kept") & (coalesce("place", lit(1)) == 1),
        }
    )


def _with_range_key(docs: DataFrame, payload: Column) -> DataFrame:
    """Derive the normalised ``content``, its sort prefix ``lead`` and the salted range ``key``."""
    # Skip single spaces, which are the common case and need no replacement.
    content = regexp_replace(null_to_empty("text"), r"\s(?:\s+|(?<! ))", " ")
    prefix = F.hex(substring(col("content").cast("binary"), 1, _PREFIX_BYTES))
    return (
        docs.select("doc_id", content.alias("content"), payload.alias("carried"))
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("lead", concat(prefix, lit("/"), substring("text_sha256", 1, 16)))
        .withColumn(
            "key", concat("lead", F.hex(xxhash64("doc_id", spark_partition_id())))
        )
    )


def _sample_range_bounds(docs: DataFrame) -> list[str]:
    """Return each range's lower bound. Sampling affects partitioning, never which rows are kept."""
    num_ranges = shuffle_partitions(docs.sparkSession)
    fraction = min(1.0, SAMPLES_PER_RANGE * num_ranges / max(docs.count(), 1))
    sample_df = _with_range_key(
        docs.select("doc_id", "text").sample(fraction, seed=1), lit(True)
    )
    keys = sorted(row.key for row in sample_df.select("key").collect())
    return sorted(
        {"", *(keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys)}
    )


def _binary_search(bounds: Column, count: int, key: Column) -> Column:
    """Return the index of the last of ``count`` ascending ``bounds`` that is at most ``key``."""
    strides = lit([1 << power for power in reversed(range(count.bit_length()))])
    return aggregate(
        strides,
        lit(0),
        lambda low, stride: when(
            get(bounds, low + stride) <= key, low + stride
        ).otherwise(low),
    )
