"""Near-duplicate detection: cluster documents by the Jaccard similarity of their word shingles.

1. Compute a SetSketch for each document and deduplicate identical shingle sets.
2. Split the registers into LSH bands. Sets that match in a band share a bucket.
3. Compare each set only with its bucket's most central set, keeping the cost linear in bucket size.
   Prune pairs with a joint likelihood estimate, then verify the rest against their texts.
4. A bucket is resolved if all its sets end up in one group. Sets in unresolved buckets go through
   an exact prefix filter, so step 3 never loses a match that would merge two groups.

Only documents that share a bucket have their texts read twice or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillbook.llm.batches import Batches, map_batches, map_rows
from tillbook.llm.columns import null_to_empty
from tillbook.llm.corpus import broadcast_if_small
from tillbook.llm.prefix_filter import candidates_between_groups
from tillbook.llm.setsketch import SetSketch
from tillbook.llm.shingles import shingle_hashes, shingle_set
from tillbook.operators.components import connected_components
from tillbook.operators.joins import spread_join
from tillbook.workspace import stage

# Log-likelihood ratio for pruning a pair. A true match reaches it less than once in a billion.
_DECISIVE_EVIDENCE = 20.0


@dataclass(frozen=True)
class Similarity:
    """Matching parameters: shingle size (``words``), Jaccard threshold (``percent``) and banding.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** rows) ** bands``. With
    the defaults that is 3 in 10 million at the threshold, and 2 in 10 billion at 80%.
    """

    words: int = 5
    percent: int = 75
    bands: int = 56
    rows: int = 5

    @property
    def sketch(self) -> SetSketch:
        """The sketch with one register for each row of each band."""
        return SetSketch(self.bands * self.rows)


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each connected component is labelled with its smallest id, and that document is kept. The
    threshold is inclusive. Texts are compared in full; null texts and texts without words never
    match. Duplicate rows count as one document and get the same result; all other rows must have
    unique ids. Rows with a null id are excluded from matching and kept. Other columns are ignored,
    and empty input returns an empty result.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("id"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    sketches = stage(_compute_sketches(texts, similarity), "sketches")
    unique_sets = stage(
        sketches.filter("id IS NOT NULL AND size > 0")
        .groupBy("fingerprint", "size", "registers")
        .agg(F.min("id").alias("id")),
        "sets",
    )

    groups = _cluster_candidates(unique_sets, texts, similarity)
    min_ids = groups.groupBy("group").agg(F.min("id").alias("first"))
    labels = unique_sets.join(
        spread_join(groups, min_ids, "group"), "id", "left"
    ).select("fingerprint", coalesce("first", "id").alias("first"))
    component_id = when(col("id").isNotNull(), coalesce("first", "id"))
    return spread_join(sketches, labels, "fingerprint", "left").select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns unchanged.

    Rows that share an id are kept or dropped together, even if their texts differ.
    """
    dedup_results = find_near_duplicates(docs, similarity)
    dropped_ids = stage(dedup_results.filter("NOT kept").select("doc_id"), "dropped")
    return docs.join(
        broadcast_if_small(dropped_ids),
        docs["doc_id"] == dropped_ids["doc_id"],
        "left_anti",
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    sketch = similarity.sketch
    shingle_size = similarity.words

    def sketch_document(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        hashes = shingle_hashes(text, shingle_size)
        yield doc_id, len(hashes), xxh3_128_digest(hashes), sketch.of(hashes).tobytes()

    return map_rows(
        texts,
        sketch_document,
        "id long, size long, fingerprint binary, registers binary",
    )


def _cluster_candidates(
    sets: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``id`` and ``group`` label of each set that shares a bucket with another."""
    members = stage(_shared_buckets(sets, similarity), "buckets")
    candidate_ids = broadcast_if_small(
        stage(members.select("id").distinct(), "suspects")
    )
    candidates = stage(
        texts.join(candidate_ids, "id", "left_semi")
        .distinct()
        .join(sets.join(candidate_ids, "id", "left_semi"), "id"),
        "suspects",
    )

    centres = members.groupBy("bucket").agg(
        F.max(struct("centrality", "id"))["id"].alias("b")
    )
    centre_pairs = spread_join(members, centres, "bucket").select(
        col("id").alias("a"), "b"
    )
    edges = _verify_pairs(
        centre_pairs.filter("a != b").distinct(), candidates, similarity
    )
    groups = _merge_groups(
        candidates.select("id", col("id").alias("group")).distinct(), edges
    )

    large_bucket_members = members.filter("size > 2").join(groups, "id")
    bucket_status = large_bucket_members.groupBy("bucket").agg(
        (F.min("group") != F.max("group")).alias("divided")
    )
    unresolved = spread_join(
        large_bucket_members, bucket_status.filter("divided"), "bucket"
    ).select("id", "group")
    shingled = _with_shingles(
        candidates.join(unresolved.distinct(), "id"), similarity.words
    )
    pairs = candidates_between_groups(stage(shingled, "shingles"), similarity.percent)
    cross_group_edges = _verify_pairs(pairs, candidates, similarity)
    return _merge_groups(
        groups,
        _join_pair_details(cross_group_edges, groups, "group").select(
            "a_group", "b_group"
        ),
    )


def _shared_buckets(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return members of non-singleton buckets with the bucket ``size`` and their ``centrality``."""
    band_bytes = 2 * similarity.rows
    band_registers = substring(
        "registers", col("band") * band_bytes + 1, lit(band_bytes)
    )
    banded = sets.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    banded = banded.select("id", xxhash64("band", band_registers).alias("bucket"))
    bucket_sizes = (
        banded.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    # Among many copies, the least edited one appears in the most buckets and in the largest ones.
    centrality = F.sum("size").over(Window.partitionBy("id"))
    return spread_join(banded, bucket_sizes, "bucket").withColumn(
        "centrality", centrality
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return id pairs (``a``, ``b``) that meet the threshold. Either id may be heavily skewed."""
    sketch = similarity.sketch
    shingle_size = similarity.words
    threshold_pct = similarity.percent

    def filter_by_likelihood(batches: Batches) -> Batches:
        for batch in batches:
            a, b = (
                np.frombuffer(
                    b"".join(batch[name].to_pylist()), ("<u2", sketch.registers)
                )
                for name in ("a_registers", "b_registers")
            )
            likelihood = sketch.likelihood(
                a, b, batch["a_size"].to_numpy(), batch["b_size"].to_numpy()
            )
            log_likelihood_ratio = likelihood.evidence_below(threshold_pct / 100)
            yield batch.select(["a", "b"]).filter(
                log_likelihood_ratio < _DECISIVE_EVIDENCE
            )

    def filter_by_jaccard(
        a: int, b: int, a_text: bytes, b_text: bytes
    ) -> Iterator[tuple]:
        a_shingles = shingle_set(a_text, shingle_size)
        b_shingles = shingle_set(b_text, shingle_size)
        overlap = len(a_shingles & b_shingles)
        if overlap and 100 * overlap >= threshold_pct * (
            len(a_shingles) + len(b_shingles) - overlap
        ):
            yield a, b

    pair_sketches = _join_pair_details(pairs, candidates, "size", "registers")
    likely_pairs = map_batches(pair_sketches, filter_by_likelihood, "a long, b long")
    return map_rows(
        _join_pair_details(likely_pairs, candidates, "text"),
        filter_by_jaccard,
        "a long, b long",
    )


def _join_pair_details(
    pairs: DataFrame, details: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` for both ids. Those of the bucket centre ``b`` are not shuffled per pair."""
    for side in "ab":
        side_details = details.select("id", *columns).toDF(
            side, *(f"{side}_{name}" for name in columns)
        )
        pairs = spread_join(pairs, side_details, side)
    return pairs


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same label to groups connected by ``edges``."""
    labels = connected_components(edges).toDF("group", "joint")
    relabelled = spread_join(groups, labels, "group", "left")
    return stage(
        relabelled.select("id", coalesce("joint", "group").alias("group")), "groups"
    )


def _with_shingles(candidates: DataFrame, shingle_size: int) -> DataFrame:
    def shingle_document(doc_id: int, group: int, text: bytes) -> Iterator[tuple]:
        yield doc_id, group, shingle_hashes(text, shingle_size).view(np.int64)

    texts = candidates.select("id", "group", "text")
    return map_rows(
        texts, shingle_document, "id long, group long, elements array<long>"
    )
