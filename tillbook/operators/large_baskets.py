"""Exact item co-occurrence for baskets too large to explode into pairs, using two optimizations.

* Items in exactly the same large baskets form an equivalence class, represented by its smallest
  item (``kind``). Two huge baskets have at most three classes, however many items they share.
* An item's ``anchor`` is the largest basket containing it. No pairs are generated for an item in
  its anchor; that basket's contribution comes from a lookup or from its size. This is the prefix
  filter used in set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006).

Classes are then paired in their non-anchor baskets, using tiles of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillbook.functions.money import or_zero
from tillbook.operators.joins import spread_join
from tillbook.workspace import stage

_KINDS = ["kind", "partner_kind"]


class LargeBaskets:
    """Co-occurrence counts built from ``members``: distinct (``basket``, ``item``, ``size``) rows."""

    def __init__(self, members: DataFrame, tile: int):
        self._tile = tile
        self._items = stage(_group_equivalent_items(members), "twins")
        classes = self._items.filter(col("item") == col("kind"))
        memberships = spread_join(members, classes, "item").select(
            "basket", "kind", "anchor", "twins"
        )
        self._seats = stage(memberships, "seats")

        non_anchor_members = self._seats.filter(col("basket") != col("anchor")).drop(
            "twins"
        )
        partners = self._seats.selectExpr("basket", "kind AS partner_kind", "twins")
        cooccurrences = (
            self._tiled_pairs(non_anchor_members, partners, ["basket"])
            .groupBy(*_KINDS, "anchor", "twins")
            .agg(count("*").alias("elsewhere"))
        )
        self._meetings = stage(self._count_shared(cooccurrences), "meetings")

    def with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add ``shared``, the number of large baskets containing both ``item`` and ``partner``."""
        item_classes = self._items.select("item", "kind", "anchor")
        joined = spread_join(pairs, item_classes, "item", "left")
        joined = spread_join(joined, self._as_partners(), "partner", "left")
        joined = spread_join(
            joined, self._meetings.select(*_KINDS, "elsewhere"), _KINDS, "left"
        )
        return self._count_shared(joined).select(*pairs.columns, "shared")

    def partner_counts(self) -> DataFrame:
        """Count each ``item``'s distinct co-occurring items (``partners``) in large baskets."""
        non_anchor_pairs = self._meetings.filter(col("shared") == col("elsewhere"))
        non_anchor_counts = non_anchor_pairs.groupBy("kind").agg(
            F.sum("twins").alias("outside")
        )
        partner_count = col("anchor_size") - 1 + or_zero("outside")
        joined = spread_join(self._items, non_anchor_counts, "kind", "left")
        return joined.select("item", partner_count.alias("partners"))

    def repeated_pairs(self) -> DataFrame:
        """Return pairs (``item`` < ``partner``) with a large-basket count ``together`` >= 2."""
        class_pairs = self._close_kinds()
        items = spread_join(class_pairs, self._items.select("item", "kind"), "kind")
        partners = spread_join(
            class_pairs.drop("together"), self._as_partners(), "partner_kind"
        )
        pairs = self._tiled_pairs(items, partners, _KINDS)
        return pairs.filter(col("item") < col("partner")).select(
            "item", "partner", "together"
        )

    def spanning_pairs(self) -> DataFrame:
        """Return a connectivity-preserving subset of :meth:`repeated_pairs`."""
        intra_class_edges = self._items.filter(col("baskets") >= 2).select(
            "kind", "item"
        )
        pairs = (
            self._close_kinds()
            .select(*_KINDS)
            .union(intra_class_edges)
            .toDF("item", "partner")
        )
        return pairs.filter(col("item") < col("partner"))

    def _close_kinds(self) -> DataFrame:
        return self._meetings.filter(col("shared") >= 2).selectExpr(
            *_KINDS, "shared AS together"
        )

    def _as_partners(self) -> DataFrame:
        return self._items.selectExpr("item AS partner", "kind AS partner_kind")

    def _count_shared(self, pairs: DataFrame) -> DataFrame:
        """Add ``shared``: the ``elsewhere`` count, plus one if the anchor contains the partner."""
        members = self._seats.selectExpr(
            "basket AS anchor", "kind AS partner_kind", "1 AS in_anchor"
        )
        joined = spread_join(pairs, members, ["anchor", "partner_kind"], "left")
        return joined.withColumn("shared", or_zero("elsewhere") + or_zero("in_anchor"))

    def _tiled_pairs(
        self, left: DataFrame, right: DataFrame, on: list[str]
    ) -> DataFrame:
        """Join two DataFrames in tiles of about ``tile`` rows per side, regardless of key skew."""

        def count_buckets(df: DataFrame, axis: str) -> DataFrame:
            return df.groupBy(*on).agg(ceil(count("*") / self._tile).alias(axis))

        grid = count_buckets(left, "row").join(count_buckets(right, "column"), on)

        def assign_tiles(
            df: DataFrame, hash_axis: str, replicate_axis: str
        ) -> DataFrame:
            return spread_join(df, grid, on).select(
                *df.columns,
                pmod(xxhash64(*df.columns), hash_axis).alias(hash_axis),
                explode(sequence(lit(0), col(replicate_axis) - 1)).alias(
                    replicate_axis
                ),
            )

        # A broadcast join would compute a key's entire cross product in the few tasks that read it.
        left_tiles = assign_tiles(left, "row", "column").hint("merge")
        right_tiles = assign_tiles(right, "column", "row")
        return left_tiles.join(right_tiles, [*on, "row", "column"])


def _group_equivalent_items(members: DataFrame) -> DataFrame:
    """Group items into equivalence classes by basket membership.

    Returns each ``item`` with its ``anchor``, basket count (``baskets``), class representative
    (``kind``) and class size (``twins``).
    """
    # Compare basket sets by a 128-bit fingerprint to avoid collecting each item's baskets.
    hashes = {f"half_{seed}": bit_xor(xxhash64(lit(seed), "basket")) for seed in (0, 1)}
    items = stage(
        members.groupBy("item").agg(
            max_by("basket", struct("size", "basket")).alias("anchor"),
            F.max("size").alias("anchor_size"),
            count("*").alias("baskets"),
            *(hash_expr.alias(name) for name, hash_expr in hashes.items()),
        ),
        "fingerprints",
    )
    classes = items.groupBy(*hashes).agg(
        F.min("item").alias("kind"), count("*").alias("twins")
    )
    return spread_join(items, classes, list(hashes)).drop(*hashes)
