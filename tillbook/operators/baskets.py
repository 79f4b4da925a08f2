"""Exact item co-occurrence graph for baskets of any size.

Only small baskets are exploded into pairs, which bounds the work per input row. Larger baskets
remain as membership rows and are handled by :mod:`tillbook.operators.large_baskets`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tillbook.functions.money import or_zero
from tillbook.operators.frames import filter_non_null
from tillbook.operators.joins import spread_join
from tillbook.operators.large_baskets import LargeBaskets
from tillbook.workspace import stage

MAX_SMALL_BASKET_SIZE = 256


class Baskets:
    """Deduplicated basket-item memberships. Rows with a null basket or item are dropped.

    ``members`` has one row per ``basket`` and ``item``, ``sizes`` gives each basket's ``size``,
    and ``count`` is the number of baskets.
    """

    def __init__(
        self,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        small: int = MAX_SMALL_BASKET_SIZE,
    ):
        pairs = df.select(col(basket_col).alias("basket"), col(item_col).alias("item"))
        self.members = stage(
            filter_non_null(pairs, "basket", "item").distinct(), "basket_members"
        )
        self.sizes = self.members.groupBy("basket").agg(count("*").alias("size"))
        self.count, max_size = self.sizes.agg(
            count("*"), or_zero(F.max("size"))
        ).first()

        self._in_small, self._large = self.members, None
        if max_size > small:
            large_baskets = stage(
                self.sizes.filter(col("size") > small), "large_baskets"
            )
            large_members = stage(
                spread_join(self.members, large_baskets, "basket"), "large_members"
            )
            self._in_small = spread_join(
                self.members, large_baskets, "basket", "left_anti"
            )
            self._large = LargeBaskets(large_members, tile=small)

    def item_counts(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``item``."""
        return self.members.groupBy("item").agg(count("*").alias("baskets"))

    def repeated_pairs(self) -> DataFrame:
        """Return pairs (``item`` < ``partner``) with a co-occurrence count ``together`` >= 2."""
        pairs = self._repeated_small_pairs()
        if not self._large:
            return pairs
        # If a pair appears in both results, the small-basket row already has the full count.
        pairs = pairs.unionByName(self._large.repeated_pairs())
        return pairs.groupBy("item", "partner").agg(F.max("together").alias("together"))

    def spanning_pairs(self) -> DataFrame:
        """Return a connectivity-preserving subset of :meth:`repeated_pairs`, often much smaller."""
        pairs = self._repeated_small_pairs().drop("together")
        return pairs.unionByName(self._large.spanning_pairs()) if self._large else pairs

    def partner_counts(self) -> DataFrame:
        """Count the distinct co-occurring items (``partners``) of each ``item`` that has any."""
        endpoints = explode(array("item", "partner")).alias("item")
        small_only_pairs = self._small_pairs().filter(col("shared") == 0)
        counts = small_only_pairs.select(endpoints, lit(1).alias("partners"))
        if self._large:
            counts = counts.unionByName(self._large.partner_counts())
        return counts.groupBy("item").agg(F.sum("partners").alias("partners"))

    def _repeated_small_pairs(self) -> DataFrame:
        pairs = self._small_pairs().selectExpr(
            "item", "partner", "count + shared AS together"
        )
        return pairs.filter(col("together") >= 2)

    def _small_pairs(self) -> DataFrame:
        """Return pairs (``item`` < ``partner``) that co-occur in a small basket.

        ``count`` is the number of small baskets containing both items, and ``shared`` is the
        number of large ones.
        """
        remaining_items = F.slice("items", col("place") + 2, size("items"))
        pairs = (
            self._in_small.groupBy("basket")
            .agg(sort_array(collect_list("item")).alias("items"))
            .select("items", posexplode("items").alias("place", "item"))
            .select("item", explode(remaining_items).alias("partner"))
            .groupBy("item", "partner")
            .count()
        )
        if self._large:
            return self._large.with_shared(pairs)
        return pairs.withColumn("shared", lit(0))
