"""Audit labels and IDs that differ only in case or padding, which reports treat as distinct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from tillbook.functions.text import normalize_label
from tillbook.operators.frames import filter_non_null, union_all
from tillbook.operators.joins import spread_join
from tillbook.sources.marketplace import Marketplace
from tillbook.tables import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, REVIEWS
from tillbook.workspace import stage

# The columns that reports group by.
LABEL_COLUMNS = {
    ORDERS: ["order_status"],
    CUSTOMERS: ["customer_country", "customer_country_code", "customer_city", "gender"],
    PRODUCTS: ["product_category_name"],
}
# Each entry is (child table, key column, parent table).
FOREIGN_KEYS = [
    (ORDERS, "customer_trx_id", CUSTOMERS),
    (ITEMS, "order_id", ORDERS),
    (ITEMS, "product_id", PRODUCTS),
    (REVIEWS, "order_id", ORDERS),
]


def count_spellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count rows per ``column_name`` and non-null ``spelling`` in a single pass."""
    labels = filter_non_null(
        df.unpivot([], columns, "column_name", "spelling"), "spelling"
    )
    return labels.groupBy("column_name", "spelling").agg(count("*").alias("total_rows"))


def find_rare_spellings(counts: DataFrame) -> DataFrame:
    """Return non-canonical spellings, each with its canonical form as ``usual_spelling``.

    The most frequent variant is canonical. Ties go to the lexicographically smallest.
    """
    label_keys = ["column_name", "plain"]
    variants = stage(
        counts.withColumn("plain", normalize_label("spelling")), "spellings"
    )
    sort_key = struct(-col("total_rows"), "spelling")
    canonical_spellings = variants.groupBy(*label_keys).agg(
        min_by("spelling", sort_key).alias("usual_spelling")
    )
    joined_df = spread_join(variants, canonical_spellings, label_keys).drop("plain")
    return joined_df.filter(col("spelling") != col("usual_spelling"))


def find_near_matches(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Find foreign keys that match a parent key only after normalizing case and padding.

    Each ``unmatched_id`` is returned with the smallest matching parent key as ``suggested_id``.
    """
    parent_keys = filter_non_null(parent_df, key).select(key).distinct()
    unmatched_keys = (
        filter_non_null(child_df, key)
        .groupBy(key)
        .agg(count("*").alias("total_rows"))
        .join(parent_keys, key, "left_anti")
        .select(
            col(key).alias("unmatched_id"),
            "total_rows",
            normalize_label(key).alias("plain"),
        )
    )
    suggestions = parent_keys.groupBy(normalize_label(key).alias("plain")).agg(
        F.min(key).alias("suggested_id")
    )
    return spread_join(unmatched_keys, suggestions, "plain").drop("plain")


def label_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-canonical spellings in ``LABEL_COLUMNS`` that create separate groups in reports.

    Each spelling is returned with its row count and the canonical spelling to replace it with.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    counts = (
        count_spellings(marketplace.typed(t), cols) for t, cols in LABEL_COLUMNS.items()
    )
    return find_rare_spellings(union_all(counts))


def near_miss_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key violations caused only by differences in case or padding.

    Returns one row per unmatched ID in each foreign key column, with its row count and the
    suggested parent ID.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    return union_all(
        find_near_matches(
            marketplace.typed(child), marketplace.typed(parent), key
        ).select(
            lit(child.dataset).alias("dataset"), lit(key).alias("column_name"), "*"
        )
        for child, key, parent in FOREIGN_KEYS
    )
