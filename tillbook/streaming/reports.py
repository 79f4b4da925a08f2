"""Streaming versions of the standard reports. Each matches its batch version on the same input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, isnull

from tillbook.functions.money import TOTAL_TYPE, item_revenue, total
from tillbook.functions.times import year_and_month
from tillbook.operators.frames import (
    cast_decimals_to_double,
    filter_non_null,
    union_all,
)
from tillbook.plans.entities import count_product_category_rows, count_order_rows
from tillbook.plans.revenue import REPORT_YEAR, category_sales, rank_categories
from tillbook.plans.sellers import rank_sellers
from tillbook.sources.marketplace import Marketplace
from tillbook.sources.stored import AppendedTable, MergedTable, sum_by_key
from tillbook.streaming.job import StreamJob, deduplicate_stream, stream_tables
from tillbook.workspace import output_folder, run_concurrently, stage


class MonthlyOrders(StreamJob):
    """Counts distinct orders per purchase month."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "year int, month int, total_orders bigint"
        self.counts = MergedTable(
            spark, f"{folder}/counts", schema, sum_by_key("year", "month")
        )

    def prepare(self, streams: Marketplace) -> DataFrame:
        orders_df = streams.orders.select(
            *year_and_month("order_purchase_timestamp"), "order_id"
        )
        return deduplicate_stream(filter_non_null(orders_df, "year"))

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("year", "month").agg(
            count("order_id").alias("total_orders")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().orderBy("year", desc("month"))


class SellerRanking(StreamJob):
    """Maintains exact totals per seller and computes the ranking on read."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            f"seller_id string, revenue {TOTAL_TYPE}, "
            "orders bigint, units bigint, priced_units bigint"
        )
        self.totals = MergedTable(
            spark, f"{folder}/totals", schema, sum_by_key("seller_id")
        )

    def prepare(self, streams: Marketplace) -> DataFrame:
        """Emit one row per unit sold, plus one with an ``order_id`` per new seller-order pair."""
        units_df = streams.items.select("seller_id", item_revenue().alias("revenue"))
        orders_df = filter_non_null(streams.items, "order_id").select(
            "seller_id", "order_id"
        )
        return union_all([units_df, deduplicate_stream(orders_df)])

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("seller_id").agg(
            F.sum("revenue").alias("revenue"),
            count("order_id").alias("orders"),
            count_if(isnull("order_id")).alias("units"),
            count("revenue").alias("priced_units"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return cast_decimals_to_double(rank_sellers(self.totals.read()))


class CategoryRevenue(StreamJob):
    """Sums revenue per category from streamed items and static, typed orders and products.

    Orders already counted for each category are stored partitioned by purchase month, so a
    micro-batch reads only the partitions for its own orders.
    """

    _KEY = ["product_category_name", "order_id"]

    def __init__(
        self, spark: SparkSession, folder: str, orders: DataFrame, products: DataFrame
    ):
        super().__init__(spark, folder)
        self._orders, self._categories = run_concurrently(
            spark,
            lambda df: stage(df, "category_lookup"),
            [count_order_rows(orders), count_product_category_rows(products)],
        )
        self._counted = AppendedTable(
            spark,
            f"{folder}/counted_orders",
            "product_category_name string, order_id string, month int",
            partition_by="month",
        )
        schema = (
            f"product_category_name string, total_revenue {TOTAL_TYPE}, "
            "total_items_sold bigint, total_orders bigint"
        )
        merge_fn = sum_by_key("product_category_name")
        self.report = MergedTable(spark, f"{folder}/report", schema, merge_fn)

    def prepare(self, streams: Marketplace) -> DataFrame:
        return streams.items.select("order_id", "product_id", "price", "freight_value")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        month = F.year("purchased_at") * 100 + F.month("purchased_at")
        return category_sales(batch_df, self._orders, self._categories).withColumn(
            "month", month
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counted_df = self._counted.read(before=batch_id, partitions_of=batch_df)
        new_orders_df = batch_df.join(counted_df, self._KEY, "left_anti").select(
            *self._KEY, "month"
        )
        self._counted.append(new_orders_df, batch_id)
        increments_df = (
            union_all([batch_df.drop("order_id"), new_orders_df])
            .groupBy("product_category_name")
            .agg(
                F.sum("revenue").alias("total_revenue"),
                total("units").alias("total_items_sold"),
                count("order_id").alias("total_orders"),
            )
        )
        self.report.merge(increments_df, batch_id)

    def result(self) -> DataFrame:
        return cast_decimals_to_double(rank_categories(self.report.read()))


def stream_orders_by_year_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally count distinct orders per month, handling late and duplicate rows.

    The result matches ``orders_by_year_month`` over the rows received so far.
    """
    job = MonthlyOrders(spark, output_folder(spark, output_dir, "monthly_orders"))
    return job.catch_up(stream_tables(spark, data_dir))


def stream_seller_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update seller totals from a stream of order items and rank the sellers.

    The result matches ``seller_ranking`` over the items received so far.
    """
    job = SellerRanking(spark, output_folder(spark, output_dir, "seller_totals"))
    return job.catch_up(stream_tables(spark, data_dir))


def stream_revenue_by_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Incrementally update revenue per category for ``year`` from a stream of order items.

    Orders and products are read once, when the job starts. The result matches
    ``revenue_by_category`` over the items received so far.
    """
    marketplace = Marketplace.in_folder(spark, data_dir)
    folder = output_folder(spark, output_dir, "category_revenue")
    job = CategoryRevenue(
        spark, folder, marketplace.orders_in(year), marketplace.products
    )
    return job.catch_up(stream_tables(spark, data_dir))
