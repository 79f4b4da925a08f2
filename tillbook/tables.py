"""Marketplace table definitions: names, keys and column types."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum


class Kind(Enum):
    """A logical column type, whose value is the corresponding Spark SQL type."""

    TEXT = "string"
    TIME = "timestamp_ntz"
    DATE = "date"
    INTEGER = "int"
    LONG = "bigint"
    NUMBER = "double"
    # Spark's maximum decimal precision is 38, so this leaves eight digits of headroom for sums.
    AMOUNT = "decimal(30,10)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    ``name`` is the Parquet table name; ``dataset`` is the delimited export name and display label.
    """

    name: str
    dataset: str
    key: tuple[str, ...]
    columns: Mapping[str, Kind]
    arrives_typed: tuple[str, ...] = ()

    @property
    def typed_schema(self) -> str:
        """The schema after casting columns to their declared types."""
        return ", ".join(f"{name} {kind.value}" for name, kind in self.columns.items())

    @property
    def raw_schema(self) -> str:
        """The schema of the Parquet export, in which most columns are strings."""
        return ", ".join(
            f"{name} {kind.value if name in self.arrives_typed else 'string'}"
            for name, kind in self.columns.items()
        )

    @property
    def text_schema(self) -> str:
        """The schema of the delimited export, in which all columns are strings."""
        return ", ".join(f"{name} string" for name in self.columns)

    @property
    def columns_with_doubles(self) -> dict[str, Kind]:
        """The column types with amounts as doubles, for jobs that display but do not sum them."""
        column_types = self.columns.items()
        return {
            name: Kind.NUMBER if kind is Kind.AMOUNT else kind
            for name, kind in column_types
        }

    @property
    def converted_columns(self) -> list[str]:
        """The columns that are exported as strings and need casting to another type."""
        return [
            name
            for name, kind in self.columns.items()
            if kind is not Kind.TEXT and name not in self.arrives_typed
        ]

    def parquet_path(self, folder: str) -> str:
        """Return the path of the Parquet table under ``folder``."""
        return f"{folder}/{self.name}.parquet"

    def delimited_path(self, folder: str) -> str:
        """Return the path of the delimited export under ``folder``."""
        return f"{folder}/{self.dataset}.csv"


ORDERS = Table(
    name="shop_orders",
    dataset="Orders",
    key=("order_id",),
    columns={
        "order_id": Kind.TEXT,
        "customer_trx_id": Kind.TEXT,
        "order_status": Kind.TEXT,
        "order_purchase_timestamp": Kind.TIME,
        "order_approved_at": Kind.TIME,
        "order_delivered_carrier_date": Kind.TIME,
        "order_delivered_customer_date": Kind.TIME,
        "order_estimated_delivery_date": Kind.TIME,
    },
)

CUSTOMERS = Table(
    name="customer_list",
    dataset="Customer_List",
    key=("customer_trx_id",),
    columns={
        "customer_trx_id": Kind.TEXT,
        "subscriber_id": Kind.TEXT,
        "subscribe_date": Kind.DATE,
        "first_order_date": Kind.DATE,
        "customer_postal_code": Kind.TEXT,
        "customer_city": Kind.TEXT,
        "customer_country": Kind.TEXT,
        "customer_country_code": Kind.TEXT,
        "age": Kind.INTEGER,
        "gender": Kind.TEXT,
    },
    arrives_typed=("age",),
)

ITEMS = Table(
    name="order_items",
    dataset="Order_Items",
    key=("order_id", "order_item_id"),
    columns={
        "order_id": Kind.TEXT,
        "order_item_id": Kind.INTEGER,
        "product_id": Kind.TEXT,
        "seller_id": Kind.TEXT,
        "shipping_limit_date": Kind.TIME,
        "price": Kind.AMOUNT,
        "freight_value": Kind.AMOUNT,
    },
    arrives_typed=("order_item_id",),
)

PRODUCTS = Table(
    name="products",
    dataset="Products",
    key=("product_id",),
    columns={
        "product_id": Kind.TEXT,
        "product_category_name": Kind.TEXT,
        "product_weight_gr": Kind.NUMBER,
        "product_length_cm": Kind.NUMBER,
        "product_height_cm": Kind.NUMBER,
        "product_width_cm": Kind.NUMBER,
    },
)

REVIEWS = Table(
    name="order_reviews",
    dataset="Order_Reviews",
    key=("review_id",),
    columns={
        "review_id": Kind.TEXT,
        "order_id": Kind.TEXT,
        "review_score": Kind.INTEGER,
        "review_comment_title_en": Kind.TEXT,
        "review_comment_message_en": Kind.TEXT,
        "review_creation_date": Kind.TIME,
        "review_answer_timestamp": Kind.TIME,
    },
)

CORE_TABLES = (ORDERS, CUSTOMERS, ITEMS, PRODUCTS, REVIEWS)

ORDER_UPDATES = Table(
    name="order_updates",
    dataset="Order_Updates",
    key=("update_id",),
    columns={
        "update_id": Kind.LONG,
        "changed_at": Kind.TIME,
        "received_at": Kind.TIME,
        **ORDERS.columns,
    },
    arrives_typed=("update_id", "changed_at", "received_at"),
)

EXPORT_LINES = Table(
    name="export_lines",
    dataset="Export_Lines",
    key=("file_name", "line_no"),
    columns={
        "file_name": Kind.TEXT,
        "dataset": Kind.TEXT,
        "line_no": Kind.LONG,
        "line_text": Kind.TEXT,
    },
    arrives_typed=("line_no",),
)

ALL_TABLES = (*CORE_TABLES, ORDER_UPDATES, EXPORT_LINES)
