"""A small synthetic marketplace dataset with far more data quality issues than the samples.

Keys are skewed (a third of each table's rows share one key), duplicate ids have conflicting values,
amounts tie, timestamps fall into DST gaps, and any field may be null, empty or malformed.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta

from tillbook.tables import CORE_TABLES, ORDERS

STATUSES = [
    "created",
    "approved",
    "approved",
    "shipped",
    "delivered",
    "canceled",
    "DELIVERED ",
]
COUNTRIES = [
    ("Aland", "AL"),
    ("Borduria", "BO"),
    ("borduria ", "BO"),
    ("Čarovia", None),
]
CATEGORIES = [
    "Toys",
    "toys",
    "Books",
    "#N/A",
    "Unknown",
    "Yarn",
    'Pots; "Pans"',
    "Éclairs",
]
PRICES = ["10.00", "10", " 1e1 ", "0.1", "0.2", "1.005", "-5.50", "150", "0"]
COMMENTS = [
    "Arrived late; the box was broken",
    'So much for "express", really',
    "first line\n\nthird line ",
    " back\\slash, comma\\",
    "TRÈS BIEN 📦 l'été 2x",
    '"',
    "\n",
]
# Deliberately corrupted values.
BAD_TIMES = [
    "2024-02-30 03:04",
    "2024-01-02 3:04",
    "2024-01-02",
    " 2024-01-02 03:04",
    "n/a",
]
BAD_DATES = ["2023-13-01", "2023-1-5", "2023-01-05 00:00", "05/01/2023"]
BAD_NUMBERS = ["1,5", "#N/A", "NaN", "Infinity", "1d", "  ", "١٢"]
EDGE_CASE_SCORES = [" 4 ", "+2", "4.5", "five", "0", " "]
EDGE_CASE_TIMES = [
    "2024-03-31 02:30",
    "2023-12-31 23:59:59",
    "2024-01-01 00:00",
    "2025-01-01 00:00",
]


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def dirty(self, value, bad_values=()):
        return (
            self.pick([None, "", *bad_values]) if self.random.random() < 0.12 else value
        )

    def key(self, prefix: str, cardinality: int):
        index = (
            0 if self.random.random() < 1 / 3 else self.random.randrange(cardinality)
        )
        return self.dirty(
            f"{prefix}{index}", [f"{prefix.upper()}{index}", f" {prefix}{index}"]
        )

    def time(self, start: datetime, min_days: int, max_days: int):
        timestamp = start + timedelta(
            hours=self.random.randint(24 * min_days, 24 * max_days)
        )
        return self.dirty(f"{timestamp:%Y-%m-%d %H:%M}", BAD_TIMES + EDGE_CASE_TIMES)

    def day(self):
        timestamp = datetime(2023, 10, 1) + timedelta(days=self.random.randrange(200))
        return self.dirty(f"{timestamp:%Y-%m-%d}", BAD_DATES)

    def number(self, *choices: str):
        return self.dirty(self.pick(choices), BAD_NUMBERS)

    def bought(self, order_id) -> datetime:
        return datetime(2023, 8, 1) + timedelta(
            days=random.Random(str(order_id)).randrange(470)
        )

    def order(self, cardinality: int = 220) -> dict:
        order_id = self.key("o", cardinality)
        start = self.bought(order_id)
        values = [order_id, self.key("c", 200), self.dirty(self.pick(STATUSES))]
        day_ranges = [(0, 0), (-1, 2), (0, 6), (-1, 20), (8, 12)]
        return dict(
            zip(
                ORDERS.columns,
                values + [self.time(start, *days) for days in day_ranges],
            )
        )

    def customer(self) -> dict:
        country, country_code = self.pick(COUNTRIES)
        return {
            "customer_trx_id": self.key("c", 200),
            "subscriber_id": self.key("b", 60),
            "subscribe_date": self.day(),
            "first_order_date": self.day(),
            "customer_postal_code": self.dirty("00123"),
            "customer_city": self.dirty("Klow"),
            "customer_country": self.dirty(country),
            "customer_country_code": country_code,
            "age": self.pick([None, -1, 0, 1, 19, 20, 47, 120, 121, 999]),
            "gender": self.dirty(self.pick(["Female", "Male", "Other", "male"])),
        }

    def item(self) -> dict:
        order_id = self.key("o", 240)
        return {
            "order_id": order_id,
            "order_item_id": self.pick([1, 1, 2, 3, None]),
            "product_id": self.key("p", 90),
            "seller_id": self.key("s", 120),
            "shipping_limit_date": self.time(self.bought(order_id), 2, 4),
            "price": self.number(*PRICES),
            "freight_value": self.number(
                "0.00", "0.2", ".1", "2.50", "-0.00", "-1", "+7."
            ),
        }

    def product(self) -> dict:
        return {
            "product_id": self.key("p", 110),
            "product_category_name": self.dirty(self.pick(CATEGORIES)),
            "product_weight_gr": self.number("0", "250", "1200.5", "4e3", "-3"),
            "product_length_cm": self.number("20", "35"),
            "product_height_cm": self.number("10", "0"),
            "product_width_cm": self.number("15"),
        }

    def review(self) -> dict:
        order_id = self.key("o", 240)
        start = self.bought(order_id)
        return {
            "review_id": self.key("r", 200),
            "order_id": order_id,
            "review_score": self.dirty(self.pick("1234556"), EDGE_CASE_SCORES),
            "review_comment_title_en": self.pick([None, "", "Broken", "Poor; avoid"]),
            "review_comment_message_en": self.dirty(self.pick(COMMENTS)),
            "review_creation_date": self.time(
                start, *self.pick([(0, 0), (30, 30), (-2, 40)])
            ),
            "review_answer_timestamp": self.time(
                start, *self.pick([(41, 41), (30, 41)])
            ),
        }

    def update(self, update_id: int) -> dict:
        changed_at = datetime(2024, 3, 25, 2, 30) + timedelta(
            hours=12 * self.random.randrange(40)
        )
        lag = self.pick(
            [timedelta(0), timedelta(hours=24), timedelta(hours=24, seconds=1)]
        )
        change = {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": changed_at + lag,
        }
        return {**change, **self.order(self.pick([70, 260]))}

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def delivery(
        self, folder: str, table, rows: list[dict], quoting: int
    ) -> list[dict]:
        buffer = io.StringIO()
        buffer.write(
            "\ufeff"
            + ";".join(f"{name.title()} \ufeff" for name in table.columns)
            + "\n"
        )
        writer = csv.writer(buffer, delimiter=";", lineterminator="\n", quoting=quoting)
        for row in self.random.sample(rows, 60):
            values = [row.get(name) for name in table.columns]
            writer.writerow(
                self.pick([values] * 8 + [values[:3], [*values, "surplus"]])
            )
            buffer.write(self.pick([""] * 10 + ["\n", "  \n"]))
        file_name = f"{folder}/{table.dataset}.csv"
        return [
            {
                "file_name": file_name,
                "dataset": table.dataset,
                "line_no": line_no,
                "line_text": line,
            }
            for line_no, line in enumerate(buffer.getvalue().split("\n"), start=1)
        ]


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all seven tables, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    tables = {
        "shop_orders": [generator.order() for _ in range(400)],
        "customer_list": [generator.customer() for _ in range(500)],
        "order_items": [generator.item() for _ in range(900)],
        "products": [generator.product() for _ in range(220)],
        "order_reviews": [generator.review() for _ in range(350)],
    }
    tables = {
        name: generator.with_repeats([*rows, {}, {}]) for name, rows in tables.items()
    }
    export_lines = [
        line
        for table in CORE_TABLES
        for folder, quoting in (
            ("a", csv.QUOTE_MINIMAL),
            ("b", csv.QUOTE_ALL),
            ("headless", 0),
        )
        for line in generator.delivery(folder, table, tables[table.name], quoting)
        if (folder, line["line_no"]) != ("headless", 1)
    ]
    generator.random.shuffle(export_lines)
    updates = generator.with_repeats(
        [generator.update(update_id) for update_id in range(400)]
    )
    return {**tables, "order_updates": updates, "export_lines": export_lines}
