"""Small marketplace test datasets. All IDs, names, comments and invalid timestamps are synthetic."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.sources.schemas import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

INVALID_TIMESTAMPS = (
    "",
    "pending",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "2018-02-30 10:00:00",
    "2018-03-01",
    "2018-03-01 10:00",
    "2018-03-01 24:00:00",
    "2018-03-01 23:59:60",
    "2018-3-1 10:00:00",
    "2018-03-01T10:00:00",
    " 2018-03-01 10:00:00",
    "2018-03-01 10:00:0 ",
    "2018-03-01 10:00:0Z",
    "2018-03-01 10:00:00\n",
    "2018-03-01 10:00:00.5",
    "２０１８-03-01 10:00:00",
    "01/03/2018 10:00:00",
)
# Valid timestamps that expose time zone and legacy calendar bugs.
EDGE_CASE_TIMESTAMPS = (
    "2017-10-15 00:30:00",
    "2018-02-17 23:30:00",
    "2016-02-29 12:00:00",
)
CALENDAR_GAP_TIMESTAMP = "1582-10-10 12:00:00"
COMMENTS = (
    None,
    None,
    "",
    " ",
    'a "b", c\\',
    "one\ntwo\r\nthree\r",
    "\tñ 🙂 ",
    "NaN",
    "#x",
    '\\"',
)
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
STATES = ("AA", "AA", "AA", "BB", "aa", "AA ", "", None, "ｚ", "𝒜")
PAYMENT_TYPES = ("credit", "credit", "credit", "wallet", "wallet", "Credit", "", None)
TRANSLATIONS = (
    ("kama", "bed_bath"),
    ("banyo", "bed_bath"),
    ("trede", "3d_printing"),
    ("nino", "children's_TOYS"),
    ("kafe", "café_décor"),
    ("vazio", None),
    ("largo", "ｚ"),
    ("raro", "🙂_gifts"),
    ("nunka", "never_sold"),
)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all raw tables as Parquet, leaving unspecified tables empty."""
    for table_name in SCHEMAS:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def normalize_csv_nulls(rows: list[tuple]) -> list[tuple]:
    """Replace empty strings and NaN with None, as a CSV round trip does."""

    def is_missing(value) -> bool:
        return value == "" or (isinstance(value, float) and math.isnan(value))

    return [
        tuple(None if is_missing(value) else value for value in row) for row in rows
    ]


def order(
    order_id: str,
    purchased: str | None = "2018-01-01 12:00:00",
    delivered: str | None = "2018-01-08 12:00:00",
    promised: str | None = "2018-01-10 00:00:00",
    status: str | None = "delivered",
) -> tuple:
    """Build a raw order row with customer ID ``c-<order_id>``."""
    return (
        order_id,
        f"c-{order_id}",
        status,
        purchased,
        purchased,
        purchased,
        delivered,
        promised,
    )


class _RandomRowGenerator(random.Random):
    def time(self, timestamp: datetime) -> str | None:
        if self.random() < 0.06:
            return self.choice(
                (None, None, None, *INVALID_TIMESTAMPS, *EDGE_CASE_TIMESTAMPS)
            )
        return str(timestamp)

    def money(self) -> Decimal | None:
        cents = self.choice(
            (None, 0, 1000, 1000, 1005, -250, *self.sample(range(90_000), 4))
        )
        return None if cents is None else Decimal(cents).scaleb(-2)

    def skewed(self, prefix: str, cardinality: int) -> str:
        """Sample one of ``cardinality`` IDs, with ID 0 as a hot key in about a third of draws."""
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        """Return the rows shuffled, with some duplicated and the first repeated many times."""
        all_rows = (
            rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 3)
        )
        return self.sample(all_rows, len(all_rows))

    def order(self, order_number: int) -> tuple:
        purchased = _make_purchase_time(order_number)
        promised = purchased.replace(hour=0) + timedelta(days=self.randint(5, 20))
        seconds_late = self.choice(
            (0, 1, -1, 86_399, 86_400, self.randint(-(20**5), 20**5))
        )
        timestamps = (
            purchased,
            purchased + timedelta(minutes=self.randint(-30, 3000)),
            purchased + timedelta(hours=self.randint(10, 90)),
            promised + timedelta(seconds=seconds_late),
            promised,
        )
        status = self.choice(
            ("delivered",) * 24 + ("Delivered", "delivered ", "placed", "", None)
        )
        customer_number = 0 if order_number % 7 == 0 else order_number
        return (
            f"o{order_number}",
            f"c{customer_number}",
            status,
            *map(self.time, timestamps),
        )


def _make_purchase_time(order_number: int) -> datetime:
    """Return a purchase timestamp. Consecutive pairs of orders share one, and May 2017 is skipped."""
    timestamp = datetime(2016, 12, 1) + timedelta(hours=order_number // 2 * 51)
    return (
        timestamp.replace(month=7)
        if (timestamp.year, timestamp.month) == (2017, 5)
        else timestamp
    )


def generate_edge_case_tables(
    n_orders: int = 600, seed: int = 7
) -> dict[str, list[tuple]]:
    """Generate raw tables for about ``n_orders`` orders. Only key and duplicate constraints hold."""
    rng = _RandomRowGenerator(seed)
    zip_prefixes = (None, *range(1000, 1012))
    categories = (None, "unknown", "Kama", "sem_nome", *dict(TRANSLATIONS[:-1]))
    measurements = (None, NAN, 0.0, 1.5, 20.0, 300.0, 4000.0)
    cities = ("vila", "Vila", "vila ", "vilá", "vilá", None)

    def make_review(review_number: int) -> tuple:
        order_number = int(rng.skewed("", n_orders + 20))
        review_date = _make_purchase_time(order_number).replace(hour=0) + timedelta(
            days=rng.choice((9, 9, 20, 45))
        )
        score = rng.choice((None, 1, 2, 3, 4, 4, 5, 5, 5, 5))
        return (
            f"r{review_number // 2}",
            f"o{order_number}",
            score,
            rng.choice(COMMENTS),
            rng.time(review_date),
        )

    def make_coordinate(limit: int) -> float | None:
        return rng.choice(
            (None, NAN, 0.0, -0.0, *(rng.uniform(-limit, 20) for _ in range(6)))
        )

    def make_update(update_id: int) -> tuple:
        updated_at = datetime(2018, 9, 1) + timedelta(days=rng.randrange(4))
        return (
            update_id,
            updated_at,
            *rng.order(int(rng.skewed("", 40)) * (n_orders // 36)),
        )

    reviews = {row[:2]: row for row in map(make_review, range(3 * n_orders))}
    reviews["r0", "old"] = ("r0", "old", 2, None, CALENDAR_GAP_TIMESTAMP)
    return {
        "market_orders": [
            *map(rng.order, range(n_orders)),
            order("old", promised=CALENDAR_GAP_TIMESTAMP),
        ],
        "market_customers": [
            (
                f"c{i}",
                rng.skewed("u", n_orders // 2),
                rng.choice(zip_prefixes),
                "vila",
                rng.choice(STATES),
            )
            for i in range(n_orders + 20)
            if i % 29 != 1
        ],
        "order_items": rng.with_copies(
            [
                (
                    rng.skewed("o", n_orders + 20),
                    i,
                    rng.skewed("p", 50),
                    rng.skewed("s", 18),
                )
                + (rng.money(), rng.money())
                for i in range(4 * n_orders)
            ]
        ),
        "order_payments": rng.with_copies(
            [
                (rng.skewed("o", n_orders + 20), i - 5, rng.choice(PAYMENT_TYPES))
                + (rng.choice((None, 0, 1, 1, 6, 24)), rng.money())
                for i in range(4 * n_orders)
            ]
        ),
        "order_reviews": rng.with_copies(list(reviews.values())),
        "products": [
            (
                f"p{i}",
                categories[i % len(categories)],
                *rng.choices(measurements, k=3),
                None,
            )
            for i in range(45)
        ],
        "sellers": [
            (f"s{i}", rng.choice(zip_prefixes), rng.choice(cities), rng.choice(STATES))
            for i in (*range(15), *range(20, 26))
        ],
        "category_translation": list(TRANSLATIONS),
        "geolocation": rng.with_copies(
            [
                (int(rng.skewed("100", 9)), make_coordinate(30), make_coordinate(70))
                + (rng.choice(cities), rng.choice(STATES))
                for _ in range(n_orders // 4)
            ]
        )
        + [(1009, None, NAN, None, None), (1010, INFINITY, 1.0, "b", "ｚ")]
        + [(1010, INFINITY, 2.0, "a", "𝒜")],
        "order_updates": rng.with_copies(
            [make_update(update_id) for update_id in range(n_orders // 2)]
        ),
    }
