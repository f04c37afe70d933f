"""The order fact table: one denormalized row per order for downstream jobs."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orderloom.warehouse.rollups import aggregate_items, aggregate_payments

# The fact columns that depend on each input table, excluding the orders' own columns.
INPUT_COLUMNS = {
    "customers": {
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    },
    "items": {
        "n_items",
        "items_price",
        "freight_value",
        "n_distinct_sellers",
        "n_distinct_products",
        "order_total_value",
        "main_category",
    },
    "payments": {
        "payment_value",
        "max_installments",
        "n_payment_methods",
        "dominant_payment_type",
    },
    "reviews": {"review_score", "has_comment"},
    "products": {"main_category"},
}


class GrainError(Exception):
    """Raised when the fact table does not have exactly one row per order."""


def get_required_inputs(columns: Collection[str]) -> list[str]:
    """Return the names of the input tables needed to build the given fact columns."""
    return [
        name
        for name, fact_cols in INPUT_COLUMNS.items()
        if fact_cols.intersection(columns)
    ]


def build_facts(
    orders: DataFrame,
    *,
    customers: DataFrame | None = None,
    items: DataFrame | None = None,
    payments: DataFrame | None = None,
    reviews: DataFrame | None = None,
    products: DataFrame | None = None,
    count_distinct: bool = True,
) -> DataFrame:
    """Left-join cleaned orders to whichever other cleaned tables are provided.

    Unmatched orders get nulls. ``products`` adds the main category and requires ``items``.
    If ``count_distinct`` is false, the distinct seller and product counts are omitted.
    """
    rollups = build_order_rollups(items, payments, products, count_distinct)
    return join_facts(orders, customers, rollups.values(), reviews)


def build_order_rollups(
    items: DataFrame | None = None,
    payments: DataFrame | None = None,
    products: DataFrame | None = None,
    count_distinct: bool = True,
) -> dict[str, DataFrame]:
    """Return per-order aggregates of the provided tables, keyed by rollup name."""
    rollups = {}
    if items is not None:
        rollups["item_totals"] = aggregate_items(items, products, count_distinct)
    if payments is not None:
        rollups["payment_totals"] = aggregate_payments(payments)
    return rollups


def join_facts(
    orders: DataFrame,
    customers: DataFrame | None,
    rollups: Iterable[DataFrame],
    reviews: DataFrame | None,
) -> DataFrame:
    """Build fact rows by joining orders to inputs that have one row per join key.

    Customers are joined first: all later joins are on ``order_id``, by which the rollups are
    already partitioned, so the order rows are shuffled only once more.
    """
    facts = orders
    if customers is not None:
        customer_cols = [name for name in customers.columns if name != "customer_id"]
        facts = facts.join(customers, "customer_id", "left").select(
            *orders.columns, *customer_cols
        )
    for rollup in rollups:
        facts = facts.join(rollup, "order_id", "left")
    if reviews is not None:
        review_cols = [
            name for name in reviews.columns if name in INPUT_COLUMNS["reviews"]
        ]
        facts = facts.join(reviews.select("order_id", *review_cols), "order_id", "left")
    return facts.select(sorted(facts.columns, key=lambda name: name == "main_category"))


def check_grain(facts: DataFrame, n_orders: int) -> None:
    """Raise unless there is one row per order; duplicate keys upstream would inflate revenue."""
    n_rows, n_keys = facts.agg(count("*"), F.count_distinct("order_id")).first()
    if not n_rows == n_keys == n_orders:
        raise GrainError(
            f"fact_orders has {n_rows} rows and {n_keys} order ids for {n_orders} orders"
        )
