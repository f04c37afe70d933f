"""Items and payments aggregated to one row per order, to avoid join fan-out.

Duplicate rows are not removed, and null amounts are treated as 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    collect_set,
    count,
    lit,
    max_by,
    mode,
    size,
    struct,
)

from orderloom.functions.numbers import sum_or_zero
from orderloom.warehouse.cleaning import ENGLISH_CATEGORY
from orderloom.warehouse.terms import UNKNOWN_CATEGORY

DISTINCT_COUNTS = {
    "n_distinct_sellers": "seller_id",
    "n_distinct_products": "product_id",
}


def aggregate_items(
    items: DataFrame, products: DataFrame | None = None, count_distinct: bool = True
) -> DataFrame:
    """Return item count, price, freight and optional distinct seller and product counts per order.

    Passing ``products`` adds ``main_category``: the most frequent English category, with ties broken
    alphabetically. Items with unknown products are excluded from the mode, which keeps one counter
    per category.
    """
    price = sum_or_zero("price")
    freight = sum_or_zero("freight_value")
    aggregates = [
        count("*").alias("n_items"),
        price.alias("items_price"),
        freight.alias("freight_value"),
        (price + freight).alias("order_total_value"),
    ]
    line_items = items
    if products is not None:
        line_items = items.join(
            products.select("product_id", ENGLISH_CATEGORY), "product_id", "left"
        )
        top_category = mode(ENGLISH_CATEGORY, deterministic=True)
        aggregates.append(
            coalesce(top_category, lit(UNKNOWN_CATEGORY)).alias("main_category")
        )
    totals = line_items.groupBy("order_id").agg(*aggregates)
    if not count_distinct:
        return totals
    # A distinct count spreads a skewed order across tasks. Run separately, it shuffles only the IDs.
    distinct_counts = items.groupBy("order_id").agg(
        *[
            F.count_distinct(column).alias(name)
            for name, column in DISTINCT_COUNTS.items()
        ]
    )
    insert_index = totals.columns.index("order_total_value")
    columns = [
        *totals.columns[:insert_index],
        *DISTINCT_COUNTS,
        *totals.columns[insert_index:],
    ]
    return totals.join(distinct_counts, "order_id", "left").select(columns)


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Return the amount paid, maximum installments and number of payment methods per order.

    The dominant type is that of the largest single payment, with ties going to the earliest.
    """
    sort_key = struct("payment_value", bitwise_not("payment_sequential"))
    return payments.groupBy("order_id").agg(
        sum_or_zero("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("max_installments"),
        # Payment types have low cardinality, so collect_set stays small and avoids a second shuffle.
        size(collect_set("payment_type")).cast("long").alias("n_payment_methods"),
        max_by("payment_type", sort_key).alias("dominant_payment_type"),
    )


def get_main_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the most frequent English category for each order."""
    return aggregate_items(items, products, count_distinct=False).select(
        "order_id", "main_category"
    )
