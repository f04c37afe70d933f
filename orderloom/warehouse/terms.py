"""Business definitions shared by all reports.

Late delivery has two definitions. ``is_late`` in the cleaned orders means at least one full day
after the estimate, and is used by charts, tests and models. The business queries on delivery use
``is_delivered_late``, which counts any delay past the estimate. Neither is true when a timestamp
is missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

DELIVERED = "delivered"
UNKNOWN_CATEGORY = "unknown"
LATE, ON_TIME = "Late", "On-time/Early"
MAX_BAD_REVIEW_SCORE = 3

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

# Each order gets a new customer_id; this column identifies the customer across orders.
CUSTOMER_UNIQUE_ID = "customer_unique_id"


def filter_delivered(orders: DataFrame) -> DataFrame:
    """Return delivered orders, the only ones that count toward revenue."""
    return orders.filter(col("order_status") == DELIVERED)


def filter_reviewed(facts: DataFrame) -> DataFrame:
    """Return delivered orders whose latest review has a score."""
    return filter_delivered(facts).filter(col("review_score").isNotNull())


def order_count_per_row(facts: DataFrame) -> Column:
    """Return the number of orders per row: ``n_orders`` for pre-aggregated facts, otherwise 1."""
    return col("n_orders") if "n_orders" in facts.columns else lit(1)


def is_delivered_late() -> Column:
    return col(DELIVERED_AT) > col(ESTIMATED_DELIVERY_AT)


def delivery_status(is_late: Column) -> Column:
    return when(is_late, LATE).otherwise(ON_TIME).alias("delivery_status")


def is_bad_review() -> Column:
    return col("review_score") <= MAX_BAD_REVIEW_SCORE
