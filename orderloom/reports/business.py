"""The ten standard business reports, built from the cleaned tables.

Items and payments are pre-aggregated by order before being joined to orders. This reduces skew
from very large orders and replaces distinct order counts with plain counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, when

from orderloom.functions.numbers import (
    cast_decimals_to_double,
    rounded_percentage,
    rounded_ratio,
    sum_or_zero,
)
from orderloom.functions.times import SECONDS_PER_DAY, seconds_between
from orderloom.operators.summaries import global_aggregate, top_n
from orderloom.reports.sellers import seller_orders
from orderloom.warehouse.cleaning import ENGLISH_CATEGORY
from orderloom.warehouse.terms import (
    DELIVERED_AT,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    filter_delivered,
    delivery_status,
    is_delivered_late,
)


def _aggregate_per_order(df: DataFrame, amount_col: str, *by: str) -> DataFrame:
    return df.groupBy("order_id", *by).agg(
        F.sum(amount_col).alias("amount"), count(amount_col).alias("n_amounts")
    )


def _revenue_by(per_order: DataFrame, key: str, mean_alias: str) -> DataFrame:
    """Compute order count, revenue and mean amount per source row (not per order) by ``key``."""
    return per_order.groupBy(key).agg(
        count("*").alias("num_orders"),
        F.sum("amount").alias("revenue"),
        rounded_ratio(F.sum("amount"), F.sum("n_amounts"), 2).alias(mean_alias),
    )


def _with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    categories = products.select("product_id", col(ENGLISH_CATEGORY).alias("category"))
    return items.join(categories, "product_id")


def _item_weighted_score() -> Column:
    """Return the mean review score weighted by ``n_items``."""
    n_items = col("n_items")
    score = col("review_score")
    scored_items = F.sum(when(score.isNotNull(), n_items))
    return rounded_ratio(F.sum(n_items * score), scored_items, 2).alias(
        "avg_review_score"
    )


def _filter_delivered_with_timestamp(orders: DataFrame) -> DataFrame:
    return filter_delivered(orders).filter(col(DELIVERED_AT).isNotNull())


def monthly_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate paid, delivered orders by purchase month. The average is per payment."""
    paid = filter_delivered(orders).join(
        _aggregate_per_order(payments, "payment_value"), "order_id"
    )
    paid_with_month = paid.withColumnRenamed("order_year_month", "year_month")
    return cast_decimals_to_double(
        _revenue_by(paid_with_month, "year_month", "avg_order_value").orderBy(
            "year_month"
        )
    )


def top_categories_by_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` categories by item revenue from delivered orders, excluding freight."""
    per_order = _aggregate_per_order(
        _with_category(items, products), "price", "category"
    )
    delivered_sales = per_order.join(filter_delivered(orders), "order_id", "left_semi")
    category_revenue = _revenue_by(delivered_sales, "category", "avg_item_price")
    return cast_decimals_to_double(
        top_n(category_revenue, [desc("revenue"), "category"], n)
    )


def revenue_by_state(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate paid, delivered orders by customer state. The average is per payment."""
    paid = (
        filter_delivered(orders)
        .join(customers, "customer_id")
        .join(_aggregate_per_order(payments, "payment_value"), "order_id")
    )
    state_revenue = _revenue_by(paid, "customer_state", "avg_order_value")
    return cast_decimals_to_double(
        state_revenue.orderBy(desc("revenue"), "customer_state")
    )


def delivery_performance(orders: DataFrame) -> DataFrame:
    """Count late and on-time orders and compute their mean delivery time in fractional days."""
    seconds = seconds_between(col(PURCHASED_AT), col(DELIVERED_AT))
    mean_days = rounded_ratio(
        F.sum(seconds.cast("decimal(18,0)")), count(seconds) * SECONDS_PER_DAY, 1
    )
    return (
        _filter_delivered_with_timestamp(orders)
        .groupBy(delivery_status(is_delivered_late()))
        .agg(count("*").alias("num_orders"), mean_days.alias("avg_delivery_days"))
    )


def review_by_delivery_status(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the mean review score for late and on-time orders."""
    mean_score = rounded_ratio(F.sum("review_score"), count("review_score"), 2)
    return (
        _filter_delivered_with_timestamp(orders)
        .select("order_id", delivery_status(is_delivered_late()))
        .join(reviews, "order_id")
        .groupBy("delivery_status")
        .agg(count("*").alias("num_orders"), mean_score.alias("avg_review_score"))
    )


def payment_method_breakdown(payments: DataFrame) -> DataFrame:
    """Aggregate all payments by type. An order with several payment types counts under each."""
    installments = rounded_ratio(
        F.sum("payment_installments"), count("payment_installments"), 1
    )
    by_type = payments.groupBy("payment_type").agg(
        count_distinct("order_id").alias("num_orders"),
        F.sum("payment_value").alias("total_value"),
        installments.alias("avg_installments"),
    )
    return cast_decimals_to_double(by_type.orderBy(desc("total_value"), "payment_type"))


def payment_value_share(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute revenue shares for delivered orders, attributing each payment to its own type."""
    revenue = col("revenue")
    total = global_aggregate(F.sum("revenue"))
    share = rounded_percentage(
        when(total < 0, -revenue).otherwise(revenue), F.abs(total), 1
    )
    by_type = (
        _aggregate_per_order(payments, "payment_value", "payment_type")
        .join(filter_delivered(orders), "order_id", "left_semi")
        .groupBy("payment_type")
        .agg(sum_or_zero("amount").cast("decimal(26,2)").alias("revenue"))
        .withColumn("share_pct", share)
    )
    return cast_decimals_to_double(by_type.orderBy(desc("revenue"), "payment_type"))


def top_sellers(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
    n: int = 10,
) -> DataFrame:
    """Return the top ``n`` sellers by delivered item revenue, with item-weighted review scores."""
    sales = (
        seller_orders(orders, items, reviews)
        .groupBy("seller_id")
        .agg(
            count("*").alias("num_orders"),
            F.sum("revenue").alias("revenue"),
            _item_weighted_score(),
        )
    )
    matched_sales = sellers.select("seller_id", "seller_state").join(sales, "seller_id")
    return cast_decimals_to_double(
        top_n(matched_sales, [desc("revenue"), "seller_id"], n)
    )


def repeat_customer_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the shares of all unique customers with one and with multiple delivered orders."""
    n_orders = F.sum("count")
    customer_type = when(n_orders > 1, "Repeat customer").when(
        n_orders == 1, "One-time customer"
    )
    share = rounded_percentage(
        "num_customers", global_aggregate(F.sum("num_customers")), 2
    )
    return (
        customers.join(
            filter_delivered(orders).groupBy("customer_id").count(),
            "customer_id",
            "left",
        )
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(customer_type.alias("customer_type"))
        .groupBy("customer_type")
        .agg(count("*").alias("num_customers"))
        .withColumn("pct_of_customers", share)
        .filter(col("customer_type").isNotNull())
    )


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Compute the count and percentage of orders in each status."""
    return status_shares(
        orders.groupBy("order_status").agg(count("*").alias("num_orders"))
    )


def status_shares(counts: DataFrame) -> DataFrame:
    """Build the status funnel from precomputed ``num_orders`` per ``order_status``."""
    share = rounded_percentage("num_orders", global_aggregate(F.sum("num_orders")), 2)
    funnel = counts.withColumn("pct_of_all_orders", share)
    return funnel.orderBy(desc("num_orders"), "order_status")


def worst_reviewed_categories(
    items: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    n: int = 10,
    min_reviews: int = 30,
) -> DataFrame:
    """Return the categories with the lowest item-weighted mean score, across all order statuses."""
    category_scores = (
        _with_category(items, products)
        .groupBy("order_id", "category")
        .agg(count("*").alias("n_items"))
        .join(reviews, "order_id")
        .groupBy("category")
        .agg(F.sum("n_items").alias("num_reviews"), _item_weighted_score())
        .filter(col("num_reviews") >= min_reviews)
    )
    return top_n(category_scores, ["avg_review_score", "category"], n)
