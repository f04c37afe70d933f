"""Reports computed directly from a directory of raw exports."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.reports import business, logistics
from orderloom.warehouse.cleaning import parse_reviews, get_median_coordinates
from orderloom.warehouse.tables import CleanTables, read_facts


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average payment per purchase month."""
    tables = CleanTables.at(spark, data_dir)
    return business.monthly_revenue(tables.orders, tables.payments)


def top_categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product categories by revenue."""
    tables = CleanTables.at(spark, data_dir)
    return business.top_categories_by_revenue(
        tables.orders, tables.items, tables.products
    )


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average payment per customer state."""
    tables = CleanTables.at(spark, data_dir)
    return business.revenue_by_state(tables.orders, tables.customers, tables.payments)


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late deliveries and delivery times."""
    return business.delivery_performance(CleanTables.at(spark, data_dir).orders)


def review_by_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean review scores of late and on-time orders."""
    tables = CleanTables.at(spark, data_dir)
    return business.review_by_delivery_status(tables.orders, tables.reviews)


def payment_method_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, payment value and average installments per payment type."""
    return business.payment_method_breakdown(CleanTables.at(spark, data_dir).payments)


def payment_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment type's share of total payment value for delivered orders."""
    tables = CleanTables.at(spark, data_dir)
    return business.payment_value_share(tables.orders, tables.payments)


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by sales, with their review scores."""
    tables = CleanTables.at(spark, data_dir)
    return business.top_sellers(
        tables.orders, tables.items, tables.sellers, tables.reviews
    )


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one-time and repeat customers."""
    tables = CleanTables.at(spark, data_dir)
    return business.repeat_customer_rate(tables.orders, tables.customers)


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of orders in each status, including cancellations."""
    return business.order_status_funnel(CleanTables.at(spark, data_dir).orders)


def worst_reviewed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten product categories whose items have the lowest review scores."""
    tables = CleanTables.at(spark, data_dir)
    return business.worst_reviewed_categories(
        tables.items, tables.products, tables.reviews
    )


def daily_order_backlog(
    spark: SparkSession,
    data_dir: str,
    open_statuses: tuple[str, ...] = logistics.OPEN_STATUSES,
) -> DataFrame:
    """Return daily counts of open and overdue orders per state."""
    return logistics.daily_backlog(
        read_facts(spark, data_dir, "customers"), open_statuses
    )


def get_approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of delivery time per state."""
    return logistics.approx_delivery_quantiles(read_facts(spark, data_dir, "customers"))


def calibrate_delivery_estimates(
    spark: SparkSession, data_dir: str, kept_share: float = 0.95
) -> DataFrame:
    """Return the days to add to each state's estimates for an on-time rate of ``kept_share``."""
    return logistics.estimate_calibration(
        read_facts(spark, data_dir, "customers"), kept_share
    )


def get_order_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approval, seller and carrier durations to show where late orders are delayed."""
    return logistics.stage_durations(read_facts(spark, data_dir))


def get_delivery_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery time, lateness and review scores by seller state and customer state."""
    tables = CleanTables.at(spark, data_dir)
    facts = tables.facts("customers", "reviews")
    return logistics.lane_performance(facts, tables.items, tables.sellers)


def get_shipping_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize freight cost and lateness by seller-to-customer distance."""
    tables = CleanTables.at(spark, data_dir)
    coordinates = get_median_coordinates(tables.raw.columnar("geolocation"))
    return logistics.shipping_distance_profile(
        tables.facts("customers"), tables.items, tables.sellers, coordinates
    )
