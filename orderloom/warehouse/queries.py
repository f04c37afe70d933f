"""Cleaned tables, rollups and quality checks, computed from a directory of raw exports.

Queries that write data take an ``output_dir`` and default to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.numbers import cast_decimals_to_double
from orderloom.functions.times import parse_timestamp, timestamp_literal
from orderloom.sources.outputs import Outputs
from orderloom.sources.raw import RawTables
from orderloom.warehouse import cleaning, quality, rollups
from orderloom.warehouse.incremental import (
    CurrentFacts,
    CurrentOrders,
    split_into_batches,
)
from orderloom.warehouse.tables import CleanTables, read_facts


def orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with parsed timestamps, delivery duration, delay, late flag and month."""
    return CleanTables.at(spark, data_dir).orders


def products_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with an English category and missing measures imputed with medians."""
    raw = RawTables(spark, data_dir)
    return cleaning.clean_products(
        raw.columnar("products"), raw.table("category_translation")
    )


def reviews_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review for each order, with a flag for whether it has a comment."""
    return cleaning.clean_reviews(RawTables(spark, data_dir).table("order_reviews"))


def geolocation_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one representative location, city and state per postal code prefix."""
    return cleaning.clean_geolocation(
        RawTables(spark, data_dir).columnar("geolocation")
    )


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count, price, freight and distinct seller and product counts per order."""
    return cast_decimals_to_double(
        rollups.aggregate_items(CleanTables.at(spark, data_dir).items)
    )


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount paid, installments and dominant payment type per order."""
    return cast_decimals_to_double(
        rollups.aggregate_payments(CleanTables.at(spark, data_dir).payments)
    )


def order_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main category that reports use for each order."""
    tables = CleanTables.at(spark, data_dir)
    return rollups.get_main_categories(tables.items, tables.products)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts and text length per raw column, to verify a load."""
    return quality.profile_columns(RawTables(spark, data_dir))


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid timestamps and broken references in the raw tables."""
    return quality.build_quality_report(RawTables(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment total does not match their item total."""
    facts = read_facts(spark, data_dir, "items", "payments")
    return cast_decimals_to_double(quality.find_revenue_mismatches(facts))


def orders_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Write the orders table, then upsert the update feed into it in batches."""
    raw = RawTables(spark, data_dir)
    orders = CurrentOrders(Outputs.at(spark, output_dir), raw.table("market_orders"))
    for updates in split_into_batches(
        raw.table("order_updates"), "update_id", n_batches
    ):
        orders.merge(updates)
    return orders.read()


def fact_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reviews_before: str = "2018-07-01",
    n_batches: int = 2,
) -> DataFrame:
    """Write the fact table as of an earlier date, then apply updates and later reviews in batches."""
    raw = RawTables(spark, data_dir)
    reviews = raw.table("order_reviews")
    is_before_cutoff = (
        parse_timestamp("review_creation_date") < timestamp_literal(reviews_before)
    ).eqNullSafe(True)
    facts = CurrentFacts(
        Outputs.at(spark, output_dir),
        raw.table("market_orders"),
        reviews.filter(is_before_cutoff),
        **CleanTables(raw).inputs("customers", "items", "payments", "products"),
    )
    for batch in zip(
        split_into_batches(raw.table("order_updates"), "update_id", n_batches),
        split_into_batches(reviews.filter(~is_before_cutoff), "review_id", n_batches),
    ):
        facts.apply(*batch)
    return cast_decimals_to_double(facts.read())
