"""Cleaning of orders, products, reviews and geolocation data. Malformed values never fail a job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from orderloom.functions.numbers import nan_as_null
from orderloom.functions.times import (
    hours_between,
    parse_timestamp,
    whole_days_between,
    year_month,
)
from orderloom.operators.picks import mode_per_key, last_per_key
from orderloom.operators.quantiles import column_medians
from orderloom.sources.schemas import ORDER_TIMES, PRODUCT_MEASURES
from orderloom.sources.scratch import scratch_scope
from orderloom.warehouse.terms import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    UNKNOWN_CATEGORY,
)

CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"
COMMENT = "review_comment_message"
ZIP_PREFIX = "geolocation_zip_code_prefix"


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parse the five timestamps and derive duration, delay, late flag, approval time and month.

    A delivery before the purchase is a data error, so its duration is null. Supports streaming.
    """
    purchased_at = col(PURCHASED_AT)
    delivered_at = col(DELIVERED_AT)
    delivery_days = whole_days_between(purchased_at, delivered_at)
    delay_days = whole_days_between(col(ESTIMATED_DELIVERY_AT), delivered_at)
    return orders.withColumns(
        {name: parse_timestamp(name) for name in ORDER_TIMES}
    ).withColumns(
        {
            "delivery_days": when(delivery_days >= 0, delivery_days),
            "delay_vs_estimate_days": delay_days,
            "is_late": coalesce(delay_days > 0, lit(False)),
            "approval_hours": hours_between(purchased_at, col(APPROVED_AT)),
            "order_year_month": year_month(purchased_at),
        }
    )


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Fill missing categories and add the English name, falling back to the original name."""
    return (
        products.fillna({CATEGORY: UNKNOWN_CATEGORY})
        .join(translation, CATEGORY, "left")
        .select(
            "product_id",
            CATEGORY,
            coalesce(ENGLISH_CATEGORY, CATEGORY).alias(ENGLISH_CATEGORY),
            *PRODUCT_MEASURES,
        )
    )


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Translate the categories and impute missing measures with each column's exact median."""
    with scratch_scope(products.sparkSession):
        medians = column_medians(products, PRODUCT_MEASURES).first()
    return translate_categories(products, translation).withColumns(
        {
            name: coalesce(nan_as_null(name), lit(medians[name]))
            for name in PRODUCT_MEASURES
        }
    )


def parse_reviews(reviews: DataFrame) -> DataFrame:
    """Parse each review's creation date and add ``has_comment``. Supports streaming."""
    return reviews.select(
        "order_id",
        "review_id",
        "review_score",
        COMMENT,
        parse_timestamp("review_creation_date").alias("review_creation_date"),
        coalesce(col(COMMENT) != "", lit(False)).alias("has_comment"),
    )


def review_recency_keys() -> list[Column | str]:
    """Return sort keys that order reviews from oldest to latest. A null date counts as latest."""
    return [isnull("review_creation_date"), "review_creation_date", "review_id"]


def clean_reviews(reviews: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """Return the latest review for each order, since customers can resubmit reviews.

    Spark cannot prune columns when an aggregation selects the whole row, and comments make up most
    of the table's size, so list any unneeded columns in ``without`` to drop them first.
    """
    return last_per_key(
        parse_reviews(reviews).drop(*without), ["order_id"], review_recency_keys()
    )


def get_median_coordinates(geolocation: DataFrame) -> DataFrame:
    """Return the median ``lat`` and ``lng`` for each zip code prefix with a valid coordinate."""
    coordinates = geolocation.withColumnsRenamed(
        {"geolocation_lat": "lat", "geolocation_lng": "lng"}
    )
    return column_medians(coordinates, ["lat", "lng"], by=[ZIP_PREFIX])


def clean_geolocation(geolocation: DataFrame) -> DataFrame:
    """Return the median coordinates and most frequent city and state for each zip code prefix."""
    locations = geolocation.withColumnsRenamed(
        {"geolocation_city": "city", "geolocation_state": "state"}
    )
    return (
        mode_per_key(locations, [ZIP_PREFIX], "city", "state")
        .join(get_median_coordinates(geolocation), ZIP_PREFIX, "left")
        .select(ZIP_PREFIX, "lat", "lng", "city", "state")
    )
