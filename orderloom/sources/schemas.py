"""Declared schemas of the marketplace's raw exports.

Timestamps are kept as strings here because some are malformed; they are parsed during cleaning.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DecimalType(18, 2)

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIMES)
PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EXPORT_SCHEMAS = {
    "market_orders": _build_schema(**dict.fromkeys(ORDER_COLUMNS, TEXT)),
    "market_customers": _build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=LongType(),
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "order_items": _build_schema(
        order_id=TEXT,
        order_item_id=LongType(),
        product_id=TEXT,
        seller_id=TEXT,
        price=MONEY,
        freight_value=MONEY,
    ),
    "order_payments": _build_schema(
        order_id=TEXT,
        payment_sequential=IntegerType(),
        payment_type=TEXT,
        payment_installments=IntegerType(),
        payment_value=MONEY,
    ),
    "order_reviews": _build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=IntegerType(),
        review_comment_message=TEXT,
        review_creation_date=TEXT,
    ),
    "products": _build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        **dict.fromkeys(PRODUCT_MEASURES, DoubleType()),
    ),
    "sellers": _build_schema(
        seller_id=TEXT,
        seller_zip_code_prefix=LongType(),
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    "category_translation": _build_schema(
        product_category_name=TEXT,
        product_category_name_english=TEXT,
    ),
    "geolocation": _build_schema(
        geolocation_zip_code_prefix=LongType(),
        geolocation_lat=DoubleType(),
        geolocation_lng=DoubleType(),
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
}

# The update feed contains full order records that supersede those in the export.
SCHEMAS = EXPORT_SCHEMAS | {
    "order_updates": _build_schema(
        update_id=LongType(),
        updated_at=TimestampNTZType(),
        **dict.fromkeys(ORDER_COLUMNS, TEXT),
    ),
}
