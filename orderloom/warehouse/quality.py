"""Data quality checks on the raw exports: values that cleaning fixes and rows that reports silently drop."""

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StructField

from orderloom.functions.numbers import nan_as_null, sum_or_zero
from orderloom.functions.times import parse_timestamp
from orderloom.operators.summaries import create_report_df
from orderloom.session import run_concurrently
from orderloom.sources.raw import RawTables
from orderloom.sources.schemas import (
    EXPORT_SCHEMAS,
    ORDER_TIMES,
    PRODUCT_MEASURES,
    TEXT,
)
from orderloom.warehouse.cleaning import CATEGORY, ENGLISH_CATEGORY
from orderloom.warehouse.terms import DELIVERED, DELIVERED_AT, PURCHASED_AT


def profile_columns(raw: RawTables) -> DataFrame:
    """Return the row, null and distinct counts and the total text length of each raw column.

    Compare these metrics with the source system's to detect lost or misaligned data after a load.
    Empty strings and NaN count as null, since a CSV export cannot distinguish them from null.
    """
    raw.validate()
    columns = [
        (table, field.name, field.dataType == TEXT)
        for table, schema in EXPORT_SCHEMAS.items()
        for field in schema
    ]
    column_ids = {
        (table, name): column_id for column_id, (table, name, _) in enumerate(columns)
    }

    def unpivot_table(table: str) -> DataFrame:
        structs = [
            _normalize_value(column_ids[table, field.name], field)
            for field in EXPORT_SCHEMAS[table]
        ]
        return raw.table(table).select(inline(array(*structs)))

    unpivoted_dfs = run_concurrently(
        raw.spark, [partial(unpivot_table, table) for table in EXPORT_SCHEMAS]
    )
    count = col("count")
    is_null = isnull("text") & isnull("real")
    metrics = {
        "n_rows": count,
        "n_null": when(is_null, count),
        "n_distinct": when(~is_null, 1),
        "n_chars": count * length("text"),
    }
    profile = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("number", "text", "real")
        .count()
        .groupBy("number")
        .agg(*[F.sum(metric).alias(name) for name, metric in metrics.items()])
    )
    column_metadata = create_report_df(
        raw.spark,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        "number int, table_name string, column_name string, is_text boolean",
    )
    # The profile has one row per column, so it is small enough to broadcast.
    return (
        column_metadata.join(broadcast(profile), "number", "left")
        .fillna(0)
        .withColumn("n_chars", when(col("is_text"), col("n_chars")))
        .drop("number", "is_text")
    )


def _normalize_value(column_id: int, field: StructField) -> Column:
    """Convert a column to a common struct type so that one aggregation can profile all columns."""
    text_sql, real_sql = (
        ("NULL", field.name) if field.dataType == DoubleType() else (field.name, "NULL")
    )
    text_sql = f"nullif(string({text_sql}), '')"
    real_sql = f"nanvl(double({real_sql}), NULL)"
    return expr(
        f"struct({column_id} AS number, {text_sql} AS text, {real_sql} AS real)"
    )


def build_quality_report(raw: RawTables) -> DataFrame:
    """Return the failing (``n_bad``) and total (``n_rows``) row counts for each ``check_name``."""
    orders = raw.table("market_orders")
    items = raw.table("order_items")
    reviews = raw.table("order_reviews")
    products = raw.table("products")
    reports = [
        _check_order_timestamps(orders),
        _check_order_references(orders, items, raw.table("order_payments"), reviews),
        _check_foreign_key(
            "order_without_customer",
            orders,
            raw.table("market_customers"),
            "customer_id",
        ),
        _check_foreign_key("item_without_product", items, products, "product_id"),
        _check_foreign_key(
            "item_without_seller", items, raw.table("sellers"), "seller_id"
        ),
        _run_row_checks(
            reviews,
            unreadable_review_date=_is_invalid_timestamp("review_creation_date"),
        ),
        _check_products(products, raw.table("category_translation")),
    ]
    return reduce(DataFrame.unionByName, reports)


def _aggregate_checks(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Return one row per check, given its ``n_bad`` and ``n_rows`` aggregate expressions."""
    structs = [
        struct(
            lit(name).alias("check_name"), n_bad.alias("n_bad"), n_rows.alias("n_rows")
        )
        for name, (n_bad, n_rows) in checks.items()
    ]
    return df.agg(array(*structs).alias("checks")).select(inline("checks"))


def _run_row_checks(df: DataFrame, **checks: Column) -> DataFrame:
    return _aggregate_checks(
        df,
        **{name: (count_if(is_bad), F.count("*")) for name, is_bad in checks.items()},
    )


def _is_invalid_timestamp(time: str) -> Column:
    return col(time).isNotNull() & parse_timestamp(time).isNull()


def _check_order_timestamps(orders: DataFrame) -> DataFrame:
    delivered_at = parse_timestamp(DELIVERED_AT)
    return _run_row_checks(
        orders,
        unreadable_order_time=reduce(
            operator.or_, map(_is_invalid_timestamp, ORDER_TIMES)
        ),
        delivered_without_date=(col("order_status") == DELIVERED)
        & delivered_at.isNull(),
        delivered_before_purchase=delivered_at < parse_timestamp(PURCHASED_AT),
    )


def _check_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    null_checks = [nan_as_null(measure).isNull() for measure in PRODUCT_MEASURES]
    return _run_row_checks(
        products.join(translation, CATEGORY, "left"),
        missing_category=col(CATEGORY).isNull(),
        untranslated_category=col(CATEGORY).isNotNull()
        & col(ENGLISH_CATEGORY).isNull(),
        missing_measure=reduce(operator.or_, null_checks),
    )


def _count_rows_per_key(key: str, **tables: DataFrame) -> DataFrame:
    """Count the rows in each table for each value of ``key``.

    One aggregation replaces an anti-join in each direction, and its output has no key skew.
    """
    tagged_dfs = [
        df.select(key, lit(index).alias("at"))
        for index, df in enumerate(tables.values())
    ]
    counts = [
        count_if(col("at") == index).alias(name) for index, name in enumerate(tables)
    ]
    return reduce(DataFrame.union, tagged_dfs).groupBy(key).agg(*counts)


def _count_unmatched(table: str, other_table: str) -> tuple[Column, Column]:
    return sum_or_zero(when(col(other_table) == 0, col(table))), sum_or_zero(table)


def _check_foreign_key(
    check_name: str, child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    counts = _count_rows_per_key(key, children=child_df, parents=parent_df)
    return _aggregate_checks(
        counts, **{check_name: _count_unmatched("children", "parents")}
    )


def _check_order_references(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    n_reviews = sum_or_zero("reviews")
    return _aggregate_checks(
        _count_rows_per_key(
            "order_id", orders=orders, items=items, payments=payments, reviews=reviews
        ),
        order_without_items=_count_unmatched("orders", "items"),
        order_without_payment=_count_unmatched("orders", "payments"),
        order_without_review=_count_unmatched("orders", "reviews"),
        item_without_order=_count_unmatched("items", "orders"),
        payment_without_order=_count_unmatched("payments", "orders"),
        review_without_order=_count_unmatched("reviews", "orders"),
        surplus_reviews=(n_reviews - count_if(col("reviews") > 0), n_reviews),
    )


def find_revenue_mismatches(facts: DataFrame) -> DataFrame:
    """Return orders whose payments differ from price plus freight, or that lack items or payments."""
    billed = col("order_total_value")
    paid = col("payment_value")
    issue = (
        when(billed.isNull() & paid.isNull(), "no_items_no_payment")
        .when(billed.isNull(), "no_items")
        .when(paid.isNull(), "no_payment")
        .when(paid > billed, "overpaid")
        .when(paid < billed, "underpaid")
    )
    return facts.select(
        "order_id",
        "order_status",
        billed,
        paid,
        (zeroifnull(paid) - zeroifnull(billed)).alias("difference"),
        issue.alias("issue"),
    ).filter(col("issue").isNotNull())
