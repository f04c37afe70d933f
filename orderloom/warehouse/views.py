"""Ad-hoc SQL over the published tables."""

import threading

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.outputs import Outputs
from orderloom.warehouse.published import TABLE_KEYS, location

# Start position and length of each strftime field in a yyyy-MM-dd HH:mm:ss timestamp string.
_TIME_FIELDS = {
    "Y": (1, 4),
    "m": (6, 2),
    "d": (9, 2),
    "H": (12, 2),
    "M": (15, 2),
    "S": (18, 2),
}
_JULIAN_DAY_OF_1970 = 2_440_587.5
# Temp views are session-scoped, so threads must not point them at different warehouses concurrently.
_VIEWS_LOCK = threading.RLock()

SALES_BY_MONTH_AND_CATEGORY = """
WITH baskets AS (
    SELECT order_id, product_category_name_english AS category, sum(price) AS price
    FROM order_items JOIN products USING (product_id)
    GROUP BY order_id, product_category_name_english
)
SELECT strftime('%Y-%m', order_purchase_timestamp) AS year_month,
    category,
    count(*) AS num_orders,
    CAST(sum(price) AS DOUBLE) AS revenue,
    count_if(order_delivered_customer_date > order_estimated_delivery_date) AS num_late,
    avg(julianday(order_delivered_customer_date) - julianday(order_purchase_timestamp))
        AS avg_delivery_days,
    avg(review_score) AS avg_review_score
FROM baskets JOIN orders USING (order_id) LEFT JOIN reviews USING (order_id)
WHERE order_status = 'delivered'
GROUP BY year_month, category
ORDER BY year_month, category
"""


def register_views(outputs: Outputs) -> None:
    """Register each of the ten published tables as a temp view with the same name."""
    tables = outputs.read_all([location(name) for name in TABLE_KEYS])
    with _VIEWS_LOCK:
        for name, table in zip(TABLE_KEYS, tables, strict=True):
            table.createOrReplaceTempView(name)


def register_date_functions(spark: SparkSession) -> None:
    """Register ``julianday`` and ``strftime``, which queries written for SQLite often use.

    Both are SQL functions, which Spark inlines into the plan. Unknown format fields raise an error.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION julianday(moment TIMESTAMP_NTZ) RETURNS DOUBLE RETURN"
        f" CAST(moment - TIMESTAMP_NTZ '1970-01-01' AS BIGINT) / 86400 + {_JULIAN_DAY_OF_1970}"
    )
    format_sql = "pattern"
    for field, (start, length) in _TIME_FIELDS.items():
        format_sql = f"replace({format_sql}, '%{field}', substr(CAST(moment AS STRING), {start}, {length}))"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION strftime(pattern STRING, moment TIMESTAMP_NTZ)"
        f" RETURNS STRING RETURN if(pattern RLIKE '%[^{''.join(_TIME_FIELDS)}]',"
        f" raise_error('strftime: unknown field in ' || pattern), {format_sql})"
    )


def run_sql(outputs: Outputs, statement: str) -> DataFrame:
    """Run a SQL statement against the published tables and return the result."""
    with _VIEWS_LOCK:
        register_views(outputs)
        register_date_functions(outputs.spark)
        return outputs.spark.sql(statement)
