"""Streaming jobs for payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from orderloom.functions.numbers import cast_decimals_to_double, sum_or_zero
from orderloom.sources.keyed_table import stored_lookup
from orderloom.streaming.runtime import JobFolder, RunningJob, deduplicate_stream
from orderloom.warehouse.terms import filter_delivered

MONTHS_SCHEMA = (
    "year_month string, num_payments bigint, num_orders bigint, revenue decimal(38,2)"
)
_TOTAL_COLUMNS = ("num_payments", "num_orders", "revenue")


def _deduplicate_payments_and_orders(payments: DataFrame) -> DataFrame:
    """Emit one row per distinct payment and one marker row per distinct order.

    Each payment is paired with an order marker row whose ``number`` is null, so a single
    deduplication yields exact counts of both payments and orders.
    """
    payments_with_markers = payments.selectExpr(
        "order_id",
        "stack(2, payment_sequential, payment_value, NULL, NULL) AS (number, value)",
    )
    return deduplicate_stream(payments_with_markers, ["order_id", "number"])


def track_monthly_revenue(
    payments: DataFrame, orders: DataFrame, job: JobFolder
) -> RunningJob:
    """Maintain revenue by purchase month for delivered orders. ``orders`` must be cleaned.

    Duplicate payments are counted once. Each micro-batch adds its new payments to version n of the
    totals and writes version n + 1, so replaying a batch is idempotent.
    """
    revenue_table = job.report("monthly_revenue", "year_month", MONTHS_SCHEMA)
    order_months = filter_delivered(orders).select(
        "order_id", col("order_year_month").alias("year_month")
    )
    month_table = stored_lookup(
        order_months, job.path("lookups/order_months"), "order_id"
    )

    def update_revenue(batch_df: DataFrame, batch_id: int) -> None:
        order_totals = batch_df.groupBy("order_id").agg(
            count("number").alias("num_payments"),
            count_if(col("number").isNull()).alias("num_orders"),
            sum_or_zero("value").alias("revenue"),
        )
        monthly_totals = (
            revenue_table.read(before=batch_id)
            .unionByName(
                month_table.lookup(batch_df)
                .join(order_totals, "order_id")
                .drop("order_id")
            )
            .groupBy("year_month")
            .agg(*[F.sum(name).alias(name) for name in _TOTAL_COLUMNS])
        )
        revenue_table.replace(monthly_totals, version=batch_id)

    writer = job.each_batch(
        _deduplicate_payments_and_orders(payments), update_revenue, "update"
    )
    return job.start(writer, lambda: cast_decimals_to_double(revenue_table.read()))
