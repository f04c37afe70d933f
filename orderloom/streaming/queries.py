"""Entry points for the streaming jobs that read a directory of raw exports.

Each job processes the available files and returns its output table. Rerunning with the same
``output_dir`` resumes from the checkpoint; without one, a scratch directory is used. With a trigger
``interval`` such as ``"1 minute"``, the job polls for new files until it is stopped.

The number of state partitions is fixed on the first run and by default is estimated from the size
of the streamed tables at that time. Set ``state_partitions`` if they will grow much larger.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.times import timestamp_literal
from orderloom.models import features, risk
from orderloom.models.classifiers import Forest
from orderloom.operators.summaries import create_report_df
from orderloom.sources.outputs import Outputs
from orderloom.sources.raw import RawTables
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.streaming import orders, payments, reviews
from orderloom.streaming.runtime import JobFolder
from orderloom.warehouse.cleaning import clean_orders
from orderloom.warehouse.tables import CleanTables
from orderloom.warehouse.terms import PURCHASED_AT

_STREAMED_TABLES = {
    "late_delivery_flags": ["order_updates"],
    "status_funnel": ["order_updates"],
    "customer_totals": ["market_orders"],
    "bad_review_scoring": ["market_orders"],
    "monthly_revenue": ["order_payments"],
    "latest_reviews": ["order_reviews"],
    "daily_review_scores": ["order_reviews"],
    "late_order_reviews": ["market_orders", "order_reviews"],
}


def _create_job_folder(
    raw: RawTables,
    name: str,
    output_dir: str | None,
    interval: str | None,
    state_partitions: int,
) -> JobFolder:
    if interval and not output_dir:
        raise ValueError(
            "a stream with an interval needs an output_dir, or its work ends with it"
        )
    job_dir = Outputs.at(raw.spark, output_dir).path(f"streams/{name}")
    input_bytes = sum(raw.sizes(_STREAMED_TABLES[name]).values())
    return JobFolder(raw.spark, job_dir, interval, input_bytes, state_partitions)


def stream_late_delivery_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Flag an order for customer service once an update marks it as delivered late."""
    raw = RawTables(spark, data_dir)
    job = _create_job_folder(
        raw, "late_delivery_flags", output_dir, interval, state_partitions
    )
    update_stream = raw.stream("order_updates")
    customers = raw.table("market_customers")
    return orders.flag_late_deliveries(update_stream, customers, job).result()


def stream_status_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Maintain the order status funnel from the stream of order updates."""
    raw = RawTables(spark, data_dir)
    job = _create_job_folder(
        raw, "status_funnel", output_dir, interval, state_partitions
    )
    update_stream = raw.stream("order_updates")
    orders_snapshot = raw.table("market_orders")
    return orders.track_status_funnel(update_stream, orders_snapshot, job).result()


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Maintain each unique customer's first and last purchase dates, order count and spend."""
    raw = RawTables(spark, data_dir)
    job = _create_job_folder(
        raw, "customer_totals", output_dir, interval, state_partitions
    )
    customers = raw.table("market_customers")
    raw_payments = raw.table("order_payments")
    return orders.track_customer_totals(
        raw.stream("market_orders"), customers, raw_payments, job
    ).result()


def stream_bad_review_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    state_partitions: int = 0,
    trained_before: str = "2018-06-01",
    max_train_rows: int = 0,
) -> DataFrame:
    """Score new deliveries with a random forest trained once on historical purchases.

    The stream does not start until the training data contains both good and bad reviews, so no
    order is consumed without being scored.
    """
    raw = RawTables(spark, data_dir)
    job = _create_job_folder(
        raw, "bad_review_scoring", output_dir, interval, state_partitions
    )
    tables = CleanTables(raw)
    is_before_cutoff = col(PURCHASED_AT) < timestamp_literal(trained_before)
    forest = Forest.load(spark, job.path("forest"))
    if forest is None:
        train_df = features.labelled_orders(
            tables.facts(*features.FACT_INPUTS).filter(is_before_cutoff)
        )
        with scratch_scope(spark):
            forest = risk.train_and_save(
                materialize(train_df), job.path("forest"), max_train_rows
            )
    if forest is None:
        return create_report_df(spark, [], risk.RISK_SCHEMA)
    new_orders = clean_orders(raw.stream("market_orders")).filter(~is_before_cutoff)
    static_tables = tables.inputs("customers", "items", "payments")
    return orders.score_deliveries(new_orders, forest, job, **static_tables).result()


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Maintain monthly revenue from the deduplicated payment stream."""
    raw = RawTables(spark, data_dir)
    job = _create_job_folder(
        raw, "monthly_revenue", output_dir, interval, state_partitions
    )
    payment_stream = raw.stream("order_payments")
    cleaned_orders = CleanTables(raw).orders
    return payments.track_monthly_revenue(payment_stream, cleaned_orders, job).result()


def stream_latest_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Maintain each order's latest review as reviews and resubmissions arrive."""
    raw = RawTables(spark, data_dir)
    job = _create_job_folder(
        raw, "latest_reviews", output_dir, interval, state_partitions
    )
    return reviews.track_latest_reviews(raw.stream("order_reviews"), job).result()


def stream_daily_review_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Track review scores over a seven-day window that slides daily."""
    raw = RawTables(spark, data_dir)
    job = _create_job_folder(
        raw, "daily_review_scores", output_dir, interval, state_partitions
    )
    return reviews.track_review_scores(raw.stream("order_reviews"), job).result()


def stream_late_order_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Report bad reviews of late orders, and whether each was created before delivery."""
    raw = RawTables(spark, data_dir)
    job = _create_job_folder(
        raw, "late_order_reviews", output_dir, interval, state_partitions
    )
    order_stream = raw.stream("market_orders")
    review_stream = raw.stream("order_reviews")
    return reviews.match_late_order_reviews(order_stream, review_stream, job).result()
