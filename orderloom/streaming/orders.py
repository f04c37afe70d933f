"""Streaming jobs for orders and order updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from orderloom.customers.rfm import aggregate_purchases
from orderloom.functions.numbers import cast_decimals_to_double
from orderloom.models.classifiers import Forest
from orderloom.models.features import FEATURES
from orderloom.models.risk import RISK_SCHEMA, order_risks
from orderloom.operators.picks import last_per_key
from orderloom.reports.business import status_shares
from orderloom.session import run_concurrently
from orderloom.sources.keyed_table import create_table_like
from orderloom.sources.scratch import materialize
from orderloom.streaming.runtime import JobFolder, RunningJob
from orderloom.warehouse.cleaning import clean_orders
from orderloom.warehouse.incremental import UPDATE_RECENCY_KEYS
from orderloom.warehouse.lookups import FactLookups
from orderloom.warehouse.terms import CUSTOMER_UNIQUE_ID, PURCHASED_AT, filter_delivered

FLAGS_SCHEMA = (
    "order_id string, flagged_at timestamp_ntz, delay_vs_estimate_days int, "
    "customer_unique_id string, customer_state string"
)
FUNNEL_SCHEMA = "order_status string, num_orders bigint, pct_of_all_orders double"
CUSTOMER_TOTALS_SCHEMA = (
    "customer_unique_id string, first_purchase timestamp_ntz, last_purchase timestamp_ntz, "
    "frequency bigint, monetary decimal(38,2), is_repeat boolean"
)


def flag_late_deliveries(
    updates: DataFrame, customers: DataFrame, job: JobFolder
) -> RunningJob:
    """Maintain one flag per order that an update has marked as delivered late.

    The flag comes from the earliest such update, and later corrections do not remove it.
    """
    flag_struct = struct(
        col("updated_at").alias("flagged_at"), "delay_vs_estimate_days", "customer_id"
    )
    earliest_late_updates = (
        filter_delivered(clean_orders(updates))
        .filter("is_late")
        .groupBy("order_id")
        .agg(min_by(flag_struct, struct(*UPDATE_RECENCY_KEYS)).alias("flag"))
        .select("order_id", "flag.*")
    )
    flags_table = job.table("late_flags", "order_id", FLAGS_SCHEMA)
    customer_dim = customers.select("customer_id", CUSTOMER_UNIQUE_ID, "customer_state")
    lookups = FactLookups(job.path("lookups"), customer_dim)

    def upsert_flags(batch_df: DataFrame, _: int) -> None:
        flags_table.upsert(lookups.facts(batch_df))

    return job.start(
        job.each_batch(earliest_late_updates, upsert_flags, "update"), flags_table.read
    )


def track_status_funnel(
    updates: DataFrame, orders: DataFrame, job: JobFolder
) -> RunningJob:
    """Maintain the order status funnel, initialized from the ``orders`` snapshot.

    For each updated order, a micro-batch decrements the count of its stored status and increments
    that of its latest status. Version n + 1 of both tables is derived from version n, so replaying
    a batch is idempotent.
    """
    initial_statuses = orders.select("order_id", "order_status")
    status_table = create_table_like(
        initial_statuses, job.path("order_statuses"), "order_id"
    )
    funnel_table = job.report("status_funnel", "order_status", FUNNEL_SCHEMA)

    def to_count_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select("order_status", lit(sign).alias("num_orders"))

    def aggregate_funnel(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("order_status").agg(
            F.sum("num_orders").alias("num_orders")
        )
        return status_shares(totals.filter(col("num_orders") > 0))

    def apply_status_updates(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        counts = (
            funnel_table.read(before=version)
            .select("order_status", "num_orders")
            .union(to_count_deltas(status_table.lookup(batch_df, before=version), -1))
            .union(to_count_deltas(batch_df, 1))
        )
        run_concurrently(
            job.spark,
            [
                lambda: status_table.upsert(batch_df, version),
                lambda: funnel_table.replace(aggregate_funnel(counts), version),
            ],
        )

    if not funnel_table.exists():
        status_table.replace(initial_statuses, version=0)
        funnel_table.replace(
            aggregate_funnel(to_count_deltas(status_table.read(), 1)), version=0
        )
    latest_updates = last_per_key(
        updates.select("order_id", "order_status", *UPDATE_RECENCY_KEYS),
        ["order_id"],
        UPDATE_RECENCY_KEYS,
    )
    return job.start(
        job.each_batch(latest_updates, apply_status_updates, "update"),
        funnel_table.read,
    )


def track_customer_totals(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, job: JobFolder
) -> RunningJob:
    """Maintain each unique customer's first and last purchase dates, order count and spend.

    Customers never expire, so the output table serves as the state: each micro-batch merges its
    orders into version n of the affected customers and upserts the result as version n + 1.
    """
    totals_table = job.table(
        "customer_totals", CUSTOMER_UNIQUE_ID, CUSTOMER_TOTALS_SCHEMA
    )
    customer_dim = customers.select("customer_id", CUSTOMER_UNIQUE_ID)
    lookups = FactLookups(job.path("lookups"), customer_dim, payments=payments)

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        deltas = materialize(aggregate_purchases(lookups.facts(batch_df)))
        combined = (
            totals_table.lookup(deltas, before=batch_id)
            .drop("is_repeat")
            .unionByName(deltas)
        )
        merged = combined.groupBy(CUSTOMER_UNIQUE_ID).agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            F.sum("frequency").alias("frequency"),
            F.sum("monetary").alias("monetary"),
            (F.sum("frequency") > 1).alias("is_repeat"),
        )
        totals_table.upsert(merged, version=batch_id)

    purchases = filter_delivered(clean_orders(orders)).select(
        "order_id", "customer_id", "order_status", PURCHASED_AT
    )
    return job.start(
        job.each_batch(purchases, upsert_totals),
        lambda: cast_decimals_to_double(totals_table.read()),
    )


def score_deliveries(
    orders: DataFrame, forest: Forest, job: JobFolder, **static_tables: DataFrame
) -> RunningJob:
    """Score the bad-review risk of each delivered order in a stream of cleaned orders.

    ``static_tables`` holds the customers, items and payments used to build the features.
    """
    risk_table = job.table("order_risks", "order_id", RISK_SCHEMA)
    lookups = FactLookups(
        job.path("lookups"), **static_tables, columns=FEATURES, count_distinct=False
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        risk_table.upsert(
            order_risks(lookups.facts(batch_df), forest), version=batch_id
        )

    return job.start(
        job.each_batch(filter_delivered(orders), score_batch), risk_table.read
    )
