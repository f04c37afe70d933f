"""Customer retention and repeat purchase metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    make_dt_interval,
    struct,
)

from orderloom.customers import rfm
from orderloom.functions.numbers import percentage
from orderloom.functions.times import SECONDS_PER_DAY, month_index, seconds_between
from orderloom.operators.ordering import with_lag, with_running_totals
from orderloom.operators.picks import mode_per_key, last_per_key
from orderloom.operators.quantiles import describe
from orderloom.sources.scratch import materialize, stores_only_its_result
from orderloom.warehouse.terms import (
    DELIVERED_AT,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    filter_delivered,
    delivery_status,
)

FOLLOW_UP_DAYS = 180
TARGET_SEGMENTS = ("Champions", "Loyal Customers")


def _filter_valid_purchases(facts: DataFrame) -> DataFrame:
    return filter_delivered(facts).filter(
        col(CUSTOMER_UNIQUE_ID).isNotNull() & col(PURCHASED_AT).isNotNull()
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    month = col("order_year_month")
    # Both windows run after an aggregation, so each window partition has one row per month.
    first_month = F.min(month).over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    months_since = month_index(month) - month_index(col("cohort_month"))
    return (
        _filter_valid_purchases(facts)
        .groupBy(CUSTOMER_UNIQUE_ID, month)
        .count()
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), F.sum("count").alias("num_orders"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention_pct", percentage("active_customers", "cohort_size"))
    )


@stores_only_its_result
def repeat_rate_by_first_order(
    facts: DataFrame, follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Compute the repeat purchase rate by first-order delivery status and review score.

    Only purchases within ``follow_up_days`` after that order's delivery count, as earlier ones
    cannot be influenced by it. Customers with an incomplete follow-up window are excluded.
    """
    purchases_df = materialize(
        _filter_valid_purchases(facts).select(
            CUSTOMER_UNIQUE_ID,
            PURCHASED_AT,
            "order_id",
            DELIVERED_AT,
            "is_late",
            "review_score",
        )
    )
    follow_up_end = col("arrived") + make_dt_interval(lit(follow_up_days))
    eligible_df = (
        purchases_df.groupBy(CUSTOMER_UNIQUE_ID)
        .agg(F.min(struct(*purchases_df.columns[1:])).alias("first"))
        .withColumn("arrived", col("first")[DELIVERED_AT])
        .filter(col("arrived") >= col("first")[PURCHASED_AT])
        .filter(follow_up_end <= purchases_df.agg(F.max(PURCHASED_AT)).scalar())
    )
    is_repeat = (col(PURCHASED_AT) > col("arrived")) & (
        col(PURCHASED_AT) <= follow_up_end
    )
    # The rebalance hints let Spark split partitions with skewed customer keys in this join.
    return (
        purchases_df.select(CUSTOMER_UNIQUE_ID, PURCHASED_AT)
        .join(eligible_df.hint("rebalance"), CUSTOMER_UNIQUE_ID)
        .hint("rebalance")
        .groupBy(
            CUSTOMER_UNIQUE_ID,
            delivery_status(col("first.is_late")),
            "first.review_score",
        )
        .agg(bool_or(is_repeat).alias("came_back"))
        .groupBy("delivery_status", "review_score")
        .agg(
            count("*").alias("num_customers"), count_if("came_back").alias("num_repeat")
        )
        .withColumn("repeat_pct", percentage("num_repeat", "num_customers"))
    )


def build_target_list(
    facts: DataFrame, segments: Sequence[str] = TARGET_SEGMENTS
) -> DataFrame:
    """Rank customers in ``segments`` by RFM score and spend, adding latest order and top category.

    ``cumulative_revenue_pct`` is the running spend total as a percentage of all customers' spend.
    ``facts`` is scanned several times, so pass a materialized DataFrame.
    """
    customers = rfm.with_segments(
        rfm.compute_customer_values(facts).select(CUSTOMER_UNIQUE_ID, *rfm.MEASURES)
    )
    rename_map = {
        name: f"last_{name}" for name in ("order_id", "is_late", "review_score")
    }
    orders_df = _filter_valid_purchases(facts).select(
        CUSTOMER_UNIQUE_ID, PURCHASED_AT, "customer_state", *rename_map
    )
    latest_orders_df = last_per_key(
        orders_df, [CUSTOMER_UNIQUE_ID], [PURCHASED_AT, "order_id"]
    ).withColumnsRenamed(rename_map)
    targets_df = customers.filter(col("segment").isin(*segments)).withColumn(
        "listed", lit(1)
    )
    priority_order = [desc("rfm_score"), desc("monetary"), CUSTOMER_UNIQUE_ID]
    total_spend = customers.agg(F.sum("monetary")).scalar()
    return (
        with_running_totals(targets_df, [], priority_order, ["listed", "monetary"])
        .join(latest_orders_df, CUSTOMER_UNIQUE_ID)
        .join(
            mode_per_key(
                filter_delivered(facts), [CUSTOMER_UNIQUE_ID], "main_category"
            ),
            CUSTOMER_UNIQUE_ID,
        )
        .select(
            CUSTOMER_UNIQUE_ID,
            col("running_listed").alias("priority"),
            "segment",
            "rfm_score",
            "monetary",
            percentage("running_monetary", total_spend).alias("cumulative_revenue_pct"),
            "last_order_id",
            "customer_state",
            "last_is_late",
            "last_review_score",
            col("main_category").alias("top_category"),
        )
    )


@stores_only_its_result
def repeat_purchase_gaps(facts: DataFrame, last_number: int = 5) -> DataFrame:
    """Compute the mean and median days since a customer's previous order, by order number.

    Order numbers are capped at ``last_number``, so that bucket includes all later orders.
    """
    purchases_df = _filter_valid_purchases(facts).select(
        CUSTOMER_UNIQUE_ID, PURCHASED_AT, "order_id"
    )
    gap_days = seconds_between(col("previous"), col(PURCHASED_AT)) / SECONDS_PER_DAY
    gaps_df = materialize(
        with_lag(
            purchases_df, CUSTOMER_UNIQUE_ID, [PURCHASED_AT, "order_id"], last_number
        )
        .filter(col("number") > 1)
        .select(
            CUSTOMER_UNIQUE_ID,
            col("number").alias("order_number"),
            gap_days.alias("days"),
        )
    )
    counts_df = gaps_df.groupBy("order_number").agg(
        count("*").alias("num_orders"),
        count_distinct(CUSTOMER_UNIQUE_ID).alias("num_customers"),
    )
    gap_stats_df = describe(
        gaps_df, ["days"], {"median_gap_days": 0.5}, by=["order_number"]
    ).select("order_number", col("mean").alias("avg_gap_days"), "median_gap_days")
    return counts_df.join(gap_stats_df, "order_number")
