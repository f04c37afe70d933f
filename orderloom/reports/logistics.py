"""Reports on delivery times and the accuracy of estimated delivery dates."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    posexplode,
    when,
)

from orderloom.functions.geo import great_circle_km
from orderloom.functions.numbers import percentage, safe_divide, sum_or_zero
from orderloom.functions.times import SECONDS_PER_DAY, hours_between, seconds_between
from orderloom.operators.ordering import with_running_totals
from orderloom.operators.quantiles import SKETCH_ACCURACY, describe
from orderloom.reports.sellers import with_order_details
from orderloom.sources.scratch import materialize, stores_only_its_result
from orderloom.warehouse.cleaning import ZIP_PREFIX
from orderloom.warehouse.terms import (
    APPROVED_AT,
    DELIVERED,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    filter_delivered,
    delivery_status,
)

OPEN_STATUSES = ("placed", "confirmed", "packing", "in_transit")
ORDER_STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED_AT),
}


def _days_since_purchase(timestamp_col: str) -> Column:
    return seconds_between(col(PURCHASED_AT), col(timestamp_col)) / SECONDS_PER_DAY


def approx_delivery_quantiles(facts: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 delivery times per customer state."""
    days = _days_since_purchase(DELIVERED_AT)
    percentiles = (50, 90, 99)
    estimates = approx_percentile(days, [p / 100 for p in percentiles], SKETCH_ACCURACY)
    return (
        filter_delivered(facts)
        .filter(days >= 0)
        .groupBy("customer_state")
        .agg(
            count("*").alias("num_orders"),
            *[
                estimates[index].alias(f"p{p}_days")
                for index, p in enumerate(percentiles)
            ],
        )
    )


def estimate_calibration(facts: DataFrame, on_time_rate: float = 0.95) -> DataFrame:
    """Compare estimated and actual delivery times per customer state.

    ``buffer_days`` is the minimum number of days to add to the estimates to reach the target
    ``on_time_rate``. It is negative where the estimates could be tightened.
    """
    n = col("orders")
    delay = col("delay_vs_estimate_days")
    by_delay = (
        filter_delivered(facts)
        .dropna(subset=["delivery_days", "delay_vs_estimate_days"])
        .groupBy("customer_state", delay)
        .agg(
            count("*").alias("orders"),
            F.sum(_days_since_purchase(ESTIMATED_DELIVERY_AT)).alias("promised_days"),
            F.sum(_days_since_purchase(DELIVERED_AT)).alias("actual_days"),
        )
    )
    meets_target = col("running_orders") >= col("total_orders") * lit(
        Decimal(str(on_time_rate))
    )
    return (
        with_running_totals(
            by_delay, ["customer_state"], delay, ["orders"], few_rows=True
        )
        .groupBy("customer_state")
        .agg(
            F.sum(n).alias("num_orders"),
            safe_divide(F.sum("promised_days"), F.sum(n)).alias("avg_promised_days"),
            safe_divide(F.sum("actual_days"), F.sum(n)).alias("avg_actual_days"),
            percentage(sum_or_zero(when(delay > 0, n)), F.sum(n)).alias("late_pct"),
            F.min(when(meets_target, delay)).alias("buffer_days"),
        )
    )


@stores_only_its_result
def stage_durations(facts: DataFrame) -> DataFrame:
    """Summarize the hours that late and on-time orders spend in approval, handling and transit."""
    hours = [
        when(col(start) <= col(end), hours_between(col(start), col(end))).alias(stage)
        for stage, (start, end) in ORDER_STAGES.items()
    ]
    durations = materialize(
        filter_delivered(facts).select(delivery_status(col("is_late")), *hours)
    )
    quantiles = {"median_hours": 0.5, "p90_hours": 0.9}
    return describe(
        durations, list(ORDER_STAGES), quantiles, by=["delivery_status"]
    ).select(
        "delivery_status",
        col("column").alias("stage"),
        col("n").alias("num_orders"),
        col("mean").alias("avg_hours"),
        *quantiles,
    )


def lane_performance(
    facts: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute delivery time, late rate and review score per lane (seller state to customer state).

    An order counts once for each lane it uses. Unknown sellers and customers have a null state.
    """
    origins = (
        items.join(sellers, "seller_id", "left")
        .select("order_id", "seller_state")
        .distinct()
    )
    return (
        origins.join(filter_delivered(facts), "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            count("*").alias("num_orders"),
            avg("delivery_days").alias("avg_delivery_days"),
            percentage(count_if("is_late"), count("*")).alias("late_pct"),
            avg("review_score").alias("avg_review_score"),
        )
    )


def shipping_distance_profile(
    facts: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    geocodes: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Compute mean freight and late rate of delivered items by seller-to-customer distance band.

    ``geocodes`` has ``lat`` and ``lng`` per postal prefix. Items with missing coordinates fall into
    the null band.
    """
    # Materialize once: it is joined twice, and its actual size determines whether it is broadcast.
    geocodes = materialize(geocodes.select(ZIP_PREFIX, "lat", "lng"))
    origins = geocodes.toDF("seller_zip_code_prefix", "from_lat", "from_lng")
    destinations = geocodes.toDF("customer_zip_code_prefix", "to_lat", "to_lng")
    orders = filter_delivered(facts).select(
        "order_id", "customer_zip_code_prefix", "is_late"
    )
    distance_km = great_circle_km(
        *map(col, ["from_lat", "from_lng", "to_lat", "to_lng"])
    )
    per_seller = items.groupBy("order_id", "seller_id").agg(
        count("*").alias("n_items"),
        F.sum("freight_value").alias("freight"),
        count("freight_value").alias("n_freight"),
    )
    shipments = (
        with_order_details(per_seller, orders, items)
        .join(sellers.join(origins, "seller_zip_code_prefix"), "seller_id", "left")
        .join(destinations, "customer_zip_code_prefix", "left")
        .withColumn("km", distance_km)
    )
    n_items = col("n_items")
    late_items = sum_or_zero(when(col("is_late"), n_items))
    band = (floor(col("km") / band_km) * band_km).cast("int")
    return shipments.groupBy(band.alias("band_km")).agg(
        F.sum(n_items).alias("num_items"),
        safe_divide(F.sum(n_items * col("km")), F.sum(n_items)).alias(
            "avg_distance_km"
        ),
        safe_divide(F.sum("freight"), F.sum("n_freight")).alias("avg_freight"),
        percentage(late_items, F.sum(n_items)).alias("late_pct"),
    )


def daily_backlog(
    facts: DataFrame, open_statuses: Sequence[str] = OPEN_STATUSES
) -> DataFrame:
    """Count opened, closed and newly overdue orders, and the backlog, per state and day.

    An order is open from purchase to delivery, or indefinitely if its status is in
    ``open_statuses``. It becomes overdue one day after its estimated delivery unless already
    closed. Each order emits at most three events, however long it stays open, and the backlog is
    their running total. Days without events are omitted.
    """
    status = col("order_status")
    opened = col(PURCHASED_AT)
    estimate = col(ESTIMATED_DELIVERY_AT)
    closed = when(status == DELIVERED, col(DELIVERED_AT))
    due = when(
        estimate.isNotNull(), greatest(estimate + expr("INTERVAL 1 DAY"), opened)
    )
    overdue = when(closed.isNull() | (closed >= due), due)
    events = posexplode(array(opened, closed, overdue).cast("array<date>"))
    is_open_event, is_close_event, is_overdue_event = (
        col("event") == i for i in range(3)
    )
    is_overdue_close = is_close_event & col("overdue").isNotNull()
    daily_changes = (
        facts.filter(opened.isNotNull())
        .filter(
            when(status == DELIVERED, closed >= opened).otherwise(
                status.isin(*open_statuses)
            )
        )
        .select(
            "customer_state", overdue.alias("overdue"), events.alias("event", "day")
        )
        .dropna(subset="day")
        .groupBy("customer_state", "day")
        .agg(
            count_if(is_open_event).alias("n_opened"),
            count_if(is_close_event).alias("n_closed"),
            count_if(is_overdue_event).alias("n_fell_overdue"),
            (count_if(is_open_event) - count_if(is_close_event)).alias("open"),
            (count_if(is_overdue_event) - count_if(is_overdue_close)).alias("overdue"),
        )
    )
    backlog = with_running_totals(
        daily_changes, ["customer_state"], "day", ["open", "overdue"], few_rows=True
    )
    return backlog.select(
        *daily_changes.columns[:-2],
        col("running_open").alias("n_open"),
        col("running_overdue").alias("n_overdue"),
    )
