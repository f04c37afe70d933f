"""Recency, frequency and monetary value (RFM) scoring and customer segmentation.

Only customers with at least one delivered order that has a purchase timestamp are included.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    when,
    zeroifnull,
)

from orderloom.functions.numbers import (
    integer_quotient,
    percentage,
    safe_divide,
    rounded_percentage,
    sum_or_zero,
)
from orderloom.functions.times import timestamp_literal, whole_days_between
from orderloom.operators.ordering import with_row_number
from orderloom.operators.quantiles import SKETCH_ACCURACY, describe
from orderloom.operators.summaries import global_aggregate, create_report_df
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize, stores_only_its_result
from orderloom.warehouse.terms import CUSTOMER_UNIQUE_ID, PURCHASED_AT, filter_delivered

FACT_INPUTS = ("customers", "payments")
MEASURES = ("recency_days", "frequency", "monetary")
SCORED_BY_VALUE = ("recency_days", "monetary")
QUINTILES = {"p20": 0.2, "p40": 0.4, "p60": 0.6, "p80": 0.8}
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
DAYS_PER_MONTH = 30
NOT_YET_A_CUSTOMER = "Not yet a customer"


def aggregate_purchases(facts: DataFrame) -> DataFrame:
    """Aggregate delivered orders per customer: first and last purchase, order count and spend."""
    return (
        filter_delivered(facts)
        .filter(col(CUSTOMER_UNIQUE_ID).isNotNull())
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.min(PURCHASED_AT).alias("first_purchase"),
            F.max(PURCHASED_AT).alias("last_purchase"),
            count("*").alias("frequency"),
            sum_or_zero("payment_value").alias("monetary"),
        )
    )


def get_snapshot_time(orders_df: DataFrame) -> DataFrame:
    """Return the reference time for recency: one day after the latest delivered purchase."""
    return filter_delivered(orders_df).agg(
        (F.max(PURCHASED_AT) + expr("INTERVAL 1 DAY")).alias("snapshot_date")
    )


def compute_customer_values(facts: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Compute RFM values and annualized spend per customer, with a minimum lifespan of one month.

    Recency is relative to ``as_of``, which defaults to the snapshot time of ``facts``.
    """
    if as_of is None:
        as_of = get_snapshot_time(facts).scalar()
    first_purchase = col("first_purchase")
    last_purchase = col("last_purchase")
    lifespan = greatest(
        whole_days_between(first_purchase, last_purchase) / DAYS_PER_MONTH, lit(1.0)
    )
    return (
        aggregate_purchases(facts)
        .filter(last_purchase.isNotNull())
        .select(
            CUSTOMER_UNIQUE_ID,
            whole_days_between(last_purchase, as_of).alias("recency_days"),
            "frequency",
            "monetary",
            lifespan.alias("lifespan_months"),
            (safe_divide("monetary", lifespan) * 12).alias("clv_annualized"),
        )
    )


def _quintile_scores(cutoffs: dict[str, list[float]]) -> dict[str, Column]:
    """Score values by the number of cutoffs strictly below them; 5 is most recent or top spend."""

    def count_cutoffs_below(measure: str) -> Column:
        value = col(measure).cast("double")
        return sum(
            ((value > cutoff).cast("int") for cutoff in cutoffs.get(measure) or ()),
            lit(0),
        )

    return {
        "r_score": 5 - count_cutoffs_below("recency_days"),
        "m_score": 1 + count_cutoffs_below("monetary"),
    }


def assign_segment() -> Column:
    """Map ``r_score`` and ``rfm_score`` to a segment using the first matching rule."""
    r_score = col("r_score")
    rfm_score = col("rfm_score")
    return (
        when(rfm_score >= 13, "Champions")
        .when(rfm_score >= 10, "Loyal Customers")
        .when(r_score >= 4, "Recent / New Customers")
        .when((r_score <= 2) & (rfm_score >= 8), "At Risk")
        .when(r_score <= 2, "Lost / Churned")
        .otherwise("Needs Attention")
    )


def with_segments(customers: DataFrame) -> DataFrame:
    """Add exact quintile scores from 1 to 5, their sum and the segment.

    Most customers order once, so frequency has no useful cutoffs. It is scored by rank instead,
    with customer ID as the tiebreaker.
    """
    ranked_df = with_row_number(customers, ["frequency", CUSTOMER_UNIQUE_ID], "_rank")
    # No value lies between an interpolated cutoff and the observed value just below it, so
    # skipping interpolation gives the same scores and avoids rounding error.
    quintiles = describe(
        ranked_df, SCORED_BY_VALUE, QUINTILES, interpolate=False
    ).collect()
    scores = _quintile_scores(
        {row.column: [row[name] for name in QUINTILES] for row in quintiles}
    )
    rank_range = max([row.n - 1 for row in quintiles] + [1])
    frequency_quintile = integer_quotient(
        5 * (col("_rank") - 1) + (rank_range - 1), lit(rank_range)
    )
    return (
        ranked_df.select(
            *customers.columns,
            scores["r_score"].alias("r_score"),
            greatest(frequency_quintile, lit(1)).cast("int").alias("f_score"),
            scores["m_score"].alias("m_score"),
        )
        .withColumn("rfm_score", col("r_score") + col("f_score") + col("m_score"))
        .withColumn("segment", assign_segment())
    )


def approx_scores(customers: DataFrame) -> DataFrame:
    """Score recency and spend using approximate quintiles, which avoids a global sort."""
    materialized_df = materialize(
        customers.select(CUSTOMER_UNIQUE_ID, *SCORED_BY_VALUE)
    )
    probabilities = list(QUINTILES.values())
    cutoff_exprs = [
        approx_percentile(
            col(name).cast("double"), probabilities, SKETCH_ACCURACY
        ).alias(name)
        for name in SCORED_BY_VALUE
    ]
    return materialized_df.withColumns(
        _quintile_scores(materialized_df.select(cutoff_exprs).first().asDict())
    )


@stores_only_its_result
def summary_statistics(customers: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per measure."""
    stats_df = describe(materialize(customers.select(*MEASURES)), MEASURES, QUARTILES)
    measures_df = create_report_df(
        customers.sparkSession, [(name,) for name in MEASURES], "column string"
    )
    # Safe to broadcast: there is only one row per measure.
    return measures_df.join(broadcast(stats_df), "column", "left").select(
        col("column").alias("measure"),
        zeroifnull("n").alias("n_customers"),
        *[col(name).alias(f"{name}_value") for name in ("mean", "std", "min")],
        *QUARTILES,
        col("max").alias("max_value"),
    )


@stores_only_its_result
def spend_concentration(customers: DataFrame, n_groups: int = 10) -> DataFrame:
    """Split customers into equal-sized groups by descending spend and compute revenue shares."""
    ranked_df = with_row_number(
        customers.select(CUSTOMER_UNIQUE_ID, "monetary"),
        [desc("monetary"), CUSTOMER_UNIQUE_ID],
        "_rank",
    )
    spend_group = 1 + integer_quotient(
        (col("_rank") - 1) * n_groups, lit(ranked_df.count())
    )
    total_revenue = global_aggregate(F.sum("revenue"))
    cumulative_revenue = F.sum("revenue").over(Window.orderBy("spend_group"))
    return (
        ranked_df.groupBy(spend_group.cast("int").alias("spend_group"))
        .agg(
            count("*").alias("n_customers"),
            F.min("monetary").alias("min_spend"),
            F.sum("monetary").alias("revenue"),
        )
        .withColumn("share_pct", percentage("revenue", total_revenue))
        .withColumn(
            "cumulative_share_pct", percentage(cumulative_revenue, total_revenue)
        )
    )


def segment_profile(segmented_df: DataFrame) -> DataFrame:
    """Compute each segment's size, customer share, mean spend and ratio to overall mean spend."""
    total_customers = global_aggregate(F.sum("n_customers"))
    mean_spend = safe_divide("spend", "n_customers")
    return (
        segmented_df.groupBy("segment")
        .agg(count("*").alias("n_customers"), F.sum("monetary").alias("spend"))
        .select(
            "segment",
            "n_customers",
            rounded_percentage("n_customers", total_customers, 1).alias("share_pct"),
            mean_spend.alias("avg_monetary"),
            safe_divide(
                mean_spend,
                safe_divide(global_aggregate(F.sum("spend")), total_customers),
            ).alias("spend_ratio"),
        )
    )


@stores_only_its_result
def segment_migration(facts: DataFrame, earlier_than: str) -> DataFrame:
    """Count customers by their segment as of ``earlier_than`` and their current segment."""

    def compute_segments(orders_df: DataFrame, output_col: str) -> DataFrame:
        return with_segments(
            compute_customer_values(orders_df).select(CUSTOMER_UNIQUE_ID, *MEASURES)
        ).select(CUSTOMER_UNIQUE_ID, col("segment").alias(output_col))

    earlier_orders_df = facts.filter(
        col(PURCHASED_AT) < timestamp_literal(earlier_than)
    )
    previous_df, current_df = run_concurrently(
        facts.sparkSession,
        [
            lambda: compute_segments(earlier_orders_df, "from_segment"),
            lambda: compute_segments(facts, "to_segment"),
        ],
    )
    from_segment_total = F.sum("n_customers").over(Window.partitionBy("from_segment"))
    return (
        current_df.join(previous_df, CUSTOMER_UNIQUE_ID, "left")
        .fillna({"from_segment": NOT_YET_A_CUSTOMER})
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("n_customers"))
        .withColumn("pct_of_from", percentage("n_customers", from_segment_total))
    )
