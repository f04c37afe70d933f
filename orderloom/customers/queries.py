"""Customer analytics queries that run directly on a directory of raw exports."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.customers import retention, rfm
from orderloom.functions.numbers import cast_decimals_to_double
from orderloom.sources.outputs import Outputs
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.warehouse.tables import CleanTables, read_facts
from orderloom.warehouse.terms import CUSTOMER_UNIQUE_ID, PURCHASED_AT, filter_delivered


def _load_customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer values. The snapshot time uses only the orders table to avoid joins."""
    tables = CleanTables.at(spark, data_dir)
    return rfm.compute_customer_values(
        tables.facts(*rfm.FACT_INPUTS), rfm.get_snapshot_time(tables.orders).scalar()
    )


def _load_rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_customer_values(spark, data_dir).select(
        CUSTOMER_UNIQUE_ID, *rfm.MEASURES
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency, spend and estimated annual value for each customer."""
    return cast_decimals_to_double(_load_customer_values(spark, data_dir))


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exact quintile scores and RFM segment."""
    return rfm.with_segments(_load_rfm_measures(spark, data_dir)).drop(*rfm.MEASURES)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency and spend using approximate quintiles."""
    return cast_decimals_to_double(
        rfm.approx_scores(_load_rfm_measures(spark, data_dir))
    )


def rfm_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for recency, frequency and spend across all customers."""
    return rfm.summary_statistics(_load_rfm_measures(spark, data_dir))


def customer_spend_concentration(
    spark: SparkSession, data_dir: str, n_groups: int = 10
) -> DataFrame:
    """Compute revenue share by spend quantile (deciles by default), highest spenders first."""
    return cast_decimals_to_double(
        rfm.spend_concentration(_load_rfm_measures(spark, data_dir), n_groups)
    )


def rfm_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, customer share and mean spend of each segment."""
    return rfm.segment_profile(rfm.with_segments(_load_rfm_measures(spark, data_dir)))


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, earlier_than: str = "2018-04-01"
) -> DataFrame:
    """Count customer transitions between segments since a cutoff date."""
    orders_df = filter_delivered(read_facts(spark, data_dir, *rfm.FACT_INPUTS))
    materialized_df = materialize(
        orders_df.select(
            "order_status", CUSTOMER_UNIQUE_ID, PURCHASED_AT, "payment_value"
        )
    )
    return rfm.segment_migration(materialized_df, earlier_than)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    return retention.cohort_retention(read_facts(spark, data_dir, "customers"))


def repeat_rate_by_first_order(
    spark: SparkSession, data_dir: str, follow_up_days: int = retention.FOLLOW_UP_DAYS
) -> DataFrame:
    """Compute the repeat purchase rate by first-order delivery status and review score."""
    facts = read_facts(spark, data_dir, "customers", "reviews")
    return retention.repeat_rate_by_first_order(facts, follow_up_days)


def retention_target_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments: tuple[str, ...] = retention.TARGET_SEGMENTS,
) -> DataFrame:
    """Write and return the retention campaign target list, ranked by RFM score and spend."""
    columns = [
        "order_status",
        CUSTOMER_UNIQUE_ID,
        PURCHASED_AT,
        "customer_state",
        "payment_value",
        "is_late",
    ]
    facts = CleanTables.at(spark, data_dir).fact_table(
        [*columns, "review_score", "main_category"]
    )
    with scratch_scope(spark):
        targets_df = retention.build_target_list(
            materialize(filter_delivered(facts)), segments
        )
        return Outputs.at(spark, output_dir).write(
            "retention/targets", cast_decimals_to_double(targets_df)
        )


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median days between a customer's consecutive orders."""
    return retention.repeat_purchase_gaps(read_facts(spark, data_dir, "customers"))
