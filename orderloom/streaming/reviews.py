"""Streaming jobs for reviews. Duplicate reviews are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
)

from orderloom.functions.numbers import percentage, safe_divide
from orderloom.functions.times import SECONDS_PER_DAY, seconds_between
from orderloom.streaming.runtime import JobFolder, RunningJob, deduplicate_stream
from orderloom.warehouse.cleaning import (
    clean_orders,
    parse_reviews,
    review_recency_keys,
)
from orderloom.warehouse.terms import DELIVERED_AT, filter_delivered, is_bad_review

REVIEW_KEY = ("order_id", "review_id")
CREATED_AT = "review_creation_date"
LATEST_REVIEWS_SCHEMA = (
    f"order_id string, review_id string, review_score int, {CREATED_AT} timestamp_ntz, "
    "has_comment boolean, n_reviews bigint"
)
WINDOWS_SCHEMA = (
    "window_start date, num_reviews bigint, avg_review_score double, bad_review_pct double, "
    "points bigint, num_bad bigint"
)


def _parse_scored_reviews(reviews: DataFrame) -> DataFrame:
    return (
        parse_reviews(reviews).select(*REVIEW_KEY, "review_score", CREATED_AT).dropna()
    )


def track_latest_reviews(reviews: DataFrame, job: JobFolder) -> RunningJob:
    """Maintain the latest review and the review count for each order.

    Each micro-batch derives version n of the affected orders from earlier versions, so replaying
    a batch is idempotent.
    """
    reviews_table = job.table("latest_reviews", "order_id", LATEST_REVIEWS_SCHEMA)
    review_cols = ["review_id", "review_score", CREATED_AT, "has_comment"]

    def upsert_reviews(batch_df: DataFrame, batch_id: int) -> None:
        existing = reviews_table.lookup(batch_df, before=batch_id)
        combined = existing.unionByName(batch_df.withColumn("n_reviews", lit(1)))
        merged = combined.groupBy("order_id").agg(
            max_by(struct(*review_cols), struct(*review_recency_keys())).alias(
                "review"
            ),
            F.sum("n_reviews").alias("n_reviews"),
        )
        reviews_table.upsert(
            merged.select("order_id", "review.*", "n_reviews"), version=batch_id
        )

    new_reviews = deduplicate_stream(
        parse_reviews(reviews).select("order_id", *review_cols), REVIEW_KEY
    )
    return job.start(
        job.each_batch(new_reviews, upsert_reviews, "update"), reviews_table.read
    )


def track_review_scores(
    reviews: DataFrame, job: JobFolder, window_days: int = 7
) -> RunningJob:
    """Maintain the mean score and bad-review rate for sliding windows starting each midnight."""
    scores_table = job.report("review_scores", "window_start", WINDOWS_SCHEMA)
    metrics = {
        "avg_review_score": safe_divide("points", "num_reviews"),
        "bad_review_pct": percentage("num_bad", "num_reviews"),
    }

    def update_windows(batch_df: DataFrame, batch_id: int) -> None:
        daily_totals = batch_df.groupBy(
            col(CREATED_AT).cast("date").alias("window_start")
        ).agg(
            count("*").alias("num_reviews"),
            F.sum("review_score").alias("points"),
            count_if(is_bad_review()).alias("num_bad"),
        )
        window_starts = array(
            *[date_sub("window_start", offset) for offset in range(window_days)]
        )
        window_totals = (
            daily_totals.withColumn("window_start", explode(window_starts))
            .union(scores_table.read(before=batch_id).select(daily_totals.columns))
            .groupBy("window_start")
            .agg(*[F.sum(name).alias(name) for name in daily_totals.columns[1:]])
        )
        scores_table.replace(window_totals.withColumns(metrics), version=batch_id)

    writer = job.each_batch(
        deduplicate_stream(_parse_scored_reviews(reviews), REVIEW_KEY),
        update_windows,
        "update",
    )
    return job.start(writer, lambda: scores_table.read().drop("points", "num_bad"))


def match_late_order_reviews(
    orders: DataFrame,
    reviews: DataFrame,
    job: JobFolder,
    within_days: int = 30,
    n_salts: int = 8,
) -> RunningJob:
    """Join late orders to bad reviews created within ``within_days`` days of delivery.

    Either side may arrive first. Only late orders and bad reviews enter the join state. To reduce
    skew, each order's reviews are salted across ``n_salts`` buckets; do not change this value when
    resuming from a checkpoint.
    """
    late_orders = (
        filter_delivered(clean_orders(orders))
        .filter("is_late")
        .select("order_id", DELIVERED_AT, "delay_vs_estimate_days")
        .withColumn("salt", explode(sequence(lit(0), lit(n_salts - 1))))
    )
    bad_reviews = (
        _parse_scored_reviews(reviews)
        .filter(is_bad_review())
        .dropDuplicates(list(REVIEW_KEY))
        .withColumn("salt", pmod(F.hash("review_id"), lit(n_salts)))
    )
    seconds_after_delivery = seconds_between(col(DELIVERED_AT), col(CREATED_AT))
    matches = (
        late_orders.join(bad_reviews, ["order_id", "salt"])
        .filter(F.abs(seconds_after_delivery) <= within_days * SECONDS_PER_DAY)
        .select(
            *REVIEW_KEY,
            "review_score",
            "delay_vs_estimate_days",
            (seconds_after_delivery < 0).alias("before_delivery"),
        )
    )
    path = job.path("late_order_reviews")
    writer = matches.writeStream.format("parquet").option("path", path)
    return job.start(
        writer, lambda: job.spark.read.schema(matches.schema).parquet(path)
    )
