"""Train and evaluate the models directly from a folder of raw exports.

Queries that write output take an ``output_dir``, which defaults to a scratch folder. If the orders
lack either good or bad reviews, no classifier can be trained and the result is empty.

Models use all training rows by default. A positive ``max_train_rows`` caps them with a
deterministic stratified sample; every order is still scored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.numbers import cast_decimals_to_double
from orderloom.functions.times import timestamp_literal
from orderloom.models import features, promises, risk
from orderloom.models.classifiers import (
    Forest,
    Logistic,
    TrainingSet,
    is_flagged,
    score_orders,
)
from orderloom.models.encoding import Encoding
from orderloom.models.features import TARGET, Split
from orderloom.models.promises import PromiseModel
from orderloom.operators.summaries import create_report_df
from orderloom.sources.outputs import Outputs
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.warehouse.cleaning import get_median_coordinates
from orderloom.warehouse.tables import CleanTables, read_facts
from orderloom.warehouse.terms import DELIVERED_AT, PURCHASED_AT


def _load_labelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.labelled_orders(read_facts(spark, data_dir, *features.FACT_INPUTS))


def _scores(
    labelled_df: DataFrame, kind: type[Logistic] | type[Forest], max_rows: int
) -> DataFrame:
    split = Split.of(labelled_df)
    training_set = TrainingSet.of(split.train, max_rows)
    return score_orders(training_set and kind.fit(training_set), split.rows).select(
        "order_id",
        TARGET,
        "split",
        "probability",
        is_flagged().cast("int").alias("predicted"),
    )


def bad_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled orders with the nine features available at delivery time."""
    return cast_decimals_to_double(_load_labelled_orders(spark, data_dir))


def bad_review_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of labelled orders with good and bad reviews."""
    return features.class_balance(_load_labelled_orders(spark, data_dir))


def bad_review_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled order's stratified 80/20 split assignment and class weight."""
    return Split.of(
        _load_labelled_orders(spark, data_dir).select("order_id", TARGET)
    ).assignments()


def bad_review_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled order's feature vector, fitting the encoding on training rows only."""
    split = Split.of(_load_labelled_orders(spark, data_dir))
    vector = Encoding.fit(split.train).vector
    return split.rows.select("order_id", "split", vector.alias("features"))


def bad_review_logistic_scores(
    spark: SparkSession, data_dir: str, max_train_rows: int = 0
) -> DataFrame:
    """Predict each labelled order's bad review probability with the logistic regression."""
    return _scores(_load_labelled_orders(spark, data_dir), Logistic, max_train_rows)


def bad_review_forest_scores(
    spark: SparkSession, data_dir: str, max_train_rows: int = 0
) -> DataFrame:
    """Predict each labelled order's bad review probability with the random forest."""
    return _scores(_load_labelled_orders(spark, data_dir), Forest, max_train_rows)


def bad_review_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression coefficients and odds ratios, fitted on all labelled orders."""
    with scratch_scope(spark):
        training_set = TrainingSet.of(
            materialize(_load_labelled_orders(spark, data_dir))
        )
        if training_set is None:
            return create_report_df(spark, [], Logistic.WEIGHTS_SCHEMA)
        return Logistic.fit(training_set).weights(spark)


def bad_review_forest_importance(
    spark: SparkSession, data_dir: str, max_train_rows: int = 0
) -> DataFrame:
    """Return the top 15 features by random forest feature importance."""
    with scratch_scope(spark):
        training_set = TrainingSet.of(
            Split.of(_load_labelled_orders(spark, data_dir)).train, max_train_rows
        )
        if training_set is None:
            return create_report_df(spark, [], Forest.IMPORTANCE_SCHEMA)
        return Forest.fit(training_set).top_features(spark)


def unreviewed_order_triage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int = 0,
) -> DataFrame:
    """Rank delivered orders with no review score by descending risk, for customer service triage."""
    outputs = Outputs.at(spark, output_dir)
    scorable_df = features.scorable_orders(
        read_facts(spark, data_dir, *features.FACT_INPUTS)
    )
    with scratch_scope(spark):
        facts_df = materialize(
            scorable_df.select(
                "order_id", "order_status", "review_score", *features.FEATURES
            )
        )
        labelled_df = features.labelled_orders(facts_df)
        forest = risk.train_and_save(
            labelled_df, outputs.path("triage/forest"), max_train_rows
        )
        return outputs.write("triage/orders", risk.triage_list(facts_df, forest))


def delivery_promise_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_before: str = "2018-06-01",
) -> DataFrame:
    """Predict expected and promised delivery times for new orders, training on earlier deliveries."""
    tables = CleanTables.at(spark, data_dir)
    model_dir = Outputs.at(spark, output_dir).path("promises")
    source_dfs = (
        tables.facts("customers"),
        tables.items,
        tables.raw.table("products"),
        tables.sellers,
    )
    coordinates_df = get_median_coordinates(tables.raw.columnar("geolocation"))
    orders_df = materialize(promises.build_order_features(*source_dfs, coordinates_df))
    cutoff = timestamp_literal(trained_before)
    train_df = orders_df.filter(
        col("actual_days").isNotNull() & (col(DELIVERED_AT) < cutoff)
    )
    duration_cols = [*promises.QUANTILES, "actual_days"]
    if train_df.isEmpty():
        return train_df.select(
            "order_id", *[col("actual_days").alias(name) for name in duration_cols]
        )
    PromiseModel.fit(train_df).save(spark, model_dir)
    new_orders_df = orders_df.filter(col(PURCHASED_AT) >= cutoff)
    return (
        PromiseModel.load(spark, model_dir)
        .predict(new_orders_df)
        .select("order_id", *duration_cols)
    )
