"""Test models against exact optima, recomputed metrics and a delay baseline on the holdout set."""

import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, pmod

from orderloom.models import classifiers, queries, risk
from orderloom.models.classifiers import Forest, TrainingSet
from orderloom.models.encoding import Encoding
from orderloom.models.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    TARGET,
)
from orderloom.session import RDD_SHUFFLE_PARTITIONS, one_merge_per_core
from orderloom.sources.scratch import materialize
from orderloom.streaming.queries import stream_bad_review_scoring
from tests.brute_force import standardize
from tests.support import run_reference_query, settings, stages_of


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def _join_features(result_df, data_dir: str) -> pd.DataFrame:
    """Join a result to the order features, asserting exactly one row per labelled order."""
    result_pdf = result_df.toPandas()
    labelled_pdf = run_reference_query("bad_review_features", data_dir)
    joined_pdf = result_pdf.merge(labelled_pdf, validate="one_to_one")
    assert len(joined_pdf) == len(result_pdf) == len(labelled_pdf)
    return joined_pdf


def _encode_features(orders_pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> pd.DataFrame:
    z_scores = {
        name: standardize(orders_pdf[name], train_pdf[name])
        for name in NUMERIC_FEATURES
    }
    one_hot_columns = {
        f"{name}_{category}": (orders_pdf[name] == category).to_numpy(float)
        for name in CATEGORICAL_FEATURES
        for category in sorted(set(train_pdf[name]))
    }
    return pd.DataFrame(z_scores | one_hot_columns)


def _read_predictions(output_dir) -> dict[str, pd.DataFrame]:
    return dict(
        list(pd.read_parquet(output_dir / "models/test_predictions").groupby("model"))
    )


def _precision_recall_f1(
    actual: pd.Series, predicted: pd.Series
) -> tuple[float, float, float]:
    tp = (actual & predicted).sum()
    return (
        tp / predicted.sum(),
        tp / actual.sum(),
        2 * tp / (predicted.sum() + actual.sum()),
    )


def test_constant_features_and_unseen_categories_encode_as_zero(spark):
    constants = dict.fromkeys(NUMERIC_FEATURES, 0.1) | dict.fromkeys(
        CATEGORICAL_FEATURES, "seen"
    )
    train_df = spark.range(9).withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    encoding = Encoding.from_json(Encoding.fit(train_df).to_json())
    unseen_df = train_df.withColumn("customer_state", lit("unseen"))
    assert unseen_df.select(encoding.vector).first()[0] == [0.0] * 7 + [1.0, 0.0]


def test_high_cardinality_encoding_stays_sparse(spark):
    categorical_cols = {
        "dominant_payment_type": lit("credit"),
        "customer_state": lpad("id", 5, "0"),
    }
    train_df = spark.range(10_001).withColumns(
        dict.fromkeys(NUMERIC_FEATURES, col("id")) | categorical_cols
    )
    encoding = Encoding.fit(train_df)
    last_row_df = encoding.with_features(train_df.where("id = 10000"))
    sparse, dense = last_row_df.select("features", encoding.vector).first()
    assert sparse.indices.tolist() == [*range(8), 10_008]
    assert sparse.toArray().tolist() == dense


def test_forest_is_independent_of_parallelism_and_file_count(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(classifiers, "ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(classifiers, "N_TREES", 2 * classifiers.N_GROVES)
    labelled_df = materialize(queries.bad_review_features(spark, sample))

    def fit_and_score(n_cores: int, n_files: int) -> dict:
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": str(n_cores)}):
            training_set = TrainingSet.of(materialize(labelled_df.repartition(n_files)))
            assert training_set.n_tasks == 3
            scored_df = Forest.fit(training_set).score(labelled_df)
            return dict(scored_df.select("order_id", "probability").collect())

    assert fit_and_score(n_cores=2, n_files=1) == fit_and_score(n_cores=16, n_files=7)


def _make_synthetic_orders(spark, n_rows: int):
    """Generate orders whose label depends on one numeric feature and both categorical features."""
    numeric_cols = {
        name: pmod(F.hash("id", lit(name)), lit(40)) for name in NUMERIC_FEATURES
    }
    categorical_cols = {
        name: (F.hash("id", lit(name)) % 2).cast("string")
        for name in CATEGORICAL_FEATURES
    }
    is_bad = "n_items > 30 OR customer_state = '1' OR dominant_payment_type = '-1' OR id % 9 = 0"
    orders_df = spark.range(n_rows).withColumns(numeric_cols | categorical_cols)
    return orders_df.selectExpr(
        "string(id) AS order_id", f"int({is_bad}) AS {TARGET}", *FEATURES
    )


def test_logistic_fit_encodes_each_order_once(spark, monkeypatch):
    training_set = TrainingSet.of(materialize(_make_synthetic_orders(spark, 300)))
    n_encoded = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_encoded.add(len(batch))
            yield batch

    train_df = training_set.laid_out
    monkeypatch.setattr(
        TrainingSet, "laid_out", train_df.mapInArrow(count_rows, train_df.schema)
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    classifiers.Logistic.fit(training_set)
    assert n_encoded.value == 300
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_forest_fit_caps_reduce_tasks_without_changing_predictions(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(classifiers, "N_GROVES", 2)
    monkeypatch.setattr(classifiers, "N_TREES", 4)
    labelled_df = materialize(_make_synthetic_orders(spark, 800))
    training_set = TrainingSet.of(labelled_df)

    def fit_and_score(n_cores: int) -> tuple[list[int], list]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        with stages_of(spark) as stages:
            forest = Forest.fit(training_set)
        task_counts = [
            stage.n_tasks for stage in stages if stage.most_shuffled_to_a_task
        ]
        return task_counts, sorted(forest.score(labelled_df).collect())

    task_counts, predictions = fit_and_score(n_cores=2)
    # Only the shuffle that repartitions the training data scales with the row count.
    assert (
        training_set.n_tasks == 16 and task_counts.count(16) == 1 and 2 in task_counts
    )
    assert predictions == fit_and_score(n_cores=16)[1]


def test_reduce_task_cap_never_adds_partitions_and_restores_config(spark, monkeypatch):
    def get_shuffle_partitions() -> str | None:
        return spark.sparkContext.getConf().get(RDD_SHUFFLE_PARTITIONS)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    with one_merge_per_core(spark, 3):
        assert get_shuffle_partitions() is None
    with pytest.raises(InterruptedError), one_merge_per_core(spark, 9):
        monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
        with one_merge_per_core(spark, 9):
            assert get_shuffle_partitions() == "4"
        assert get_shuffle_partitions() == "4"
        raise InterruptedError
    assert get_shuffle_partitions() is None


def test_forest_importance_ranks_delivery_features_highest(spark, sample):
    ranking_pdf = (
        queries.bad_review_forest_importance(spark, sample)
        .toPandas()
        .sort_values("rank")
    )
    assert ranking_pdf["rank"].tolist() == list(range(1, 16))
    assert ranking_pdf.importance.is_monotonic_decreasing
    assert ranking_pdf.importance.min() >= 0 and ranking_pdf.importance.sum() <= 1
    assert set(ranking_pdf.feature[:2]) == {"delay_vs_estimate_days", "delivery_days"}


def test_delivery_promises_meet_coverage_and_beat_median_without_leakage(
    spark, sample, tmp_path
):
    promises_df = queries.delivery_promise_model(spark, sample)
    orders_pdf = run_reference_query("orders_clean", sample)
    promises_pdf = promises_df.toPandas()
    is_new = orders_pdf.order_purchase_timestamp >= "2018-06-01"
    assert sorted(promises_pdf.order_id) == sorted(orders_pdf.order_id[is_new])
    train_pdf = orders_pdf[
        (orders_pdf.order_status == "delivered") & orders_pdf.delivery_days.notna()
    ]
    train_pdf = train_pdf[train_pdf.order_delivered_customer_date < "2018-06-01"]
    median = (
        train_pdf.order_delivered_customer_date - train_pdf.order_purchase_timestamp
    ).median()
    eval_pdf = promises_pdf.dropna()
    assert 0.91 <= (eval_pdf.actual_days <= eval_pdf.promised_days).mean() <= 0.99
    baseline_mae = (eval_pdf.actual_days - median / pd.Timedelta(days=1)).abs().mean()
    assert (
        eval_pdf.actual_days - eval_pdf.expected_days
    ).abs().mean() <= 0.98 * baseline_mae

    masked_dir = shutil.copytree(
        sample, tmp_path / "blind", copy_function=shutil.copyfile
    )
    raw_pdf = pd.read_parquet(masked_dir / "market_orders.parquet")
    raw_pdf.loc[
        raw_pdf.order_id.isin(promises_pdf.order_id),
        ["order_status", *raw_pdf.columns[-4:]],
    ] = None
    raw_pdf.to_parquet(masked_dir / "market_orders.parquet")
    rerun_pdf = queries.delivery_promise_model(spark, str(masked_dir)).toPandas()
    day_cols = ["expected_days", "promised_days"]
    assert np.allclose(
        rerun_pdf.sort_values("order_id")[day_cols],
        promises_pdf.sort_values("order_id")[day_cols],
    )


def test_delivery_promises_handle_edge_cases_and_empty_input(spark, awkward, empty):
    rows = queries.delivery_promise_model(spark, awkward).collect()
    assert rows and all(
        0 <= row.expected_days <= row.promised_days < np.inf for row in rows
    )
    assert queries.delivery_promise_model(spark, empty).collect() == []


def test_triage_trains_and_scores_from_same_materialized_data(
    spark, awkward, monkeypatch
):
    training_files, scoring_files = [], []
    monkeypatch.setattr(
        TrainingSet, "of", lambda df, _: training_files.extend(df.inputFiles())
    )
    monkeypatch.setattr(
        risk,
        "triage_list",
        lambda facts_df, _: scoring_files.extend(facts_df.inputFiles()) or facts_df,
    )
    queries.unreviewed_order_triage(spark, awkward)
    assert training_files and sorted(training_files) == sorted(scoring_files)
    assert not any(awkward in file for file in training_files)
