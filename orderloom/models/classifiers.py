"""Spark ML classifiers: logistic regression for interpretability, random forest for prediction."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rint

from orderloom.models.encoding import Encoding
from orderloom.models.features import (
    CLASSES,
    FEATURES,
    NUMERIC_FEATURES,
    SEED,
    TARGET,
    balanced_class_weight,
)
from orderloom.models.trees import Trees
from orderloom.operators.sampling import stratified_holdout
from orderloom.operators.summaries import create_report_df
from orderloom.session import run_concurrently, one_merge_per_core
from orderloom.sources import files
from orderloom.sources.scratch import materialize, create_scratch_folder

# Probability threshold above which an order is flagged, and hyperparameters for both models.
FLAG_THRESHOLD = 0.5
MAX_ITERATIONS = 1_000
N_TREES = 300
TREE_SETTINGS = {
    "maxDepth": 10,
    "minInstancesPerNode": 20,
    "featureSubsetStrategy": "sqrt",
    # Few orders are late; Spark's default of 32 bins would leave only two or three for them.
    "maxBins": 64,
    "cacheNodeIds": True,
    # Skip checkpointing: at depth 10 the lineage is short enough to recompute lost node IDs.
    "checkpointInterval": -1,
}

# Spark caches a bootstrap count and a node ID per row and tree. The trees are independent, so they
# are trained as equal-sized sub-forests, with just enough concurrency to keep the executors busy.
N_GROVES = 6
# With this many tasks per core, waiting for stragglers at the end of a pass costs very little.
BUSY_TASKS_PER_CORE = 8
# Each task builds statistics for every tree node, so a task with few rows is mostly overhead.
ROWS_PER_TASK = 50_000
MAX_TASKS = 20_000
# Adjacent rows in this sort order take the same paths through the trees, which improves CPU cache
# locality. The ID breaks ties, making the row order and thus the bootstrap samples deterministic.
TRAINING_ORDER = ("delay_vs_estimate_days", "delivery_days", "n_items", "order_id")
# Weights rounded to multiples of this sum exactly, regardless of task completion order.
WEIGHT_STEP = 2**-16


def is_flagged() -> Column:
    return col("probability") > FLAG_THRESHOLD


def _has_enough_input_files(df: DataFrame) -> bool:
    return len(df.inputFiles()) >= df.sparkSession.sparkContext.defaultParallelism


def get_task_count(n_rows: int) -> int:
    return min(math.ceil(n_rows / ROWS_PER_TASK), MAX_TASKS)


def max_concurrent_subforests(spark: SparkSession, n_tasks: int) -> int:
    """Return how many sub-forests to train at once. Each caches its own copy in executor memory."""
    n_cores = spark.sparkContext.defaultParallelism
    if n_tasks < n_cores:
        return N_GROVES
    return 2 if n_tasks < BUSY_TASKS_PER_CORE * n_cores else 1


@dataclass(frozen=True)
class TrainingSet:
    """Materialized labelled orders with their class counts and fitted feature encoding."""

    rows: DataFrame
    class_sizes: dict[int, int]
    encoding: Encoding

    @classmethod
    def of(cls, labelled_df: DataFrame, max_rows: int = 0) -> "TrainingSet | None":
        """Build a training set, or return None if a class is missing.

        The input is scanned several times, so materialize it first. All rows are used unless
        ``max_rows`` is set. Larger inputs are then downsampled to that size, rounded to the nearest
        row per class, using a stratified sample based on a hash of the order ID.
        """
        if max_rows and (n_rows := labelled_df.count()) > max_rows:
            fraction = Fraction(max_rows, n_rows)
            split_df, _ = stratified_holdout(
                labelled_df, "order_id", TARGET, fraction, SEED + 1
            )
            labelled_df = materialize(split_df.filter("held_out").drop("held_out"))
        encoding, class_sizes = run_concurrently(
            labelled_df.sparkSession,
            [
                lambda: Encoding.fit(labelled_df),
                lambda: dict(labelled_df.groupBy(TARGET).count().collect()),
            ],
        )
        return (
            cls(labelled_df, class_sizes, encoding)
            if len(class_sizes) == len(CLASSES)
            else None
        )

    @property
    def n_tasks(self) -> int:
        return get_task_count(sum(self.class_sizes.values()))

    @property
    def laid_out(self) -> DataFrame:
        """Target and feature columns, deterministically partitioned and sorted."""
        numeric_cols = {name: col(name).cast("double") for name in NUMERIC_FEATURES}
        partitioned_df = self.rows.withColumns(numeric_cols).repartition(
            self.n_tasks, "order_id"
        )
        return partitioned_df.sortWithinPartitions(*TRAINING_ORDER).select(
            TARGET, *FEATURES
        )

    def encoded(self, scaled: bool) -> DataFrame:
        """Return ``label``, ``weight`` and ``features``, partitioned and sorted as in ``laid_out``."""
        return self.encoding.with_features(self.laid_out, scaled).select(
            col(TARGET).alias("label"),
            balanced_class_weight(self.class_sizes).alias("weight"),
            "features",
        )


@dataclass(frozen=True)
class Classifier:
    """An ensemble of fitted models whose probabilities are averaged, with its feature encoding."""

    encoding: Encoding
    models: list[LogisticRegressionModel] | list[RandomForestClassificationModel]

    SCALED = True

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``probability``, the predicted probability of a bad review."""
        scored_df = self.encoding.with_features(orders, self.SCALED).withColumn(
            "_sum", lit(0.0)
        )
        for model in self.models:
            total = col("_sum") + vector_to_array(col("probability"))[1]
            scored_df = (
                model.transform(scored_df)
                .withColumn("_sum", total)
                .select(*scored_df.columns)
            )
        mean = col("_sum") / len(self.models)
        return scored_df.select(*orders.columns, mean.alias("probability"))


class Logistic(Classifier):
    """L2-regularized logistic regression: weighted log loss plus half the squared coefficient norm."""

    NAME = "Logistic Regression"
    WEIGHTS_SCHEMA = "feature string, coefficient double, odds_ratio double"

    @classmethod
    def fit(cls, training_set: TrainingSet) -> "Logistic":
        # Spark divides the loss by the total weight, which is the row count under balanced weights.
        reg_param = 1 / training_set.encoding.scaler.n_rows
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        # Persist to avoid re-encoding: Spark ML scans its input twice before caching it.
        train_df = training_set.encoded(cls.SCALED).persist(StorageLevel.DISK_ONLY)
        try:
            return cls(training_set.encoding, [estimator.fit(train_df)])
        finally:
            train_df.unpersist()

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return coefficients and odds ratios, per standard deviation or per one-hot indicator."""
        (model,) = self.models
        names = [*self.encoding.names, "intercept"]
        coefs = [*model.coefficients.toArray().tolist(), model.intercept]
        rows = [
            (name, coef, math.exp(coef))
            for name, coef in zip(names, coefs, strict=True)
        ]
        return create_report_df(spark, rows, self.WEIGHTS_SCHEMA)


@dataclass(frozen=True)
class Forest(Classifier):
    """A random forest that predicts the mean probability over all trees."""

    trees: Trees

    NAME = "Random Forest"
    IMPORTANCE_SCHEMA = "rank int, feature string, importance double"
    # Tree splits are scale-invariant, and scaling would add floating-point nondeterminism because
    # a mean depends on summation order.
    SCALED = False

    @classmethod
    def fit(cls, training_set: TrainingSet, seed: int = SEED) -> "Forest":
        """Fit a forest, deterministic for given rows and seed on any cluster or file layout."""
        rounded_weight = rint(col("weight") / WEIGHT_STEP) * WEIGHT_STEP
        train_df = (
            training_set.encoded(cls.SCALED)
            .withColumn("weight", rounded_weight)
            .persist()
        )

        def fit_subforest(subforest_seed: int) -> RandomForestClassificationModel:
            return RandomForestClassifier(
                numTrees=N_TREES // N_GROVES,
                weightCol="weight",
                seed=subforest_seed,
                **TREE_SETTINGS,
            ).fit(train_df)

        seeds = np.random.SeedSequence(seed).generate_state(N_GROVES).tolist()
        jobs = [partial(fit_subforest, subforest_seed) for subforest_seed in seeds]
        spark = train_df.sparkSession
        try:
            train_df.count()
            with one_merge_per_core(spark, training_set.n_tasks):
                subforests = run_concurrently(
                    spark, jobs, max_concurrent_subforests(spark, training_set.n_tasks)
                )
        finally:
            train_df.unpersist()
        # Spark ML only exposes tree nodes through the saved model files.
        paths = cls._save_groves(spark, subforests, create_scratch_folder(spark))
        return cls(
            training_set.encoding,
            subforests,
            Trees.read(spark, paths, training_set.encoding),
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``probability``, the predicted probability of a bad review.

        Tree traversal costs far more than a shuffle, so even small inputs are repartitioned.
        """
        if not _has_enough_input_files(orders):
            orders = orders.repartition(
                orders.sparkSession.sparkContext.defaultParallelism
            )
        probability = self.trees.probability(
            self.encoding, self.models[0].getMaxDepth()
        )
        return orders.select("*", probability.alias("probability"))

    def top_features(self, spark: SparkSession, size: int = 15) -> DataFrame:
        """Return the top ``size`` features by normalized Gini importance."""
        totals = sum(
            subforest.featureImportances.toArray() for subforest in self.models
        )
        importances = zip(
            self.encoding.names, (totals / (totals.sum() or 1)).tolist(), strict=True
        )
        top_importances = sorted(importances, key=lambda pair: (-pair[1], pair[0]))[
            :size
        ]
        rows = [(rank, *pair) for rank, pair in enumerate(top_importances, start=1)]
        return create_report_df(spark, rows, self.IMPORTANCE_SCHEMA)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the trees and encoding.

        The encoding file acts as a commit marker: it stays empty until all trees are written.
        """
        encoding_path, _ = self._paths(folder)
        files.write_text(spark, encoding_path, "")
        self._save_groves(spark, self.models, folder)
        files.write_text(spark, encoding_path, self.encoding.to_json())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forest | None":
        """Load a saved forest, or return None if it is missing or incomplete."""
        encoding_path, subforest_paths = cls._paths(folder)
        encoding_json = files.exists(spark, encoding_path) and files.read_text(
            spark, encoding_path
        )
        if not encoding_json:
            return None
        encoding = Encoding.from_json(encoding_json)
        load_jobs = [
            partial(RandomForestClassificationModel.load, path)
            for path in subforest_paths
        ]
        return cls(
            encoding,
            run_concurrently(spark, load_jobs),
            Trees.read(spark, subforest_paths, encoding),
        )

    @classmethod
    def _save_groves(
        cls,
        spark: SparkSession,
        groves: list[RandomForestClassificationModel],
        folder: str,
    ) -> list[str]:
        _, paths = cls._paths(folder)
        save_jobs = [
            partial(subforest.write().overwrite().save, path)
            for subforest, path in zip(groves, paths, strict=True)
        ]
        run_concurrently(spark, save_jobs)
        return paths

    @staticmethod
    def _paths(folder: str) -> tuple[str, list[str]]:
        subforest_paths = [
            files.join_path(folder, f"grove-{index}") for index in range(N_GROVES)
        ]
        return files.join_path(folder, "encoding.json"), subforest_paths


def score_orders(classifier: Classifier | None, orders: DataFrame) -> DataFrame:
    """Add ``probability`` to the orders. Return no rows if no classifier could be trained."""
    if classifier is None:
        return orders.limit(0).withColumn("probability", lit(None).cast("double"))
    return classifier.score(orders)
