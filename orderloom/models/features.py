"""Features, labels and the train/test split for the bad review models."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, when

from orderloom.functions.numbers import safe_divide
from orderloom.operators.sampling import stratified_holdout
from orderloom.operators.summaries import global_aggregate
from orderloom.warehouse.terms import filter_delivered, is_bad_review

FACT_INPUTS = ("customers", "items", "payments", "reviews")

# Features available at delivery time, in feature vector order.
NUMERIC_FEATURES = (
    "order_total_value",
    "freight_value",
    "n_items",
    "delivery_days",
    "delay_vs_estimate_days",
    "max_installments",
    "approval_hours",
)
CATEGORICAL_FEATURES = ("dominant_payment_type", "customer_state")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

TARGET = "target_bad_review"
CLASSES = (0, 1)
TEST_SHARE = Fraction(1, 5)
SEED = 42


def scorable_orders(facts_df: DataFrame) -> DataFrame:
    """Return the delivered orders that have all nine features."""
    return filter_delivered(facts_df).dropna(subset=list(FEATURES))


def labelled_orders(facts_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the scorable orders that have a review score, labelled 1 for a bad review."""
    return (
        scorable_orders(facts_df)
        .filter(col("review_score").isNotNull())
        .select(
            "order_id",
            is_bad_review().cast("int").alias(TARGET),
            *FEATURES,
            *extra_cols
        )
    )


def class_balance(labelled_df: DataFrame) -> DataFrame:
    """Return the count and share of good and bad reviews among the labelled orders."""
    counts_df = labelled_df.groupBy(TARGET).agg(count("*").alias("n_orders"))
    return counts_df.withColumn(
        "class_share", safe_divide("n_orders", global_aggregate(F.sum("n_orders")))
    )


def _lookup_by_class(values: dict[int, float]) -> Column:
    return array(*[lit(values.get(label)).cast("double") for label in CLASSES])[
        col(TARGET)
    ]


def balanced_class_weight(class_sizes: dict[int, int]) -> Column:
    """Return a sample weight that gives both classes equal total weight despite class imbalance."""
    total = sum(class_sizes.values())
    return _lookup_by_class(
        {label: total / (2 * size) for label, size in class_sizes.items()}
    )


@dataclass(frozen=True)
class Split:
    """Labelled orders with a ``split`` column, plus class counts for the train and test sets."""

    rows: DataFrame
    train_sizes: dict[int, int]
    test_sizes: dict[int, int]

    @classmethod
    def of(cls, labelled_df: DataFrame, seed: int = SEED) -> "Split":
        """Create a stratified 80/20 split, deterministic for the given orders and seed."""
        split_df, sizes = stratified_holdout(
            labelled_df, "order_id", TARGET, TEST_SHARE, seed
        )
        split_col = when(col("held_out"), "test").otherwise("train")
        return cls(
            split_df.withColumn("split", split_col).drop("held_out"),
            train_sizes={label: n_train for label, (n_train, _) in sizes.items()},
            test_sizes={label: n_test for label, (_, n_test) in sizes.items()},
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("split") == "test")

    @property
    def can_be_tested(self) -> bool:
        return all(self.test_sizes.get(label) for label in CLASSES)

    def assignments(self) -> DataFrame:
        """Return each order's split, its class's share of all rows and its training weight."""
        sizes = {
            label: size + self.test_sizes[label]
            for label, size in self.train_sizes.items()
        }
        shares = {label: size / sum(sizes.values()) for label, size in sizes.items()}
        return self.rows.select(
            "order_id",
            TARGET,
            "split",
            _lookup_by_class(shares).alias("class_share"),
            balanced_class_weight(self.train_sizes).alias("class_weight"),
        )
