"""Score unreviewed orders for bad review risk using the random forest."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from orderloom.models.classifiers import Forest, TrainingSet, is_flagged, score_orders
from orderloom.models.features import scorable_orders
from orderloom.operators.ordering import with_row_number
from orderloom.sources.scratch import materialize, scratch_scope

RISK_SCHEMA = (
    "order_id string, delay_vs_estimate_days int, probability double, flagged boolean"
)


def train_and_save(
    labelled_df: DataFrame, model_dir: str, max_rows: int = 0
) -> Forest | None:
    """Fit a forest on the given orders, save it and return the reloaded model.

    The input is scanned several times, so materialize it first. Return None without saving if
    either class is missing.
    """
    with scratch_scope(labelled_df.sparkSession):
        training_set = TrainingSet.of(labelled_df, max_rows)
        if training_set is None:
            return None
        Forest.fit(training_set).save(labelled_df.sparkSession, model_dir)
    return Forest.load(labelled_df.sparkSession, model_dir)


def order_risks(facts_df: DataFrame, forest: Forest | None) -> DataFrame:
    """Return the bad review probability for each scorable order."""
    return score_orders(forest, scorable_orders(facts_df)).select(
        "order_id",
        "delay_vs_estimate_days",
        "probability",
        is_flagged().alias("flagged"),
    )


def triage_list(facts_df: DataFrame, forest: Forest | None) -> DataFrame:
    """Assign a ``priority`` rank to orders with no review score, highest risk first."""
    # Materialize first, or the sort's sampling pass would score the orders a second time.
    risks_df = materialize(
        order_risks(facts_df.filter(col("review_score").isNull()), forest)
    )
    return with_row_number(risks_df, [desc("probability"), "order_id"], "priority")
