"""Test the operators that replace global windows against their pandas equivalents."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc

from orderloom.operators import ordering
from orderloom.operators.picks import mode_per_key, last_per_key
from orderloom.operators.summaries import collect_report, create_report_df
from tests.support import assert_rows_equal, settings

N_ROWS = 3_000


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Disable AQE coalescing, which would merge the small test data into one partition."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(1)
    groups = rng.choice(
        np.array(["hot", None, "b", "rare"]), N_ROWS, p=[0.6, 0.2, 0.199, 0.001]
    )
    return pd.DataFrame(
        {"id": rng.permutation(N_ROWS), "g": groups, "x": rng.integers(-5, 90, N_ROWS)}
    )


@pytest.fixture(scope="module")
def frame(spark, table):
    return create_report_df(
        spark, table.values.tolist(), "id long, g string, x long"
    ).repartition(5)


def test_row_numbers_follow_sort_order_without_gaps(frame, table):
    expected = table.sort_values(["x", "id"], ascending=[False, True]).assign(
        n=range(1, N_ROWS + 1)
    )
    assert_rows_equal(
        ordering.with_row_number(frame, [desc("x"), "id"], "n"),
        expected.values.tolist(),
    )


def test_row_numbers_are_correct_after_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    flaky_df = spark.range(N_ROWS, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert_rows_equal(
        ordering.with_row_number(flaky_df, ["id"], "n"),
        [(i, i + 1) for i in range(N_ROWS)],
    )


@pytest.mark.parametrize("few_rows", [False, True])
def test_running_totals_accumulate_across_partitions(frame, table, few_rows):
    sorted_pdf = table.sort_values("id")
    amounts = sorted_pdf.groupby("g", dropna=False)["x"]
    expected = sorted_pdf.assign(
        running=amounts.cumsum(), total=amounts.transform("sum")
    )
    totals_df = ordering.with_running_totals(frame, ["g"], "id", ["x"], few_rows)
    assert_rows_equal(totals_df, expected.values.tolist())


def test_rank_handles_ties_and_null_group_keys(frame, table):
    expected_ranks = (
        table.groupby("g", dropna=False)["x"]
        .rank(method="min", ascending=False)
        .astype(int)
    )
    ranked_df = ordering.with_rank(frame, ["g"], "x", "id", "r")
    assert_rows_equal(ranked_df, table.assign(r=expected_ranks).values.tolist())


@pytest.mark.parametrize("block_size", [4, 7, 100_000])
def test_lag_crosses_block_boundaries(frame, table, block_size):
    expected, history_by_group = [], {}
    for row_id, group, x in table.sort_values(["x", "id"]).values.tolist():
        history = history_by_group.setdefault(group, [None])
        expected.append((row_id, group, x, min(len(history), 4), history[-1]))
        history.append(x)
    assert_rows_equal(
        ordering.with_lag(frame, "g", ["x", "id"], 4, block_size), expected
    )


def test_last_per_key_keeps_entire_row_including_nulls(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "unversioned"),
        ("b", None, "only"),
    ]
    latest_df = last_per_key(
        create_report_df(spark, rows, "k string, v int, note string"), ["k"], ["v"]
    )
    assert_rows_equal(latest_df, [("a", 2, None), ("b", None, "only")])


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    rows = [
        (1, "b"),
        (1, "a"),
        (1, None),
        (1, None),
        (2, None),
        (3, "a"),
        (3, "z"),
        (3, "z"),
    ]
    modes_df = mode_per_key(
        create_report_df(spark, rows, "k int, v string"), ["k"], "v"
    )
    assert_rows_equal(modes_df, [(1, "a"), (2, None), (3, "z")])


def test_oversized_report_raises_instead_of_truncating(spark):
    assert len(collect_report(spark.range(3), max_rows=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_report(spark.range(4), max_rows=3)
