"""Test helpers for comparing Spark results with reference SQL queries and expected rows."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from orderloom import definitions
from orderloom.sources.schemas import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def create_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table_name)
    return connection


def run_reference_query(query_name: str, data_dir: str) -> pd.DataFrame:
    """Run a reference SQL query in DuckDB and return the result as a pandas DataFrame."""
    with create_database(data_dir) as connection:
        return connection.sql(definitions.statement(query_name)).df()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: Iterable, ordered: bool = False
) -> None:
    """Assert that the rows match, comparing doubles with a relative tolerance of 1e-9."""
    actual = [
        tuple(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    expected = [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_reference(
    result_df: DataFrame, query_name: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the columns, types and rows match the reference query run on the same tables."""
    with create_database(data_dir) as connection:
        expected = connection.sql(definitions.statement(query_name))
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        actual = zip(*(column.to_pylist() for column in result_df.toArrow().columns))
        assert_rows_equal(actual, expected.fetchall(), ordered)


def submit_concurrently(jobs: dict[str, Callable[[], object]]) -> dict[str, Future]:
    """Run slow jobs concurrently, since a single job leaves most cores idle on small data.

    A job's exception is raised only in the test that calls ``result()`` on its future.
    """
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stage(NamedTuple):
    rows_scanned: int
    most_shuffled_to_a_task: int
    rows_shuffled: int
    n_tasks: int


@contextmanager
def stages_of(spark: SparkSession) -> Iterator[list[Stage]]:
    """Yield a list that is populated on exit with metrics for each stage run inside the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = store.taskList(stage_id, 0, 10_000)
        task_metrics = [tasks.apply(n).taskMetrics().get() for n in range(tasks.size())]
        shuffle_reads_per_task = [
            metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics
        ]
        input_records = sum(
            metrics.inputMetrics().recordsRead() for metrics in task_metrics
        )
        shuffle_records_written = sum(
            metrics.shuffleWriteMetrics().recordsWritten() for metrics in task_metrics
        )
        stages.append(
            Stage(
                input_records,
                max(shuffle_reads_per_task, default=0),
                shuffle_records_written,
                len(task_metrics),
            )
        )
