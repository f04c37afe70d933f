"""Spark session setup and concurrent submission of independent Spark jobs."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Applied only when not already set by the cluster or spark-submit.
SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
RDD_SHUFFLE_PARTITIONS = "spark.default.parallelism"
# Rows take several times their Parquet size in a task's memory.
STORED_BYTES_PER_PARTITION = 64 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000
MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under spark-submit."""
    builder = (
        SparkSession.builder.appName("orderloom")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A refresh compiles far more plans than the default codegen cache size of 100.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=config or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def estimate_shuffle_partitions(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the shuffle partition count for a table of ``n_bytes``, at least one per core."""
    n_partitions = min(
        math.ceil(n_bytes / STORED_BYTES_PER_PARTITION), MAX_SHUFFLE_PARTITIONS
    )
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def configure_shuffle_partitions(spark: SparkSession, n_bytes: int) -> None:
    """Set the shuffle partition count from the largest table's size, unless already configured.

    Adaptive query execution coalesces small partitions, but does not raise a count that is too low.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, estimate_shuffle_partitions(spark, n_bytes))


@contextmanager
def one_merge_per_core(spark: SparkSession, n_tasks: int) -> Iterator[None]:
    """Temporarily limit Spark ML shuffles of ``n_tasks`` map tasks to one reduce task per core.

    By default there are as many reduce tasks as map tasks, so the shuffle block count grows
    quadratically with the input. Parallelism set by the cluster or spark-submit is left unchanged.
    """
    sc = spark.sparkContext
    # RDD shuffles ignore the session config, and ``getConf`` returns only a copy of the SparkConf.
    spark_conf = sc._jsc.sc().conf()
    n_cores = sc.defaultParallelism
    if n_tasks <= n_cores or spark_conf.contains(RDD_SHUFFLE_PARTITIONS):
        yield
        return
    spark_conf.set(RDD_SHUFFLE_PARTITIONS, str(n_cores))
    try:
        yield
    finally:
        spark_conf.remove(RDD_SHUFFLE_PARTITIONS)


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This keeps the cluster busy while a job's straggler tasks finish. The threads inherit the
    caller's context, job group and tags, so cancelling the caller also cancels their jobs.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
