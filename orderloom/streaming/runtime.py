"""Shared streaming utilities for output locations, query startup and deduplication."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from orderloom.session import SHUFFLE_PARTITIONS, estimate_shuffle_partitions
from orderloom.sources.files import join_path
from orderloom.sources.keyed_table import KeyedTable, estimate_bucket_count
from orderloom.sources.scratch import materialize, scratch_scope

# State never expires, so it must be stored on executor disk rather than on the JVM heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


@contextmanager
def _temporary_settings(
    spark: SparkSession, defaults: dict, chosen: dict
) -> Iterator[None]:
    """Temporarily apply the ``chosen`` config overrides, and ``defaults`` for unset keys.

    A streaming query copies the session config on startup, so it can be restored immediately.
    """
    with _SETTINGS_LOCK:
        original_conf = {key: spark.conf.get(key, None) for key in defaults | chosen}
        overrides = {
            key: value for key, value in defaults.items() if original_conf[key] is None
        } | chosen
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                if original_conf[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_conf[key])


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class JobFolder:
    """The directory holding a job's checkpoint and tables. Reusing it resumes the job.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped. Otherwise it
    processes the available data and terminates. The first run fixes the tables' bucket count
    (estimated from ``input_bytes``) and the number of state partitions: ``state_partitions`` if
    given, else the session's shuffle partitions if set, else an estimate from ``input_bytes``.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    input_bytes: int = 0
    state_partitions: int = 0

    def path(self, name: str) -> str:
        return join_path(self.folder, name)

    def table(self, name: str, key: str, schema: StructType | str) -> KeyedTable:
        """Return a bucketed table for output that grows with the stream."""
        return KeyedTable(
            self.spark,
            self.path(name),
            [key],
            schema,
            estimate_bucket_count(self.input_bytes),
        )

    def report(self, name: str, key: str, schema: StructType | str) -> KeyedTable:
        """Return a small aggregate table, e.g. with one row per status, day or month."""
        return KeyedTable(self.spark, self.path(name), [key], schema)

    def start(
        self, writer: DataStreamWriter, read_output: Callable[[], DataFrame]
    ) -> RunningJob:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.path("checkpoint")).trigger(
            **trigger
        )
        partition_defaults = {
            SHUFFLE_PARTITIONS: estimate_shuffle_partitions(
                self.spark, self.input_bytes
            )
        }
        overrides = (
            {SHUFFLE_PARTITIONS: self.state_partitions} if self.state_partitions else {}
        )
        with _temporary_settings(
            self.spark, STATE_DEFAULTS | partition_defaults, overrides
        ):
            return RunningJob(writer.start(), read_output)

    def each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> DataStreamWriter:
        """Return a writer that calls ``process_batch`` on each micro-batch.

        Each batch is materialized so the callback can read it repeatedly. Reading it through the
        job's session restores adaptive query execution (AQE) and its skew handling, which a
        stateful query disables in its own session.
        """

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(materialize(batch_df, self.spark), batch_id)

        return stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. Requires update mode.

    Rows with the same key must be exact duplicates. Unlike streaming ``dropDuplicates``, an
    aggregation combines them before the shuffle, so a heavily duplicated key does not overload one
    task. Each batch has its own timestamp, which is preserved on replay; a key is new as long as
    all its occurrences share one timestamp.
    """
    agg_exprs = [
        F.max(name).alias(name) for name in stream.columns if name not in key_cols
    ]
    return (
        stream.withColumn("_seen_at", current_timestamp())
        .groupBy(*key_cols)
        .agg(*agg_exprs, (F.min("_seen_at") == F.max("_seen_at")).alias("_is_new"))
        .filter("_is_new")
        .select(stream.columns)
    )
