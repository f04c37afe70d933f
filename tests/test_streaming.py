"""Test that stream results are independent of arrival order, batch size, restarts and replays."""

import os
import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.models import features
from orderloom.models.classifiers import Forest
from orderloom.models.risk import order_risks
from orderloom.session import SHUFFLE_PARTITIONS
from orderloom.sources.raw import RawTables
from orderloom.streaming import queries, reviews
from orderloom.streaming.runtime import STATE_DEFAULTS, JobFolder, deduplicate_stream
from orderloom.warehouse.tables import read_facts
from tests import marketplaces
from tests.support import (
    assert_matches_reference,
    assert_rows_equal,
    settings,
    submit_concurrently,
)

STREAMED_TABLES = {
    "stream_late_delivery_flags": ["order_updates"],
    "stream_status_funnel": ["order_updates"],
    "stream_customer_totals": ["market_orders"],
    "stream_monthly_revenue": ["order_payments"],
    "stream_latest_reviews": ["order_reviews"],
    "stream_daily_review_scores": ["order_reviews"],
    "stream_late_order_reviews": ["market_orders", "order_reviews"],
}


@pytest.fixture(scope="module", autouse=True)
def two_state_partitions(spark):
    """Use only two partitions, since each one reopens its state stores on every restart."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class StreamSourceSimulator:
    """Write the edge-case dataset, delivering streamed tables in batches of out-of-order rows."""

    DELIVERIES = 3

    def __init__(self, folder: Path, streamed_tables: list[str]):
        self.folder, self._waiting = str(folder), {}
        for name, rows in marketplaces.generate_edge_case_tables().items():
            if name in streamed_tables:
                self._waiting[name] = random.Random(name).sample(rows, len(rows))
            else:
                marketplaces.write_table(folder / f"{name}.parquet", name, rows)

    def deliver(self, batch_index: int) -> None:
        for name, rows in self._waiting.items():
            path = Path(self.folder, f"{name}.parquet", f"{batch_index}.parquet")
            marketplaces.write_table(path, name, rows[batch_index :: self.DELIVERIES])


def _delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    (commits_dir,) = output_dir.glob("streams/*/checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Build each job's final table with one run per input batch; the last run replays a batch."""
    base_dir = tmp_path_factory.mktemp("streams")

    def run_with_restarts(name: str):
        source = StreamSourceSimulator(base_dir / name, STREAMED_TABLES[name])
        output_dir = base_dir / name / "out"
        for batch_index in range(StreamSourceSimulator.DELIVERIES):
            source.deliver(batch_index)
            if batch_index == StreamSourceSimulator.DELIVERIES - 1:
                _delete_last_commit(output_dir)
            result_df = getattr(queries, name)(spark, source.folder, str(output_dir))
        return result_df

    return submit_concurrently(
        {name: partial(run_with_restarts, name) for name in STREAMED_TABLES}
    )


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    source = StreamSourceSimulator(tmp_path / "in", ["order_reviews"])
    output_dir = str(tmp_path / "out")
    source.deliver(0)
    source.deliver(1)
    queries.stream_latest_reviews(spark, source.folder, output_dir)
    source.deliver(2)
    os.utime(tmp_path / "in/order_reviews.parquet/2.parquet", (1e9, 1e9))
    result_df = queries.stream_latest_reviews(spark, source.folder, output_dir)
    assert_matches_reference(result_df, "stream_latest_reviews", source.folder)


def test_small_input_defaults_to_one_state_partition_per_core(spark, awkward, tmp_path):
    with settings(spark, {SHUFFLE_PARTITIONS: "2"}):
        spark.conf.unset(SHUFFLE_PARTITIONS)
        queries.stream_late_delivery_flags(spark, awkward, str(tmp_path))
        assert spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    state_changelogs = list(tmp_path.glob("streams/*/checkpoint/state/0/*/1.changelog"))
    assert len(state_changelogs) == spark.sparkContext.defaultParallelism


def test_state_partitioning_uses_source_size_or_explicit_override(
    spark, awkward, tmp_path, monkeypatch
):
    started_jobs, original_start = [], JobFolder.start
    monkeypatch.setattr(
        JobFolder,
        "start",
        lambda *args: started_jobs.append(args[0]) or original_start(*args),
    )
    queries.stream_late_delivery_flags(
        spark, awkward, str(tmp_path), state_partitions=3
    )
    assert (
        started_jobs[0].input_bytes
        == Path(awkward, "order_updates.parquet").stat().st_size
    )
    assert len(list(tmp_path.glob("streams/*/checkpoint/state/0/*/1.changelog"))) == 3
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "2"


def test_long_running_stream_requires_output_dir(spark, awkward):
    with pytest.raises(ValueError, match="needs an output_dir"):
        queries.stream_latest_reviews(spark, awkward, interval="1 minute")


def test_missing_column_fails_stream_until_file_is_fixed(spark, tmp_path):
    source = StreamSourceSimulator(tmp_path / "in", ["order_payments"])
    output_dir = tmp_path / "out"
    for batch_index in range(StreamSourceSimulator.DELIVERIES):
        source.deliver(batch_index)
    invalid_file = tmp_path / "in/order_payments.parquet/1.parquet"
    pq.write_table(
        pq.read_table(invalid_file).drop_columns("payment_value"), invalid_file
    )
    with pytest.raises(
        StreamingQueryException, match="no column payment_value in .*/1.parquet"
    ):
        queries.stream_monthly_revenue(spark, source.folder, str(output_dir))
    assert not list(output_dir.glob("streams/*/checkpoint/commits/*"))
    source.deliver(1)
    result_df = queries.stream_monthly_revenue(spark, source.folder, str(output_dir))
    assert_matches_reference(result_df, "stream_monthly_revenue", source.folder)


def test_deduplication_aggregates_before_shuffle_without_python_udf(
    spark, awkward, capsys
):
    deduplicate_stream(
        RawTables(spark, awkward).stream("order_reviews"), reviews.REVIEW_KEY
    ).explain()
    post_shuffle_plan, _, pre_shuffle_plan = capsys.readouterr().out.partition(
        "Exchange"
    )
    assert (
        "partial_max" in pre_shuffle_plan
        and "Arrow" not in post_shuffle_plan + pre_shuffle_plan
    )


def test_running_stream_processes_new_files(spark, tmp_path):
    source = StreamSourceSimulator(tmp_path / "in", ["order_reviews"])
    source.deliver(0)
    stream_df = RawTables(spark, source.folder).stream(
        "order_reviews", files_per_batch=1
    )
    job = reviews.track_latest_reviews(
        stream_df, JobFolder(spark, str(tmp_path / "out"), "1 second")
    )
    try:
        for batch_index in (1, 2):
            job.query.processAllAvailable()
            source.deliver(batch_index)
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert_matches_reference(job.read(), "stream_latest_reviews", source.folder)
    assert all(spark.conf.get(name, None) is None for name in STATE_DEFAULTS)


def test_streaming_scores_match_batch_scores_from_saved_forest(spark, tmp_path):
    source = StreamSourceSimulator(tmp_path / "in", ["market_orders"])
    output_dir = tmp_path / "out"
    source.deliver(0)
    source.deliver(1)
    queries.stream_bad_review_scoring(spark, source.folder, str(output_dir))
    _delete_last_commit(output_dir)
    source.deliver(2)
    streaming_scores_df = queries.stream_bad_review_scoring(
        spark, source.folder, str(output_dir)
    )

    forest = Forest.load(spark, str(output_dir / "streams/bad_review_scoring/forest"))
    facts_df = read_facts(spark, source.folder, *features.FACT_INPUTS)
    batch_scores = order_risks(
        facts_df.filter("order_purchase_timestamp >= '2018-06-01'"), forest
    ).collect()
    assert batch_scores
    assert_rows_equal(streaming_scores_df, batch_scores)
