"""Tests that incrementally updated tables match a full rebuild."""

import shutil

import pytest

from orderloom import definitions
from orderloom.operators import joins
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.outputs import Outputs
from orderloom.sources.raw import RawTables
from orderloom.sources.schemas import ORDER_COLUMNS
from orderloom.warehouse.incremental import CurrentOrders, split_into_batches
from tests.support import (
    assert_matches_reference,
    assert_rows_equal,
    create_database,
    settings,
    stages_of,
)


def _copy_with_updates_applied(source_dir: str, target_dir) -> str:
    """Copy the raw tables to ``target_dir``, replacing each order with its latest version."""
    shutil.copytree(source_dir, target_dir, copy_function=shutil.copyfile)
    with create_database(source_dir) as connection:
        orders = connection.sql(definitions.statement("orders_upsert")).select(
            *ORDER_COLUMNS
        )
        orders.df().astype("string").to_parquet(target_dir / "market_orders.parquet")
    return str(target_dir)


def test_merge_handles_out_of_order_and_replayed_updates(spark, awkward, tmp_path):
    raw = RawTables(spark, awkward)
    outputs = Outputs(spark, str(tmp_path))
    updates_df = raw.table("order_updates")
    for day in (4, 2, 4, 3, 1):
        orders = CurrentOrders(outputs, raw.table("market_orders"))
        orders.merge(updates_df.filter(f"day(updated_at) = {day}"))
    assert_matches_reference(orders.read(), "orders_upsert", awkward)


def test_batches_cover_every_row_exactly_once(spark, awkward):
    updates_df = RawTables(spark, awkward).table("order_updates")
    batches = [
        batch_df.collect()
        for batch_df in split_into_batches(updates_df, "update_id", 3)
    ]
    assert all(batches)
    assert sorted(map(repr, sum(batches, []))) == sorted(
        map(repr, updates_df.collect())
    )


def test_bulk_load_and_small_upsert_avoid_full_table_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id long, v long", n_buckets=2)
    batch_df = spark.range(0, 20_000, 200).selectExpr("id", "1 AS v")
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), stages_of(spark) as stages:
        table.replace(spark.range(20_000).selectExpr("id", "0 AS v"), bulk=True)
        table.upsert(batch_df)
        assert_rows_equal(table.lookup(batch_df), batch_df.collect())
        assert_rows_equal(
            table.read(), [(key, int(key % 200 == 0)) for key in range(20_000)]
        )
    assert sum(stage.rows_shuffled for stage in stages) < 2_000


@pytest.mark.parametrize("address_bits", [1, joins.SIEVE_ADDRESS_BITS])
def test_bloom_joins_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, address_bits
):
    monkeypatch.setattr(joins, "SIEVE_ADDRESS_BITS", address_bits)
    df = spark.range(900).selectExpr("nullif(id % 800, 3) AS k", "id")
    keys_df = spark.range(0, 3_000, 3).selectExpr("nullif(id % 999, 3) AS k")
    assert_rows_equal(
        joins.bloom_semi_join(df, keys_df), df.join(keys_df, "k", "left_semi").collect()
    )
    assert_rows_equal(
        joins.bloom_anti_join(df, keys_df), df.join(keys_df, "k", "left_anti").collect()
    )
