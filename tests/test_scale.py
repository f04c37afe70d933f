"""Test query plans when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.catalog import QUERIES
from orderloom.models.features import FEATURES
from orderloom.operators import quantiles
from orderloom.operators.ordering import with_rank, with_row_number
from orderloom.operators.picks import mode_per_key
from orderloom.session import MAX_SHUFFLE_PARTITIONS, configure_shuffle_partitions
from orderloom.sources import files
from orderloom.sources.layouts import Layout
from orderloom.sources.outputs import Outputs
from orderloom.sources.raw import RawTables
from orderloom.sources.scratch import materialize
from orderloom.warehouse.lookups import FactLookups
from orderloom.warehouse.rollups import aggregate_items, get_main_categories
from orderloom.warehouse.tables import CleanTables
from tests.support import assert_rows_equal, settings, stages_of

N_ROWS = 60_000


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Scale Spark's size thresholds down to match the test data."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, thresholds):
        yield


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def _skewed_key_expr(alias: str) -> str:
    return f"if(id % 3 = 0, 0, id) AS {alias}"


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, plan):
    query_plan = plan(QUERIES["monthly_revenue"](spark, sample), "formatted")
    assert "EqualTo(order_status,delivered)" in query_plan
    assert sorted(re.findall("ReadSchema: struct<(.*)>", query_plan)) == [
        "order_id:string,order_status:string,order_purchase_timestamp:string",
        "order_id:string,payment_value:decimal(18,2)",
    ]


def test_fact_table_plan_has_no_broadcast_window_or_python_udf(spark, sample, plan):
    query_plan = plan(CleanTables.at(spark, sample).fact_table())
    assert not re.search(
        "Broadcast|Cartesian|Window|SinglePartition|Python", query_plan
    )


def test_row_number_read_plan_has_no_shuffle_window_or_json_parsing(spark, plan):
    query_plan = plan(with_row_number(spark.range(N_ROWS), ["id"], "n"))
    assert not re.search("Exchange|Window|json", query_plan, re.IGNORECASE)


def test_hot_product_key_triggers_skew_join(spark, plan):
    df = spark.range(N_ROWS, numPartitions=8)
    amount_exprs = ("1 AS price", "1 AS freight_value")
    items_df = df.selectExpr(
        "md5(string(id)) AS order_id", _skewed_key_expr("product_id"), *amount_exprs
    )
    products_df = df.selectExpr(
        "-id AS product_id", "'toys' AS product_category_name_english"
    )
    categories_df = get_main_categories(items_df, products_df)
    assert len(categories_df.collect()) == N_ROWS
    assert "skew=true" in plan(categories_df)


def test_fact_lookups_use_customer_skew_join_and_preaggregated_payments(
    spark, plan, tmp_path
):
    df = spark.range(N_ROWS, numPartitions=8)
    note_expr = "md5(string(id)) AS note"
    orders_df = materialize(
        df.selectExpr("id AS order_id", _skewed_key_expr("customer_id"), note_expr)
    )
    customers_df = materialize(
        df.selectExpr("id AS customer_id", "'AA' AS customer_state")
    )
    numeric_exprs = [
        f"hash(id) AS payment_{name}"
        for name in ("sequential", "installments", "value")
    ]
    payments_df = df.selectExpr(
        _skewed_key_expr("order_id"), "'credit' AS payment_type", *numeric_exprs
    )
    facts_df = FactLookups(str(tmp_path), customers_df, payments=payments_df).facts(
        orders_df
    )
    assert len(facts_df.collect()) == N_ROWS
    assert re.findall(r"Join\(skew=true\) \[([a-z_]+)", plan(facts_df)) == [
        "customer_id"
    ]
    assert "payment_sequential" not in plan(facts_df, "formatted")


def test_scoring_lookups_store_only_features_keys_and_metadata(
    spark, awkward, tmp_path
):
    tables = CleanTables.at(spark, awkward)
    table_names = ("customers", "items", "payments")
    inputs = tables.inputs(*table_names)
    lookups = FactLookups(
        str(tmp_path), **inputs, columns=FEATURES, count_distinct=False
    )
    part_dfs = [spark.read.parquet(str(path)) for path in tmp_path.glob("*/parts/*")]
    non_feature_cols = {
        name for part_df in part_dfs for name in part_df.columns
    }.difference(FEATURES)
    assert non_feature_cols == {"customer_id", "order_id", "_bucket", "_version"}
    expected = tables.facts(*table_names).select("order_id", *FEATURES)
    assert_rows_equal(
        lookups.facts(tables.orders).select(expected.columns), expected.collect()
    )


class TestHotKeysWithoutAdaptiveExecution:
    """Check that no task receives a third of the rows, even when that many share one key."""

    @pytest.fixture
    def rows(self, spark):
        no_aqe_conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
        with settings(spark, no_aqe_conf), stages_of(spark) as stages:
            yield spark.range(N_ROWS, numPartitions=8)
        assert 0 < max(stage.most_shuffled_to_a_task for stage in stages) < N_ROWS / 4

    def test_distinct_counts_with_hot_order_key(self, rows):
        other_cols = (
            "order_item_id",
            "seller_id",
            "product_id",
            "price",
            "freight_value",
        )
        items_df = rows.selectExpr(
            _skewed_key_expr("order_id"), *[f"id AS {name}" for name in other_cols]
        )
        assert (
            aggregate_items(items_df).agg(F.sum("n_distinct_sellers")).first()[0]
            == N_ROWS
        )

    def test_rank_with_many_ties(self, rows):
        ranked_df = with_rank(
            rows.selectExpr("id", "1 AS g", _skewed_key_expr("x")),
            ["g"],
            "x",
            "id",
            "rank",
        )
        assert (
            ranked_df.filter(col("rank") == 2 * N_ROWS // 3 + 1).count() == N_ROWS // 3
        )

    @pytest.mark.parametrize("max_broadcast", [0, quantiles.MAX_BROADCAST_RANGES])
    def test_global_median(self, rows, monkeypatch, max_broadcast):
        monkeypatch.setattr(quantiles, "MAX_BROADCAST_RANGES", max_broadcast)
        stats_df = quantiles.describe(rows, ["id"], {"median": 0.5}, max_sorted=100)
        assert stats_df.first().median == (N_ROWS - 1) / 2


def test_aggregate_items_is_lazy(spark, sample):
    items_df = CleanTables.at(spark, sample).items
    with stages_of(spark) as stages:
        aggregate_items(items_df)
    assert stages == []


@pytest.mark.parametrize("n_buckets", [0, 4, 5])
def test_write_shuffles_only_when_buckets_exceed_file_limit(
    spark, tmp_path, monkeypatch, n_buckets
):
    monkeypatch.setattr(files, "MAX_FILES_PER_TASK", 4)
    df = spark.range(1_000, numPartitions=2).selectExpr("id", "id % 3 AS month")
    with stages_of(spark) as stages:
        written_df = Outputs(spark, str(tmp_path)).write(
            "rows", df, Layout("month", n_buckets)
        )
    assert_rows_equal(written_df, df.collect())
    assert sum(stage.rows_shuffled for stage in stages) == (
        1_000 if n_buckets > 4 else 0
    )


def test_multi_column_mode_uses_single_scan(spark, sample, plan):
    geo_df = RawTables(spark, sample).table("geolocation")
    modes_df = mode_per_key(
        geo_df, geo_df.columns[:1], "geolocation_city", "geolocation_state"
    )
    assert plan(modes_df).count("Scan") == 1


@pytest.mark.parametrize(
    ("n_bytes", "partitions"), [(2**40, 16_384), (100 * 2**40, MAX_SHUFFLE_PARTITIONS)]
)
def test_shuffle_partitions_scale_with_input_unless_configured(
    spark, n_bytes, partitions
):
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        configure_shuffle_partitions(spark, n_bytes)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5"
        spark.conf.unset("spark.sql.shuffle.partitions")
        configure_shuffle_partitions(spark, n_bytes)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(partitions)
