import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from orderloom.operators.summaries import create_report_df
from orderloom.session import run_concurrently
from orderloom.sources.csv_files import SINGLE_LINE_TABLES
from orderloom.sources.files import MissingInputError, write_text
from orderloom.sources.keyed_table import KeyedTable, stored_lookup
from orderloom.sources.outputs import Outputs
from orderloom.sources.raw import RawTables
from orderloom.sources.schemas import EXPORT_SCHEMAS
from orderloom.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    stores_only_its_result,
)
from orderloom.warehouse.queries import raw_column_profile
from tests import marketplaces
from tests.support import assert_rows_equal, settings, stages_of

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"


def _write_csv_export(
    folder: Path, name: str, rows: list[tuple], line_end: str
) -> None:
    with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file, lineterminator=line_end).writerows(
            [EXPORT_SCHEMAS[name].names, *rows]
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_loads_unchanged(spark, tmp_path, line_end):
    tables = marketplaces.generate_edge_case_tables(60)
    for name in EXPORT_SCHEMAS:
        _write_csv_export(tmp_path, name, tables[name], line_end)
        loaded_df = RawTables(spark, str(tmp_path)).table(name)
        assert_rows_equal(loaded_df, marketplaces.normalize_csv_nulls(tables[name]))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("name", "is_split"), [("order_items", True), ("order_reviews", False)]
)
def test_csv_is_splittable_only_if_declared_single_line(
    spark, tmp_path, line_end, name, is_split
):
    rows = marketplaces.generate_edge_case_tables()[name]
    _write_csv_export(tmp_path, name, rows, line_end)
    single_line_conf = {SINGLE_LINE_TABLES: "sellers, order_items"}
    with settings(
        spark, single_line_conf | {"spark.sql.files.maxPartitionBytes": "10k"}
    ):
        loaded_df = RawTables(spark, str(tmp_path)).table(name)
        assert (loaded_df.rdd.getNumPartitions() > 1) == is_split
        assert_rows_equal(loaded_df, marketplaces.normalize_csv_nulls(rows))


def test_exported_csv_loads_unchanged(spark, awkward, tmp_path):
    source = RawTables(spark, awkward)
    exports = Outputs(spark, str(tmp_path))
    exports.write_all({f"{name}.csv": source.table(name) for name in EXPORT_SCHEMAS})
    tables = marketplaces.generate_edge_case_tables()
    for name, schema in EXPORT_SCHEMAS.items():
        loaded_df = RawTables(spark, exports.folder).table(name)
        assert loaded_df.schema == schema
        assert_rows_equal(loaded_df, marketplaces.normalize_csv_nulls(tables[name]))
    source_profile = raw_column_profile(spark, awkward).collect()
    assert_rows_equal(raw_column_profile(spark, exports.folder), source_profile)


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    text = "seller_state,note,seller_city,seller_id,seller_zip_code_prefix\nAA,x,vila,s,0100\n"
    (tmp_path / "shops.csv").write_text(text, encoding="utf-8-sig")
    raw = RawTables(spark, str(tmp_path), {"sellers": "shops"})
    assert_rows_equal(raw.table("sellers"), [("s", 100, "vila", "AA")])
    assert_rows_equal(raw.columnar("sellers"), [("s", 100, "vila", "AA")])


def test_integer_columns_accept_zero_fractional_part(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text(SELLER_HEADER + "s1,1200.0,,\ns2,,,\n")
    sellers_df = RawTables(spark, str(tmp_path)).table("sellers")
    assert_rows_equal(sellers_df, [("s1", 1200, None, None), ("s2", None, None, None)])


def test_load_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text(SELLER_HEADER + "s1,north,vila,AA\n")
    with pytest.raises(
        PySparkException, match="table sellers: seller_zip_code_prefix.*north"
    ):
        RawTables(spark, str(tmp_path)).table("sellers").collect()


def test_validation_reports_missing_tables_and_columns(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text("seller_id,seller_city,seller_state\n")
    spark.range(1).toDF("product_id").write.parquet(str(tmp_path / "products.parquet"))
    with pytest.raises(MissingInputError) as exc_info:
        RawTables(spark, str(tmp_path)).validate()
    assert "table sellers: no column seller_zip_code_prefix" in str(exc_info.value)
    assert "table products: no column product_category_name" in str(exc_info.value)
    assert "table order_items: no order_items.parquet" in str(exc_info.value)


def test_missing_parquet_column_raises_instead_of_reading_nulls(spark, tmp_path):
    spark.sql("SELECT 's1' AS seller_id").write.parquet(
        str(tmp_path / "sellers.parquet")
    )
    with pytest.raises(
        MissingInputError, match="table sellers: no column seller_zip_code_prefix"
    ):
        RawTables(spark, str(tmp_path)).table("sellers")


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("order_payments", "payment_value"),
        ("order_payments", "payment_type"),
        ("order_payments", "payment_installments"),
        ("geolocation", "geolocation_lat"),
        ("order_updates", "updated_at"),
        ("order_updates", "update_id"),
    ],
)
def test_column_missing_from_later_file_is_reported(spark, tmp_path, name, column):
    table_dir = tmp_path / f"{name}.parquet"
    rows = marketplaces.generate_edge_case_tables(40)[name]
    for file_index in range(2):
        marketplaces.write_table(table_dir / f"{file_index}.parquet", name, rows)
    assert RawTables(spark, str(tmp_path)).table(name).count() == 2 * len(rows)
    pq.write_table(
        pq.read_table(table_dir / "0.parquet").drop_columns(column),
        table_dir / "2.parquet",
    )
    with pytest.raises(
        MissingInputError, match=f"{name}: no column {column} in .*/2.parquet"
    ):
        RawTables(spark, str(tmp_path)).table(name)


def test_schema_validation_scans_no_rows_and_accepts_partition_columns(
    spark, sample, tmp_path
):
    payments_df = RawTables(spark, sample).table("order_payments")
    payments_df.repartition(3).write.parquet(
        str(tmp_path / "flat/order_payments.parquet")
    )
    payments_df.write.partitionBy("payment_type").parquet(
        str(tmp_path / "order_payments.parquet")
    )
    with stages_of(spark) as stages:
        RawTables(spark, str(tmp_path / "flat")).table("order_payments")
    assert [stage.rows_scanned for stage in stages] == [0]
    assert (
        RawTables(spark, str(tmp_path)).table("order_payments").count()
        == payments_df.count()
    )


@pytest.mark.parametrize("name", ["numbers", "numbers.csv"])
def test_write_overwrites_output_even_with_empty_dataframe(spark, tmp_path, name):
    outputs = Outputs(spark, str(tmp_path))
    outputs.write(name, spark.range(5))
    assert_rows_equal(outputs.write(name, spark.range(2)), [(0,), (1,)])
    outputs.write(name, spark.range(0))
    assert (outputs.read(name).columns, outputs.read(name).count()) == (["id"], 0)


def test_partially_written_output_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "numbers" / "_temporary").mkdir(parents=True)
    with pytest.raises(MissingInputError, match="numbers, letters"):
        Outputs(spark, str(tmp_path)).read_all(["numbers", "letters"])


def test_materialize_uses_checkpoint_dir_and_scope_deletes_only_its_files(spark):
    def write_scratch_file() -> Path:
        return Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file:"))

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_job_keeps_result_and_deletes_intermediate_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    double_ids = stores_only_its_result(
        lambda df: materialize(df).selectExpr("2 * id AS id")
    )
    assert_rows_equal(double_ids(spark.range(2)), [(0,), (2,)])
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(spark, str(tmp_path), ["k"], "k string, v int", max_changes=2)

    @pytest.fixture
    def rows(self, spark):
        return lambda **values: create_report_df(
            spark, list(values.items()), "k string, v int"
        )

    def test_upsert_updates_and_inserts_rows(self, table, rows):
        assert not table.exists() and table.read().count() == 0
        table.replace(rows(a=1, b=1))
        table.upsert(rows(b=2, c=2))
        table.upsert(rows(c=None))
        assert_rows_equal(table.read(), [("a", 1), ("b", 2), ("c", None)])
        assert_rows_equal(table.read(before=1), [("a", 1), ("b", 1)])
        assert_rows_equal(table.lookup(rows(c=0, d=0), before=2), [("c", 2)])
        assert_rows_equal(table.lookup(rows(a=0, b=0), "v"), [("a", 1), ("b", 2)])

    def test_incomplete_commit_is_ignored(self, table, rows, tmp_path):
        table.replace(rows(a=1))
        table.upsert(rows(a=2, b=2))
        write_text(
            table.spark,
            str(tmp_path / "versions/0000000001.json"),
            '{"number": 1, "n_b',
        )
        assert_rows_equal(table.read(), [("a", 1)])
        table.upsert(rows(a=3))
        assert_rows_equal(table.read(), [("a", 3)])

    def test_upsert_rejects_stale_version(self, table, rows):
        table.upsert(rows(a=1), version=0)
        table.upsert(rows(a=2), version=1)
        with pytest.raises(ValueError, match="lost its checkpoint"):
            table.upsert(rows(a=3), version=0)

    def test_changes_are_compacted_and_last_upsert_is_idempotent(self, table, rows):
        for version in (0, 1, 2, 2):
            table.upsert(rows(a=version, **{f"k{version}": version}), version)
        assert_rows_equal(table.read(), [("a", 2), ("k0", 0), ("k1", 1), ("k2", 2)])
        assert_rows_equal(table.read(before=2), [("a", 1), ("k0", 0), ("k1", 1)])
        assert len(table.read().inputFiles()) == 1
        assert table.superseded() == []

    def test_writer_does_not_delete_files_from_previous_writers(
        self, spark, rows, tmp_path
    ):
        for value in range(3):
            table = KeyedTable(
                spark, str(tmp_path), ["k"], "k string, v int", kept_versions=2
            )
            table.replace(rows(a=value))
        assert [Path(path).name[:10] for path in table.superseded()] == [
            "0000000000"
        ] * 2

    def test_small_upserts_write_only_affected_buckets_and_bound_file_count(
        self, spark, tmp_path
    ):
        table = KeyedTable(spark, str(tmp_path), ["id"], "id long, v long", n_buckets=8)
        table.replace(spark.range(20_000).selectExpr("id", "0 AS v"))
        initial_files = set(tmp_path.rglob("*.parquet"))
        key_df = spark.sql("SELECT 7 AS id")
        (bucket_file,) = table.lookup(key_df).inputFiles()
        for value in range(1, 51):
            table.upsert(key_df.selectExpr("id", f"{value} AS v"))
            current_files = set(tmp_path.rglob("*.parquet"))
            assert initial_files <= current_files
            assert {path.parent.name for path in current_files - initial_files} == {
                Path(bucket_file).parent.name
            }
            assert (
                len(current_files - initial_files)
                <= table.max_changes + table.kept_versions
            )
        assert table.read().groupBy().sum("v").first()[0] == 50
        assert table.read().count() == 20_000 and table.superseded() == []

    def test_lookup_is_rebuilt_only_when_source_changes(self, spark, tmp_path):
        source = Outputs(spark, str(tmp_path))

        def read_lookup():
            return stored_lookup(source.read("ids"), source.path("lookup"), "id").read()

        source.write("ids", spark.range(3))
        assert read_lookup().inputFiles() == read_lookup().inputFiles()
        source.write("ids", spark.range(5))
        assert read_lookup().count() == 5
