"""Read and write partitioned or bucketed Parquet datasets.

Layout metadata is stored alongside the data, so any session can use it without a shared catalog.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from orderloom.sources import files

LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class Layout:
    """Partitioning by ``column``, or bucketing and sorting by it if ``n_buckets`` is set."""

    column: str
    n_buckets: int = 0


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. Dropping an external table keeps its files.
    """
    name = f"orderloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_parquet(df: DataFrame, path: str, layout: Layout) -> None:
    """Overwrite ``path``. Each task writes one file per partition value or bucket in its rows.

    Rows are shuffled first only for high bucket counts; large buckets are then split across tasks.
    """
    spark = df.sparkSession
    column = layout.column
    output_df = df
    if layout.n_buckets > files.MAX_FILES_PER_TASK:
        bucket = pmod(F.hash(column), lit(layout.n_buckets))
        output_df = (
            df.withColumn("_bucket", bucket)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
    writer = files.create_overwrite_writer(output_df).option(
        "compression", files.get_parquet_codec(spark)
    )
    if layout.n_buckets:
        writer = writer.bucketBy(layout.n_buckets, column).sortBy(column)
        with _temporary_table(spark) as table:
            writer.saveAsTable(
                table, format="parquet", path=files.qualify_path(spark, path)
            )
    else:
        writer.option("partitionOverwriteMode", "static").partitionBy(column).parquet(
            path
        )
    metadata = asdict(layout) | {"schema": df.schema.toNullable().toDDL()}
    files.write_text(spark, files.join_path(path, LAYOUT_FILE), json.dumps(metadata))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset, applying its layout metadata if present."""
    if not files.exists(spark, files.join_path(path, LAYOUT_FILE)):
        return spark.read.parquet(path)
    metadata = json.loads(files.read_text(spark, files.join_path(path, LAYOUT_FILE)))
    schema = metadata.pop("schema")
    layout = Layout(**metadata)
    if not layout.n_buckets:
        return (
            spark.read.schema(schema)
            .parquet(path)
            .select(StructType.fromDDL(schema).names)
        )
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema}) USING parquet CLUSTERED BY ({layout.column})"
            f" INTO {layout.n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table)
