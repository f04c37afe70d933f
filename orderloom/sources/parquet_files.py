"""Detect Parquet files missing a declared column, which Spark would silently read as null.

Each column gets a sentinel default that Spark fills in when a file lacks the column. The sentinels
are extreme values of their types, so reading one indicates a missing column.
"""

import operator
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from orderloom.sources.files import get_filesystem_and_path

_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010fffd no such column'",
    "int": "-2147483641",
    "bigint": "-9223372036854775801L",
    "double": "-1.7976931E308D",
    "decimal(18,2)": "-9999999999999999.41BD",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:00.000041'",
}
_FILE_PATH_COLUMN = "_metadata.file_path"


def _with_sentinel_defaults(schema: StructType) -> StructType:
    def add_sentinel_default(column: StructField) -> StructField:
        sentinel = _MISSING_COLUMN_SENTINELS[column.dataType.simpleString()]
        defaults = {"EXISTS_DEFAULT": sentinel, "CURRENT_DEFAULT": sentinel}
        return StructField(column.name, column.dataType, metadata=defaults)

    return StructType([add_sentinel_default(column) for column in schema])


def _is_missing_column(column: StructField) -> Column:
    return expr(
        f"{column.name} = {_MISSING_COLUMN_SENTINELS[column.dataType.simpleString()]}"
    )


def read_column_names(spark: SparkSession, file_path: str) -> list[str]:
    """Read column names from a file's footer and partition path without starting a Spark job."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        spark._jsc.hadoopConfiguration(), get_filesystem_and_path(spark, file_path)[1]
    )
    try:
        schema = reader.getFileMetaData().getSchema()
    finally:
        reader.close()
    data_columns = map(schema.getFieldName, range(schema.getFieldCount()))
    return [*data_columns, *re.findall("/([^/=]+)=", file_path)]


def find_file_with_missing_columns(
    spark: SparkSession, path: str, schema: StructType
) -> tuple[str, list] | None:
    """Return the first non-empty file under ``path`` with missing columns, and their names.

    Executors open every file, but skip the rows of files that have all columns because the footer
    statistics rule out the sentinels.
    """
    df = spark.read.schema(_with_sentinel_defaults(schema)).parquet(path)
    missing_columns = array_compact(
        array(*[when(_is_missing_column(column), column.name) for column in schema])
    )
    invalid_df = df.filter(reduce(operator.or_, map(_is_missing_column, schema)))
    first_row = (
        invalid_df.select(_FILE_PATH_COLUMN, missing_columns)
        .orderBy("file_path")
        .first()
    )
    return first_row and (unquote(first_row[0]), first_row[1])


def read_validated_stream(
    reader: DataStreamReader, path: str, schema: StructType, table: str
) -> DataFrame:
    """Read a Parquet stream, failing a micro-batch before commit if it reads a missing column."""

    def validate_column(column: StructField) -> Column:
        error_message = concat(
            lit(f"table {table}: no column {column.name} in "), _FILE_PATH_COLUMN
        )
        value = when(_is_missing_column(column), raise_error(error_message)).otherwise(
            col(column.name)
        )
        return value.alias(column.name)

    return (
        reader.schema(_with_sentinel_defaults(schema))
        .parquet(path)
        .select(*map(validate_column, schema))
    )
