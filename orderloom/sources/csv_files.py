"""Shared CSV dialect for all I/O: UTF-8, a header row, doubled quotes and empty fields for null."""

import csv
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from orderloom.functions.numbers import nan_as_null
from orderloom.sources.files import create_overwrite_writer

_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Quoted values may span lines. A malformed record or mismatched header fails the job.
READ_OPTIONS = _DIALECT | {
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}
WRITE_OPTIONS = _DIALECT | {"emptyValue": ""}

# In multiline mode, Spark reads each file in a single task. This setting takes a comma-separated
# list of tables with single-line records, whose files can be split across tasks.
SINGLE_LINE_TABLES = "spark.orderloom.csv.oneLineTables"


class CsvLayout(NamedTuple):
    """The column names and line ending of a CSV file or directory."""

    columns: list[str]
    line_end: str

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "CsvLayout":
        first_row = spark.read.text(path, lineSep="\n").first()
        header = first_row.value if first_row else ""
        return cls(
            next(csv.reader([header])), "\r\n" if header.endswith("\r") else "\n"
        )

    def read_as_text(
        self,
        reader: DataFrameReader | DataStreamReader,
        path: str,
        splittable: bool = False,
    ) -> DataFrame:
        """Read all columns as strings.

        Without an explicit line separator, Spark rewrites line breaks inside quoted values.
        """
        schema = StructType([StructField(name, StringType()) for name in self.columns])
        options = READ_OPTIONS | {"lineSep": self.line_end, "multiLine": not splittable}
        return reader.schema(schema).options(**options).csv(path)


def has_single_line_records(spark: SparkSession, table: str) -> bool:
    """Return whether the session config marks the table's CSV export as single-line."""
    return table in map(str.strip, spark.conf.get(SINGLE_LINE_TABLES, "").split(","))


def parse_field(field: StructField, table: str) -> Column:
    """Cast a string column to its declared type, failing the job on invalid values.

    Unlike Spark's CSV reader, this treats any spelling of NaN as null and accepts ``12.0`` as
    an integer, which is how pandas exports integer columns with missing values.
    """
    raw_value = col(field.name)
    data_type = field.dataType
    if data_type == StringType():
        return raw_value
    cast_attempts = [raw_value.try_cast(data_type)]
    if isinstance(data_type, IntegralType):
        cast_attempts.append(
            regexp_replace(raw_value, r"\.0+\z", "").try_cast(data_type)
        )
    error_prefix = f"table {table}: {field.name} is not {data_type.simpleString()}: "
    value = when(
        raw_value.isNotNull(),
        coalesce(*cast_attempts, raise_error(concat(lit(error_prefix), raw_value))),
    )
    return (nan_as_null(value) if data_type == DoubleType() else value).alias(
        field.name
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the output of ``write_csv``. Without a schema, all columns are strings."""
    if schema is None:
        return CsvLayout.of(spark, path).read_as_text(spark.read, path)
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write or overwrite a directory of CSV files. An empty DataFrame still produces a header."""
    create_overwrite_writer(df).options(**WRITE_OPTIONS).csv(path)
