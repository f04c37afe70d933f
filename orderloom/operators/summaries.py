"""Ranking, share and collection helpers for small, aggregated report DataFrames.

These have one row per status, state, category or month. For DataFrames that grow with the input,
see :mod:`orderloom.operators.ordering`.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources.scratch import materialize

MAX_REPORT_ROWS = 100_000


def global_aggregate(aggregate: Column) -> Column:
    """Evaluate an aggregate over the whole report, repeating the result on every row."""
    return aggregate.over(Window.partitionBy())


def with_rank(report: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the report by ``order_by`` and prepend a 1-based ``rank`` column."""
    rank = row_number().over(Window.orderBy(*order_by))
    return report.select(rank.alias("rank"), "*").orderBy("rank")


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, ranked. ``df`` may be large: each task keeps only ``n`` rows."""
    return with_rank(df.orderBy(*order_by).limit(n), order_by)


def collect_report(report: DataFrame, max_rows: int = MAX_REPORT_ROWS) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if it has more than ``max_rows`` rows."""
    rows = report.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"expected at most {max_rows} rows of {', '.join(report.columns)}"
        )
    return rows


def aggregate_grouping_sets(
    df: DataFrame, keys: Mapping[str, Sequence[str]], measures: Sequence[Column]
) -> dict[str, DataFrame]:
    """Aggregate the same measures by several low-cardinality keys in a single pass."""
    columns = list(dict.fromkeys(name for key in keys.values() for name in key))
    grouping_sets = list(dict.fromkeys(map(tuple, keys.values())))
    grouped = df.groupingSets([list(key) for key in grouping_sets], *columns)
    aggregated = materialize(grouped.agg(F.grouping_id().alias("_set"), *measures))

    def select_grouping_set(key: Sequence[str]) -> DataFrame:
        other_cols = [name for name in columns if name not in key]
        grouping_id = sum(1 << columns[::-1].index(name) for name in other_cols)
        return (
            aggregated.where(col("_set") == grouping_id)
            .drop("_set", *other_cols)
            .coalesce(1)
        )

    return {name: select_grouping_set(key) for name, key in keys.items()}


def create_report_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a fitted model's coefficients.

    Passing the rows as Arrow embeds them in the query plan, so reading them needs no Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
