"""Select one row or value per key.

These operators use aggregates rather than windows. Partial aggregation runs before the shuffle,
so a hot key contributes only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, struct, when


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by``. Nulls sort first.

    Sort columns passed by name are reused as output values, so they are shuffled only once.
    """
    included_cols = {*key_cols, *(name for name in order_by if isinstance(name, str))}
    row = struct(*order_by, *[name for name in df.columns if name not in included_cols])
    deduplicated_df = df.groupBy(*key_cols).agg(F.max(row).alias("_row"))
    return deduplicated_df.select(*key_cols, "_row.*").select(*df.columns)


def mode_per_key(df: DataFrame, key_cols: Sequence[str], *value_cols: str) -> DataFrame:
    """Return each column's most frequent non-null value per key, or null if there is none.

    Ties resolve to the smallest value. The columns must share a type. The input is counted once,
    grouped by all columns together.
    """
    value_counts = (
        df.groupBy(*key_cols, *value_cols)
        .count()
        .select(
            *key_cols,
            "count",
            posexplode(array(*value_cols)).alias("_column", "_value")
        )
        .groupBy(*key_cols, "_column", "_value")
        .agg(F.sum("count").alias("_votes"))
    )
    sort_key = when(col("_value").isNotNull(), struct(-col("_votes"), "_value"))
    modes = [
        F.min(when(col("_column") == index, sort_key))["_value"].alias(name)
        for index, name in enumerate(value_cols)
    ]
    return value_counts.groupBy(*key_cols).agg(*modes)
