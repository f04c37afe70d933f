"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory.
This module avoids even shuffling large groups. It builds a histogram during the scan to locate the
value range containing each target position, then refines those ranges iteratively until each is
small enough to sort or contains a single distinct value.
"""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    exists,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    when,
    width_bucket,
)

from orderloom.operators.joins import null_safe_join
from orderloom.operators.moments import sample_variance
from orderloom.sources.scratch import materialize

# Accuracy for jobs that use ``approx_percentile``. The relative rank error is 1 / accuracy.
SKETCH_ACCURACY = 10_000

MAX_SORTED_VALUES = 250_000
HISTOGRAM_BUCKETS = 4_096
# Broadcast up to this many ranges. Above that, use a salted shuffle join.
MAX_BROADCAST_RANGES = 1_000_000
N_SALTS = 32

# A range spans `low` to `high` inclusive and contains `size` of its group's `n` values. `before`
# is the number of values below the range.
_RANGE_COLUMNS = ("n", "before", "size", "low", "high")


def describe(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    interpolate: bool = True,
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute ``n``, ``mean``, ``std``, ``min``, ``max`` and quantiles per group and ``column``.

    Quantiles are linearly interpolated at position ``(n - 1) * q`` of the sorted values. If
    ``interpolate`` is false, the position is rounded down. Nulls and NaNs are ignored, and a column
    with no values produces no row. ``df`` is scanned several times, so materialize it first.
    """
    key, value = [*by, "_column"], col("value")
    doubles = array(*[col(name).cast("double") for name in columns])
    values = df.select(*by, posexplode(doubles).alias("_column", "value")).dropna(
        subset="value"
    )
    stats = materialize(
        values.groupBy(*key).agg(
            count("*").alias("n"),
            avg(value).alias("mean"),
            sqrt(sample_variance(value)).alias("std"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
    )
    quantiles_df = (
        _find_quantile_neighbours(values, stats, key, quantiles.values(), max_sorted)
        .groupBy(*key)
        .agg(*[_quantile(q, interpolate).alias(name) for name, q in quantiles.items()])
    )
    column = lit(list(columns))[col("_column")].alias("column")
    return null_safe_join(quantiles_df, stats, key).select(
        *by, column, "n", "mean", "std", "min", "max", *quantiles
    )


def column_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact medians per group, keeping the column names. Omit groups with no values."""
    medians = describe(df, columns, {"median": 0.5}, by)
    return medians.groupBy(*by).agg(
        *[
            F.max(when(col("column") == name, col("median"))).alias(name)
            for name in columns
        ]
    )


def _position(q: float) -> Column:
    """Return the 0-based position ``(n - 1) * q`` as a decimal, so integer positions stay exact."""
    return (col("n") - 1) * lit(Decimal(str(q)))


def _quantile(q: float, interpolate: bool) -> Column:
    """Build an aggregate that computes a quantile from the values adjacent to its position."""
    position = _position(q)
    lower, upper = (
        F.max(when(col("before") <= round_fn(position), col("value")))
        for round_fn in (floor, ceil)
    )
    if not interpolate:
        return lower
    weight = F.max(position - floor(position)).cast("double")
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def _find_quantile_neighbours(
    values: DataFrame,
    stats: DataFrame,
    key: Sequence[str],
    qs: Iterable[float],
    max_sorted: int,
) -> DataFrame:
    """Find the values adjacent to each quantile position, with their 0-based rank in ``before``."""
    before, size, low, high = map(col, _RANGE_COLUMNS[1:])
    positions = array(
        *[round_fn(_position(q)) for q in qs for round_fn in (floor, ceil)]
    )
    is_too_large = (size > max_sorted) & (low < high)
    ranges = stats.selectExpr(
        *key, "n", "0L AS before", "n AS size", "min AS low", "max AS high"
    )
    while True:
        n_ranges, n_too_large = ranges.agg(count("*"), count_if(is_too_large)).first()
        if not n_too_large:
            break
        buckets = _histogram(
            _filter_to_ranges(values, ranges.filter(is_too_large), key, n_too_large),
            key,
        )
        refined = buckets.filter(
            exists(positions, lambda x: x.between(before, before + size - 1))
        )
        ranges = materialize(ranges.filter(~is_too_large).unionByName(refined))

    range_window = Window.partitionBy(*key, before).orderBy("value")
    ranges_to_sort = ranges.filter(low < high).withColumn(
        "wanted", positions.cast("array<bigint>")
    )
    neighbours = (
        _filter_to_ranges(values, ranges_to_sort, key, n_ranges)
        .withColumn("before", before + row_number().over(range_window) - 1)
        .filter(array_contains("wanted", before))
        .select(*key, "n", before, "value")
    )
    return neighbours.union(ranges.filter(low == high).select(*key, "n", before, low))


def _filter_to_ranges(
    values: DataFrame, ranges: DataFrame, key: Sequence[str], n_ranges: int
) -> DataFrame:
    """Keep values within one of their group's ranges. A group has at most two per quantile."""
    if n_ranges <= MAX_BROADCAST_RANGES:
        ranges = broadcast(ranges)
    else:
        values = values.withColumn("_salt", pmod(F.hash("value"), lit(N_SALTS)))
        ranges = ranges.withColumn("_salt", explode(sequence(lit(0), lit(N_SALTS - 1))))
        key = [*key, "_salt"]
    return null_safe_join(values, ranges, key).filter("value BETWEEN low AND high")


def _histogram(in_range_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Split ranges into buckets. Each endpoint gets its own, so even infinite ranges shrink."""
    value = col("value")
    low = col("low")
    high = col("high")
    bucket = (
        when(value == low, 0)
        .when(value == high, HISTOGRAM_BUCKETS + 2)
        .otherwise(width_bucket(value, low, high, HISTOGRAM_BUCKETS))
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy(*key, "before").orderBy(low)
    )
    return (
        in_range_df.groupBy(*key, "n", "before", bucket)
        .agg(
            count("*").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumn("before", col("before") + cumulative_size - col("size"))
        .select(*key, *_RANGE_COLUMNS)
    )
