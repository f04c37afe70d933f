"""Variance and correlation aggregates that detect constant columns exactly.

Merging floating-point moments across partitions can give a constant column a tiny nonzero variance,
turning an undefined statistic into a huge value. Comparing the minimum and maximum avoids this.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    covar_pop,
    inline,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
)

# A correlation this close to 1 or -1 differs from it only by rounding error.
_PERFECT_CORRELATION_THRESHOLD = 1 - 1e-14


def _is_non_constant(value: Column) -> Column:
    return F.min(value) < F.max(value)


def sample_variance(value: Column) -> Column:
    """Return the sample variance, or null for fewer than two values."""
    return when(_is_non_constant(value), var_samp(value)).when(count(value) > 1, 0.0)


def pearson(x: Column, y: Column) -> Column:
    """Return Pearson's r over pairwise complete rows; null if either column is constant in them."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    r = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(_is_non_constant(x) & _is_non_constant(y), _snap_correlation(r))


def _snap_correlation(r: Column) -> Column:
    return when(F.abs(r) > _PERFECT_CORRELATION_THRESHOLD, signum(r)).otherwise(r)


def _pair_moments(df: DataFrame) -> DataFrame:
    """Compute moments per partition and column pair ``i`` <= ``j`` over pairwise complete rows.

    Each pair is shifted by its first values before summing. This preserves precision and gives a
    constant column its exact value as the mean and a sum of squares of exactly 0.
    """
    pairs = list(combinations_with_replacement(range(len(df.columns)), 2))
    names = ["n", "mean_x", "mean_y", "xx", "yy", "xy"]

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifts = np.zeros((len(pairs), 2))
        sums = np.zeros((len(pairs), 6))
        for batch in batches:
            values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            valid_masks = [~np.isnan(column) for column in values]
            for shift, pair_sums, (i, j) in zip(shifts, sums, pairs):
                both_valid = valid_masks[i] & valid_masks[j]
                x = values[i][both_valid]
                y = values[j][both_valid]
                if len(x) and not pair_sums[0]:
                    shift[:] = x[0], y[0]
                x, y = x - shift[0], y - shift[1]
                pair_sums += len(x), x.sum(), y.sum(), x @ x, y @ y, x @ y
        n, x, y, xx, yy, xy = sums.T
        dx, dy = x / n.clip(min=1), y / n.clip(min=1)
        moments = [
            n,
            shifts[:, 0] + dx,
            shifts[:, 1] + dy,
            xx - x * dx,
            yy - y * dy,
            xy - x * dy,
        ]
        yield pa.record_batch([*np.array(pairs).T, *moments], ["i", "j", *names])

    return df.mapInArrow(
        accumulate, ", ".join(["i long, j long", *(f"{n} double" for n in names)])
    )


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every ordered pair of columns over pairwise complete rows.

    Runs in a single pass, reducing each partition to one row of moments per pair.
    """
    features_df = df.select(*[col(name).cast("double") for name in features])
    # An all-null row affects no statistic, but ensures every pair appears even for empty input.
    nulls = [lit(None).cast("double").alias(name) for name in features]
    null_row_df = df.sparkSession.range(1, numPartitions=1).select(nulls)
    n = col("n")
    window = Window.partitionBy("i", "j")

    def center_mean(mean: Column) -> Column:
        """Return the partition mean minus the pooled mean of all partitions."""
        valid = when(n > 0, mean)
        pooled = F.sum(n * mean).over(window) / F.sum(n).over(window)
        return when(
            F.min(valid).over(window) < F.max(valid).over(window), mean - pooled
        ).otherwise(0)

    def comoment(a: str, b: str) -> Column:
        return F.sum(col(a + b) + n * col(a) * col(b))

    r = try_divide(comoment("x", "y"), sqrt(comoment("x", "x") * comoment("y", "y")))
    upper_triangle = (
        _pair_moments(features_df.union(null_row_df))
        .withColumns({axis: center_mean(col(f"mean_{axis}")) for axis in "xy"})
        .groupBy("i", "j")
        .agg(
            F.sum(n).cast("long").alias("n_pairs"),
            _snap_correlation(r).alias("correlation"),
        )
    )
    a = lit(list(features))[col("i")]
    b = lit(list(features))[col("j")]
    mirrored = array(
        struct(a.alias("feature_a"), b.alias("feature_b")),
        struct(b.alias("feature_a"), a.alias("feature_b")),
    )
    return upper_triangle.select(
        inline(array_distinct(mirrored)), "n_pairs", "correlation"
    )
