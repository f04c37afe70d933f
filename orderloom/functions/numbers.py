"""Exact sums, ratios and rounding.

Monetary values stay decimal until final output, so totals do not depend on the order in which
partitions are aggregated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nanvl,
    signum,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def integer_quotient(numerator: Column, denominator: Column) -> Column:
    """Perform exact integer division, returning null if the denominator is 0."""
    return when(denominator != 0, call_function("div", numerator, denominator))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percentage(part: Column | str, total: Column | str) -> Column:
    return safe_divide(_to_column(part) * 100, total)


def rounded_ratio(total: Column | str, count: Column | str, decimals: int) -> Column:
    """Return ``total / count`` rounded half away from zero, or null if the count is 0.

    ``total`` must have at most two decimal places. Rounding uses integer arithmetic because
    floating-point division can get the last digit wrong at or near ties.
    """
    total = _to_column(total).cast("decimal(32,2)")
    count = _to_column(count)
    scale = 10**decimals
    scaled_quotient = integer_quotient(F.abs(total) * (2 * scale) + count, count * 2)
    return scaled_quotient * signum(total).cast("long") / scale


def rounded_percentage(
    part: Column | str, total: Column | str, decimals: int
) -> Column:
    return rounded_ratio(_to_column(part) * 100, total, decimals)


def nan_as_null(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast the decimal columns of a final result to double, for charts and notebooks."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
