"""Column expressions that process each row's arrays in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    element_at,
    get,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_STRIDE = 128


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(start: Column, end: Column) -> Column:
    """Return an array of integers from ``start`` (inclusive) to ``end`` (exclusive)."""
    return when(end > start, sequence(start, end - 1)).otherwise(
        array().cast("array<int>")
    )


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Compute the exclusive prefix sums of a bound integer array (see ``bind``).

    Appending copies the array, so sums are computed within fixed-size blocks, then across blocks.
    """

    def accumulate(values: Column) -> Column:
        return aggregate(
            values,
            array(lit(0)),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def accumulate_block(start: Column) -> Column:
        indices = index_range(start, least(start + _STRIDE, size(numbers)))
        return accumulate(transform(indices, lambda i: numbers[i]))

    def get_prefix_sum(
        block_sums: Column, block_offsets: Column, index: Column
    ) -> Column:
        block_index = (index / _STRIDE).cast("int")
        return block_offsets[block_index] + block_sums[block_index][index % _STRIDE]

    return bind(
        transform(sequence(lit(0), size(numbers), lit(_STRIDE)), accumulate_block),
        lambda block_sums: bind(
            accumulate(transform(block_sums, lambda sums: element_at(sums, -1))),
            lambda block_offsets: transform(
                numbers, lambda _, i: get_prefix_sum(block_sums, block_offsets, i)
            ),
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``(start, end)`` spans and return them in sorted order.

    Starts and ends are sorted separately; a new span begins where a start exceeds the previous end.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda pos, i: coalesce(pos > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    return bind(
        sort_array(spans["start"]),
        lambda starts: bind(
            sort_array(spans["end"]), lambda ends: merge_sorted(starts, ends)
        ),
    )


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def split_around_spans(content: Column, spans: Column, width: int = 1) -> Column:
    """Split binary ``content`` around sorted, disjoint spans measured in ``width``-byte units."""

    def extract_parts(data: Column, bound_spans: Column) -> Column:
        return zip_with(
            array_prepend(bound_spans["end"], 0),
            array_append(bound_spans["start"], (length(data) / width).cast("int")),
            lambda start, end: substring(
                data, start * width + 1, (end - start) * width
            ),
        )

    return bind(
        content,
        lambda data: bind(spans, lambda bound_spans: extract_parts(data, bound_spans)),
    )
