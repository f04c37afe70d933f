"""Row numbers and running totals without sending a whole group to one task.

A SQL window processes each window partition in a single task. These operators instead
range-partition rows by the sort order, which keeps partitions balanced regardless of skew. Each
partition is processed independently and needs only one summary row per preceding partition.

Spark determines range boundaries by sampling, so a recomputation could produce different ones. The
partitioned rows are therefore materialized to shared storage before anything is derived from them.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    from_json,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from orderloom.sources.scratch import materialize, stores_only_its_result


def with_row_number(
    frame: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1. ``order_by`` must be unique per row."""
    # Generated IDs are consecutive within a partition, so one offset per partition aligns them.
    partitioned = materialize(
        frame.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # Collect one row per shuffle partition. Inlining the offsets as a literal avoids a join.
    stats = sorted(
        partitioned.groupBy("_slice").agg(count("*"), F.min("_id")).collect()
    )
    offsets, next_number = [], 1
    for partition_id, n_rows, first_id in stats:
        offsets += [None] * (partition_id - len(offsets)) + [next_number - first_id]
        next_number += n_rows
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_slice")]
    return partitioned.select(*frame.columns, (col("_id") + offset).alias(name))


def with_running_totals(
    frame: DataFrame,
    by: Sequence[str],
    order_by: Column | str | list[Column | str],
    sum_cols: Sequence[str],
    few_rows: bool = False,
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each of ``sum_cols``, per ``by`` group.

    Running totals include the current row. ``order_by`` must be unique within a group, e.g. the
    key of an earlier aggregation. ``few_rows`` uses a plain window; set it only if group sizes
    cannot grow with the data, e.g. one row per whole number of days.
    """
    order_by = order_by if isinstance(order_by, list) else [order_by]
    if few_rows:
        window = Window.partitionBy(*by).orderBy(order_by)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return frame.select(
            "*",
            *[F.sum(name).over(window).alias(f"running_{name}") for name in sum_cols],
            *[
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in sum_cols
            ],
        )

    # A chunk is one group's rows in one partition. A struct join key also matches null groups.
    chunk_key = struct(*by, spark_partition_id().alias("_slice"))
    partitioned = materialize(
        frame.repartitionByRange(*by, *order_by).withColumn("_piece", chunk_key)
    )
    subtotals = partitioned.groupBy("_piece").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    offsets = with_running_totals(
        subtotals.select("*", "_piece.*"), by, "_slice", sum_cols, few_rows=True
    ).select(
        "_piece",
        *[
            (col(f"running_{name}") - col(name)).alias(f"_before_{name}")
            for name in sum_cols
        ],
        *[f"total_{name}" for name in sum_cols],
    )
    chunk_window = Window.partitionBy("_piece").orderBy(order_by)
    return partitioned.join(offsets, "_piece").select(
        *frame.columns,
        *[
            (col(f"_before_{name}") + F.sum(name).over(chunk_window)).alias(
                f"running_{name}"
            )
            for name in sum_cols
        ],
        *[f"total_{name}" for name in sum_cols],
    )


@stores_only_its_result
def with_rank(
    frame: DataFrame, by: Sequence[str], value: str, key: str, name: str
) -> DataFrame:
    """Rank rows by descending ``value`` within each ``by`` group, with gaps after ties.

    The rank is the row number within the group minus the row number among ties, plus 1. The unique
    ``key`` orders tied rows, so even a very large tie is split across partitions.
    """
    df = materialize(frame).withColumns({"_in_group": lit(1), "_in_tie": lit(1)})
    numbered_df = materialize(
        with_running_totals(df, by, [desc(value), key], ["_in_group"])
    )
    tie_numbered_df = with_running_totals(numbered_df, [*by, value], key, ["_in_tie"])
    rank = col("running__in_group") - col("running__in_tie") + 1
    return tie_numbered_df.select(*frame.columns, rank.alias(name))


def with_lag(
    frame: DataFrame,
    key: str,
    order_by: Sequence[str],
    max_number: int,
    block_size: int = 100_000,
) -> DataFrame:
    """Add a per-key row ``number`` and ``previous``, the lag of the first ``order_by`` column.

    Row numbers start at 1 and are capped at ``max_number``. The sorted rows are split into blocks,
    each overlapping the previous one by ``max_number`` rows, the maximum lookback needed. This
    lets a single key span multiple tasks.
    """
    if not 0 < max_number <= block_size:
        raise ValueError("max_number must lie between 1 and block_size")
    position = col("_position")
    block = floor(position / block_size)
    max_block = floor((position + max_number) / block_size)
    window = Window.partitionBy("_block", key).orderBy(position)
    return (
        with_row_number(frame, [key, *order_by], "_position")
        .withColumn("_block", explode(sequence(block, max_block)))
        .withColumns(
            {
                "number": least(row_number().over(window), lit(max_number)),
                "previous": lag(order_by[0]).over(window),
            }
        )
        .filter(col("_block") == block)
        .drop("_position", "_block")
    )
