"""Helpers that reduce shuffle size and skew in joins against a full corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, pmod, shiftright, xxhash64

_BITS_PER_KEY = 32
# Cap the bitmap sent to each executor at 64 MB.
_MAX_BITMAP_WORDS = 2**23


def join_with_bitmap_filter(
    large_df: DataFrame, small_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner join ``large_df`` with a materialized ``small_df`` that matches few of its rows.

    A bitmap of the hashed keys in ``small_df`` filters out most unmatched rows before the shuffle. It
    has no false negatives, so a saturated bitmap slows the join but never drops a match.
    """
    n_words = min(1 + small_df.count() * _BITS_PER_KEY // 64, _MAX_BITMAP_WORDS)
    bit_index = pmod(xxhash64(join_key), lit(64 * n_words))
    word_index = shiftright(bit_index, 6).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    nonzero_words = small_df.groupBy(word_index).agg(bit_or(mask)).toArrow()
    words = np.zeros(n_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    bitmap = large_df.sparkSession.createDataFrame(
        pa.table({"words": [words]})
    ).scalar()
    return large_df.filter(bitmap[word_index].bitwiseAND(mask) != 0).join(
        small_df, join_key
    )


def allow_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Enable skew join optimization for an aggregate that will be joined on its grouping key.

    Spark splits a skewed key only if it shuffles both sides of the join, so this discards the
    aggregation's output partitioning.
    """
    return aggregated_df.hint("rebalance")
