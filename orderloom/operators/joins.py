"""Join helpers shared across jobs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

# Any key outside the 100 most frequent accounts for less than 1% of the rows.
N_HOT_KEYS = 100
N_SALTS = 256
# A Bloom filter of 2**19 words has a false positive rate of about 3% at four million keys.
SIEVE_ADDRESS_BITS = 19


def find_hot_keys(rows: DataFrame, key: str) -> Column:
    """Return an array of the most frequent keys as a deterministic scalar subquery."""
    top_keys = rows.groupBy(key).count().orderBy(desc("count"), key).limit(N_HOT_KEYS)
    return top_keys.agg(collect_list(key)).scalar()


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, hot_keys: Column, salt_by: str
) -> DataFrame:
    """Inner join on ``key``, salting hot keys by a hash of ``salt_by`` to spread them across tasks.

    Unlike Spark's skew join optimization, this needs no configuration and applies regardless of
    the downstream operation.
    """
    n_salts = when(array_contains(hot_keys, col(key)), N_SALTS).otherwise(1)
    salted_df = rows.withColumn("_salt", pmod(F.hash(salt_by), n_salts))
    replicated_df = lookup_df.withColumn("_salt", n_salts).withColumn(
        "_salt", explode(sequence(lit(0), col("_salt") - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


def null_safe_join(
    rows: DataFrame, groups_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Inner join with null-safe equality, matching how ``groupBy`` treats null keys."""
    aliases = {name: f"_group_{name}" for name in by}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return rows.join(groups_df.withColumnsRenamed(aliases), conditions).drop(
        *aliases.values()
    )


def _with_bloom_match(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``_may_match``, which is true for all rows matching ``keys`` and a few false positives.

    Uses a blocked Bloom filter in which each key sets three bits of one 64-bit word. The filter's
    size is bounded, so it can be broadcast regardless of the number of keys.
    """
    key_hash = xxhash64(*keys.columns)
    one = lit(1).cast("long")
    word_index = shiftrightunsigned(key_hash, 64 - SIEVE_ADDRESS_BITS)
    offsets = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (20, 26, 32)
    ]
    mask = reduce(
        Column.bitwiseOR, [call_function("shiftleft", one, bit) for bit in offsets]
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    may_match = zeroifnull("_bits").bitwiseAND(mask) == mask
    return rows.join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    ).select(*rows.columns, may_match.alias("_may_match"))


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on the columns of ``keys``, prefiltering with a Bloom filter to reduce the shuffle.

    The key columns must have the same types on both sides. ``keys`` is read twice.
    """
    # Use an inner join because Spark would push a semi join below the Bloom filter.
    candidates = _with_bloom_match(rows, keys).filter("_may_match")
    return candidates.join(keys.distinct(), keys.columns).select(*rows.columns)


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``bloom_semi_join`` excludes, shuffling only Bloom filter matches."""
    probed = _with_bloom_match(rows, keys)
    lookup = keys.distinct().withColumn("_found", lit(True))
    false_positives = (
        probed.filter("_may_match")
        .join(lookup, keys.columns, "left")
        .filter("_found IS NULL")
    )
    return (
        probed.filter("NOT _may_match")
        .select(*rows.columns)
        .union(false_positives.select(*rows.columns))
    )
