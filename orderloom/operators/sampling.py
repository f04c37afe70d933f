"""Deterministic random sampling with exact sample sizes.

Rows are selected by a seeded hash of their key. Unlike ``sample`` and ``randomSplit``, the result
does not depend on partitioning, row order or task retries.
"""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from orderloom.operators.summaries import collect_report
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize

MAX_STRATA = 100
BITS_PER_PASS = 12


def lot(seed: int, *key: Column | str) -> Column:
    """Return a seeded 64-bit hash that sorts keys in a reproducible pseudorandom order."""
    return xxhash64(lit(seed), *key)


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows (or all, if fewer) without replacement. ``key`` must be unique."""
    return df.orderBy(lot(seed, key), key).limit(size)


def stratified_holdout(
    df: DataFrame, key: str, stratum_col: str, fraction: Fraction, seed: int
) -> tuple[DataFrame, dict[object, tuple[int, int]]]:
    """Hold out exactly ``fraction`` of each stratum, rounded to the nearest row.

    Returns the materialized rows with a boolean ``held_out`` column, and a mapping from each
    stratum to its retained and held-out row counts.
    """
    rows = materialize(df)
    split_sizes = {}
    for value, size in collect_report(rows.groupBy(stratum_col).count(), MAX_STRATA):
        n_holdout = math.floor(size * fraction + Fraction(1, 2))
        split_sizes[value] = (size - n_holdout, n_holdout)

    def is_held_out(value: object, n_holdout: int) -> Column:
        in_stratum = col(stratum_col).eqNullSafe(value)
        return in_stratum & _in_hash_sample(
            rows.filter(in_stratum), key, n_holdout, seed
        )

    jobs = [
        partial(is_held_out, value, n) for value, (_, n) in split_sizes.items() if n
    ]
    held_out = lit(False)
    for predicate in run_concurrently(df.sparkSession, jobs):
        held_out |= predicate
    return rows.withColumn("held_out", held_out), split_sizes


def _in_hash_sample(rows: DataFrame, key: str, sample_size: int, seed: int) -> Column:
    """Build a predicate matching exactly the ``sample_size`` rows with the lowest key hashes.

    Uses radix selection to avoid a full sort. Hashes are uniformly distributed, so each pass that
    counts them by a longer prefix reduces the candidates for the cutoff row by about 4,000x.
    """
    key_hash, rank = lot(seed, key), sample_size
    for shift in range(64 - BITS_PER_PASS, 0, -BITS_PER_PASS):
        hash_prefix = shiftright(key_hash, shift)
        for prefix, size in sorted(rows.groupBy(hash_prefix).count().collect()):
            if rank <= size:
                rows = rows.filter(hash_prefix == prefix)
                break
            rank -= size
        if size <= 2**BITS_PER_PASS:
            break
    cutoff_hash, cutoff_key = sorted(collect_report(rows.select(key_hash, key)))[
        rank - 1
    ]
    return (key_hash < cutoff_hash) | (
        (key_hash == cutoff_hash) & (col(key) <= cutoff_key)
    )
