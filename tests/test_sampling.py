from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, when

from orderloom.operators import sampling
from orderloom.operators.sampling import sample_rows, stratified_holdout


def _ids(df) -> set[int]:
    return {row.id for row in df.collect()}


def test_sample_has_exact_size_and_depends_only_on_keys_and_seed(spark):
    df = spark.range(20_000)
    sampled_ids = _ids(sample_rows(df, "id", 2_000, seed=42))
    assert len(sampled_ids) == 2_000
    assert sampled_ids == _ids(sample_rows(df.repartition(7), "id", 2_000, seed=42))
    assert len(sampled_ids & _ids(sample_rows(df, "id", 2_000, seed=43))) < 300
    assert (
        max(abs(i / 2_000 - key / 20_000) for i, key in enumerate(sorted(sampled_ids)))
        < 0.05
    )


def test_sample_larger_than_input_returns_all_rows(spark):
    assert _ids(sample_rows(spark.range(3), "id", 2_000, seed=42)) == {0, 1, 2}


def test_holdout_takes_exact_fraction_of_each_stratum(spark):
    key = col("id")
    df = spark.range(1_005).withColumn("s", when(key < 2, "a").when(key < 5, "b"))
    split_df, sizes = stratified_holdout(df, "id", "s", Fraction(1, 5), seed=42)
    assert sizes == {"a": (2, 0), "b": (2, 1), None: (800, 200)}
    holdout_ids = _ids(split_df.filter("held_out"))
    assert (split_df.count(), len(holdout_ids), len(holdout_ids & {2, 3, 4})) == (
        1_005,
        201,
        1,
    )
    repartitioned_df, _ = stratified_holdout(
        df.repartition(3), "id", "s", Fraction(1, 5), seed=42
    )
    assert _ids(repartitioned_df.filter("held_out")) == holdout_ids


@pytest.mark.parametrize("bits_per_pass", [sampling.BITS_PER_PASS, 3])
def test_holdout_matches_sort_based_sample(spark, monkeypatch, bits_per_pass):
    monkeypatch.setattr(sampling, "BITS_PER_PASS", bits_per_pass)
    df = spark.range(5_000).withColumn("s", lit("all"))
    split_df, _ = stratified_holdout(df, "id", "s", Fraction(1, 5), seed=7)
    assert _ids(split_df.filter("held_out")) == _ids(
        sample_rows(df, "id", 1_000, seed=7)
    )


def test_holdout_rejects_too_many_strata(spark):
    with pytest.raises(ValueError, match="at most"):
        stratified_holdout(spark.range(1_000), "id", "id", Fraction(1, 5), seed=42)
