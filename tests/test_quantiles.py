import numpy as np
import pytest

from orderloom.operators.quantiles import MAX_SORTED_VALUES, column_medians, describe
from orderloom.operators.summaries import create_report_df
from tests.marketplaces import INFINITY, NAN
from tests.support import assert_rows_equal

QUANTILES = {"lowest": 0.0, "p20": 0.2, "p50": 0.5, "p99": 0.99, "highest": 1.0}


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    return {
        None: rng.normal(size=1_000),
        "single": np.array([7.0]),
        "copies": np.full(300, 0.1),
        "mostly copies": np.r_[np.zeros(200), -np.zeros(200), rng.normal(size=301)],
        "outliers": np.r_[-1e9, 1e12, rng.normal(-23.5, 1e-4, 500)],
        "neighbouring doubles": 1 + np.arange(201) * np.finfo(float).eps,
        "two heaps": np.r_[np.full(100, 1.0), np.full(100, 2.0)],
    }


@pytest.fixture(scope="module")
def frame(spark, groups):
    rows = [
        (name, x)
        for name, values in groups.items()
        for x in [*values.tolist(), None, NAN]
    ]
    return create_report_df(
        spark, [*rows, ("nothing", NAN)], "g string, x double"
    ).repartition(4)


@pytest.mark.parametrize("max_sorted", [MAX_SORTED_VALUES, 250, 2])
def test_quantiles_are_exact_for_any_sort_threshold(frame, groups, max_sorted):
    stats_df = describe(frame, ["x"], QUANTILES, ["g"], max_sorted=max_sorted)
    expected = [
        (
            name,
            "x",
            len(x),
            x.mean(),
            x.std(ddof=1) if len(x) > 1 else None,
            x.min(),
            x.max(),
        )
        + tuple(np.quantile(x, list(QUANTILES.values())))
        for name, x in groups.items()
    ]
    assert_rows_equal(stats_df, expected)


def test_quantiles_without_interpolation_use_lower_value(frame, groups):
    stats_df = describe(
        frame, ["x"], QUANTILES, ["g"], interpolate=False, max_sorted=50
    )
    for row in stats_df.collect():
        expected = np.quantile(groups[row.g], list(QUANTILES.values()), method="lower")
        assert [row[name] for name in QUANTILES] == expected.tolist()


def test_quantile_search_converges_on_infinite_ranges(spark):
    values = [-INFINITY, -1.7e308, 1.0, 2.0, 3.0, 4.0, 1.7e308, INFINITY, INFINITY]
    df = create_report_df(spark, [(x,) for x in values], "x double")
    stats_df = describe(df, ["x"], {"median": 0.5, "highest": 1.0}, max_sorted=2)
    assert_rows_equal(stats_df.select("median", "highest"), [(3.0, INFINITY)])


def test_medians_ignore_nulls_and_nans_per_column(spark):
    rows = [(1.0, None, None), (2.0, 5.0, NAN), (NAN, 6.0, None), (None, 100.0, None)]
    df = create_report_df(spark, rows, "a double, b double, c double")
    assert_rows_equal(column_medians(df, ["a", "b", "c"]), [(1.5, 6.0, None)])
