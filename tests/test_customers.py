"""Invariant checks for clusters, samples and estimated scores, which have no single correct result."""

import math

import numpy as np
import pandas as pd
import pytest

from orderloom.customers import rfm
from orderloom.operators.summaries import create_report_df
from orderloom.warehouse.terms import CUSTOMER_UNIQUE_ID
from tests.brute_force import squared_distances, standardize, median_kmeans_inertia
from tests.support import run_reference_query

CUSTOMER_SCHEMA = (
    f"{CUSTOMER_UNIQUE_ID} string, recency_days int, frequency bigint, monetary double"
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def customers(folder):
    return run_reference_query("customer_lifetime_value", folder).set_index(
        CUSTOMER_UNIQUE_ID
    )


def _build_rfm_features(customers: pd.DataFrame) -> np.ndarray:
    log_spend = np.log1p(customers.monetary.clip(lower=0))
    return standardize(
        np.column_stack([customers.recency_days, customers.frequency, log_spend])
    )


def _assert_good_clustering(points: np.ndarray, labels: pd.Series) -> None:
    assert sorted(labels.unique()) == [0, 1, 2, 3]
    distances = squared_distances(
        points, [points[labels == label].mean(axis=0) for label in range(4)]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[range(len(points)), labels].sum() <= 1.05 * median_kmeans_inertia(
        points, 4
    )


def test_frequency_is_binned_by_rank_and_duplicate_bin_edges_each_count(spark):
    rows = [(f"u{i}", 1, 1, 100.0 if i == 6 else 5.0) for i in range(7)]
    scored = (
        rfm.with_segments(create_report_df(spark, rows, CUSTOMER_SCHEMA))
        .sort(CUSTOMER_UNIQUE_ID)
        .toPandas()
    )
    assert scored.f_score.tolist() == [1, 1, 2, 3, 4, 5, 5]
    assert scored.m_score.tolist() == [1] * 6 + [5]
    assert scored.r_score.tolist() == [5] * 7
