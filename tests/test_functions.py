import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from orderloom.functions.geo import EARTH_RADIUS_KM, great_circle_km
from orderloom.functions.numbers import rounded_ratio
from orderloom.functions.times import hours_between, parse_timestamp, whole_days_between
from orderloom.operators.summaries import create_report_df
from tests.marketplaces import (
    CALENDAR_GAP_TIMESTAMP,
    INFINITY,
    NAN,
    EDGE_CASE_TIMESTAMPS,
    INVALID_TIMESTAMPS,
)


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, rows, schema):
        return [
            row[0]
            for row in create_report_df(spark, rows, schema)
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_parses_only_valid_timestamps_in_exact_format(evaluate):
    valid_timestamps = [
        *EDGE_CASE_TIMESTAMPS,
        CALENDAR_GAP_TIMESTAMP,
        "0001-01-02 00:00:00",
        "9999-12-31 23:59:59",
    ]
    rows = [(text,) for text in (*valid_timestamps, None, *INVALID_TIMESTAMPS)]
    parsed = evaluate(parse_timestamp("text").cast("string"), rows, "text string")
    assert parsed == valid_timestamps + [None] * (1 + len(INVALID_TIMESTAMPS))


def test_whole_days_between_floors_to_24_hour_periods(evaluate):
    start = datetime(2018, 1, 2, 23)
    cases = {
        datetime(2018, 1, 2, 11): -1,
        datetime(2018, 1, 3, 1): 0,
        datetime(2018, 1, 3, 22, 59, 59): 0,
        datetime(2018, 1, 3, 23): 1,
        None: None,
    }
    days = whole_days_between(col("a"), col("b"))
    rows = [(start, end) for end in cases]
    assert evaluate(days, rows, "a timestamp_ntz, b timestamp_ntz") == list(
        cases.values()
    )


def test_durations_ignore_dst_in_session_time_zone(evaluate):
    rows = [(datetime(2017, 10, 14, 12), datetime(2017, 10, 15, 12))]
    hours = hours_between(col("a"), col("b"))
    assert evaluate(hours, rows, "a timestamp_ntz, b timestamp_ntz") == [24.0]


def test_rounded_ratio_rounds_half_away_from_zero_without_float_error(evaluate):
    cases = {
        ("2.01", 2): 1.01,
        ("-2.01", 2): -1.01,
        ("5.35", 2): 2.68,
        ("1.00", 3): 0.33,
        ("1004999999999999999.99", 10**18): 1.0,
        ("1.00", 0): None,
    }
    rows = [(Decimal(total), count) for total, count in cases]
    means = evaluate(
        rounded_ratio("total", "n", 2), rows, "total decimal(28,2), n bigint"
    )
    assert means == list(cases.values())


def test_great_circle_distances(evaluate):
    quarter_circumference = math.pi * EARTH_RADIUS_KM / 2
    cases = {
        (0.0, 0.0, 90.0, 0.0): quarter_circumference,
        (0.0, -90.0, 0.0, 90.0): 2 * quarter_circumference,
        (-23.5, -46.6, -23.5, -46.6): 0.0,
        (None, 0.0, 0.0, 0.0): None,
        (0.0, NAN, 0.0, 0.0): None,
        (0.0, 0.0, INFINITY, 0.0): None,
    }
    distance_km = great_circle_km(*map(col, "abcd"))
    distances = evaluate(
        distance_km, list(cases), "a double, b double, c double, d double"
    )
    assert distances == pytest.approx(list(cases.values()))
