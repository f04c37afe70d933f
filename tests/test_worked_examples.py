"""Test batch and streaming queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from orderloom.catalog import QUERIES
from tests.marketplaces import NAN, order, write
from tests.support import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write(tmp_path, **tables))


def make_timestamp(day_of_year: int, time: str = "00:00:00") -> str:
    """Return a timestamp string for the given day of 2018, where day 1 is January 1."""
    return f"{date.fromordinal(date(2018, 1, 1).toordinal() + day_of_year - 1)} {time}"


def make_item(
    order_id, line_number=1, product_id="p", seller_id="s", price="10.00"
) -> tuple:
    return order_id, line_number, product_id, seller_id, price and Decimal(price), None


def make_payment(order_id, amount, sequence_number=1, payment_type="credit") -> tuple:
    return order_id, sequence_number, payment_type, 1, amount and Decimal(amount)


def make_review(order_id, score, created_at=make_timestamp(9), review_id="r") -> tuple:
    return review_id, order_id, score, None, created_at


def make_customer(order_id, unique_customer_id="u", state="AA") -> tuple:
    return f"c-{order_id}", unique_customer_id, 1, "vila", state


def product(name) -> tuple:
    """Build a product row that uses `name` as both its ID and its category."""
    return name, name, 1.0, 1.0, 1.0, 1.0


def update(sequence_number, day_of_month, *order_row) -> tuple:
    return sequence_number, datetime(2018, 9, day_of_month), *order_row


def test_tie_at_rank_ten_is_broken_by_name_ascending(run):
    names = "kjihgfedcba"
    tables = {
        "market_orders": [order("o"), order("x", status="cancelled")],
        "order_items": [make_item("o", i, name, name) for i, name in enumerate(names)]
        + [make_item("o", 99, "k", "k", "0.01"), make_item("x", 1, "j", "j")],
        "products": list(map(product, names)),
        "sellers": [(name, 1, "vila", "AA") for name in names],
    }
    categories = run("top_categories_by_revenue", **tables).collect()
    sellers = run("top_sellers", **tables).collect()
    assert (
        [row[1] for row in categories]
        == [row[1] for row in sellers]
        == list("kabcdefghi")
    )
    assert tuple(categories[0]) == (1, "k", 1, 10.01, 5.01)
    assert tuple(sellers[0]) == (1, "k", "AA", 1, 10.01, None)


def test_state_revenue_averages_per_payment_and_rounds_half_away_from_zero(run):
    state_revenue_df = run(
        "revenue_by_state",
        market_orders=[order("a"), order("b"), order("nobody's")],
        market_customers=[make_customer("a"), make_customer("b", state=None)],
        order_payments=[
            make_payment("a", "1.00"),
            make_payment("a", "1.01", 2),
            make_payment("a", None, 3),
        ]
        + [
            make_payment("b", "-1.00"),
            make_payment("b", "-1.01", 2),
            make_payment("nobody's", "9.00"),
        ],
    )
    assert_rows_equal(
        state_revenue_df, [("AA", 1, 2.01, 1.01), (None, 1, -2.01, -1.01)], ordered=True
    )


def test_worst_categories_require_thirty_reviews_and_rank_null_scores_first(run):
    categories = {"few": (29, 1), "enough": (30, 2), "unscored": (30, None)}
    worst_categories_df = run(
        "worst_reviewed_categories",
        order_items=[
            make_item(name, i, name)
            for name, (count, _) in categories.items()
            for i in range(count)
        ],
        order_reviews=[
            make_review(name, score) for name, (_, score) in categories.items()
        ],
        products=list(map(product, categories)),
    )
    assert_rows_equal(
        worst_categories_df,
        [(1, "unscored", 30, None), (2, "enough", 30, 2.0)],
        ordered=True,
    )


def test_missing_measurements_are_imputed_with_median_of_valid_values(run):
    weights = {"a": 0.0, "b": 3.0, "c": NAN, "d": None}
    cleaned_df = run(
        "products_clean",
        products=[
            (name, None, weight, None, 1.0, 1.0) for name, weight in weights.items()
        ],
    )
    imputed_weights = weights | {"c": 1.5, "d": 1.5}
    assert_rows_equal(
        [row[:5] for row in cleaned_df.collect()],
        [
            (name, "unknown", "unknown", weight, None)
            for name, weight in imputed_weights.items()
        ],
    )


def test_shares_of_negative_total_round_half_away_from_zero(run):
    payments = [
        make_payment("a", "-15.00"),
        make_payment("a", "-1.00", 2, None),
        make_payment("a", None, 3, "debit"),
    ]
    shares_df = run(
        "payment_value_share", market_orders=[order("a")], order_payments=payments
    )
    assert_rows_equal(
        shares_df, [("credit", -15.0, 93.8), (None, -1.0, 6.3), ("debit", 0.0, 0.0)]
    )


def test_cohort_retention_counts_distinct_customers_per_month(run):
    purchases = {
        "a": ("u", 1),
        "b": ("u", 31),
        "c": ("v", 5),
        "d": ("u", 60),
        "e": ("u", 61),
    }
    cohorts_df = run(
        "cohort_retention",
        market_orders=[
            order(order_id, make_timestamp(day))
            for order_id, (_, day) in purchases.items()
        ],
        market_customers=[
            make_customer(order_id, customer)
            for order_id, (customer, _) in purchases.items()
        ],
    )
    assert_rows_equal(
        cohorts_df, [("2018-01", 0, 2, 3, 2, 100.0), ("2018-01", 2, 1, 2, 2, 50.0)]
    )


def test_repeat_rate_only_counts_purchases_after_first_delivery_within_follow_up_window(
    run,
):
    second_orders = {
        "early": make_timestamp(8),
        "in time": make_timestamp(188),
        "too late": make_timestamp(188, "00:00:01"),
    }
    orders = [
        order(f"{customer} 1", make_timestamp(1), make_timestamp(8))
        for customer in second_orders
    ]
    orders += [
        order(f"{customer} 2", purchased_at)
        for customer, purchased_at in second_orders.items()
    ]
    orders += [order("too recent 1", make_timestamp(100), make_timestamp(101))]
    customers = [make_customer(row[0], row[0][:-2]) for row in orders]
    repeat_rates_df = run(
        "repeat_rate_by_first_order", market_orders=orders, market_customers=customers
    )
    assert_rows_equal(repeat_rates_df, [("On-time/Early", None, 3, 1, 100 / 3)])


def test_order_becomes_overdue_unless_closed_strictly_before_deadline(run):
    orders = [order("early"), order("on the dot", delivered=make_timestamp(11))]
    orders += [order("lost", status="packing"), order("called off", status="cancelled")]
    orders += [order("impossible", delivered=make_timestamp(1))]
    assert_rows_equal(
        run("daily_order_backlog", market_orders=orders),
        [
            (None, date(2018, 1, 1), 3, 0, 0, 3, 0),
            (None, date(2018, 1, 8), 0, 1, 0, 2, 0),
            (None, date(2018, 1, 11), 0, 1, 2, 1, 1),
        ],
    )


def test_late_orders_join_reviews_within_thirty_days_inclusive(run):
    review_times = [
        make_timestamp(9, "23:59:59"),
        make_timestamp(10),
        make_timestamp(40),
        make_timestamp(70),
        make_timestamp(70, "00:00:01"),
    ]
    reviews = [
        make_review("a", 3, created_at, f"r{i}")
        for i, created_at in enumerate(review_times)
    ]
    reviews += [make_review("a", 4, make_timestamp(40))]
    matched_df = run(
        "stream_late_order_reviews",
        market_orders=[order("a", delivered=make_timestamp(40))],
        order_reviews=reviews * 2,
    )
    assert_rows_equal(matched_df, [("a", f"r{i}", 3, 30, i == 1) for i in (1, 2, 3)])


def test_reviews_are_deduplicated_and_each_falls_in_seven_sliding_windows(run):
    reviews = [
        make_review("a", 1, make_timestamp(7, "23:59:59")),
        make_review("a", 4, make_timestamp(13), "r2"),
    ] * 2
    window_metrics = [(1, 1.0, 100.0)] * 6 + [(2, 2.5, 50.0)] + [(1, 4.0, 0.0)] * 6
    expected = [
        (date(2018, 1, start_day), *row)
        for start_day, row in enumerate(window_metrics, 1)
    ]
    assert_rows_equal(
        run("stream_daily_review_scores", order_reviews=reviews), expected
    )
    latest_reviews_df = run("stream_latest_reviews", order_reviews=reviews)
    assert_rows_equal(
        latest_reviews_df, [("a", "r2", 4, datetime(2018, 1, 13), False, 2)]
    )


def test_payments_are_deduplicated_in_monthly_revenue_but_not_in_customer_totals(run):
    tables = {
        "market_orders": [order("a"), order("b", "soon")],
        "market_customers": [make_customer("a"), make_customer("b")],
        "order_payments": [make_payment("a", "5")] * 2
        + [make_payment("a", None, 2), make_payment("z", "1")],
    }
    assert_rows_equal(run("stream_monthly_revenue", **tables), [("2018-01", 2, 1, 5.0)])
    purchased_at = datetime(2018, 1, 1, 12)
    assert_rows_equal(
        run("stream_customer_totals", **tables),
        [("u", purchased_at, purchased_at, 2, 10.0, True)],
    )


def test_first_late_delivery_update_flags_order_and_latest_update_sets_status(run):
    tables = {
        "market_orders": [order("a", status="placed"), order("b", status="placed")],
        "order_updates": [
            update(1, 3, *order("a", status="cancelled")),
            update(3, 2, *order("a", delivered=make_timestamp(15))),
            update(2, 2, *order("a", delivered=make_timestamp(12))),
            update(4, 1, *order("new", delivered=make_timestamp(10, "23:59:59"))),
        ],
    }
    flags_df = run("stream_late_delivery_flags", **tables)
    assert_rows_equal(flags_df, [("a", datetime(2018, 9, 2), 2, None, None)])
    funnel_df = run("stream_status_funnel", **tables)
    assert_rows_equal(
        funnel_df,
        [(status, 1, 33.33) for status in ("cancelled", "delivered", "placed")],
    )
