"""Tests for chart data, report tables and the price board."""

import pytest

from pumphouse.operators import charts, marts
from pumphouse.operators.fact import build_fact
from pumphouse.operators.staging import parse_wide_prices
from tests.support import (
    TODAY,
    parse_date,
    days_ago,
    feed,
    make_price_row,
    make_prices_df,
    to_decimal,
    rows,
    weekly_observations,
)


def make_summary(*series):
    return marts.summarise_series(build_fact(make_prices_df(*series)))


@pytest.fixture
def leap_year_feed():
    """Return a feed whose latest price falls on a leap day, for a different outlet and grade."""
    return parse_wide_prices(
        feed(
            make_price_row(parse_date("2023-02-27"), 1.0),
            make_price_row(parse_date("2023-02-28"), 2.0),
            make_price_row(parse_date("2023-02-28"), 2.5),
            make_price_row(parse_date("2024-02-29"), None, 3.0, outlet=2),
            make_price_row(parse_date("2025-01-01"), None),
        )
    )


@pytest.mark.parametrize(("months", "expected"), [(12, [2, 2.5]), (None, [1, 2, 2.5])])
def test_slice_history_looks_back_from_latest_source_date(
    leap_year_feed, months, expected
):
    sliced_df = charts.slice_history(leap_year_feed, ["ron95", "lpg"], months)
    assert rows(sliced_df, "position", "price_rm") == list(
        enumerate(map(to_decimal, expected), start=1)
    )


def test_slice_history_requires_at_least_one_grade(leap_year_feed):
    with pytest.raises(ValueError, match="at least one grade"):
        charts.slice_history(leap_year_feed, [], 12)


def test_slice_extents(leap_year_feed):
    assert rows(charts.slice_extents(leap_year_feed, ["ron95"])) == [
        (1, 1, "1Y", 2, to_decimal(2), to_decimal(2.5)),
        (1, 1, "5Y", 3, to_decimal(1), to_decimal(2.5)),
        (1, 1, "All", 3, to_decimal(1), to_decimal(2.5)),
    ]


def test_date_matrix_and_aligned_arrays_do_not_fill_missing_values():
    feed_df = feed(
        make_price_row(days_ago(14), None),
        make_price_row(days_ago(7), 2.0),
        make_price_row(days_ago(7), 2.1),
    )
    matrix_df = charts.build_date_matrix(
        parse_wide_prices(feed_df.union(feed(make_price_row(TODAY, None, 3.0))))
    )
    assert rows(matrix_df) == [
        (1, 1, days_ago(7), to_decimal(2.1), None, True),
        (1, 1, TODAY, None, to_decimal(3), False),
    ]
    assert rows(charts.align_by_series(matrix_df), "fuel_type", "dates", "prices") == [
        ("diesel", ["2025-10-02", "2025-10-09"], [None, 3.0]),
        ("ron95", ["2025-10-02", "2025-10-09"], [2.1, None]),
    ]


def test_price_range_below_half_a_sen_is_flat():
    summary_df = make_summary(
        weekly_observations([2.0, 2.0049]),
        weekly_observations([2.0, 2.0, 2.0, 2.0, 2.005], outlet=2),
    )
    assert rows(
        charts.compute_range_position(summary_df),
        "is_flat",
        "latest_position",
        "avg_position",
    ) == [
        (False, 1.0, 0.2),
        (True, 0.5, 0.5),
    ]
