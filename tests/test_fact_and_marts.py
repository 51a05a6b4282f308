"""Tests for the fact table and marts against hand-calculated results.

The example series ends on a leap day, has a row exactly 364 days before its last date,
and has two price moves of equal magnitude.
"""

import pytest

from pumphouse.operators import marts
from pumphouse.operators.fact import FACT_SCHEMA, build_fact
from tests.support import (
    TODAY,
    collect_column,
    dated_observations,
    parse_date,
    make_df,
    collect_single_row,
    make_prices_df,
    to_decimal,
    rows,
    weekly_observations,
)

EXAMPLE_SERIES = {
    "2023-02-23": 2.00,
    "2023-03-02": 2.10,
    "2023-12-28": 2.10,
    "2024-01-04": 2.30,
    "2024-02-29": 2.10,
}


@pytest.fixture
def fact():
    return build_fact(make_prices_df(dated_observations(EXAMPLE_SERIES)))


def test_fact_rows(fact):
    columns = [
        "days_since_prev",
        "change_rm",
        "change_pct",
        "movement",
        "rolling_avg_52w",
    ]
    assert rows(fact, "recency_rank", *columns) == [
        (1, 56, to_decimal(-0.2), -8.696, "decrease", 2.12),
        (2, 7, to_decimal(0.2), 9.524, "increase", 2.125),
        (3, 301, to_decimal(0), 0.0, "unchanged", 2.0667),
        (4, 7, to_decimal(0.1), 5.0, "increase", 2.05),
        (5, None, None, None, "first_observation", 2.0),
    ]


def test_fact_matches_declared_schema(fact):
    assert fact.dtypes == make_df(FACT_SCHEMA, []).dtypes


def test_rolling_average_uses_52_row_window_regardless_of_gaps():
    values = [54.0] + [None] * 10 + [2.0] * 52
    assert collect_column(
        build_fact(make_prices_df(weekly_observations(values))), "rolling_avg_52w"
    )[-2:] == [3.0, 2.0]


def test_conflicting_prices_remain_separate_rows_in_ascending_order():
    fact_df = build_fact(
        make_prices_df(
            weekly_observations([2.2]),
            weekly_observations([0.0]),
            weekly_observations([2.0]),
        )
    )
    assert rows(
        fact_df, "price_rm", "days_since_prev", "change_pct", "recency_rank"
    ) == [
        (to_decimal(0), None, None, 3),
        (to_decimal(2), 0, None, 2),
        (to_decimal(2.2), 0, 10.0, 1),
    ]


def test_summary(fact):
    assert collect_single_row(marts.summarise_series(fact)) == {
        "source_id": 1,
        "outlet_id": 1,
        "fuel_type": "ron95",
        "latest_price_date": parse_date("2024-02-29"),
        "latest_price_rm": to_decimal(2.1),
        "latest_change_rm": to_decimal(-0.2),
        "latest_change_pct": -8.696,
        "latest_movement": "decrease",
        "low_52w_rm": to_decimal(2.1),
        "high_52w_rm": to_decimal(2.3),
        "avg_52w_rm": 2.1667,
        "pct_vs_52w_avg": -3.08,
        "price_1y_ago_rm": to_decimal(2),
        "yoy_change_pct": 5.0,
        "all_time_low_rm": to_decimal(2),
        "all_time_high_rm": to_decimal(2.3),
        "first_price_date": parse_date("2023-02-23"),
        "weeks_tracked": 5,
        "weeks_price_moved": 3,
        "pct_weeks_price_moved": 75.0,
    }


def test_single_observation_summary_has_null_change_metrics():
    summary = collect_single_row(
        marts.summarise_series(build_fact(make_prices_df(weekly_observations([1.99]))))
    )
    assert (summary["latest_price_date"], summary["pct_vs_52w_avg"]) == (TODAY, 0.0)
    null_columns = [
        "latest_change_rm",
        "price_1y_ago_rm",
        "yoy_change_pct",
        "pct_weeks_price_moved",
    ]
    assert [summary[column] for column in null_columns] == [None] * 4


def test_movement_crosses_year_boundary_but_net_change_does_not(fact):
    columns = [
        "avg_price_rm",
        "volatility_rm",
        "net_change_pct",
        "weeks_up",
        "weeks_down",
    ]
    assert rows(
        marts.compute_annual_stats(fact),
        "price_year",
        "weeks_observed",
        *columns,
        "weeks_flat"
    ) == [
        (2023, 3, 2.0667, 0.0577, 5.0, 1, 0, 1),
        (2024, 2, 2.2, 0.1414, -8.7, 1, 1, 0),
    ]


def test_rank_moves_breaks_ties_by_latest_date(fact):
    expected = [
        parse_date("2024-02-29"),
        parse_date("2024-01-04"),
        parse_date("2023-03-02"),
    ]
    assert (
        collect_column(marts.rank_moves(fact), "price_date", order="move_rank")
        == expected
    )


def test_rank_moves_keeps_top_five_and_excludes_constant_series():
    fact_df = build_fact(
        make_prices_df(
            weekly_observations([1, 2, 4, 7, 11, 16, 22]),
            weekly_observations([2, 2, 2], outlet=2),
        )
    )
    assert rows(marts.rank_moves(fact_df), "outlet_id", "move_rank", "change_rm") == [
        (1, rank, to_decimal(7 - rank)) for rank in range(1, 6)
    ]
