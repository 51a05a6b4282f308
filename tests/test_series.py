"""Tests for time series calculations at date boundaries."""

from pumphouse.operators import series
from pumphouse.operators.fact import build_fact
from pumphouse.operators.staging import parse_wide_prices
from tests.support import (
    TODAY,
    collect_column,
    dated_observations,
    parse_date,
    days_ago,
    feed,
    make_price_row,
    make_prices_df,
    to_decimal,
    rows,
    weekly_observations,
)


def test_year_on_year_around_leap_days():
    history = {
        "2023-02-28": 2,
        "2023-03-01": 9,
        "2024-02-29": 3,
        "2025-02-28": 4,
        "2025-03-01": 6,
    }
    yoy_df = series.year_on_year(make_prices_df(dated_observations(history)))
    assert collect_column(yoy_df, "price_1y_ago_rm") == [
        None,
        None,
        to_decimal(2),
        to_decimal(9),
        to_decimal(3),
    ]
    assert collect_column(yoy_df, "yoy_change_pct") == [None, None, 50.0, -55.56, 100.0]


def test_rolling_range_uses_363_day_lookback():
    history = [
        weekly_observations([price], last=days_ago(days))
        for days, price in [(364, 9), (363, 2), (0, 3)]
    ]
    columns = [
        "observations",
        "low_52w_rm",
        "high_52w_rm",
        "avg_52w_rm",
        "new_high",
        "new_low",
    ]
    rows_by_date = rows(
        series.rolling_range(make_prices_df(*history)), "price_date", *columns
    )
    assert [row[1:] for row in rows_by_date] == [
        (1, to_decimal(9), to_decimal(9), 9.0, False, False),
        (2, to_decimal(2), to_decimal(9), 5.5, False, True),
        (2, to_decimal(2), to_decimal(3), 2.5, True, False),
    ]


def test_record_moves_exclude_ties():
    record_moves_df = series.find_record_moves(
        build_fact(make_prices_df(weekly_observations([2.0, 2.0, 2.1, 2.0, 1.7, 1.8])))
    )
    assert rows(
        record_moves_df, "record_number", "change_rm", "previous_record_rm"
    ) == [
        (1, to_decimal(0.1), None),
        (2, to_decimal(-0.3), to_decimal(0.1)),
    ]


def test_price_spells_allow_gaps_of_at_most_21_days():
    spells_df = series.build_price_spells(
        make_prices_df(
            weekly_observations([2, None, None, 2, None, None, None, 2, 3, 3, 1])
        )
    )
    assert rows(spells_df, "start_date", "end_date", "observations", "ended_by") == [
        (days_ago(70), days_ago(49), 2, "gap"),
        (days_ago(21), days_ago(21), 1, "increase"),
        (days_ago(14), days_ago(7), 2, "decrease"),
        (TODAY, TODAY, 1, "end"),
    ]


def test_weekly_resampling_forward_fills_up_to_21_days_and_never_backfills():
    history = dated_observations(
        {"2025-01-02": 2, "2025-02-08": 3, "2025-02-10": 4, "2025-02-15": 5}
    )
    assert rows(
        series.resample_weekly(make_prices_df(history)),
        "week_date",
        "price_rm",
        "age_days",
    ) == [
        *[
            (parse_date(f"2025-01-{2 + age:02}"), to_decimal(2), age)
            for age in (0, 7, 14, 21)
        ],
        (parse_date("2025-02-13"), to_decimal(4), 3),
    ]


def test_monthly_bars_use_time_weighted_average_price():
    history_df = make_prices_df(
        dated_observations({"2025-01-25": 2, "2025-02-03": 4, "2025-03-30": 5})
    )
    bars_df = series.monthly_bars(history_df, as_of=parse_date("2025-04-02"))
    assert rows(
        bars_df, "month_start", "days_covered", "open_rm", "close_rm", "avg_price_rm"
    ) == [
        (parse_date("2025-01-01"), 7, to_decimal(2), to_decimal(2), 2.0),
        (
            parse_date("2025-02-01"),
            24,
            to_decimal(2),
            to_decimal(4),
            (2 * 2 + 22 * 4) / 24,
        ),
        (parse_date("2025-03-01"), 2, to_decimal(5), to_decimal(5), 5.0),
        (parse_date("2025-04-01"), 2, to_decimal(5), to_decimal(5), 5.0),
    ]


def test_spreads_require_benchmark_price_on_same_date():
    feed_df = feed(
        make_price_row(days_ago(14), None, 9.0),
        make_price_row(days_ago(7), 2.0, 1.9),
        make_price_row(TODAY, 2.0, 2.3),
    )
    expected = [(1, 1, "diesel", 2025, 2, to_decimal(-0.1), to_decimal(0.3), 0.1, 1)]
    assert rows(series.grade_spreads(parse_wide_prices(feed_df))) == expected
    assert rows(series.grade_spreads(parse_wide_prices(feed_df.drop("ron95")))) == []
