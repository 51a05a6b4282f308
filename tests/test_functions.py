"""Tests for exact rounding, date and display formatting functions."""

import math
import random
from datetime import UTC, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pumphouse.functions import dates, display, exact
from tests.support import (
    collect_column,
    override_conf,
    parse_date,
    make_df,
    collect_single_row,
    to_decimal,
)


def evaluate_column_function(function, data_type, values):
    input_df = make_df(f"id int, value {data_type}", list(enumerate(values)))
    return collect_column(
        input_df.withColumn("result", function(F.col("value"))), "result", order="id"
    )


def test_to_price_rounds_half_away_from_zero_and_nulls_invalid_values():
    values = [
        2.00005,
        -2.00005,
        2.0500000001,
        999999.9999,
        999999.99995,
        math.inf,
        math.nan,
        None,
    ]
    expected = [
        to_decimal(2.0001),
        to_decimal(-2.0001),
        to_decimal(2.05),
        to_decimal(999999.9999),
        None,
        None,
        None,
        None,
    ]
    assert (
        evaluate_column_function(lambda _: exact.to_price("value"), "double", values)
        == expected
    )


@pytest.mark.parametrize(("start", "step"), [(-2_000_000, 1), (-(10**11), 50_005)])
def test_to_price_matches_decimal_cast_on_five_decimal_values(spark, start, step):
    values_df = spark.range(start, -start, step).select(
        (F.col("id") / 100_000).alias("value")
    )
    matches_cast = exact.to_price("value").eqNullSafe(
        F.col("value").try_cast("decimal(10,4)")
    )
    assert values_df.filter(~matches_cast).isEmpty()


def test_to_ticks_is_exact_over_full_price_range():
    rng = random.Random(1)
    ticks = [rng.randrange(-(10**10) + 1, 10**10) for _ in range(2000)]
    amounts = [to_decimal(count).scaleb(-4) for count in ticks]
    assert evaluate_column_function(exact.to_ticks, "decimal(10,4)", amounts) == ticks


def test_rounded_divide_matches_fractions_at_and_near_ties():
    rng = random.Random(2)
    pairs = []
    for _ in range(2000):
        half_denominator = rng.randrange(1, 10 ** rng.randrange(1, 8))
        tie_numerator = half_denominator * (
            2 * rng.randrange(10 ** rng.randrange(1, 7)) + 1
        )
        signs = rng.choice([1, -1]), rng.choice([1, -1])
        pairs += [
            ((tie_numerator + offset) * signs[0], 2 * half_denominator * signs[1])
            for offset in (-1, 0, 1)
        ]

    def round_half_away_from_zero(ratio):
        return math.copysign(math.floor(abs(ratio) + Fraction(1, 2)), ratio)

    results = evaluate_column_function(
        lambda p: exact.rounded_divide(p[0], p[1]), "array<bigint>", pairs
    )
    assert results == [round_half_away_from_zero(Fraction(*pair)) for pair in pairs]


def test_percent_change_is_null_for_zero_base_and_never_negative_zero():
    pairs = [
        [to_decimal(1), to_decimal(0)],
        [to_decimal(1), None],
        [to_decimal(999.9999), to_decimal(1000)],
        [to_decimal(2.0201), to_decimal(2)],
    ]
    results = evaluate_column_function(
        lambda p: exact.percent_change(p[0], p[1], 2), "array<decimal(10,4)>", pairs
    )
    assert list(map(str, results)) == ["None", "None", "0.0", "1.01"]


@pytest.mark.parametrize("base", [2.05, 3.333, 14.999])
def test_stddev_rounds_half_up(base):
    # Fifteen equal prices and one that is 0.001 higher have a sample stddev of exactly 0.00025.
    prices_df = make_df(
        "price decimal(10,4)",
        [(to_decimal(base),)] * 15 + [(to_decimal(base) + to_decimal(0.001),)],
    )
    assert (
        collect_single_row(
            prices_df.agg(exact.rounded_stddev("price").alias("deviation"))
        )["deviation"]
        == 0.0003
    )


def test_week_starts_on_thursday_including_pre_epoch_dates():
    input_dates = [
        parse_date("2025-10-08"),
        parse_date("2025-10-09"),
        parse_date("2025-10-12"),
        parse_date("1969-12-31"),
    ]
    expected = [
        parse_date("2025-10-02"),
        parse_date("2025-10-09"),
        parse_date("2025-10-09"),
        parse_date("1969-12-25"),
    ]
    assert evaluate_column_function(dates.week_start, "date", input_dates) == expected


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 10, 9, 0, 0, tzinfo=UTC),
        datetime(2025, 10, 9, 23, 59, tzinfo=UTC),
    ]
    with override_conf(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert (
            evaluate_column_function(dates.to_utc_date, "timestamp", timestamps)
            == [parse_date("2025-10-09")] * 2
        )


def test_parse_iso_date_accepts_only_valid_dates_in_strict_format():
    invalid_dates = [
        "2025-02-29",
        "2025-1-05",
        " 2025-01-05",
        "2025-01-05\n",
        "2025-01-05T00",
        "0000-01-01",
    ]
    results = evaluate_column_function(
        dates.parse_iso_date, "string", ["2024-02-29", *invalid_dates, "", None]
    )
    assert results == [parse_date("2024-02-29")] + [None] * 8


def test_format_money():
    values = [2.675, -2.305, 1234.5, None]
    assert evaluate_column_function(display.format_money, "double", values) == [
        "RM2.68",
        "RM-2.31",
        "RM1234.50",
        "n/a",
    ]


def test_format_signed_preserves_sign_of_near_zero_values():
    values = [1.005, -0.004, 0.0, None]
    results = evaluate_column_function(
        lambda value: display.format_signed(value, "%"), "double", values
    )
    assert results == ["+1.01%", "-0.00%", "no change", "n/a"]


def test_change_direction_is_flat_below_display_precision():
    values = [to_decimal(0.005), to_decimal(-0.005), to_decimal(0.0049), None]
    assert evaluate_column_function(
        display.change_direction, "decimal(11,4)", values
    ) == ["up", "down", "flat", "flat"]
