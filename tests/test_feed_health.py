"""Tests for stale series detection, change row reconciliation and fuel grade drift."""

from pyspark.sql import functions as F

from pumphouse.operators import feed_health
from pumphouse.operators.staging import parse_wide_prices
from tests.support import TODAY, days_ago, feed, make_price_row, to_decimal, rows


def make_change_row(price_date, amount):
    return (1, 1, "change", price_date, amount)


def test_stale_series_report_widest_stale_scope():
    feed_df = feed(
        make_price_row(days_ago(21), 2.0),
        make_price_row(days_ago(22), 2.0, 3.0),
        make_price_row(days_ago(30), 2.0, outlet=2),
        make_price_row(days_ago(30), 2.5, outlet=2),
        make_price_row(days_ago(40), 2.0, source=2, outlet=3),
        make_price_row(days_ago(-1), 2.0, source=2, outlet=3),
    )
    stale_df = feed_health.find_stale_series(parse_wide_prices(feed_df), TODAY)
    assert rows(
        stale_df, "outlet_id", "fuel_type", "last_price_rm", "age_days", "scope"
    ) == [
        (1, "diesel", to_decimal(3), 22, "grade"),
        (2, "ron95", to_decimal(2.5), 30, "outlet"),
        (3, "ron95", to_decimal(2), 40, "source"),
    ]


def test_change_rows_are_reconciled_only_for_sources_that_publish_them():
    feed_df = feed(
        *[
            make_price_row(days_ago(days), price)
            for days, price in [(35, 2.0), (28, 2.1), (21, 2.3)]
        ],
        *[
            make_price_row(days_ago(14), 2.3),
            make_price_row(TODAY, 2.3),
            make_price_row(TODAY, 2.4),
        ],
        *[
            make_change_row(days_ago(days), amount)
            for days, amount in [(35, 0.0), (28, 0.1), (21, 0.1)]
        ],
        *[make_change_row(days_ago(28), 0.1), make_change_row(days_ago(7), 0.0)],
        make_price_row(TODAY, 2.0, source=2),
    )
    discrepancies_df = feed_health.reconcile_changes(feed_df)
    assert rows(
        discrepancies_df, "price_date", "problem", "published_rm", "computed_rm"
    ) == [
        (days_ago(21), "mismatch", to_decimal(0.1), to_decimal(0.2)),
        (days_ago(14), "no_change_row", None, to_decimal(0)),
        (days_ago(7), "no_level", to_decimal(0), None),
        (TODAY, "ambiguous", None, None),
    ]


def test_grade_drift():
    previous_df = feed(make_price_row(TODAY, 2.0), make_price_row(TODAY, 2.0, source=2))
    current_df = feed(
        make_price_row(TODAY, 2.0, 3.0), make_price_row(TODAY, 2.0, source=3)
    ).withColumn("lpg", F.lit(1.0))
    assert rows(feed_health.detect_grade_drift(previous_df, current_df)) == [
        (1, "diesel", 0, 1, "added"),
        (1, "lpg", 0, 1, "new_column"),
        (1, "ron95", 1, 1, "kept"),
        (2, "ron95", 1, 0, "dropped"),
    ]
