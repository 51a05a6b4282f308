"""Test the built-in queries on small edge-case inputs against hand-calculated results."""

import pytest

from pumphouse.queries import analysis, quality, reports
from pumphouse.sources.inputs import SOURCES_SCHEMA
from tests.support import (
    FEED_SCHEMA,
    SNAPSHOT_SCHEMA,
    TODAY,
    collect_column,
    parse_date,
    days_ago,
    get_file_mtimes,
    make_price_row,
    to_decimal,
    rows,
    write_table,
)

SCHEMAS = {
    "fuel_feed": FEED_SCHEMA,
    "feed_snapshots": SNAPSHOT_SCHEMA,
    "feed_sources": SOURCES_SCHEMA,
    "outlets": "outlet_id bigint, region_code string",
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes lists of rows as input tables and runs a query on them."""

    def run_query(query, *args, **tables):
        for table_name, records in tables.items():
            write_table(
                tmp_path / f"{table_name}.parquet", SCHEMAS[table_name], records
            )
        return query(spark, str(tmp_path), *args)

    return run_query


def test_rollup_averages_rows_and_counts_distinct_outlets(run):
    feed_rows = [
        make_price_row(parse_date("2024-12-31"), 1.0),
        make_price_row(parse_date("2025-01-01"), 2.0),
        make_price_row(parse_date("2025-01-02"), 3.0),
        make_price_row(parse_date("2025-01-02"), 10.0, outlet=2),
    ]
    rollup_df = run(
        analysis.regional_price_rollup, fuel_feed=feed_rows, outlets=[(1, "R01")]
    )
    assert rows(rollup_df.drop("fuel_type", "min_price_rm", "max_price_rm")) == [
        ("all", None, None, 4, 2, 4.0),
        ("region", "R01", None, 3, 1, 2.0),
        ("region", "unknown", None, 1, 1, 10.0),
        ("region_year", "R01", 2024, 1, 1, 1.0),
        ("region_year", "R01", 2025, 2, 1, 2.5),
        ("region_year", "unknown", 2025, 1, 1, 10.0),
        ("year", None, 2024, 1, 1, 1.0),
        ("year", None, 2025, 3, 2, 5.0),
    ]


def test_cheapest_outlets_uses_21_day_lookback_and_breaks_ties_by_recency(run):
    feed_rows = [
        make_price_row(days_ago(22), 1.0, outlet=1),
        make_price_row(days_ago(21), 2.0, outlet=2),
    ]
    feed_rows += [
        make_price_row(TODAY, 2.0, outlet=outlet_id) for outlet_id in range(3, 12)
    ]
    feed_rows += [make_price_row(TODAY, 13.0, outlet=12)]
    cheapest_df = run(
        analysis.cheapest_outlets_by_region, fuel_feed=feed_rows, outlets=[]
    )
    assert collect_column(cheapest_df, "outlet_id", "price_rank") == [*range(3, 12), 2]
    assert set(rows(cheapest_df, "region", "region_avg_rm")) == {("unknown", 3.0)}


def test_breadth_weeks_run_from_thursday_to_wednesday(run):
    price_by_age = {14: 2.0, 7: 2.1, 4: 2.2, 2: 2.2, 1: 2.0, 0: 1.9}
    feed_rows = [
        make_price_row(days_ago(age), price) for age, price in price_by_age.items()
    ]
    breadth_df = run(
        analysis.weekly_movement_breadth, fuel_feed=feed_rows, outlets=[(1, None)]
    )
    assert rows(breadth_df) == [
        ("unknown", "ron95", days_ago(7), 2, 1, 1, 25.0),
        ("unknown", "ron95", TODAY, 0, 1, 0, -100.0),
    ]


def test_annual_averages_round_half_up_and_leave_missing_grades_null(run):
    feed_rows = [
        make_price_row(parse_date("2023-12-31"), None, 3.0),
        make_price_row(days_ago(7), 2.0),
        make_price_row(TODAY, 2.0001),
    ]
    assert rows(run(reports.annual_average_matrix, fuel_feed=feed_rows)) == [
        (1, 1, 2023, None, 3.0),
        (1, 1, 2025, 2.0001, None),
    ]


def test_volatility_requires_two_observations_and_includes_conflicting_prices(run):
    feed_rows = [
        make_price_row(parse_date("2024-12-31"), 9.0),
        make_price_row(days_ago(7), None, 3.0),
    ]
    feed_rows += [
        make_price_row(TODAY, 2.0, 3.0),
        make_price_row(TODAY, 2.0, 3.0),
        make_price_row(TODAY, 4.0),
    ]
    assert rows(run(reports.volatility_trend, fuel_feed=feed_rows)) == [
        (1, 1, "diesel", 2025, 0.0),
        (1, 1, "ron95", 2025, 1.4142),
    ]


def test_digest_ranks_errors_first_and_reports_worst_source(run):
    feed_rows = [make_price_row(days_ago(age), 99.0, source=2) for age in (0, 35)] + [
        make_price_row(TODAY, 99.0)
    ]
    source_rows = [{"source_id": 1}, {"source_id": 2, "fail_on_error": False}]
    digest_rows = rows(
        run(quality.failed_check_digest, fuel_feed=feed_rows, feed_sources=source_rows)
    )
    assert len(digest_rows) == 8
    assert digest_rows[:3] == [
        (1, "price_within_plausible_range", "error", "ERROR", 2, 1, 3, 2),
        (2, "reporting_gaps", "warn", "WARN", 1, 0, 1, 2),
        (3, "not_null_core_fields", "error", "PASS", 0, 0, 0, None),
    ]


def test_backfill_serves_last_successful_publication_and_is_idempotent(
    spark, run, tmp_path
):
    dates = [days_ago(21 - 7 * week) for week in range(4)]
    snapshot_rows = [
        (date, *make_price_row(date, price))
        for date, price in zip(dates, [99.0, 2.0, 99.0, 2.1])
    ]
    snapshot_rows += [
        (dates[3], *make_price_row(dates[1], 2.0)),
        (dates[0], *make_price_row(dates[0], None, source=2)),
    ]
    source_rows = [{"source_id": 2, "fail_on_error": False}]
    store_dir = tmp_path / "store"
    runs_df = run(
        quality.backfill_publications,
        str(store_dir),
        feed_snapshots=snapshot_rows,
        feed_sources=source_rows,
    )
    assert rows(runs_df) == [
        (1, dates[0], "blocked", None, None, 0, 0),
        (1, dates[1], "published", dates[1], dates[1], 1, 0),
        (1, dates[2], "blocked", dates[1], dates[1], 1, 0),
        (1, dates[3], "published", dates[3], dates[3], 1, 1),
        (2, dates[0], "published", dates[0], None, 0, 0),
    ]
    summaries_df = spark.read.parquet(
        str(next(store_dir.glob("*/*-published_summaries")))
    )
    assert rows(summaries_df, "latest_price_rm") == [
        (to_decimal(2),),
        (to_decimal(2.1),),
    ]
    original_mtimes = get_file_mtimes(store_dir)
    assert rows(run(quality.backfill_publications, str(store_dir))) == rows(runs_df)
    assert get_file_mtimes(store_dir) == original_mtimes
