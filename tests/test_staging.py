"""Tests for staging wide feeds as observations and selecting trusted prices."""

import math

import pyarrow.parquet as pq
import pytest

from pumphouse.operators import charts, staging, trust
from pumphouse.queries.prices import trusted_prices
from pumphouse.settings import FeedLayout
from pumphouse.sources.inputs import read_files, with_default_ids
from tests.support import (
    FEED_SCHEMA,
    TODAY,
    make_arrow_table,
    days_ago,
    feed,
    make_df,
    make_price_row,
    collect_rows,
    to_decimal,
    rows,
    write_table,
)


def test_discovers_grades_from_non_excluded_numeric_columns():
    schema = (
        "Source_ID bigint, outlet_id int, DATE date, series_type string, ron95 double, "
        "` RON100 ` float, lpg decimal(6,3), is_open boolean, pumps int"
    )
    grades = staging.discover_grades(
        make_df(schema, []), FeedLayout(non_grade_columns=("Pumps",))
    )
    assert list(grades) == ["ron95", "ron100", "lpg"]


def test_discovers_grade_present_in_only_one_file(spark, tmp_path):
    for grade in ("ron95", "lpg"):
        pq.write_table(
            make_arrow_table(f"date date, {grade} double", []),
            tmp_path / f"{grade}.parquet",
        )
    assert set(staging.discover_grades(read_files(spark, str(tmp_path)))) == {
        "ron95",
        "lpg",
    }


def test_rejects_feed_without_grade_columns():
    with pytest.raises(ValueError, match="no grade column"):
        staging.stage_feed(feed().drop("ron95", "diesel"))


def test_stages_only_level_rows_with_non_null_keys():
    mixed_df = feed(
        make_price_row(TODAY, 2.0, 3.0),
        make_price_row(None, 2.1),
        make_price_row(TODAY, 2.2, outlet=None),
        *[
            (1, 1, series_type, TODAY, 2.3)
            for series_type in ("change", "Level", "level ", None)
        ],
    )
    expected = [
        (1, 1, "diesel", TODAY, to_decimal(3)),
        (1, 1, "ron95", TODAY, to_decimal(2)),
    ]
    assert rows(staging.stage_feed(mixed_df)) == expected


def test_deduplicates_after_rounding_but_keeps_conflicting_and_implausible_prices():
    feed_df = feed(
        make_price_row(TODAY, 2.05, 3.0),
        make_price_row(TODAY, 2.05, 3.0),
        make_price_row(TODAY, 2.0500000001, -1.0),
        make_price_row(TODAY, 205.0, math.nan),
        make_price_row(TODAY, math.inf, 1e9),
    )
    assert rows(staging.stage_feed(feed_df), "fuel_type", "price_rm") == [
        ("diesel", to_decimal(-1)),
        ("diesel", to_decimal(3)),
        ("ron95", to_decimal(2.05)),
        ("ron95", to_decimal(205)),
    ]


def test_accepts_string_dates_and_missing_series_type_column():
    feed_df = make_df(
        "source_id int, outlet_id int, date string, ron95 double",
        [(1, 1, "2025-10-09", 2.05), (1, 1, "soon", 2.10)],
    )
    assert rows(staging.stage_feed(feed_df)) == [
        (1, 1, "ron95", TODAY, to_decimal(2.05))
    ]
    assert rows(staging.find_rejected_cells(feed_df)) == [
        (1, 1, "ron95", "soon", 2.1, "bad_date", 1)
    ]


def test_rejected_cells_include_cast_failures_but_not_missing_values():
    dirty_df = feed(
        make_price_row(TODAY, math.inf, 1e6),
        make_price_row(TODAY, math.inf, math.nan),
        make_price_row(None, 1e6),
    )
    assert rows(
        staging.find_rejected_cells(dirty_df), "fuel_type", "reason", "copies"
    ) == [
        ("diesel", "too_large", 1),
        ("ron95", "infinite", 2),
    ]


def test_handles_special_characters_and_variants_in_grade_column_names():
    feed_df = make_df(
        "source_id int, outlet_id int, date date, `b7.5` double, `RON95 ` double, ron95 double",
        [(1, 1, TODAY, 3.0, 2.0, 2.0), (1, 2, TODAY, None, 2.1, 2.2)],
    )
    assert rows(staging.stage_feed(feed_df), "outlet_id", "fuel_type", "price_rm") == [
        (1, "b7.5", to_decimal(3)),
        (1, "ron95", to_decimal(2)),
        (2, "ron95", to_decimal(2.1)),
        (2, "ron95", to_decimal(2.2)),
    ]


def test_audit_accounts_for_every_cell():
    dirty_df = feed(
        (1, 1, None, None, 2.0),
        make_price_row(None, 2.0),
        make_price_row(TODAY, math.nan),
        make_price_row(TODAY, -math.inf),
        make_price_row(TODAY, 2.0),
        make_price_row(TODAY, 2.00001),
    )
    assert rows(staging.audit_cells(dirty_df)) == [
        (1, "diesel", 2, 6, 1, 1, 4, 0, 0, 0),
        (1, "ron95", 1, 6, 1, 1, 1, 1, 1, 1),
    ]


def test_splits_staged_prices_into_trusted_and_untrusted():
    dirty_df = feed(
        make_price_row(days_ago(14), 0.49995, 15.00004),
        make_price_row(days_ago(7), 0.4999, 15.0001),
        *[make_price_row(TODAY, price) for price in (2.0, 2.1, 210.0)],
        make_price_row(days_ago(-1), 2.2, 0.0),
    )
    trusted_df = staging.to_long(
        trust.select_trusted_prices(staging.parse_wide_prices(dirty_df), TODAY)
    )
    assert rows(trusted_df, "price_rm") == [
        (to_decimal(0.5),),
        (to_decimal(2.1),),
        (to_decimal(15),),
    ]
    assert rows(
        trust.find_untrusted_prices(staging.stage_feed(dirty_df), TODAY),
        "price_rm",
        "reason",
    ) == [
        (to_decimal(0), "implausible_price"),
        (to_decimal(0.4999), "implausible_price"),
        (to_decimal(2), "conflicting_price"),
        (to_decimal(2.2), "future_date"),
        (to_decimal(15.0001), "implausible_price"),
        (to_decimal(210), "implausible_price"),
    ]


def test_quarantined_and_trusted_prices_reconcile_with_staged_prices(
    spark, data_dir, tmp_path
):
    trusted_df = trusted_prices(
        spark, data_dir, quarantine_dir=str(tmp_path / "quarantine")
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    staged_df = staging.stage_feed(spark.read.parquet(f"{data_dir}/fuel_feed.parquet"))
    assert collect_rows(quarantine_df)
    assert rows(trusted_df.union(quarantine_df.drop("reason"))) == rows(staged_df)


def test_grade_names_can_match_internal_column_names():
    grades = ["_grade", "fuel_type", "price_date", "price_rm", "region"]
    schema = "Outlet_ID int, date date, " + ", ".join(
        f"{grade} double" for grade in grades
    )
    feed_df = with_default_ids(make_df(schema, [(7, TODAY, 1.0, 2.0, 3.0, 4.0, 5.0)]))
    expected = [
        (1, 7, grade, TODAY, to_decimal(price))
        for price, grade in enumerate(grades, start=1)
    ]
    wide_df = staging.parse_wide_prices(feed_df)
    assert rows(staging.stage_feed(feed_df)) == expected
    assert (
        rows(staging.to_long(staging.deduplicate_skewed_outlets(wide_df, max_rows=0)))
        == expected
    )
    aligned_df = charts.align_by_series(charts.build_date_matrix(wide_df))
    assert rows(aligned_df, "fuel_type") == [(grade,) for grade in grades]


def test_mixed_schema_read_keeps_prices_from_file_without_series_type(spark, tmp_path):
    schema_without_series_type = (
        "source_id bigint, outlet_id bigint, date date, ron95 double"
    )
    write_table(tmp_path / "kinds.parquet", FEED_SCHEMA, [make_price_row(TODAY, 2.0)])
    write_table(
        tmp_path / "null kinds.parquet", FEED_SCHEMA, [(1, 2, None, TODAY, 2.0)]
    )
    write_table(
        tmp_path / "plain [1] 100%.parquet",
        schema_without_series_type,
        [(1, 3, TODAY, 2.0)],
    )
    assert rows(staging.stage_feed(read_files(spark, str(tmp_path))), "outlet_id") == [
        (1,),
        (3,),
    ]
