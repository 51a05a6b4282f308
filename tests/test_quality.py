"""Tests for quality checks at and beyond their thresholds, the quality gate and check history."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pumphouse.operators import quality
from pumphouse.operators.fact import build_fact
from tests.support import (
    RUN_AT,
    TODAY,
    days_ago,
    make_df,
    make_prices_df,
    to_decimal,
    rows,
    sources,
    weekly_observations,
)


def run_checks(fact_df, settings=None, **options):
    limits_df = quality.resolve_source_limits(
        sources({"source_id": 1, **(settings or {})})
    )
    return quality.evaluate_checks(
        fact_df, limits_df.withColumn("as_of", F.lit(TODAY)), **options
    )


def get_failure_counts(results_df):
    outcomes = rows(results_df, "check_name", "failing_rows", "passed")
    assert len(outcomes) == 8
    return {
        name: failure_count for name, failure_count, passed in outcomes if not passed
    }


def make_check_history(*runs):
    """Build check results from (days after RUN_AT, check name, severity, failure count) tuples."""
    return make_df(
        quality.RESULT_SCHEMA,
        [
            (
                1,
                RUN_AT + timedelta(days=days),
                name,
                severity,
                "",
                failure_count,
                failure_count == 0,
            )
            for days, name, severity, failure_count in runs
        ],
    )


@pytest.mark.parametrize(
    ("observations", "expected"),
    [
        (weekly_observations([0.5, 2.0]) + weekly_observations([15.0], outlet=2), {}),
        (weekly_observations([2.0, None, None, 2.0], last=days_ago(21)), {}),
        (
            weekly_observations([2.0]) + [(1, 2, "ron95", TODAY, None)],
            {"not_null_core_fields": 1},
        ),
        (
            weekly_observations([2.0])
            + weekly_observations([2.1])
            + weekly_observations([2.2]),
            {"unique_grain": 1},
        ),
        ([], {"non_empty_fact": 1}),
        (
            weekly_observations([0.4999]) + weekly_observations([15.0001], outlet=2),
            {"price_within_plausible_range": 2},
        ),
        (
            weekly_observations([2.0, 2.0], last=days_ago(-1)),
            {"chronological_integrity": 1},
        ),
        (weekly_observations([2.0], last=days_ago(22)), {"source_freshness": 1}),
        (weekly_observations([2.0, 3.5001, 2.0]), {"implausible_weekly_move": 2}),
        (
            weekly_observations([2.0], last=days_ago(22)) + weekly_observations([2.0]),
            {"reporting_gaps": 1},
        ),
    ],
)
def test_standard_checks(observations, expected):
    assert (
        get_failure_counts(run_checks(build_fact(make_prices_df(observations))))
        == expected
    )


def test_detects_duplicate_added_after_fact_build():
    fact_df = build_fact(make_prices_df(weekly_observations([2.0, 2.1])))
    assert get_failure_counts(
        run_checks(fact_df.union(fact_df.filter("recency_rank = 1")))
    ) == {"unique_grain": 1}


def test_applies_per_source_limits():
    strict_limits = {
        "price_max_rm": 2.2,
        "max_weekly_move_rm": 0.1,
        "max_days_since_latest": 6,
    }
    fact_df = build_fact(
        make_prices_df(weekly_observations([2.1, 2.2, 2.4], last=days_ago(7)))
    )
    assert get_failure_counts(run_checks(fact_df, strict_limits)) == {
        "price_within_plausible_range": 1,
        "implausible_weekly_move": 1,
        "source_freshness": 1,
    }


def test_runs_custom_checks():
    whole_sen_check = quality.QualityCheck(
        "whole_sen",
        quality.WARN,
        F.lit("No fractions."),
        F.count_if(F.expr("price_rm % 0.01 > 0")),
    )
    results_df = run_checks(
        build_fact(make_prices_df(weekly_observations([2.05, 2.055]))),
        checks=[whole_sen_check],
    )
    assert rows(results_df) == [(1, "whole_sen", "warn", "No fractions.", 1, False)]


def test_violations_list_each_row_once_per_failed_check():
    fact_df = build_fact(
        make_prices_df(
            weekly_observations([2.0, 2.0]),
            weekly_observations([20.0]),
            weekly_observations([99.0], source=2),
        )
    )
    assert rows(
        quality.find_violations(fact_df, sources(1), TODAY), "price_rm", "check_name"
    ) == [
        (to_decimal(2), "unique_grain"),
        (to_decimal(20), "implausible_weekly_move"),
        (to_decimal(20), "price_within_plausible_range"),
        (to_decimal(20), "unique_grain"),
    ]


@pytest.mark.parametrize(
    ("severity", "listing", "blocked"),
    [
        ("error", {"source_id": 1}, True),
        ("error", {"source_id": 2, "fail_on_error": False}, True),
        ("error", {"source_id": 1, "fail_on_error": False}, False),
        ("warn", {"source_id": 1, "fail_on_error": True}, False),
    ],
)
def test_quality_gate_blocks_only_on_errors_and_respects_fail_on_error(
    severity, listing, blocked
):
    gate_results_df = quality.evaluate_quality_gate(
        make_check_history((0, "a", severity, 3)), sources(listing)
    )
    assert rows(gate_results_df, "complete", "blocked") == [(False, blocked)]
