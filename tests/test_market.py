"""Tests for cross-outlet analysis: regions, crude oil, sketches, sampling and lockstep groups."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pumphouse.operators import lockstep, sampling, sketches
from pumphouse.queries import analysis, sql
from tests.cross_check import connect_duckdb
from tests.support import (
    TODAY,
    parse_date,
    feed,
    make_df,
    make_price_row,
    make_prices_df,
    collect_rows,
    to_decimal,
    rows,
    weekly_observations,
)


def register(*entries):
    return make_df("outlet_id bigint, region_code string", entries)


def make_single_region_prices(*series):
    return make_prices_df(*series).withColumn("region", F.lit("R01"))


def test_approx_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, data_dir
):
    estimates = collect_rows(analysis.approx_price_quantiles(spark, data_dir))
    query_template = (
        "SELECT (fuel_type, year(price_date)), list(price_rm) FROM ({}) GROUP BY ALL"
    )
    with connect_duckdb(data_dir) as connection:
        groups = dict(
            connection.sql(
                query_template.format(sql.statement("trusted_prices"))
            ).fetchall()
        )
    assert len(estimates) == len(groups)
    for estimate in estimates:
        values = groups[estimate["fuel_type"], estimate["price_year"]]
        assert estimate["observations"] == len(values)
        for name, quantile in sketches.QUANTILES.items():
            assert estimate[name] in values
            assert (
                sum(value < estimate[name] for value in values) / len(values)
                <= quantile + 0.01
            )
            assert (
                sum(value <= estimate[name] for value in values) / len(values)
                >= quantile - 0.01
            )


def test_approx_outlet_counts_are_distinct_over_twelve_calendar_months(spark):
    def make_reports(month, start_id, end_id):
        return spark.range(start_id, end_id).select(
            F.col("id").alias("outlet_id"),
            F.lit(to_decimal(2.05)).alias("ron95"),
            F.lit(None).cast("decimal(10,4)").alias("diesel"),
            F.lit(parse_date(f"{month}-15")).alias("price_date"),
        )

    reports_df = make_reports("2024-01", 0, 50_000).union(
        make_reports("2024-12", 40_000, 70_000)
    )
    estimates_df = sketches.count_reporting_outlets(
        reports_df.union(make_reports("2025-01", 69_999, 70_002))
    )
    _, _, monthly, yearly = zip(*rows(estimates_df))
    assert monthly == pytest.approx((50_000, 30_000, 3), rel=0.03)
    assert yearly == pytest.approx((50_000, 70_000, 30_002), rel=0.03)


@pytest.mark.usefixtures("as_if_large")
def test_stratified_sample_is_deterministic_and_keeps_all_rows_for_ten_percent_of_outlets():
    reports = [
        make_price_row(TODAY, 2.0, outlet=outlet) for outlet in [*range(32), None]
    ] * 2
    outlets_df = register(
        *[(outlet, "R01" if outlet < 20 else "R02") for outlet in range(31)]
    )
    sampled_outlets_df = sampling.sample_outlets_by_region(feed(*reports), outlets_df)
    sampled_feed_df = sampling.sample_feed(feed(*reports), sampled_outlets_df)
    summary_df = sampling.describe_sample(sampled_outlets_df, sampled_feed_df)
    assert sampled_feed_df.dtypes == feed().dtypes
    assert rows(summary_df.drop("sampled_ids")) == [
        ("R01", 20, 2, 4),
        ("R02", 11, 2, 4),
        ("unknown", 1, 1, 2),
    ]
    assert rows(
        sampling.sample_outlets_by_region(feed(*reversed(reports)), outlets_df)
    ) == rows(sampled_outlets_df)
    assert rows(
        sampling.sample_outlets_by_region(feed(*reports), outlets_df, seed=1)
    ) != rows(sampled_outlets_df)


def test_connected_components_of_long_shuffled_chain_and_star_graph():
    chain = list(range(-50, 250))
    random.Random(4).shuffle(chain)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(2000, leaf) for leaf in range(1000, 1020)]
    components_df = lockstep.connected_components(
        make_df("node bigint, parent bigint", edges)
    )
    expected = [(node, -50) for node in range(-49, 250)]
    assert rows(components_df) == expected + [
        (node, 1000) for node in [*range(1001, 1020), 2000]
    ]


def test_lockstep_links_are_transitive_and_require_quarterly_price_variation():
    q2_last_date = parse_date("2025-06-26")
    q3_last_date = parse_date("2025-09-25")
    high_variation = [2.0, 2.1, 2.2, 2.3] * 2
    low_variation = [2.0, 2.1, 2.2, 2.2] * 2
    groups_df = lockstep.find_lockstep_groups(
        make_prices_df(
            *[
                weekly_observations(high_variation, outlet, last=q2_last_date)
                for outlet in (1, 3)
            ],
            *[
                weekly_observations(high_variation, outlet, last=q3_last_date)
                for outlet in (2, 3)
            ],
            *[
                weekly_observations(low_variation, outlet, last=q3_last_date)
                for outlet in (4, 5)
            ],
            *[
                weekly_observations(high_variation[1:], outlet, last=q3_last_date)
                for outlet in (6, 7)
            ],
        )
    )
    assert rows(groups_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        *[(n, n, 1) for n in (4, 5, 6, 7)],
    ]


def test_unlinked_outlets_form_singleton_groups():
    assert rows(
        lockstep.find_lockstep_groups(make_prices_df(weekly_observations([2.0])))
    ) == [(1, 1, 1)]
