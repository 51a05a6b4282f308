"""Test models against brute-force solutions where unique, and on holdout data otherwise."""

import math
from datetime import timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumphouse.functions.columns import PRECEDING_ROWS_FRAME, series_window
from pumphouse.models import clusters, imputation, premiums, trends
from pumphouse.models.pass_through import fit_pass_through
from pumphouse.queries.inputs import load_trusted_series
from pumphouse.schema import PRICE_TYPE
from pumphouse.sources.inputs import read_table
from pumphouse.sources.scratch import materialise
from tests.support import (
    TODAY,
    collect_column,
    days_ago,
    make_df,
    collect_single_row,
    make_prices_df,
    rows,
    weekly_observations,
)


@pytest.fixture(scope="module")
def market_dir(data_dir):
    """Return the path to a dataset large enough to measure model accuracy."""
    return str(Path(data_dir).with_name("sf0.01"))


@pytest.fixture(scope="module")
def market(spark, market_dir):
    return materialise(load_trusted_series(spark, market_dir), "market")


@pytest.fixture(scope="module")
def quotes(spark, market_dir):
    return read_table(spark, market_dir, "crude_quotes")


def random_walk(length, seed):
    steps = np.random.default_rng(seed).choice([0, 0, 0.02, -0.02, 0.4, -0.3], length)
    return np.round(6 + steps.cumsum(), 2).tolist()


def scale_prices(prices_df, condition, factor):
    price = F.col("price_rm") * F.when(condition, factor).otherwise(1)
    return prices_df.withColumn("price_rm", price.cast(PRICE_TYPE))


def test_smoothing_matches_holt_recurrence():
    walks = [random_walk(length, length) for length in (1, 2, 40, 700)]
    smoothed_df = trends.smooth_prices(
        make_prices_df(
            *[weekly_observations(walk, outlet) for outlet, walk in enumerate(walks)]
        )
    )
    expected = []
    for walk in walks:
        level, trend = walk[0], 0.0
        expected.append((level, level))
        for price in walk[1:]:
            level, previous_level = 0.3 * price + 0.7 * (level + trend), level
            trend = 0.1 * (level - previous_level) + 0.9 * trend
            expected.append((level, level + trend))
    actual = rows(
        smoothed_df, "outlet_id", "price_date", "smoothed_rm", "next_price_rm"
    )
    np.testing.assert_allclose([row[2:] for row in actual], expected, rtol=1e-12)


def test_regimes_minimise_segmentation_cost():
    def segment_cost(values):
        return np.var(values) * len(values) + 0.25

    @cache
    def find_min_cost(values):
        split_costs = [
            segment_cost(values[:split]) + find_min_cost(values[split:])
            for split in range(4, len(values) - 3)
        ]
        return min([segment_cost(values), *split_costs])

    walks = [random_walk(1 + seed % 45, seed) for seed in range(150)] + [[2.0] * 30]
    regimes_df = trends.detect_regimes(
        make_prices_df(
            *[weekly_observations(walk, outlet) for outlet, walk in enumerate(walks)]
        )
    )
    segmentations = rows(regimes_df, "outlet_id", "cost", "regime_starts")
    for walk, (_, actual_cost, starts) in zip(walks, segmentations, strict=True):
        offsets = [len(walk) - 1 - (TODAY - start).days // 7 for start in starts]
        segments = np.split(walk, offsets[1:])
        assert offsets[0] == 0 and min(map(len, segments)) >= min(4, len(walk))
        assert actual_cost == pytest.approx(find_min_cost(tuple(walk)))
        assert actual_cost == pytest.approx(sum(map(segment_cost, segments)))


@pytest.mark.usefixtures("as_if_large")
def test_premiums_match_least_squares_solution():
    spans = [(30, 0), (10, 140), (12, 3), (5, 700), (1, 0)]
    observations = [
        row
        for outlet, (length, age_days) in enumerate(spans)
        for row in weekly_observations(
            random_walk(length, outlet), outlet, last=days_ago(age_days)
        )
    ] + weekly_observations([7.0], outlet=0, last=days_ago(2))
    week_indices = [
        (TODAY + timedelta(days=6) - row[3]).days // 7 for row in observations
    ]
    week_dummies = np.eye(len(set(week_indices)))[
        np.unique(week_indices, return_inverse=True)[1]
    ]
    outlet_dummies = np.eye(len(spans))[[row[1] for row in observations]]
    penalty = [np.zeros((len(spans), week_dummies.shape[1])), np.eye(len(spans))]
    design_matrix = np.block([[week_dummies, outlet_dummies], penalty])
    target = [math.log(row[4]) for row in observations] + [0] * len(spans)
    expected = np.exp(np.linalg.lstsq(design_matrix, target)[0][-len(spans) :])

    premiums_df = premiums.estimate_price_premiums(
        make_prices_df(observations, weekly_observations([3, 4], outlet=9, grade="lpg"))
    )
    factors = collect_column(premiums_df, "price_factor", order="outlet_id")
    assert factors == pytest.approx([*expected, 1], rel=1e-9)


def test_isolated_weeks_do_not_affect_other_premiums_or_require_a_matrix():
    market_series = [
        weekly_observations(random_walk(20, outlet), outlet) for outlet in range(3)
    ]
    isolated_series = weekly_observations(
        [2.0 + week % 7 / 10 for week in range(20_000)], outlet=9, last=days_ago(700)
    )
    expected = collect_column(
        premiums.estimate_price_premiums(make_prices_df(*market_series)),
        "price_factor",
        "outlet_id",
    )
    premiums_df = premiums.estimate_price_premiums(
        make_prices_df(*market_series, isolated_series)
    )
    assert collect_column(premiums_df, "observations", "outlet_id") == [
        20,
        20,
        20,
        20_000,
    ]
    assert collect_column(premiums_df, "price_factor", "outlet_id") == pytest.approx(
        [*expected, 1], rel=1e-6
    )


def test_pass_through_matches_ordinary_least_squares():
    crude_prices = np.array(random_walk(60, 1)) * 12
    quote_rows = [
        (days_ago(7 * (59 - week)), quote) for week, quote in enumerate(crude_prices)
    ]
    pump_prices = random_walk(60, 2)
    fitted_df = fit_pass_through(
        make_prices_df(
            weekly_observations(pump_prices),
            weekly_observations([2.0] * 60, outlet=2),
            weekly_observations(pump_prices[:26], outlet=3),
        ),
        make_df("quote_date date, usd_per_barrel double", quote_rows),
        TODAY,
    )
    x = crude_prices[3:-1] - crude_prices[:-4]
    y = np.diff(pump_prices)[3:]
    design_matrix = np.column_stack([np.ones_like(x), x.clip(min=0), x.clip(max=0)])
    coefficients, (squared_error,), *_ = np.linalg.lstsq(design_matrix, y)
    expected = [len(y), *coefficients, math.sqrt(squared_error / len(y))]
    assert list(collect_single_row(fitted_df).values())[3:] == pytest.approx(
        expected, rel=1e-8
    )


def test_clusters_converge_with_low_inertia(market):
    clustered_pdf = clusters.cluster_series(
        clusters.compute_series_features(market)
    ).toPandas()
    points, labels = (
        clustered_pdf[list(clusters.FEATURE_COLUMNS)].to_numpy(),
        clustered_pdf.cluster.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert squared_distances[np.arange(len(points)), labels].sum() <= 0.5 * points.size
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98


@pytest.mark.parametrize(
    ("levels", "expected"),
    [([], 0), ([2, 2], 1), ([2, 2, 3], 2), ([2] * 40 + [2.0001, 2.0002, 3, 14], 5)],
)
def test_low_cardinality_input_gets_one_cluster_per_distinct_series(levels, expected):
    constant_series = [
        weekly_observations([level] * 26, outlet) for outlet, level in enumerate(levels)
    ]
    clustered_df = clusters.cluster_series(
        clusters.compute_series_features(make_prices_df(*constant_series))
    )
    assert len(set(rows(clustered_df, "cluster"))) == expected
    assert len(set(rows(clustered_df, "cluster", "avg_price_rm"))) == expected


def test_imputation_outperforms_forward_fill(market):
    flagged_df = imputation.flag_holdout_rows(market)
    visible_price = F.when(~F.col("is_hidden"), F.col("price_rm"))
    forward_filled_price = F.last(visible_price, True).over(
        series_window().rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    holdout_df = flagged_df.withColumn("carried", forward_filled_price).where(
        "is_hidden"
    )
    expected_count, baseline_mae = holdout_df.selectExpr(
        "count(*)", "avg(abs(price_rm - carried))"
    ).first()

    estimates_df = imputation.impute(flagged_df)
    absolute_error = F.abs(F.col("actual_rm") - F.col("estimated_rm"))
    holdout_count, mae = estimates_df.agg(
        F.count(absolute_error), F.avg(absolute_error)
    ).first()
    assert holdout_count == expected_count > 1000
    assert mae < 0.8 * float(baseline_mae)

    perturbed_estimates_df = imputation.impute(
        scale_prices(flagged_df, F.col("is_hidden"), 3)
    )
    assert rows(perturbed_estimates_df.drop("actual_rm")) == rows(
        estimates_df.drop("actual_rm")
    )


def test_imputes_each_holdout_date_and_missing_thursday_once():
    prices_df = make_prices_df(
        weekly_observations([2.0, None, 9.0, 2.3]),
        weekly_observations([9.0], last=days_ago(3)),
    )
    estimates_df = imputation.impute(
        prices_df.withColumn("is_hidden", F.col("price_rm") == 9)
    )
    assert rows(estimates_df, "price_date", "actual_rm", "estimated_rm") == [
        (days_ago(14), None, pytest.approx(2.1)),
        (days_ago(7), 9, pytest.approx(2.2)),
        (days_ago(3), 9, pytest.approx(2 + 0.3 * 18 / 21)),
    ]
