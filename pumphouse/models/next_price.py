"""Predict a series' next price and movement probabilities from its history and crude oil quotes.

Pump prices lag crude, and many outlets adjust them infrequently. The main predictors are therefore
the change in crude since the series last moved, and how often the series moves. Every feature
uses only prices and quotes dated before the row it describes.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumphouse.functions.columns import PRECEDING_ROWS_FRAME, series_window
from pumphouse.functions.exact import clip, classify_movement
from pumphouse.operators.crude import crude_calendar, with_crude
from pumphouse.operators.joins import join_lookup
from pumphouse.schema import OBSERVATION_KEY, SERIES_DATE_KEY
from pumphouse.sources.scratch import materialise

MOVEMENTS = ("increase", "decrease", "unchanged")

CRUDE_LAG_WEEKS = range(1, 7)
# A price this far from the median of the last three is likely a short-lived data entry error.
SPIKE_SHARE = 0.25
# Bin edges for the fraction of rows in which a series moves, and for the crude change in dollars.
MOVE_RATE_EDGES = (0.01, 0.03, 0.1, 0.3, 0.45, 0.6, 0.75)
CRUDE_CHANGE_EDGES = (-6.0, -3.0, -1.5, -0.5, 0.5, 1.5, 3.0, 6.0)

_CRUDE_CHANGE_COLUMNS = [f"crude_travel_{weeks}" for weeks in CRUDE_LAG_WEEKS]


def build_features(prices: DataFrame, quotes: DataFrame, as_of: date) -> DataFrame:
    """Build point-in-time features for every row except the first of each series."""
    window, price = series_window(), F.col("price_rm")
    preceding_window = window.rowsBetween(*PRECEDING_ROWS_FRAME)
    lags = {f"crude_{weeks}": 7 * weeks for weeks in CRUDE_LAG_WEEKS}
    calendar = crude_calendar(quotes, as_of, lags).select(
        "price_date", F.struct(*lags).alias("crude")
    )

    prev_price = F.col("prev_price_rm")
    lagged = prices.withColumns(
        {
            "prev_price_rm": F.lag(price).over(window),
            "second_last": F.lag(price, 2).over(window),
            "third_last": F.lag(price, 3).over(window),
            "prev_date": F.lag("price_date").over(window),
        }
    )
    is_new_price = ~price.eqNullSafe(prev_price)
    history = lagged.withColumns(
        {
            "moves": F.count_if(price != prev_price).over(preceding_window),
            "steps": F.count(prev_price).over(preceding_window),
            "moved_on": F.max(F.when(is_new_price, F.col("price_date"))).over(
                preceding_window
            ),
        }
    ).dropna(subset="prev_price_rm")
    enriched = join_lookup(
        with_crude(history, calendar),
        calendar.toDF("moved_on", "crude_then"),
        ["moved_on"],
        "left",
    )

    median_price = clip(prev_price, F.col("second_last"), F.col("third_last")).cast(
        "double"
    )
    deviation = prev_price.cast("double") - median_price
    is_spike = F.abs(deviation) > median_price * SPIKE_SHARE
    return enriched.select(
        *OBSERVATION_KEY,
        prev_price,
        (F.trunc("price_date", "quarter") > F.col("prev_date")).alias("opens_quarter"),
        ((F.col("moves") + 0.25) / (F.col("steps") + 0.5)).alias("move_rate"),
        F.when(is_spike, deviation).otherwise(0.0).alias("spike"),
        F.when(is_spike, 0.0).otherwise(deviation).alias("momentum"),
        *[
            F.zeroifnull(F.col("crude")[lag] - F.col("crude_then")[lag]).alias(name)
            for lag, name in zip(lags, _CRUDE_CHANGE_COLUMNS)
        ],
    )


def _fit_least_squares(
    df: DataFrame, terms: Sequence[Column], target: Column
) -> list[float]:
    """Fit least squares in one aggregation, collecting only the sums for the normal equations.

    The weights are rounded so that they do not depend on the summation order across tasks.
    """
    columns = [*terms, target]
    upper = np.triu_indices(len(columns))
    sums = df.agg(
        *[F.zeroifnull(F.sum(columns[i] * columns[j])) for i, j in zip(*upper)]
    ).first()
    moments = np.zeros((len(columns), len(columns)))
    moments[upper] = moments.T[upper] = tuple(sums)
    return np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1])[0].round(8).tolist()


def forecast_prices(
    prices: DataFrame, quotes: DataFrame, test_from: date, as_of: date
) -> DataFrame:
    """Fit a linear model of price changes on rows before ``test_from`` and predict the rest."""
    features = materialise(build_features(prices, quotes, as_of), "features")
    is_training = F.col("price_date") < test_from
    terms = [
        F.col("spike"),
        *[
            F.col("move_rate") * F.col(name)
            for name in ["momentum", *_CRUDE_CHANGE_COLUMNS]
        ],
    ]
    change = (F.col("price_rm") - F.col("prev_price_rm")).cast("double")
    weights = _fit_least_squares(features.filter(is_training), terms, change)
    predicted = F.col("prev_price_rm") + sum(
        term * weight for term, weight in zip(terms, weights)
    )
    return features.filter(~is_training).select(
        *OBSERVATION_KEY, "prev_price_rm", predicted.alias("predicted_rm")
    )


def _bucketize(value: Column, edges: Sequence[float]) -> Column:
    return sum((value > edge).cast("int") for edge in edges)


def classify_moves(
    prices: DataFrame,
    quotes: DataFrame,
    test_from: date,
    as_of: date,
    prior_rows: int = 20,
) -> DataFrame:
    """Estimate movement probabilities from rows before ``test_from`` and score the rest.

    Training movements are counted over a bounded number of feature buckets. The buckets are
    refined one feature at a time, and each uses the coarser estimate as a prior with a weight of
    ``prior_rows`` rows. Rare and unseen buckets thus back off smoothly, and no probability is
    ever zero.
    """
    features = {
        "readiness": _bucketize(F.col("move_rate"), MOVE_RATE_EDGES),
        "spike_sign": F.signum("spike").cast("int"),
        "pressure": _bucketize(
            sum(map(F.col, _CRUDE_CHANGE_COLUMNS[:4])) / 4, CRUDE_CHANGE_EDGES
        ),
        "quarter_start": F.col("opens_quarter"),
        "grade": F.col("fuel_type"),
    }
    bucketed = build_features(prices, quotes, as_of).select(
        *SERIES_DATE_KEY,
        classify_movement(F.col("price_rm"), F.col("prev_price_rm")).alias("movement"),
        *[feature.alias(name) for name, feature in features.items()],
    )
    samples = materialise(bucketed, "situations")
    is_training = F.col("price_date") < test_from
    feature_cols = list(features)
    prob_cols = {f"p_{label}": label for label in MOVEMENTS}

    model = (
        samples.groupBy(*feature_cols)
        .agg(
            *[
                F.count_if(is_training & (F.col("movement") == m)).alias(m)
                for m in MOVEMENTS
            ]
        )
        .withColumns({name: F.lit(1 / len(MOVEMENTS)) for name in prob_cols})
    )
    for depth in range(1, len(feature_cols) + 1):
        counts = {
            m: F.sum(m).over(Window.partitionBy(*feature_cols[:depth]))
            for m in MOVEMENTS
        }
        total = sum(counts.values()) + prior_rows
        model = model.withColumns(
            {
                name: (counts[m] + F.col(name) * prior_rows) / total
                for name, m in prob_cols.items()
            }
        )
    return join_lookup(
        samples.filter(~is_training), materialise(model, "move-model"), feature_cols
    ).select(*SERIES_DATE_KEY, "movement", *prob_cols)
