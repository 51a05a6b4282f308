"""Estimate the asymmetric pass-through of crude oil price changes to pump prices."""

from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumphouse.operators.crude import (
    crude_calendar,
    quote_change,
    weekly_changes,
    with_crude,
)
from pumphouse.schema import SERIES_KEY


def fit_pass_through(
    prices: DataFrame,
    quotes: DataFrame,
    as_of: date,
    min_rows: int = 26,
    min_moves: int = 5,
) -> DataFrame:
    """Regress each series' weekly change on the three-week increases and decreases in crude.

    The crude change runs from four weeks before the price to one week before it. With two
    regressors, least squares has a closed form in the covariances, so every series is fitted by
    one aggregation. Series with too few rows, moves or distinct crude changes are excluded.
    """
    calendar = crude_calendar(quotes, as_of, {"crude_to": 7, "crude_from": 28}).select(
        "price_date", quote_change("crude_to", "crude_from").alias("crude_change")
    )
    crude_change = F.col("crude_change")
    samples = (
        with_crude(weekly_changes(prices), calendar)
        .filter(crude_change.isNotNull())
        .select(
            *SERIES_KEY,
            F.greatest(crude_change, F.lit(0.0)).alias("rise"),
            F.least(crude_change, F.lit(0.0)).alias("fall"),
            F.col("pump_change").alias("pump"),
        )
    )
    variables = ["rise", "fall", "pump"]
    variable_pairs = combinations_with_replacement(variables, 2)
    rises = F.nullifzero("rise")
    falls = F.nullifzero("fall")
    moments = samples.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("observations"),
        F.count_if(F.col("pump") != 0).alias("moves"),
        ((F.min(rises) < F.max(rises)) & (F.min(falls) < F.max(falls))).alias(
            "is_identified"
        ),
        *[F.avg(name).alias(name) for name in variables],
        *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in variable_pairs],
    )
    determinant = "(rise_rise * fall_fall - rise_fall * rise_fall)"
    slopes = {
        "rise_slope": F.expr(
            f"(fall_fall * rise_pump - rise_fall * fall_pump) / {determinant}"
        ),
        "fall_slope": F.expr(
            f"(rise_rise * fall_pump - rise_fall * rise_pump) / {determinant}"
        ),
    }
    residual_variance = F.expr(
        "pump_pump - rise_slope * rise_pump - fall_slope * fall_pump"
    )
    return (
        moments.filter(
            (F.col("observations") >= min_rows) & (F.col("moves") >= min_moves)
        )
        .filter("is_identified")
        .withColumns(slopes)
        .select(
            *SERIES_KEY,
            "observations",
            F.expr("pump - rise_slope * rise - fall_slope * fall").alias("intercept"),
            *slopes,
            F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse"),
        )
    )
