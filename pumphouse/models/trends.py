"""Trend smoothing and change point detection for price series."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumphouse.models.kernels import holt_smooth, segment_series
from pumphouse.schema import SERIES_KEY


def _collect_histories(prices: DataFrame) -> DataFrame:
    """Collect each series into a date-sorted array. One price per date bounds its size."""
    history = F.sort_array(F.collect_list(F.struct("price_date", "price_rm")))
    return prices.groupBy(*SERIES_KEY).agg(history.alias("history"))


def _history_prices() -> Column:
    return F.col("history.price_rm").cast("array<double>")


def smooth_prices(
    prices: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Apply Holt's linear smoothing and return each row's level and one-step-ahead forecast.

    Each row is one step, regardless of date gaps. The level starts at the first price, with zero trend.
    """

    @F.arrow_udf("array<struct<level: double, trend: double>>")
    def holt_smooth_udf(series: pa.Array) -> pa.Array:
        return holt_smooth(series, level_weight, trend_weight)

    return (
        _collect_histories(prices)
        .withColumn("state", holt_smooth_udf(_history_prices()))
        .select(*SERIES_KEY, F.inline(F.arrays_zip("history", "state")))
        .select(
            *SERIES_KEY,
            "history.*",
            F.col("state.level").alias("smoothed_rm"),
            (F.col("state.level") + F.col("state.trend")).alias("next_price_rm"),
        )
    )


def detect_regimes(
    prices: DataFrame, penalty: float = 0.25, min_rows: int = 4
) -> DataFrame:
    """Segment each series at its level shifts, minimising the penalised squared error.

    The optimum is exact, by the dynamic programme of Jackson et al., "An Algorithm for Optimal
    Partitioning of Data on an Interval" (2005). Each regime costs ``penalty`` and, unless it is
    the only one, has at least ``min_rows`` rows.
    """

    @F.arrow_udf("struct<cost: double, starts: array<int>>")
    def segment_series_udf(series: pa.Array) -> pa.Array:
        return segment_series(series, penalty, min_rows)

    history = F.col("history")
    return (
        _collect_histories(prices)
        .withColumn("split", segment_series_udf(_history_prices()))
        .select(
            *SERIES_KEY,
            F.size(history).cast("long").alias("observations"),
            "split.cost",
            F.transform(
                "split.starts", lambda offset: history[offset]["price_date"]
            ).alias("regime_starts"),
        )
    )
