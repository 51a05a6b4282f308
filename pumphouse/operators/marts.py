"""The three data marts built from the fact table. None requires a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumphouse.functions.columns import UNBOUNDED_FRAME, series_window
from pumphouse.functions.exact import (
    classify_movement,
    percent_change,
    percentage,
    rounded_mean,
    rounded_stddev,
    to_ticks,
)
from pumphouse.schema import SERIES_KEY, SERIES_DATE_KEY

TRAILING_DAYS = 52 * 7


def summarise_series(
    fact: DataFrame,
    trailing_days: int = TRAILING_DAYS,
    lookback_months: int = 12,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return each series' latest price with trailing, year-on-year and all-time statistics.

    The latest date is computed per series, so discontinued series are included. The trailing
    window starts strictly after that date minus ``trailing_days``. Because series have gaps, the
    year-ago price is the last one on or before that date minus ``lookback_months``, however old.
    """
    price = F.col("price_rm")
    price_date = F.col("price_date")
    latest_date = F.col("latest_price_date")
    is_latest = F.col("recency_rank") == 1
    trailing_price = F.when(price_date > F.date_sub(latest_date, trailing_days), price)
    lookback_rank = F.when(
        price_date <= F.add_months(latest_date, -lookback_months), F.col("recency_rank")
    )
    unbounded_window = series_window(scope).rowsBetween(*UNBOUNDED_FRAME)
    series_stats = (
        fact.withColumn("latest_price_date", F.max(price_date).over(unbounded_window))
        .groupBy(*scope, *SERIES_KEY, "latest_price_date")
        .agg(
            F.max(F.when(is_latest, price)).alias("latest_price_rm"),
            F.max(F.when(is_latest, F.col("prev_price_rm"))).alias("previous"),
            F.min(trailing_price).alias("low_52w_rm"),
            F.max(trailing_price).alias("high_52w_rm"),
            F.sum(to_ticks(trailing_price)).alias("trailing_total"),
            F.count(trailing_price).alias("trailing_rows"),
            F.min_by(price, lookback_rank).alias("price_1y_ago_rm"),
            F.min(price).alias("all_time_low_rm"),
            F.max(price).alias("all_time_high_rm"),
            F.min(price_date).alias("first_price_date"),
            F.count("*").alias("weeks_tracked"),
            F.count_if(price != F.col("prev_price_rm")).alias("weeks_price_moved"),
        )
    )
    latest_price = F.col("latest_price_rm")
    prev_price = F.col("previous")
    trailing_total = F.col("trailing_total")
    trailing_count = F.col("trailing_rows")
    scaled_diff_from_mean = to_ticks(latest_price) * trailing_count - trailing_total
    interval_count = F.col("weeks_tracked") - 1
    return series_stats.select(
        *scope,
        *SERIES_KEY,
        latest_date,
        latest_price,
        (latest_price - prev_price).alias("latest_change_rm"),
        percent_change(latest_price, prev_price, places=3).alias("latest_change_pct"),
        classify_movement(latest_price, prev_price).alias("latest_movement"),
        "low_52w_rm",
        "high_52w_rm",
        rounded_mean(trailing_total, trailing_count).alias("avg_52w_rm"),
        percentage(scaled_diff_from_mean, trailing_total, places=2).alias(
            "pct_vs_52w_avg"
        ),
        "price_1y_ago_rm",
        percent_change(latest_price, F.col("price_1y_ago_rm"), places=2).alias(
            "yoy_change_pct"
        ),
        "all_time_low_rm",
        "all_time_high_rm",
        "first_price_date",
        "weeks_tracked",
        "weeks_price_moved",
        percentage(F.col("weeks_price_moved"), interval_count, places=1).alias(
            "pct_weeks_price_moved"
        ),
    )


def compute_annual_stats(fact: DataFrame) -> DataFrame:
    """Compute price statistics per series and calendar year.

    Volatility is the standard deviation of price levels. A year's first movement is measured
    against the last price before that year, while its net change uses only prices within it.
    """
    price = F.col("price_rm")
    prev_price = F.col("prev_price_rm")
    first_price = F.max_by(price, "recency_rank")
    last_price = F.min_by(price, "recency_rank")
    return fact.groupBy(*SERIES_KEY, "price_year").agg(
        F.count("*").alias("weeks_observed"),
        rounded_mean(F.sum(to_ticks(price)), F.count("*")).alias("avg_price_rm"),
        F.min(price).alias("min_price_rm"),
        F.max(price).alias("max_price_rm"),
        (F.max(price) - F.min(price)).alias("price_range_rm"),
        rounded_stddev(price).alias("volatility_rm"),
        first_price.alias("first_price_rm"),
        last_price.alias("last_price_rm"),
        (last_price - first_price).alias("net_change_rm"),
        percent_change(last_price, first_price, places=2).alias("net_change_pct"),
        F.count_if(price > prev_price).alias("weeks_up"),
        F.count_if(price < prev_price).alias("weeks_down"),
        F.count_if(price == prev_price).alias("weeks_flat"),
    )


def rank_moves(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each series' ``top_n`` largest absolute price moves, breaking ties by latest date."""
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy(
        F.abs("change_rm").desc(), F.desc("price_date"), F.desc("price_rm")
    )
    return (
        fact.filter(F.col("change_rm") != 0)
        .select(
            *SERIES_DATE_KEY,
            "prev_price_rm",
            "price_rm",
            "change_rm",
            "change_pct",
            "movement",
        )
        .withColumn("move_rank", F.row_number().over(rank_window))
        .filter(F.col("move_rank") <= top_n)
        .withColumn("move_rank", F.col("move_rank").cast("long"))
    )
