"""Time series calculations on prices.

Unless noted, ``prices`` has one row per series and date. If it is partitioned by outlet, as
returned by :func:`pumphouse.operators.staging.unpivot_by_outlet`, no operator here shuffles.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumphouse.functions.columns import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    series_window,
    quoted_col,
)
from pumphouse.functions.dates import calendar_year, week_start
from pumphouse.functions.exact import (
    TICKS_PER_RM,
    from_ticks,
    classify_movement,
    percent_change,
    rounded_mean,
    to_ticks,
)
from pumphouse.operators import staging
from pumphouse.operators.marts import TRAILING_DAYS
from pumphouse.schema import OBSERVATION_KEY, OUTLET_KEY, SERIES_KEY
from pumphouse.settings import MAX_GAP_DAYS


def year_on_year(prices: DataFrame) -> DataFrame:
    """Compare each price with the series' last price on or before the same date a year earlier.

    With dates encoded as yyyymmdd integers, a calendar year is always an offset of 10,000, even
    across leap days. This lets the as-of lookup use a plain range frame.
    """
    price_date = F.col("price_date")
    date_key = (
        F.year(price_date).cast("long") * 10_000
        + F.month(price_date) * 100
        + F.dayofmonth(price_date)
    )
    year_ago_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(date_key)
        .rangeBetween(Window.unboundedPreceding, -10_000)
    )
    year_ago_struct = F.struct(
        price_date.alias("year_ago_date"), F.col("price_rm").alias("price_1y_ago_rm")
    )
    return (
        prices.withColumn("year_ago", F.last(year_ago_struct).over(year_ago_window))
        .select(*OBSERVATION_KEY, "year_ago.*")
        .withColumn(
            "yoy_change_pct",
            percent_change(F.col("price_rm"), F.col("price_1y_ago_rm"), places=2),
        )
    )


def rolling_range(prices: DataFrame, trailing_days: int = TRAILING_DAYS) -> DataFrame:
    """Compute the rolling low, high and mean over ``trailing_days``, and flag new highs and lows.

    The window includes the current row. Spark recomputes a sliding frame for every row, so only
    the min and max use one; the count and sum are differences of cumulative aggregates.
    """
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("_day")
    cumulative_window = date_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = date_window.rangeBetween(Window.unboundedPreceding, -trailing_days)
    preceding_window = date_window.rangeBetween(1 - trailing_days, -1)
    price = F.col("_ticks")
    prev_low = F.col("_low")
    prev_high = F.col("_high")
    numeric_prices = prices.withColumns(
        {"_day": F.unix_date("price_date"), "_ticks": to_ticks("price_rm")}
    )
    rolling_stats = numeric_prices.withColumns(
        {
            "observations": F.count("*").over(cumulative_window)
            - F.count("*").over(expired_window),
            "_total": F.sum(price).over(cumulative_window)
            - F.zeroifnull(F.sum(price).over(expired_window)),
            "_low": F.min(price).over(preceding_window),
            "_high": F.max(price).over(preceding_window),
        }
    )
    return rolling_stats.select(
        *OBSERVATION_KEY,
        "observations",
        from_ticks(F.least(price, prev_low)).alias("low_52w_rm"),
        from_ticks(F.greatest(price, prev_high)).alias("high_52w_rm"),
        rounded_mean(F.col("_total"), F.col("observations")).alias("avg_52w_rm"),
        F.coalesce(price > prev_high, F.lit(False)).alias("new_high"),
        F.coalesce(price < prev_low, F.lit(False)).alias("new_low"),
    )


def find_record_moves(fact: DataFrame) -> DataFrame:
    """Return the fact rows whose absolute change exceeds all earlier changes in their series."""
    abs_change = F.abs("change_rm")
    prev_max_change = F.col("previous_record_rm")
    preceding_window = series_window().rowsBetween(*PRECEDING_ROWS_FRAME)
    return (
        fact.filter(abs_change > 0)
        .withColumn("previous_record_rm", F.max(abs_change).over(preceding_window))
        .filter(prev_max_change.isNull() | (abs_change > prev_max_change))
        .select(
            *OBSERVATION_KEY,
            "change_rm",
            F.row_number().over(series_window()).cast("long").alias("record_number"),
            prev_max_change,
        )
    )


def build_price_spells(
    prices: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Collapse each series into constant-price intervals, with the reason each one ended."""
    window = series_window()
    price_date = F.col("price_date")
    price = F.col("price_rm")
    next_date = F.col("_next_date")
    position = F.col("_position")
    end_reason = (
        F.when(next_date.isNull(), "end")
        .when(F.datediff(next_date, price_date) > max_gap_days, "gap")
        .otherwise(classify_movement(F.col("_next_price"), price))
    )
    spell_ends = (
        prices.withColumns(
            {
                "_next_date": F.lead(price_date).over(window),
                "_next_price": F.lead(price).over(window),
                "_position": F.row_number().over(window),
                "_first_date": F.first(price_date).over(
                    window.rowsBetween(*CUMULATIVE_FRAME)
                ),
            }
        )
        .withColumn("ended_by", end_reason)
        .filter(F.col("ended_by") != "unchanged")
    )
    return spell_ends.select(
        *SERIES_KEY,
        F.coalesce(F.lag(next_date).over(window), "_first_date").alias("start_date"),
        price_date.alias("end_date"),
        price,
        (position - F.lag(position, 1, 0).over(window))
        .cast("long")
        .alias("observations"),
        "ended_by",
    )


def _with_effective_end_date(
    prices: DataFrame, max_age_days: int, carry_until: date | None
) -> DataFrame:
    """Add ``last_day``: the day before the next price, capped at ``max_age_days`` after this one.

    A series' last price is forward-filled up to ``carry_until`` at most, or not at all if None.
    """
    price_date = F.col("price_date")
    series_end_date = price_date if carry_until is None else F.lit(carry_until)
    uncapped_end_date = F.coalesce(
        F.date_sub(F.lead(price_date).over(series_window()), 1), series_end_date
    )
    return prices.withColumn(
        "last_day", F.least(uncapped_end_date, F.date_add(price_date, max_age_days))
    )


def resample_weekly(prices: DataFrame, max_age_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Resample to Thursdays in each series' date range, forward-filling up to ``max_age_days``."""
    first_thursday = week_start(F.date_add("price_date", 6))
    day_offsets = F.sequence(
        F.datediff(first_thursday, "price_date"),
        F.datediff("last_day", "price_date"),
        F.lit(7),
    )
    return (
        _with_effective_end_date(prices, max_age_days, carry_until=None)
        .filter(first_thursday <= F.col("last_day"))
        .withColumn("age_days", F.explode(day_offsets))
        .select(
            *SERIES_KEY,
            F.date_add("price_date", "age_days").alias("week_date"),
            "price_rm",
            F.col("age_days").cast("long"),
        )
    )


def monthly_bars(
    prices: DataFrame, as_of: date, max_age_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Compute monthly OHLC bars and the mean price, weighted by days in effect.

    Each price's effective interval is split at month boundaries rather than exploded into days.
    """
    price_date = F.col("price_date")
    price = F.col("price_rm")
    month = F.col("month_start")
    end_date = F.col("last_day")
    max_month_offset = (
        (F.year(end_date) - F.year(price_date)) * 12
        + F.month(end_date)
        - F.month(price_date)
    )
    days_in_effect = (
        F.datediff(F.least(end_date, F.last_day(month)), F.greatest(price_date, month))
        + 1
    )
    return (
        _with_effective_end_date(
            prices.filter(price_date <= as_of), max_age_days, carry_until=as_of
        )
        .withColumn("_months", F.explode(F.sequence(F.lit(0), max_month_offset)))
        .withColumn(
            "month_start", F.add_months(F.trunc(price_date, "month"), "_months")
        )
        .withColumn("_days", days_in_effect)
        .groupBy(*SERIES_KEY, month)
        .agg(
            F.sum("_days").alias("days_covered"),
            F.min_by(price, price_date).alias("open_rm"),
            F.max_by(price, price_date).alias("close_rm"),
            F.min(price).alias("low_rm"),
            F.max(price).alias("high_rm"),
            (
                F.sum(to_ticks(price) * F.col("_days"))
                / (F.sum("_days") * TICKS_PER_RM)
            ).alias("avg_price_rm"),
        )
    )


def grade_spreads(wide_prices: DataFrame, benchmark: str = "ron95") -> DataFrame:
    """Compute annual statistics of each grade's spread over the outlet's ``benchmark`` grade.

    ``wide_prices`` has one row per outlet and date, so both prices are already in the same row.
    """
    grades = staging.get_grade_columns(wide_prices)
    spreads = staging.select_grades(wide_prices, [benchmark, *grades]).select(
        *OUTLET_KEY,
        calendar_year("price_date").alias("price_year"),
        *[(quoted_col(grade) - quoted_col(benchmark)).alias(grade) for grade in grades],
    )
    spread = F.col("spread")
    return (
        staging.to_long(spreads, value="spread")
        .filter(F.col("fuel_type") != benchmark)
        .groupBy(*SERIES_KEY, "price_year")
        .agg(
            F.count("*").alias("pairs"),
            F.min(spread).alias("min_spread_rm"),
            F.max(spread).alias("max_spread_rm"),
            rounded_mean(F.sum(to_ticks(spread)), F.count("*")).alias("avg_spread_rm"),
            F.count_if(spread < 0).alias("dates_cheaper"),
        )
    )
