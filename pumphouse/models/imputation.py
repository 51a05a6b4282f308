"""Impute missing weekly prices in each series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumphouse.functions.columns import CUMULATIVE_FRAME, series_window
from pumphouse.functions.dates import week_start
from pumphouse.functions.exact import TICKS_PER_RM, clip, to_ticks
from pumphouse.operators.joins import join_lookup
from pumphouse.schema import SERIES_KEY, SERIES_DATE_KEY
from pumphouse.settings import DEFAULT_LIMITS, MAX_GAP_DAYS
from pumphouse.sources.scratch import materialise

# Larger weekly changes are mostly data entry errors and would distort the market mean.
_MAX_MARKET_CHANGE_RM = 0.75

_MARKET_WEEK_KEYS = ("fuel_type", "week")


def flag_holdout_rows(prices: DataFrame, every_n: int = 20) -> DataFrame:
    """Flag about one row in ``every_n`` as ``is_hidden``, a holdout set for evaluating imputation.

    Holdout rows are spread across outlets and weeks, and exclude each series' first and last row.
    """
    day = F.col("price_date")
    is_interior = F.lag(day).over(series_window()) < F.lead(day).over(series_window())
    is_sampled = (F.col("outlet_id") % every_n + F.unix_date(day)) % every_n == 0
    return prices.withColumn(
        "is_hidden", F.coalesce(is_sampled & is_interior, F.lit(False))
    )


def _with_neighbours(prices: DataFrame) -> DataFrame:
    """Add the nearest non-holdout prices up to and after each row; drop each series' last row."""
    window = series_window()
    observed = F.when(~F.col("is_hidden"), F.struct("price_date", "price_rm"))
    neighbours = {
        "before": F.last("visible", ignorenulls=True).over(
            window.rowsBetween(*CUMULATIVE_FRAME)
        ),
        "after": F.expr("lead(visible) IGNORE NULLS").over(window),
        "next_date": F.lead("price_date").over(window),
    }
    enriched = prices.withColumn("visible", observed).withColumns(neighbours)
    return enriched.drop("visible").dropna(subset="next_date")


def _compute_market_levels(df: DataFrame) -> DataFrame:
    """Compute each fuel type's weekly market level as the cumulative sum of mean weekly changes."""
    change = to_ticks("after.price_rm") - to_ticks("before.price_rm")
    week = week_start("after.price_date")
    is_weekly = F.datediff(week, week_start("before.price_date")) == 7
    is_plausible = F.abs(change) <= _MAX_MARKET_CHANGE_RM * TICKS_PER_RM
    mean_change = (
        F.zeroifnull(F.avg(F.when(is_weekly & is_plausible, change))) / TICKS_PER_RM
    )
    running_window = (
        Window.partitionBy("fuel_type").orderBy("week").rowsBetween(*CUMULATIVE_FRAME)
    )
    return (
        df.filter(~F.col("is_hidden"))
        .groupBy("fuel_type", week.alias("week"))
        .agg(mean_change.alias("change"))
        .select(*_MARKET_WEEK_KEYS, F.sum("change").over(running_window).alias("level"))
    )


def _find_dates_to_impute(df: DataFrame) -> DataFrame:
    """Return the holdout rows, plus a row for each Thursday strictly between consecutive rows."""
    columns = [*SERIES_KEY, "before", "after"]
    first = F.date_add(week_start("price_date"), 7)
    last = F.date_sub("next_date", 1)
    thursday = F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))
    missing = df.filter(first <= last).select(*columns, thursday.alias("price_date"))
    holdout = df.filter("is_hidden").select(*columns, "price_date", "price_rm")
    return holdout.unionByName(missing, allowMissingColumns=True)


def _interpolate(start: Column, end: Column, fraction: Column) -> Column:
    return start + (end - start) * fraction


def impute(prices: DataFrame) -> DataFrame:
    """Impute prices for every ``is_hidden`` row and every missing Thursday within a series.

    Each estimate is a linear interpolation between the neighbouring non-holdout prices, adjusted by
    the fuel type's market deviation from a linear trend over the same weeks. If the gap is short or
    the two prices are equal, it is clipped to their range, because an outlet with equal prices at
    both ends has usually not changed in between. Holdout prices are only returned as ``actual_rm``.
    """
    neighbours = materialise(_with_neighbours(prices), "neighbours")
    market = materialise(_compute_market_levels(neighbours), "market")
    date_columns = {
        "start": "before.price_date",
        "now": "price_date",
        "end": "after.price_date",
    }
    targets = _find_dates_to_impute(neighbours)
    for suffix, date_column in date_columns.items():
        levels = market.withColumnRenamed("level", f"level_{suffix}")
        with_week = targets.withColumn("week", week_start(date_column))
        targets = join_lookup(with_week, levels, _MARKET_WEEK_KEYS, "left")

    start = F.col("before.price_rm").cast("double")
    end = F.col("after.price_rm").cast("double")
    gap_days = F.datediff(date_columns["end"], date_columns["start"])
    fraction = F.datediff(date_columns["now"], date_columns["start"]) / gap_days
    residual = F.col("level_now") - _interpolate(
        F.col("level_start"), F.col("level_end"), fraction
    )
    estimate = _interpolate(start, end, fraction) + F.zeroifnull(residual)
    clip_to_neighbours = (gap_days <= MAX_GAP_DAYS) | (start == end)
    start_bound = F.when(clip_to_neighbours, start).otherwise(
        DEFAULT_LIMITS.price_min_rm
    )
    end_bound = F.when(clip_to_neighbours, end).otherwise(DEFAULT_LIMITS.price_max_rm)
    return targets.select(
        *SERIES_DATE_KEY,
        F.col("price_rm").alias("actual_rm"),
        clip(estimate, start_bound, end_bound).alias("estimated_rm"),
    )
