"""Time series and market-wide analysis, mostly of trusted prices."""

from pyspark.sql import DataFrame, SparkSession

from pumphouse.operators import crude, lockstep, regions, sampling, series, sketches
from pumphouse.operators.staging import select_grades, to_long
from pumphouse.queries.inputs import (
    TODAY,
    load_fact,
    load_regional_series,
    load_trusted_series,
    load_trusted_wide,
    load_wide,
)
from pumphouse.sources.files import write_folder
from pumphouse.sources.inputs import read_table
from pumphouse.sources.scratch import materialise, new_scratch_path


def year_on_year_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price with the price in effect one calendar year earlier."""
    return series.year_on_year(load_trusted_series(spark, data_dir))


def rolling_52_week_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price with its trailing 52-week low, high and mean, flagging new extremes."""
    return series.rolling_range(load_trusted_series(spark, data_dir))


def record_move_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price moves that set a new record for their series at the time."""
    return series.find_record_moves(load_fact(spark, data_dir))


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each series' price was unchanged."""
    return series.build_price_spells(load_trusted_series(spark, data_dir))


def weekly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series weekly on Thursdays, forward-filling short gaps."""
    return series.resample_weekly(load_trusted_series(spark, data_dir))


def time_weighted_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly bars, weighting each price by the number of days it was in effect."""
    return series.monthly_bars(load_trusted_series(spark, data_dir), TODAY)


def grade_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grade's yearly spread over the same outlet's standard petrol."""
    return series.grade_spreads(load_trusted_wide(spark, data_dir))


def regional_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each grade's prices by region and year, with subtotals and a grand total."""
    prices = to_long(load_trusted_wide(spark, data_dir))
    return regions.rollup(prices, read_table(spark, data_dir, "outlets"))


def cheapest_outlets_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten outlets with the lowest current price per region and grade."""
    outlets = read_table(spark, data_dir, "outlets")
    return regions.cheapest_outlets(load_trusted_wide(spark, data_dir), outlets, TODAY)


def peer_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plausible prices that are outliers relative to the region's other outlets that day."""
    return regions.peer_outliers(load_regional_series(spark, data_dir))


def weekly_movement_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prices that rose, fell or were unchanged per region, grade and week."""
    outlets = read_table(spark, data_dir, "outlets")
    wide = load_wide(spark, data_dir)
    return regions.movement_breadth(
        regions.with_region(load_fact(spark, data_dir), outlets, wide)
    )


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly chained index per region and grade, robust to outlets opening or closing."""
    return regions.chained_index(load_regional_series(spark, data_dir))


def crude_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate pump prices with crude oil prices at lags of up to eight weeks."""
    prices = load_regional_series(spark, data_dir)
    return crude.lag_correlation(
        prices, read_table(spark, data_dir, "crude_quotes"), TODAY
    )


def real_prices_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean prices deflated by the regional consumer price index."""
    prices = load_regional_series(spark, data_dir)
    return regions.real_prices(prices, read_table(spark, data_dir, "region_cpi"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per grade and year."""
    return sketches.price_quantiles(to_long(load_trusted_wide(spark, data_dir)))


def approx_reporting_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct outlets reporting each grade per month and trailing year."""
    return sketches.count_reporting_outlets(load_wide(spark, data_dir))


def sample_whole_outlets(
    spark: SparkSession, data_dir: str, sample_dir: str | None = None
) -> DataFrame:
    """Write a 10% sample of each region's outlets as a feed for offline runs, and summarise it."""
    feed = read_table(spark, data_dir, "fuel_feed")
    outlet_sample = materialise(
        sampling.sample_outlets_by_region(feed, read_table(spark, data_dir, "outlets")),
        "draw",
    )
    output_dir = sample_dir or new_scratch_path(spark, "sample")
    return sampling.describe_sample(
        outlet_sample,
        write_folder(sampling.sample_feed(feed, outlet_sample), output_dir),
    )


def lockstep_pricing_groups(
    spark: SparkSession, data_dir: str, grade: str = "ron95"
) -> DataFrame:
    """Find groups of outlets linked by identical, non-constant prices over a whole quarter."""
    prices = to_long(select_grades(load_trusted_wide(spark, data_dir), [grade]))
    return lockstep.find_lockstep_groups(prices)
