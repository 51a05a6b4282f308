"""Tables, chart data and documents for the report and dashboard, with no quality gate applied."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pumphouse.operators import charts, dashboard, feed_health, report, staging
from pumphouse.queries.inputs import load_staged, load_wide
from pumphouse.queries.prices import annual_price_stats, biggest_moves, price_summary

# Default grades for the history chart.
MAIN_GRADES = ("ron95", "ron97", "diesel")


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every grade's full price history, numbered in plot order."""
    return charts.price_history(load_staged(spark, data_dir))


def price_history_slice(
    spark: SparkSession,
    data_dir: str,
    grades: Sequence[str] = MAIN_GRADES,
    months: int | None = 60,
) -> DataFrame:
    """Return the given grades over each source's trailing ``months``, or all history if None."""
    return charts.slice_history(load_wide(spark, data_dir), grades, months)


def slice_price_extent(
    spark: SparkSession, data_dir: str, grades: Sequence[str] = MAIN_GRADES
) -> DataFrame:
    """Compute each outlet's chart price range over one year, five years and all history."""
    return charts.slice_extents(load_wide(spark, data_dir), grades)


def volatility_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price volatility of each series per year."""
    return charts.get_volatility_trend(annual_price_stats(spark, data_dir))


def range_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position of each series' latest price and mean within its 52-week range."""
    return charts.compute_range_position(price_summary(spark, data_dir))


def annual_average_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each outlet's yearly mean prices to one column per grade in the feed."""
    grades = staging.get_grade_columns(load_wide(spark, data_dir))
    return charts.pivot_annual_means(annual_price_stats(spark, data_dir), grades)


def price_matrix_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned prices as one row per outlet and date, with one column per grade."""
    return charts.build_date_matrix(load_wide(spark, data_dir))


def aligned_price_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series as an array of prices aligned to its outlet's shared date axis."""
    return charts.align_by_series(price_matrix_by_date(spark, data_dir))


def grade_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the grades that each source publishes, with their label, outlets and date range."""
    return feed_health.grade_catalogue(staging.to_long(load_wide(spark, data_dir)))


def price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest price with the direction and display text of its last move."""
    return dashboard.price_board(price_summary(spark, data_dir))


def source_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each source: movers, series above and below their mean, and the most stable."""
    return report.source_breadth(price_summary(spark, data_dir))


def moves_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the three largest moves of every series into one ranking per source."""
    return report.moves_leaderboard(biggest_moves(spark, data_dir))


def report_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report's summary table of current prices."""
    return report.summary_table(price_summary(spark, data_dir))


def report_annual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report's table of annual statistics for the five most recent years."""
    last_dates = staging.get_source_last_dates(load_wide(spark, data_dir))
    return report.annual_table(annual_price_stats(spark, data_dir), last_dates)


def report_moves_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report's table of each series' three largest moves."""
    return report.moves_table(biggest_moves(spark, data_dir))
