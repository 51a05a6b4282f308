"""The core models: staging, the fact table, the three marts and trusted prices."""

from pyspark.sql import DataFrame, SparkSession

from pumphouse.operators import marts, staging, trust
from pumphouse.queries.inputs import TODAY, load_fact, load_staged, load_trusted_wide
from pumphouse.sources.files import write_folder
from pumphouse.sources.inputs import read_table
from pumphouse.sources.scratch import new_scratch_path


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feeds as typed observations: one row per distinct series, date and price."""
    return load_staged(spark, data_dir)


def staging_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells by outcome per source and grade, to show that staging drops nothing silently."""
    return staging.audit_cells(read_table(spark, data_dir, "fuel_feed"))


def rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that staging rejected as unparseable, to report to their publishers."""
    return staging.find_rejected_cells(read_table(spark, data_dir, "fuel_feed"))


def weekly_price_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation with its price move, 52-row rolling mean and recency rank."""
    return load_fact(spark, data_dir)


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' latest price with its last 52 weeks, a year ago and its full history."""
    return marts.summarise_series(load_fact(spark, data_dir))


def annual_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price level, range, volatility and movement per series and calendar year."""
    return marts.compute_annual_stats(load_fact(spark, data_dir))


def biggest_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest price moves in each series' history."""
    return marts.rank_moves(load_fact(spark, data_dir))


def trusted_prices(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Return one plausible price per series and date, and quarantine the rest with a reason."""
    rejected = trust.find_untrusted_prices(load_staged(spark, data_dir), TODAY)
    write_folder(rejected, quarantine_dir or new_scratch_path(spark, "quarantine"))
    return staging.to_long(load_trusted_wide(spark, data_dir))
