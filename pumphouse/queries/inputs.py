"""Shared input loaders and the fixed run timestamp for queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from pumphouse.operators.fact import build_fact
from pumphouse.operators.regions import with_region
from pumphouse.operators.revisions import get_latest_snapshot_dates, select_snapshots
from pumphouse.operators.staging import stage_feed, to_long, parse_wide_prices
from pumphouse.operators.trust import (
    select_trusted_prices,
    select_trusted_prices_by_outlet,
)
from pumphouse.sources.inputs import read_table

# Queries use a fixed run timestamp so that their results are reproducible.
RUN_AT = datetime(2025, 10, 9, 3, 0, tzinfo=UTC)
TODAY = RUN_AT.date()


def load_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current feeds as typed wide rows, including duplicates."""
    return parse_wide_prices(read_table(spark, data_dir, "fuel_feed"))


def load_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current feeds as deduplicated observations."""
    return stage_feed(read_table(spark, data_dir, "fuel_feed"))


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the current feeds."""
    return build_fact(load_staged(spark, data_dir))


def load_trusted_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trusted prices as one wide row per outlet and date."""
    return select_trusted_prices(load_wide(spark, data_dir), TODAY)


def load_trusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trusted prices in long format, partitioned by outlet for per-series operations."""
    return to_long(select_trusted_prices_by_outlet(load_wide(spark, data_dir), TODAY))


def load_regional_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trusted observations with ``region``, joined before unpivoting multiplies the rows."""
    wide = load_wide(spark, data_dir)
    outlets = read_table(spark, data_dir, "outlets")
    return to_long(
        with_region(select_trusted_prices_by_outlet(wide, TODAY), outlets, wide)
    )


def load_latest_snapshots(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Load each source's latest stored snapshot, optionally no later than ``as_of``."""
    snapshots = read_table(spark, data_dir, "feed_snapshots")
    return select_snapshots(snapshots, get_latest_snapshot_dates(snapshots, as_of))
