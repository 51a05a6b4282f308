"""Streaming queries that run until all available input is processed.

Each job stores its tables and checkpoint in ``folder``, so a later call with the same folder
processes only new files. Without a folder, the job starts from scratch.
"""

from pyspark.sql import DataFrame, SparkSession

from pumphouse.operators.fact import with_depth_partition, with_recency_rank
from pumphouse.queries.inputs import load_trusted_series
from pumphouse.sources.files import VersionedFolder
from pumphouse.sources.inputs import read_table, table_path
from pumphouse.sources.scratch import new_scratch_path
from pumphouse.streaming import feeds, notices
from pumphouse.streaming.job import read_file_stream


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_file_stream(spark, table_path(data_dir, table_name))


def _materialise_known_prices(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    """Materialise trusted prices on the job's first run so every batch reads the same data."""
    prices_df = with_depth_partition(
        with_recency_rank(load_trusted_series(spark, data_dir))
    )
    versioned_folder = VersionedFolder(spark, f"{folder}/known_prices")
    version = versioned_folder.write_once(prices_df, "trusted-by-depth", ["depth"])
    return spark.read.schema(prices_df.schema).parquet(version.path)


def stream_stage_prices(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the staging table incrementally from incoming feed files."""
    job = feeds.FeedStaging(spark, folder or new_scratch_path(spark, "staging"))
    return job.catch_up(_read_table_stream(spark, data_dir, "fuel_feed"))


def stream_snapshot_landing(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Land incoming snapshot rows and return a profile of the stored data."""
    job = feeds.SnapshotLanding(spark, folder or new_scratch_path(spark, "snapshots"))
    return job.catch_up(_read_table_stream(spark, data_dir, "feed_snapshots"))


def stream_notice_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return deduplicated, typed notices with their acceptance or quarantine status."""
    job = notices.NoticeValidation(spark, folder or new_scratch_path(spark, "notices"))
    return job.catch_up(_read_table_stream(spark, data_dir, "price_notices"))


def stream_notice_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the current announced prices after applying all corrections and withdrawals."""
    job = notices.AnnouncedPrices(spark, folder or new_scratch_path(spark, "announced"))
    return job.catch_up(_read_table_stream(spark, data_dir, "price_notices"))


def stream_latest_prices(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each series' latest price and price change, from trusted prices and notices."""
    folder = folder or new_scratch_path(spark, "board")
    job = notices.LivePriceBoard(
        spark, folder, _materialise_known_prices(spark, data_dir, folder)
    )
    return job.catch_up(_read_table_stream(spark, data_dir, "price_notices"))


def stream_weekly_notice_stats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate notices, withdrawals, late arrivals and prices by source, grade and week."""
    job = notices.WeeklyNoticeStats(spark, folder or new_scratch_path(spark, "weekly"))
    return job.catch_up(_read_table_stream(spark, data_dir, "price_notices"))


def stream_move_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return notices whose change from the last trusted price exceeds their source's limit."""
    folder = folder or new_scratch_path(spark, "alerts")
    sources_df = read_table(spark, data_dir, "feed_sources")
    job = notices.MoveAlerts(
        spark, folder, _materialise_known_prices(spark, data_dir, folder), sources_df
    )
    return job.catch_up(_read_table_stream(spark, data_dir, "price_notices"))


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each outlet's reporting sessions, split on inactivity gaps of over 21 days."""
    job = notices.ReportingSessions(
        spark, folder or new_scratch_path(spark, "sessions")
    )
    return job.catch_up(_read_table_stream(spark, data_dir, "price_notices"))
