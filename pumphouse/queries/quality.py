"""Data quality checks on the feeds, and queries over the check history."""

from pyspark.sql import DataFrame, SparkSession

from pumphouse.operators import feed_health, quality, quality_history
from pumphouse.operators.fact import build_fact
from pumphouse.operators.staging import stage_feed
from pumphouse.plans import backfill, checks
from pumphouse.queries.inputs import RUN_AT, TODAY, load_wide
from pumphouse.sources.inputs import read_table
from pumphouse.sources.scratch import new_scratch_path


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight checks for every listed source; return the rows added to the history."""
    history = checks.quality_history(spark, new_scratch_path(spark, "store"))
    history.replace(read_table(spark, data_dir, "dq_history"))
    sources = read_table(spark, data_dir, "feed_sources")
    feed = read_table(spark, data_dir, "fuel_feed")
    results = checks.record_checks(
        history, build_fact(stage_feed(feed)), sources, RUN_AT, raw=feed
    )
    checks.signal_failures(results, sources)
    return results


def failed_check_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the current run's failing sources and rows per check, failed checks first."""
    history = checks.quality_history(spark, new_scratch_path(spark, "store"))
    sources = read_table(spark, data_dir, "feed_sources")
    feed = read_table(spark, data_dir, "fuel_feed")
    results = checks.record_checks(
        history, build_fact(stage_feed(feed)), sources, RUN_AT, raw=feed
    )
    return checks.signal_failures(results, sources)


def quality_offending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that violate each failed check, to tell a publisher what to fix."""
    sources = read_table(spark, data_dir, "feed_sources")
    feed = read_table(spark, data_dir, "fuel_feed")
    return quality.find_violations(
        build_fact(stage_feed(feed)), sources, TODAY, raw=feed
    )


def snapshot_quality_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every stored snapshot as of its snapshot date, to find when an issue first appeared."""
    snapshots = read_table(spark, data_dir, "feed_snapshots")
    sources = read_table(spark, data_dir, "feed_sources")
    return backfill.check_snapshots(snapshots, sources).drop("description")


def backfill_publications(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the refresh on each stored snapshot, oldest first, and report what would be served."""
    snapshots = read_table(spark, data_dir, "feed_snapshots")
    sources = read_table(spark, data_dir, "feed_sources")
    return backfill.replay_refreshes(
        snapshots, sources, folder or new_scratch_path(spark, "backfill")
    )


def publication_gate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each recorded quality run blocked its source."""
    return quality.evaluate_quality_gate(
        read_table(spark, data_dir, "dq_history"),
        read_table(spark, data_dir, "feed_sources"),
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each source's latest quality run: status and result per check, and pass count."""
    return quality_history.scorecard(read_table(spark, data_dir, "dq_history")).drop(
        "description"
    )


def quality_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure streaks per source and check, with their start, duration and recovery."""
    return quality_history.failure_streaks(read_table(spark, data_dir, "dq_history"))


def quality_pass_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of sources that passed each check."""
    return quality_history.weekly_pass_rates(read_table(spark, data_dir, "dq_history"))


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that stopped reporting, which the source-level freshness check cannot detect."""
    return feed_health.find_stale_series(load_wide(spark, data_dir), TODAY)


def change_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between publishers' change rows and their price levels."""
    return feed_health.reconcile_changes(read_table(spark, data_dir, "fuel_feed"))
