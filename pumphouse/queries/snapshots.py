"""Raw-layer queries: ingestion history, snapshot changes and point-in-time prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumphouse.operators import feed_health, ingest_rules, manifest, revisions
from pumphouse.operators.fact import build_fact
from pumphouse.operators.joins import join_lookup, union_all
from pumphouse.operators.marts import summarise_series
from pumphouse.operators.staging import stage_feed
from pumphouse.plans.merges import register_new_snapshots
from pumphouse.queries.inputs import load_latest_snapshots
from pumphouse.schema import SNAPSHOT_KEY, SOURCE_KEY
from pumphouse.sources.digests import compute_file_digests
from pumphouse.sources.files import write_folder
from pumphouse.sources.inputs import read_table, table_path
from pumphouse.sources.scratch import new_scratch_path
from pumphouse.sources.tables import KeyedTable


def replay_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each logged request landed, replaced or reused a snapshot, or did nothing."""
    return ingest_rules.replay_requests(read_table(spark, data_dir, "ingest_requests"))


def source_file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and SHA-256 digest of every feed and snapshot file."""

    def compute_table_digests(table_name: str) -> DataFrame:
        digests_df = compute_file_digests(spark, table_path(data_dir, table_name))
        return digests_df.select(F.lit(table_name).alias("table_name"), "*")

    return union_all(map(compute_table_digests, ["fuel_feed", "feed_snapshots"]))


def snapshot_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each snapshot's content differs from its source's previous snapshot."""
    return revisions.detect_changes(read_table(spark, data_dir, "feed_snapshots"))


def ingestion_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's snapshot count, its latest snapshot and whether that is sample data."""
    return manifest.ingestion_coverage(
        read_table(spark, data_dir, "feed_sources"),
        read_table(spark, data_dir, "manifest_log"),
    )


def manifest_audit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check whether each stored snapshot is unchanged since it was first registered.

    The digest table is stored in ``folder``. It is seeded from the input manifest, whose external
    digests cannot be verified. Each run registers new snapshots so later audits can detect changes.
    """
    folder = folder or new_scratch_path(spark, "audit")
    digest_table = KeyedTable(spark, folder, manifest.DIGEST_SCHEMA, SNAPSHOT_KEY)
    if not digest_table.version():
        manifest_df = read_table(spark, data_dir, "manifest_log")
        digest_table.replace(manifest_df.withColumn("digest_method", F.lit(None)))
    snapshots_df = read_table(spark, data_dir, "feed_snapshots")
    register_new_snapshots(digest_table, snapshots_df)
    return manifest.audit_snapshots(snapshots_df, digest_table.read())


def grade_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grades each source has added, dropped or retained since its latest snapshot."""
    return feed_health.detect_grade_drift(
        load_latest_snapshots(spark, data_dir), read_table(spark, data_dir, "fuel_feed")
    )


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new, late, revised and removed prices between consecutive snapshots."""
    return revisions.list_revisions(read_table(spark, data_dir, "feed_snapshots"))


def price_version_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each published price's validity interval to a new ``folder`` and return the table."""
    versions_df = revisions.build_price_versions(
        read_table(spark, data_dir, "feed_snapshots")
    )
    return write_folder(
        versions_df, folder or new_scratch_path(spark, "price-versions")
    )


def summary_as_known_on(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 9, 20)
) -> DataFrame:
    """Return the point-in-time price summary for ``as_of_date``, with the snapshot date used."""
    snapshots_df = read_table(spark, data_dir, "feed_snapshots")
    dates_df = revisions.get_latest_snapshot_dates(snapshots_df, as_of_date)
    summary_df = summarise_series(
        build_fact(stage_feed(revisions.select_snapshots(snapshots_df, dates_df)))
    )
    return join_lookup(summary_df, dates_df, SOURCE_KEY)
