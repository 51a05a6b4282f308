"""Replay the weekly refresh over stored snapshots to reconstruct what would have been published.

Each run depends only on its own snapshot, so one job checks all runs and one summarises them.
Earlier runs are needed only to determine which publication was being served after each run.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumphouse.functions.columns import CUMULATIVE_FRAME
from pumphouse.functions.fingerprint import content_fingerprint
from pumphouse.operators import quality
from pumphouse.operators.fact import build_fact
from pumphouse.operators.joins import filter_by_keys
from pumphouse.operators.marts import summarise_series
from pumphouse.operators.report import source_breadth
from pumphouse.operators.staging import stage_feed
from pumphouse.schema import SNAPSHOT_KEY, SOURCE_KEY
from pumphouse.sources.files import VersionedFolder
from pumphouse.sources.scratch import materialise
from pumphouse.sources.tables import TableSet

CHECK_RESULTS = "check_results"
SUMMARIES = "published_summaries"

_SCOPE = ("snapshot_date",)


def _build_snapshot_facts(snapshots: DataFrame) -> DataFrame:
    return build_fact(stage_feed(snapshots, scope=_SCOPE), _SCOPE)


def check_snapshots(snapshots: DataFrame, sources: DataFrame) -> DataFrame:
    """Run the quality checks on every snapshot as of its snapshot date."""
    snapshot_dates = (
        snapshots.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("as_of", F.col("snapshot_date"))
    )
    feeds = materialise(quality.with_limits(snapshot_dates, sources), "feeds")
    return quality.evaluate_checks(
        _build_snapshot_facts(snapshots), feeds, _SCOPE, raw=snapshots
    )


def replay_refreshes(
    snapshots: DataFrame, sources: DataFrame, folder: str
) -> DataFrame:
    """Write all check results and the summaries of passing runs, and return one row per run.

    Each row has the run's ``outcome`` and the metrics of the publication served after it: its own
    or, if it was blocked, the source's previous one. The output tables are labelled with the
    inputs' fingerprints, so the backfill is idempotent.
    """
    fingerprints = (
        df.agg(content_fingerprint(df.columns)) for df in (snapshots, sources)
    )
    label = "-".join(fingerprint.first()[0][:12] for fingerprint in fingerprints)
    tables = TableSet.open(VersionedFolder(snapshots.sparkSession, folder), label)

    results = tables.store(CHECK_RESULTS, check_snapshots(snapshots, sources))
    runs = quality.evaluate_quality_gate(
        results.withColumnRenamed("snapshot_date", "run_at"), sources
    ).select(*SOURCE_KEY, F.col("run_at").alias("snapshot_date"), "blocked")
    passing_snapshots = filter_by_keys(
        snapshots, runs.filter(~F.col("blocked")), SNAPSHOT_KEY
    )
    summaries = tables.store(
        SUMMARIES,
        summarise_series(_build_snapshot_facts(passing_snapshots), scope=_SCOPE),
    )
    tables.finish()

    cumulative_window = (
        Window.partitionBy(*SOURCE_KEY)
        .orderBy("snapshot_date")
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    served_date = F.max(F.when(~F.col("blocked"), F.col("snapshot_date"))).over(
        cumulative_window
    )
    metrics = source_breadth(summaries, _SCOPE).withColumnRenamed(
        "snapshot_date", "served"
    )
    return (
        runs.withColumn("served", served_date)
        .join(metrics, [*SOURCE_KEY, "served"], "left")
        .select(
            *SNAPSHOT_KEY,
            F.when(F.col("blocked"), "blocked").otherwise("published").alias("outcome"),
            F.col("served").alias("served_snapshot_date"),
            "latest_date",
            F.zeroifnull("series").alias("series"),
            F.zeroifnull("movers").alias("movers"),
        )
    )
