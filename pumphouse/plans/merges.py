"""Update stored tables incrementally by writing only the changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumphouse.functions.fingerprint import FINGERPRINT_METHOD
from pumphouse.operators import notices as notice_rules
from pumphouse.operators import staging
from pumphouse.operators.fact import build_fact
from pumphouse.operators.joins import filter_by_keys, with_counts
from pumphouse.operators.manifest import profile_snapshots
from pumphouse.schema import OBSERVATION_KEY, SERIES_KEY, SNAPSHOT_KEY, SOURCE_KEY
from pumphouse.settings import DEFAULT_LAYOUT, FeedLayout
from pumphouse.sources.scratch import materialise
from pumphouse.sources.tables import CHANGE_COLUMN, DELETE, INSERT, KeyedTable


def merge_feed(
    table: KeyedTable, feed: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Sync a staging table, keyed by observation, with full feeds; return counts per source.

    A source that is absent from ``feed`` keeps its rows. A revised price is one delete and one
    insert. A single aggregation both deduplicates the feed and detects the changes.
    """
    existing = table.read()
    source_keys = feed.select(*SOURCE_KEY).distinct()
    stored = filter_by_keys(existing, source_keys).withColumn("is_stored", F.lit(True))
    incoming = staging.to_long(staging.parse_wide_prices(feed, layout))
    change_type = F.when(F.bool_and("is_stored"), DELETE).when(
        ~F.bool_or("is_stored"), INSERT
    )
    changes = (
        stored.unionByName(incoming.withColumn("is_stored", F.lit(False)))
        .groupBy(*OBSERVATION_KEY)
        .agg(change_type.alias(CHANGE_COLUMN))
        .dropna(subset=CHANGE_COLUMN)
    )
    change_counts = (
        table.merge(changes)
        .groupBy(*SOURCE_KEY)
        .agg(
            F.count_if(F.col(CHANGE_COLUMN) == INSERT).alias("inserted"),
            F.count_if(F.col(CHANGE_COLUMN) == DELETE).alias("deleted"),
            F.count_distinct("outlet_id", "fuel_type").alias("series_touched"),
        )
    )
    merge_metrics = (
        existing.groupBy(*SOURCE_KEY)
        .agg(F.count("*").alias("rows_before"))
        .join(change_counts, list(SOURCE_KEY), "full")
        .fillna(0)
    )
    return with_counts(merge_metrics, rows_after=table.read()).select(
        *SOURCE_KEY,
        "rows_before",
        "inserted",
        "deleted",
        "rows_after",
        "series_touched"
    )


def merge_notices(table: KeyedTable, notices: DataFrame) -> None:
    """Apply raw notices to a fact table keyed by series, matching the result of a full rebuild.

    One corrected price changes the moves, means and ranks around it, so each affected series is
    recomputed in full. Other series are not rewritten.
    """
    latest_notices = materialise(
        notice_rules.get_latest_notices(notice_rules.accepted(notices)), "winners"
    )
    affected_keys = latest_notices.select(*SERIES_KEY).distinct()
    stored = table.read().join(affected_keys, list(SERIES_KEY), "left_semi")
    table.replace_keys(
        affected_keys, build_fact(notice_rules.apply_winners(stored, latest_notices))
    )


def upsert_entries(manifest: KeyedTable, entries: DataFrame) -> DataFrame:
    """Upsert manifest entries; return the whole manifest with each entry's ``action``."""
    existing_keys = manifest.read().select(
        *SNAPSHOT_KEY, F.lit(True).alias("was_listed")
    )
    upserted_keys = manifest.upsert(entries).select(*SNAPSHOT_KEY)
    actions = upserted_keys.join(existing_keys, list(SNAPSHOT_KEY), "left").select(
        *SNAPSHOT_KEY,
        F.when(F.col("was_listed"), "replaced").otherwise("inserted").alias("action")
    )
    return actions.join(manifest.read(), list(SNAPSHOT_KEY), "right").fillna(
        {"action": "kept"}
    )


def register_new_snapshots(manifest: KeyedTable, snapshots: DataFrame) -> None:
    """Fingerprint and register snapshots missing from the manifest. No entry is replaced."""
    new_keys = (
        snapshots.select(*SNAPSHOT_KEY)
        .distinct()
        .join(manifest.read(), list(SNAPSHOT_KEY), "anti")
    )
    new_keys = materialise(new_keys, "unlisted")
    if not new_keys.isEmpty():
        profiles = profile_snapshots(filter_by_keys(snapshots, new_keys, SNAPSHOT_KEY))
        manifest.upsert(profiles.withColumn("digest_method", F.lit(FINGERPRINT_METHOD)))
