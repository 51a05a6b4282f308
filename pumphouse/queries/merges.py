"""Incremental updates of stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumphouse.operators.fact import FACT_SCHEMA
from pumphouse.operators.manifest import ENTRY_SCHEMA, describe_snapshots
from pumphouse.operators.staging import stage_feed
from pumphouse.plans import merges
from pumphouse.queries.inputs import RUN_AT, load_fact, load_latest_snapshots
from pumphouse.schema import (
    OBSERVATION_KEY,
    OBSERVATION_SCHEMA,
    SERIES_KEY,
    SNAPSHOT_KEY,
)
from pumphouse.sources.inputs import read_table
from pumphouse.sources.scratch import new_scratch_path
from pumphouse.sources.tables import KeyedTable


def merge_feed_into_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest snapshots, merge in the current feeds and return change counts per source."""
    table = KeyedTable(
        spark, new_scratch_path(spark, "staging"), OBSERVATION_SCHEMA, OBSERVATION_KEY
    )
    table.replace(stage_feed(load_latest_snapshots(spark, data_dir)))
    return merges.merge_feed(table, read_table(spark, data_dir, "fuel_feed"))


def merge_notices_into_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply new, corrected and withdrawn prices to the fact table; return the updated table."""
    table = KeyedTable(spark, new_scratch_path(spark, "fact"), FACT_SCHEMA, SERIES_KEY)
    table.replace(load_fact(spark, data_dir))
    merges.merge_notices(table, read_table(spark, data_dir, "price_notices"))
    return table.read()


def manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert snapshot profiles into the manifest, marking entries as inserted, replaced or kept."""
    manifest = KeyedTable(
        spark, new_scratch_path(spark, "manifest"), ENTRY_SCHEMA, SNAPSHOT_KEY
    )
    manifest.replace(read_table(spark, data_dir, "manifest_log"))
    origins = read_table(spark, data_dir, "feed_sources").withColumn(
        "origin", F.col("url")
    )
    entries = describe_snapshots(
        read_table(spark, data_dir, "feed_snapshots"), origins, RUN_AT
    )
    return merges.upsert_entries(manifest, entries)
