"""Streaming jobs over feed and snapshot files."""

import uuid
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumphouse.operators.joins import filter_by_keys
from pumphouse.operators.manifest import size_and_span
from pumphouse.operators.staging import stage_feed
from pumphouse.schema import (
    OBSERVATION_KEY,
    OBSERVATION_SCHEMA,
    OUTLET_KEY,
    NUM_OUTLET_BUCKETS,
    SNAPSHOT_KEY,
    SOURCE_KEY,
)
from pumphouse.settings import DEFAULT_LAYOUT, FeedLayout
from pumphouse.sources.inputs import FILE_URI, read_files, read_listed_files
from pumphouse.sources.tables import AppendOnlyTable, KeyedTable
from pumphouse.streaming.job import TableJob

_PROFILE_SCHEMA = "source_id bigint, snapshot_date date, row_count bigint, min_date date, max_date date"


class FeedJob(TableJob):
    """Base class for jobs over feed files whose schema may evolve while the job runs.

    A stream's schema is fixed when it starts, so the stream is used only to discover new files.
    Each micro-batch then reads those files with their actual schema.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: FeedLayout = DEFAULT_LAYOUT
    ):
        super().__init__(spark, folder)
        self.layout = layout
        self._columns: list[str] = []

    def transform(self, stream_df: DataFrame) -> DataFrame:
        self._columns = stream_df.columns
        return stream_df.select(FILE_URI)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        if uris := [uri for (uri,) in batch_df.distinct().collect()]:
            self.store_rows(
                read_listed_files(self.spark, uris, self._columns, self.layout),
                batch_label,
            )

    @abstractmethod
    def store_rows(self, df: DataFrame, batch_label: str) -> None:
        """Write the rows read from one micro-batch's files."""


class FeedStaging(FeedJob):
    """Stage feed files as they land, deduplicating by observation key.

    A duplicate may arrive years later, so deduplication needs the full history. The staging table
    already holds it; streaming state would be a second, uncompressed copy. The table is partitioned
    by year and outlet bucket, so a batch scans only the partitions its rows belong to.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: FeedLayout = DEFAULT_LAYOUT
    ):
        super().__init__(spark, folder, layout)
        partition_expr = F.year("price_date") * 100 + F.pmod(
            F.hash(*OUTLET_KEY), NUM_OUTLET_BUCKETS
        )
        self.table = AppendOnlyTable(
            spark, f"{folder}/staged", OBSERVATION_SCHEMA, partition_expr
        )

    def store_rows(self, df: DataFrame, batch_label: str) -> None:
        self.table.append_unseen(
            stage_feed(df, self.layout), OBSERVATION_KEY, batch_label
        )

    def read(self) -> DataFrame:
        return self.table.read()


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
    )


class SnapshotLanding(FeedJob):
    """Store snapshot rows under ``snapshot_date=YYYY-MM-DD``, and keep each snapshot's profile.

    Every attempt at a batch writes to ``arrival=`` folders of its own. They count once the log of
    arrivals names them, so rows are landed exactly once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: FeedLayout = DEFAULT_LAYOUT
    ):
        super().__init__(spark, folder, layout)
        self.path = f"{folder}/raw"
        self.log = AppendOnlyTable(
            spark, f"{folder}/log", f"{_PROFILE_SCHEMA}, arrival string"
        )
        self.profiles = KeyedTable(
            spark, f"{folder}/profiles", _PROFILE_SCHEMA, SNAPSHOT_KEY
        )

    def store_rows(self, df: DataFrame, batch_label: str) -> None:
        if (log_entries_df := self.log.added_as(batch_label)) is None:
            arrival_df = df.withColumn("arrival", F.lit(str(uuid.uuid4())))
            arrival_df.write.parquet(self.path, "append", ["snapshot_date", "arrival"])
            profiles = arrival_df.groupBy(*SNAPSHOT_KEY, "arrival").agg(
                *size_and_span(df, self.layout)
            )
            log_entries_df = self.log.append(profiles, batch_label)
        self.profiles.accumulate(
            log_entries_df.drop("arrival"), _merge_profiles, batch_label
        )

    def landed(self) -> DataFrame:
        """Return the committed rows, with the schema merged across all files."""
        raw_df = read_files(self.spark, self.path, self.layout)
        committed_arrivals_df = self.log.read().select("arrival").distinct()
        return filter_by_keys(raw_df, committed_arrivals_df, ["arrival"]).drop(
            "arrival"
        )

    def read(self) -> DataFrame:
        latest_date = F.max("snapshot_date").over(Window.partitionBy(*SOURCE_KEY))
        return self.profiles.read().withColumn(
            "is_latest", F.col("snapshot_date") == latest_date
        )
