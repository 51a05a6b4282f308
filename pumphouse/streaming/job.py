"""Shared streaming infrastructure: file sources, query startup and checkpoint recovery."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pumphouse.session import RECOMMENDED_CONFIG, session_defaults
from pumphouse.sources import files
from pumphouse.sources.inputs import read_files

# Arbitrarily late rows must be processed, so no job has a watermark and state is never evicted.
# State is therefore kept on disk in RocksDB, and each batch uploads only its changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A batch may sort years of stored prices, which take many times their shuffle size in memory. Keep
# partitions small even in a session that was not configured by this library.
_PARTITION_SIZE_CONFIG_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_BATCH_DEFAULTS = {
    _PARTITION_SIZE_CONFIG_KEY: RECOMMENDED_CONFIG[_PARTITION_SIZE_CONFIG_KEY]
}

# By default Spark skips a file that was written a week before the newest one but moved in later.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    max_bytes_per_batch: int = 16 * 1024**3,
) -> DataFrame:
    """Stream the Parquet files under a path, inferring the schema from existing files by default.

    A backlog is processed in micro-batches of bounded size, each with at least one file.
    """
    reader = spark.readStream.schema(schema or read_files(spark, path).schema)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    options = {"maxBytesPerTrigger": max_bytes_per_batch, "maxFileAge": _MAX_FILE_AGE}
    return reader.options(**options).parquet(path)


class TableJob(ABC):
    """Base class for streaming queries that write each micro-batch to tables under one folder.

    A job restarted on the same folder resumes from its checkpoint. After a failure Spark replays
    the last batch with the same label, so writes must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.progress_folder = f"{folder}/progress"

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or else ``availableNow``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart with a new checkpoint, so add the query ID to keep labels unique.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.store(batch_df, f"{query_id[:8]}-batch{batch_id}")

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with session_defaults(self.spark, _STATE_DEFAULTS | _BATCH_DEFAULTS):
            return writer.start(
                outputMode="update", checkpointLocation=self.progress_folder
            )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output that the job has written so far."""

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only groups updated by a batch."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Write one micro-batch. Stateful queries must consume the entire batch."""
