"""SHA-256 digests for verifying that data files have not changed since ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumphouse.sources import files


def compute_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Return the name, size and digest of each data file at ``path``, a file or a folder.

    Executors read each file as a single binary value through the session's Hadoop file system, so
    Spark rejects files of 2 GB or more. Names are relative to the table's folder; hidden files,
    such as success markers and checksums, are skipped.
    """
    table_uri = files.qualify_path(spark, path)
    folder_uri = (
        table_uri.rpartition("/")[0] if files.is_file(spark, path) else table_uri
    )
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .withColumn("file_name", F.substr("path", F.lit(len(folder_uri) + 2)))
        .filter(~F.col("file_name").rlike(r"(^|/)[._][^/]*$"))
        .select(
            "file_name",
            F.col("length").alias("size_bytes"),
            F.sha2("content", 256).alias("sha256"),
        )
    )
