"""SparkSession creation and default configuration for the library's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static configuration that must be set before the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A refresh generates several times the 100 classes that the codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults only: values set by the caller, spark-submit or the cluster take precedence.
RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Optimise skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A feed row takes about 5 bytes in Parquet and 15 in a shuffle, but about 250 once it is
    # unpivoted and sorted. The default partition sizes would produce a few slow tasks that spill.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike the default INT96, these timestamps have statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys for the duration of a ``with`` block."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("pumphouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_CONFIG, **(config or {})}).getOrCreate()
    apply_defaults(spark, RECOMMENDED_CONFIG)
    return spark
