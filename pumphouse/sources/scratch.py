"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pumphouse.session import session_defaults
from pumphouse.sources.files import write_folder

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_WRITE_DEFAULTS = {
    # Delete shuffle files once the result is written instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Optimise skewed joins even in a session that was not configured by this library.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="pumphouse-", ignore_cleanup_errors=True)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where none is set, a session that runs on one machine gets a temporary folder for the life of
    the process. On a cluster that would scatter files over the executors' disks, so it fails.
    """
    checkpoint_dir = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    return f"file://{_get_local_temp_dir().name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Write rows to the scratch directory and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics.
    """
    spark = rows.sparkSession
    with session_defaults(spark, _WRITE_DEFAULTS):
        return write_folder(rows, new_scratch_path(spark, prefix))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse in a ``with`` block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
