"""Write-once folders on a Hadoop-compatible file system.

Plain Parquet has no transactions, so the library treats committed folders as immutable. Each
write goes to a new folder, which is committed once it contains a success marker. Partial output
from a failed job is never visible to readers.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS_MARKER = "_SUCCESS"

# Number of versions per group. The first group is stored in the root folder and the rest in
# subfolders, so finding recent versions never requires a full listing.
SHELF_VERSIONS = 100
_VERSION_GROUP_PREFIX = "from-"


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, matching how Spark reports input files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names directly under a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    statuses = file_system.listStatus(hadoop_path)
    if not len(statuses):
        return []
    # Fetch all paths from the JVM as one string, "{a,b}", to avoid a Py4J round trip per path.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has a success marker, meaning its write completed."""
    return is_file(spark, f"{path}/{_SUCCESS_MARKER}")


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, marker_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(marker_path)


def write_success_marker(spark: SparkSession, path: str) -> None:
    """Commit a multi-table folder by writing its success marker."""
    create_marker_file(spark, f"{path}/{_SUCCESS_MARKER}")


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a success marker regardless of the cluster's default."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def write_folder(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows as Parquet to a folder that must not exist yet, and read them back."""
    writer_with_success_marker(rows).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Version:
    """A numbered version folder. The label identifies the operation that wrote it."""

    parent: str
    number: int
    label: str

    @property
    def name(self) -> str:
        """The folder's base name."""
        return f"{self.number:06d}-{self.label}"

    @property
    def path(self) -> str:
        """The folder's full path."""
        return f"{self.parent}/{self.name}"


class VersionedFolder:
    """Folders named ``<number>-<label>`` under one path, written by one application at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _walk(
        self, upper_bound: Callable[[], float] = lambda: math.inf
    ) -> Iterator[Version]:
        """Yield versions newest first, listing each version group lazily.

        ``upper_bound`` returns an exclusive limit on the version number. It is re-evaluated at
        every step, so a caller can skip whole groups by lowering it.
        """
        root_names = list_names(self.spark, self.path)
        group_starts = {
            int(name.removeprefix(_VERSION_GROUP_PREFIX))
            for name in root_names
            if name.startswith(_VERSION_GROUP_PREFIX)
        }
        for group_start in sorted(group_starts | {0}, reverse=True):
            if group_start < upper_bound():
                group_path = self._shelf(group_start)
                names = (
                    list_names(self.spark, group_path) if group_start else root_names
                )
                parts = (name.partition("-") for name in names)
                versions = [
                    Version(group_path, int(n), label)
                    for n, _, label in parts
                    if n.isdigit()
                ]
                versions.sort(key=lambda version: version.number, reverse=True)
                yield from (
                    version for version in versions if version.number < upper_bound()
                )

    def _shelf(self, number: int) -> str:
        group_start = number - number % SHELF_VERSIONS
        return (
            f"{self.path}/{_VERSION_GROUP_PREFIX}{group_start:06d}"
            if group_start
            else self.path
        )

    def started(self, label: str | None = None) -> list[Version]:
        """Return committed and uncommitted versions, newest first, optionally filtered by label."""
        return [version for version in self._walk() if label in (None, version.label)]

    def recent(self) -> list[Version]:
        """Return the latest ``SHELF_VERSIONS`` versions, including uncommitted ones."""
        return list(islice(self._walk(), SHELF_VERSIONS))

    def standing(self, first_superseded: Callable[[Version], int]) -> list[Version]:
        """Return the committed versions that have not been superseded, newest first.

        A version supersedes all earlier versions numbered ``first_superseded(version)`` or higher.
        """
        versions = []
        for version in self._walk(
            lambda: first_superseded(versions[-1]) if versions else math.inf
        ):
            if has_success_marker(self.spark, version.path):
                versions.append(version)
        return versions

    def finished(self, label: str | None = None) -> Iterator[Version]:
        """Iterate over committed versions, newest first, optionally filtered by label."""
        candidates = (
            version for version in self._walk() if label in (None, version.label)
        )
        return (
            version
            for version in candidates
            if has_success_marker(self.spark, version.path)
        )

    def newest(self, label: str | None = None) -> Version | None:
        """Return the latest committed version, optionally filtered by label, or None."""
        return next(self.finished(label), None)

    def unused(self, label: str) -> Version:
        """Return the next version, numbered after all existing ones, including uncommitted ones."""
        next_number = next((version.number for version in self._walk()), 0) + 1
        return Version(self._shelf(next_number), next_number, label)

    def paths_before(self, version: Version | None) -> list[str]:
        """Return the paths of older versions, committed or not; empty if ``version`` is None."""
        return [
            older.path
            for older in self.started()
            if version and older.number < version.number
        ]

    def abandoned_paths(self) -> list[str]:
        """Return the paths of uncommitted versions that have been successfully retried."""
        committed = list(self.finished())
        committed_labels = {version.label for version in committed}
        return [
            v.path
            for v in self.started()
            if v.label in committed_labels and v not in committed
        ]

    def write_once(
        self, rows: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> Version:
        """Write rows idempotently, reusing the committed version with this label if one exists."""
        version = self.newest(label)
        if version is None:
            version = self.unused(label)
            write_folder(rows, version.path, partition_by)
        return version
