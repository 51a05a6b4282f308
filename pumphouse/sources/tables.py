"""Versioned tables that support append, merge and overwrite using write-once folders.

Reads are snapshot-isolated: a DataFrame reflects the table as of the time it was read.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pumphouse.sources import files
from pumphouse.sources.buckets import read_folder, write_buckets
from pumphouse.sources.files import (
    Version,
    VersionedFolder,
    write_success_marker,
    write_folder,
)
from pumphouse.sources.scratch import cached
from pumphouse.sources.sizes import fits_broadcast, materialise_for_size_estimate

# The change type column for merges, and its values. An update replaces all rows for its key.
# An insert requires that the key is new, which lets readers skip checking for existing rows.
CHANGE_COLUMN = "change"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_BASE_LABEL = "full"
_DELTA_LABEL = "addition"
_COMPACTION_PREFIX = "fold-from-"
_PARTITION_COLUMN = "part"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    null_cols = [
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*null_cols).limit(0)


def _read_parquet(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _version_paths(versions: Sequence[Version]) -> list[str]:
    return [version.path for version in versions]


def _first_superseded_version(version: Version) -> int:
    """Return the lowest version number that this version supersedes.

    A base supersedes all earlier versions, and a compaction supersedes the deltas it contains.
    A delta supersedes nothing, so its own number is returned.
    """
    if version.label.startswith(_COMPACTION_PREFIX):
        return int(version.label.removeprefix(_COMPACTION_PREFIX))
    return 0 if version.label == _BASE_LABEL else version.number


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    return df.select(
        *[F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema)]
    )


class _VersionedTable(ABC):
    """A table stored as a base version plus subsequent deltas. A missing table reads as empty.

    After every ``max_additions`` deltas, the newer ones are compacted to limit how many folders a
    reader opens. Compaction includes older deltas only while each is no larger than those already
    selected combined, and never the base, so a row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, max_additions: int = 24
    ):
        self.spark = spark
        self.schema = schema
        self.max_additions = max_additions
        self._addition_schema = schema
        self._folder = VersionedFolder(spark, path)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by writing a new base version."""
        self._write(_cast_to_schema(df, self.schema), self._folder.unused(_BASE_LABEL))

    def version(self) -> int:
        """Return the latest committed version number, or 0 before the first write."""
        latest = self._folder.newest()
        return latest.number if latest else 0

    def obsolete_folders(self) -> list[str]:
        """Return the folders superseded by a later base version or compaction."""
        live_versions = self._folder.standing(_first_superseded_version)
        older_paths = self._folder.paths_before(
            live_versions[0] if live_versions else None
        )
        return [
            path for path in older_paths if path not in _version_paths(live_versions)
        ]

    def added_as(self, label: str) -> DataFrame | None:
        """Return the rows of a recently committed delta with this label, or None."""
        for version in self._folder.recent():
            matches_label = version.label == f"{_DELTA_LABEL}-{label}"
            if matches_label and files.has_success_marker(self.spark, version.path):
                return _read_parquet(self.spark, self._addition_schema, [version.path])
        return None

    def _live_versions(self) -> tuple[list[Version], list[Version]]:
        """Return the latest base version, if any, and the subsequent deltas, newest first."""
        live_versions = self._folder.standing(_first_superseded_version)
        deltas = [version for version in live_versions if version.label != _BASE_LABEL]
        return live_versions[len(deltas) :], deltas

    def _numbered(self, deltas: Sequence[Version]) -> DataFrame:
        """Read deltas, including the version number in which each row was first written."""
        return _read_parquet(
            self.spark,
            f"{self._addition_schema}, {_DELTA_LABEL} bigint",
            _version_paths(deltas),
        )

    def _write(self, df: DataFrame, version: Version) -> None:
        write_folder(df, version.path)

    @abstractmethod
    def _folded(self, deltas_df: DataFrame) -> DataFrame:
        """Compact several deltas into one equivalent delta."""

    def _fold(self, deltas: list[Version]) -> None:
        sizes = [files.get_folder_size(self.spark, version.path) for version in deltas]
        num_selected = self.max_additions // 2 + 1
        while num_selected < len(deltas) and sizes[num_selected] <= sum(
            sizes[:num_selected]
        ):
            num_selected += 1
        compacted_version = self._folder.unused(
            f"{_COMPACTION_PREFIX}{_first_superseded_version(deltas[num_selected - 1])}"
        )
        self._write(
            self._folded(self._numbered(deltas[:num_selected])), compacted_version
        )

    def _add(self, df: DataFrame, label: str | None) -> DataFrame:
        """Write a delta, unless a recent one has this label, and return the stored rows."""
        if label and (existing_df := self.added_as(label)) is not None:
            return existing_df
        _, deltas = self._live_versions()
        recent_deltas = deltas[: self.max_additions]
        if (
            sum(version.label.startswith(_DELTA_LABEL) for version in recent_deltas)
            == self.max_additions
        ):
            self._fold(deltas)
        version = self._folder.unused(
            f"{_DELTA_LABEL}-{label}" if label else _DELTA_LABEL
        )
        version_col = F.lit(version.number).cast("long")
        self._write(
            _cast_to_schema(df, self._addition_schema).withColumn(
                _DELTA_LABEL, version_col
            ),
            version,
        )
        return _read_parquet(self.spark, self._addition_schema, [version.path])


class AppendOnlyTable(_VersionedTable):
    """An append-only table written in labelled batches.

    ``part`` is an optional low-cardinality integer expression to partition by. Rows with the same
    key must map to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part: Column | None = None,
        **options: int,
    ):
        super().__init__(spark, path, schema, **options)
        self.part = part

    def read(self) -> DataFrame:
        return _read_parquet(
            self.spark,
            self.schema,
            _version_paths(self._folder.standing(_first_superseded_version)),
        )

    def _write(self, df: DataFrame, version: Version) -> None:
        if self.part is None:
            super()._write(df, version)
        else:
            writer = files.writer_with_success_marker(
                df.withColumn(_PARTITION_COLUMN, self.part)
            ).partitionBy(_PARTITION_COLUMN)
            writer.parquet(version.path)

    def _folded(self, deltas_df: DataFrame) -> DataFrame:
        if self.part is None:
            return deltas_df
        return deltas_df.withColumn(_PARTITION_COLUMN, self.part).hint(
            "rebalance", _PARTITION_COLUMN
        )

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append a batch, unless a recent one has this label, and return the stored rows."""
        return self._add(df, label)

    def near(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the stored rows that may share a key with ``df``.

        Reads only the partitions present in ``df`` and pushes down its min/max range for each key
        column, so the scan skips row groups that cannot contain a match.
        """
        # Collect the bounds as strings because Python cannot represent every Spark date.
        range_exprs = [
            F.array(F.min(name), F.max(name)).cast("array<string>") for name in key
        ]
        partition_expr = F.lit(0) if self.part is None else self.part
        partition_values, *key_bounds = df.agg(
            F.collect_set(partition_expr), *range_exprs
        ).first()
        paths = _version_paths(self._folder.standing(_first_superseded_version))
        if self.part is not None:
            partition_names = {
                f"{_PARTITION_COLUMN}={value}" for value in partition_values
            }
            listings = ((path, files.list_names(self.spark, path)) for path in paths)
            paths = [
                f"{path}/{name}"
                for path, names in listings
                for name in partition_names & set(names)
            ]
        candidates_df = _read_parquet(self.spark, self.schema, paths)
        for name, bounds in zip(key, key_bounds):
            low, high = (
                F.lit(bound).cast(candidates_df.schema[name].dataType)
                for bound in bounds
            )
            candidates_df = candidates_df.filter(F.col(name).between(low, high))
        return candidates_df

    def append_unseen(self, df: DataFrame, key: Sequence[str], label: str) -> DataFrame:
        """Like :meth:`append`, but skip existing keys. ``df`` must already be deduplicated."""
        if not self.version():
            return self.append(df, label)
        with cached(df):
            return self.append(
                df.join(self.near(df, key), list(key), "left_anti"), label
            )


class KeyedTable(_VersionedTable):
    """A keyed merge-on-read table that writes only the changes.

    A merge replaces all rows for every key in its input. Key columns must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        **options: int,
    ):
        super().__init__(spark, path, schema, **options)
        self.key = list(key)
        self._addition_schema = f"{schema}, {CHANGE_COLUMN} string"

    def read(self) -> DataFrame:
        base_versions, deltas = self._live_versions()
        base_df = _read_parquet(self.spark, self.schema, _version_paths(base_versions))
        if not deltas:
            return base_df
        changes_df = self._numbered(deltas)
        changed_keys_df = (
            changes_df.filter(F.col(CHANGE_COLUMN) != INSERT)
            .select(*self.key)
            .distinct()
        )
        if base_versions and not fits_broadcast(base_df):
            changed_keys_df = materialise_for_size_estimate(changed_keys_df)
        unchanged_df = base_df.join(changed_keys_df, self.key, "left_anti")
        if len(deltas) > 1:
            changes_df = self._folded(changes_df)
        return (
            changes_df.filter(F.col(CHANGE_COLUMN) != DELETE)
            .select(*base_df.columns)
            .unionByName(unchanged_df)
        )

    def _folded(self, deltas_df: DataFrame) -> DataFrame:
        """Keep each key's latest change. An insert after an update or delete becomes an update."""
        key_window = Window.partitionBy(*self.key)
        is_insert = F.col(CHANGE_COLUMN) == INSERT
        change_override = F.when(
            is_insert & ~F.bool_and(is_insert).over(key_window), UPDATE
        )
        latest_version = F.max(_DELTA_LABEL).over(key_window)
        resolved_df = deltas_df.withColumns(
            {
                CHANGE_COLUMN: F.coalesce(change_override, CHANGE_COLUMN),
                "_newest": latest_version,
            }
        )
        return resolved_df.filter(F.col(_DELTA_LABEL) == F.col("_newest")).drop(
            "_newest"
        )

    def merge(self, changes_df: DataFrame, label: str | None = None) -> DataFrame:
        """Atomically apply changes tagged with ``CHANGE_COLUMN`` and return the stored changes.

        Pass a ``label`` to make the merge idempotent: a retry with the same label is a no-op and
        returns the changes that the first merge stored.
        """
        return self._add(changes_df, label)

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert rows by key, using a :meth:`merge` in which every row is an update."""
        return self.merge(df.withColumn(CHANGE_COLUMN, F.lit(UPDATE)), label).drop(
            CHANGE_COLUMN
        )

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace the rows for ``keys_df`` with ``df``, deleting keys that have no replacement."""
        deletes_df = keys_df.select(*self.key).withColumn(CHANGE_COLUMN, F.lit(DELETE))
        inserts_df = df.withColumn(CHANGE_COLUMN, F.lit(INSERT))
        self.merge(inserts_df.unionByName(deletes_df, allowMissingColumns=True))

    def accumulate(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], label: str
    ) -> None:
        """Apply ``combine`` to existing and new rows for the keys in ``df``; upsert the result."""
        existing_df = self.read().join(df, self.key, "left_semi")
        self.upsert(combine(df.unionByName(existing_df)), label)


class TableSet:
    """A group of tables committed atomically, visible to readers only once all are written."""

    def __init__(self, spark: SparkSession, version: Version):
        self.spark = spark
        self.version = version
        self._folder = VersionedFolder(spark, version.path)
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, folder: VersionedFolder, label: str) -> "TableSet":
        """Start a new table set, or resume an earlier attempt with the same label."""
        attempts = folder.started(label)
        return cls(folder.spark, attempts[0] if attempts else folder.unused(label))

    def store(
        self, name: str, df: DataFrame, num_buckets: int | None = None
    ) -> DataFrame:
        """Write a table unless it already exists, bucketed by outlet if ``num_buckets`` is set."""
        if num_buckets is None:
            path = self._folder.write_once(df, name).path
            self._tables[name] = self.spark.read.schema(df.schema).parquet(path)
        elif self._folder.newest(name) is None:
            write_buckets(df, self._folder.unused(name).path, num_buckets)
        return self.table(name)

    def store_all(
        self,
        tables: Mapping[str, DataFrame],
        bucket_counts: Mapping[str, int] | None = None,
    ) -> None:
        """Write independent tables concurrently so that small jobs do not leave cores idle."""

        def write_table(name: str) -> None:
            self.store(name, tables[name], (bucket_counts or {}).get(name))

        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_table), n)
                for n in tables
            ]
        for future in futures:
            future.result()

    def finish(self) -> None:
        """Commit the table set, making it visible to readers."""
        write_success_marker(self.spark, self.version.path)

    def obsolete_folders(self) -> list[str]:
        """Return the folders left by interrupted writes that have been successfully retried."""
        return self._folder.abandoned_paths()

    def table(self, name: str) -> DataFrame:
        """Read one of the set's tables."""
        if name not in self._tables:
            latest = self._folder.newest(name)
            if latest is None:
                raise FileNotFoundError(
                    f"There is no table {name} in {self.version.path}."
                )
            self._tables[name] = read_folder(self.spark, latest.path)
        return self._tables[name]
