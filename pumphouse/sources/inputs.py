"""Input readers. Each table is a file or folder named ``<name>.parquet`` in the data folder."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumphouse.functions.columns import quoted_col
from pumphouse.operators.joins import join_lookup
from pumphouse.operators.staging import has_kind_column
from pumphouse.schema import OUTLET_KEY
from pumphouse.settings import DEFAULT_LAYOUT, FeedLayout
from pumphouse.sources.tables import create_empty_df

# The URI of the file that a row was read from.
FILE_URI = "_metadata.file_path"

SOURCES_SCHEMA = (
    "source_id bigint, url string, catalogue_page string, publisher string, licence string, "
    "update_cadence string, price_min_rm double, price_max_rm double, max_days_since_latest int, "
    "max_weekly_move_rm double, fail_on_error boolean"
)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def _uri_to_escaped_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))


def _read_with_merged_schema(
    spark: SparkSession, uris: Sequence[str], **options: str
) -> DataFrame:
    return spark.read.options(mergeSchema=True, **options).parquet(
        *map(_uri_to_escaped_path, uris)
    )


def _find_files_without_kind_column(
    spark: SparkSession, uris: list[str], layout: FeedLayout
) -> list[str]:
    """Find the files that lack the row kind column by recursively bisecting the list."""
    if not uris or not has_kind_column(_read_with_merged_schema(spark, uris), layout):
        return uris
    halves = (uris[::2], uris[1::2]) if len(uris) > 1 else ()
    return [
        uri
        for half in halves
        for uri in _find_files_without_kind_column(spark, half, layout)
    ]


def _fill_missing_row_kinds(df: DataFrame, layout: FeedLayout) -> DataFrame:
    """Fill in ``layout.kind`` for files that lack the kind column when other files have it.

    Such files contain only prices, but schema merging gives their rows a null kind, which staging
    would filter out. Finding these files requires a scan of the kind column.
    """
    if not has_kind_column(df, layout) or len(df.inputFiles()) < 2:
        return df
    spark = df.sparkSession
    kind_col = quoted_col(layout.kind_column)
    with_uri_df = df.withColumn("_file", F.col(FILE_URI))
    null_kind_files_df = (
        with_uri_df.groupBy("_file")
        .agg(F.count(kind_col).alias("kinds"))
        .filter(F.col("kinds") == 0)
    )
    uris_without_kind = _find_files_without_kind_column(
        spark, [uri for uri, _ in null_kind_files_df.collect()], layout
    )
    if not uris_without_kind:
        return df
    lookup_df = spark.createDataFrame(pa.table({"_file": uris_without_kind}))
    joined_df = join_lookup(
        with_uri_df,
        lookup_df.withColumn("_kind", F.lit(layout.kind)),
        ["_file"],
        "left",
    )
    return joined_df.withColumn(layout.kind_column, F.coalesce(kind_col, "_kind")).drop(
        "_file", "_kind"
    )


def read_files(
    spark: SparkSession, path: str, layout: FeedLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Read Parquet with schema merging to preserve grades that appear in only some files."""
    return _fill_missing_row_kinds(
        spark.read.option("mergeSchema", True).parquet(path), layout
    )


def read_listed_files(
    spark: SparkSession,
    uris: Sequence[str],
    partition_cols: Sequence[str],
    layout: FeedLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Read selected files like :func:`read_files`, inferring any ``partition_cols`` from paths."""
    partition_match = re.search(
        f"/({'|'.join(map(re.escape, partition_cols))})=", unquote(uris[0])
    )
    options = (
        {"basePath": unquote(uris[0])[: partition_match.start()]}
        if partition_match
        else {}
    )
    return _fill_missing_row_kinds(
        _read_with_merged_schema(spark, uris, **options), layout
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using the schema stored in its files."""
    return read_files(spark, table_path(data_dir, table_name))


def with_default_ids(feed_df: DataFrame) -> DataFrame:
    """Add missing source or outlet ID columns with the value 1, e.g. for a national price list."""
    existing_cols = {name.lower() for name in feed_df.columns}
    default_ids = [
        F.lit(1).cast("long").alias(name)
        for name in OUTLET_KEY
        if name not in existing_cols
    ]
    return feed_df.select(*default_ids, "*")


def add_missing_settings(sources_df: DataFrame) -> DataFrame:
    """Add missing source setting columns as nulls, which mean that the defaults apply."""
    empty_df = create_empty_df(sources_df.sparkSession, SOURCES_SCHEMA)
    return empty_df.unionByName(sources_df, allowMissingColumns=True)
