"""Pairwise comparison within hash buckets of any size.

Each bucket is split into blocks of bounded weight, and each pair of blocks is a tile. Tiles are
distributed across tasks, which process their pairs in batches without materialising them as rows.

An oversized bucket is usually dominated by one cluster of near-duplicates, so each member is first
compared with a single anchor. Members that match form a group that needs no internal comparisons,
leaving only the pairs that involve a member outside the group.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumphouse.llm.batches import (
    Batches,
    balanced_ranges,
    map_batches,
    expand_run_indices,
)
from pumphouse.sources.scratch import materialise

TILE_COLUMNS = ["tile", "side", "bucket", "id", "group"]
TILE_SCHEMA = "tile long, side byte, bucket long, id long, group long"

_ROWS_PER_BATCH = 512
_PAIRS_PER_BATCH = 1 << 12


def find_shared_buckets(items: DataFrame) -> DataFrame:
    """Return one row per item and bucket, for buckets with more than one member.

    ``items`` has ``id``, ``weight`` and ``buckets``. The result includes each bucket's total weight
    (``load``) and minimum id (``lowest``). These aggregates are materialised before the join, as
    Spark does not apply skew join optimisation to a join with an aggregation.
    """
    members = items.select("id", "weight", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.sum("weight").alias("load"),
        F.min("id").alias("lowest"),
        F.count("*").alias("members"),
    )
    shared = materialise(
        bucket_stats.filter(F.col("members") > 1).drop("members"), "buckets"
    )
    return materialise(members.join(shared, "bucket"), "candidates")


def pick_anchors(members: DataFrame, block_weight: int) -> DataFrame | None:
    """Return an ``anchor`` per ``id``: the most frequent minimum id across its oversized buckets.

    A bucket is oversized if its load exceeds ``block_weight``. Returns None if there are none.
    """
    oversized = members.filter(F.col("load") > block_weight)
    if oversized.isEmpty():
        return None
    return oversized.groupBy("id").agg(
        F.mode("lowest", deterministic=True).alias("anchor")
    )


def assign_tiles(
    members: DataFrame, block_weight: int, groups: DataFrame | None
) -> DataFrame:
    """Expand each row of :func:`find_shared_buckets` to one ``TILE_COLUMNS`` row per tile it is in.

    ``side`` is 0 for a block paired with itself, and -1 or 1 for two different blocks. ``groups``
    gives the ``group`` of each ``id`` that matched an anchor; other ids form singleton groups. The
    largest group in an oversized bucket gets dedicated blocks, paired only with the other blocks.
    """
    if groups is None:
        members = members.withColumn("group", F.col("id"))
        in_largest, largest_load = F.lit(False), F.lit(0)
    else:
        grouped = members.join(groups, "id", "left").withColumn(
            "group", F.coalesce("group", "id")
        )
        largest_groups = (
            grouped.filter(F.col("load") > block_weight)
            .groupBy("bucket", "group")
            .agg(F.sum("weight").alias("load"))
            .groupBy("bucket")
            .agg(F.max(F.struct("load", "group")).alias("largest"))
        )
        members = grouped.join(
            materialise(largest_groups, "largest-groups"), "bucket", "left"
        )
        in_largest = F.col("group") == F.col("largest.group")
        largest_load = F.zeroifnull("largest.load")
    n_rest = F.ceil((F.col("load") - largest_load) / block_weight)
    n_largest = F.ceil(largest_load / block_weight)
    salt = F.xxhash64("id")
    block = F.when(in_largest, n_rest + F.pmod(salt, n_largest)).otherwise(
        F.pmod(salt, n_rest)
    )
    n_tiles = F.when(in_largest, n_rest).otherwise(n_rest + n_largest)
    tile = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    return (
        members.filter(n_rest > 0)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"tile": tile, "side": F.sign(F.col("block") - F.col("other")).cast("byte")}
        )
        .select(*TILE_COLUMNS)
    )


def map_groups(
    df: DataFrame,
    sort_columns: Sequence[str],
    kernel: Callable[[Batches], Iterable[Sequence]],
    schema: str,
    batch_size: int = _ROWS_PER_BATCH,
) -> DataFrame:
    """Apply a kernel to small sorted batches, never splitting a ``sort_columns[0]`` group."""
    key = sort_columns[0]

    def rebatch_by_key(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                buffered.append(batch[start : start + batch_size])
                if buffered[0][key][0] != buffered[-1][key][-1]:
                    combined = pa.concat_batches(buffered)
                    keys = combined[key].to_numpy()
                    last_group_start = int(np.searchsorted(keys, keys[-1]))
                    yield combined[:last_group_start]
                    buffered = [combined[last_group_start:]]
        if buffered:
            yield pa.concat_batches(buffered)

    sorted_df = df.repartition(key).sortWithinPartitions(*sort_columns)
    return map_batches(
        sorted_df, lambda batches: kernel(rebatch_by_key(batches)), schema
    )


def map_tiles(
    df: DataFrame, kernel: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply a kernel to small batches of complete tiles, each sorted by ``side``."""
    return map_groups(df, ["tile", "side"], kernel, schema)


def iter_candidate_pairs(
    batch: pa.RecordBatch, buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of row index pairs to compare, given each row's bucket in every hash table.

    Rows that share several buckets are paired only in the first, to avoid duplicate pairs. Rows in
    a tile with a null ``bucket`` are always paired.
    """
    tiles = batch["tile"].to_numpy()
    sides = batch["side"].to_numpy()
    no_bucket = batch["bucket"].is_null().to_numpy(zero_copy_only=False)
    table_idx = (buckets == batch["bucket"].fill_null(0).to_numpy()[:, None]).argmax(
        axis=1
    )

    ends = np.searchsorted(tiles, tiles, "right")
    keys = 3 * ends + sides
    starts = np.where(
        sides, np.searchsorted(keys, keys, "right"), np.arange(len(batch)) + 1
    )
    for low, high in balanced_ranges(ends - starts, _PAIRS_PER_BATCH):
        left, offset = expand_run_indices(ends[low:high] - starts[low:high])
        left += low
        right = starts[left] + offset
        mask = no_bucket[left] | (
            (buckets[left] == buckets[right]).argmax(1) == table_idx[left]
        )
        yield left[mask], right[mask]
