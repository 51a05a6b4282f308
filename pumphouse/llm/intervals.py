"""Interval joins within documents, using a sweep line over the interval endpoints."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pumphouse.functions.columns import CUMULATIVE_FRAME
from pumphouse.llm.batches import Batches
from pumphouse.llm.tiles import map_groups

_INTERVALS_PER_BATCH = 1 << 13


def sweep_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window that orders sweep events by position, with starts before ends on ties."""
    return Window.partitionBy(*keys).orderBy("at", F.desc("step"))


def sweep_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a row per endpoint (``at``) with the number of intervals open after it (``depth``)."""
    endpoints = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")),
    )
    events = intervals.select("*", F.inline(endpoints)).drop("start", "end")
    return events.withColumn(
        "depth", F.sum("step").over(sweep_window(keys).rowsBetween(*CUMULATIVE_FRAME))
    )


def find_overlaps(
    intervals: DataFrame, keys: Sequence[str], min_depth: int = 1
) -> DataFrame:
    """Return the maximal ranges covered by at least ``min_depth`` intervals with the same keys.

    Keys must be integer columns, and the first must identify the document. Rows with a null key or
    endpoint are dropped. With starts and ends sorted independently, the required depth holds from
    start ``n + min_depth - 1`` to end ``n``.
    """

    def find_covered_ranges(batches: Batches):
        for batch in batches:
            *key_arrays, starts, ends = (column.to_numpy() for column in batch.columns)
            start_order, end_order = (
                np.lexsort([positions, *key_arrays[::-1]])
                for positions in (starts, ends)
            )
            start_rows = start_order[min_depth - 1 :]
            end_rows = end_order[: len(start_rows)]

            def overlaps_or_touches(
                start_indices: np.ndarray, end_indices: np.ndarray
            ) -> np.ndarray:
                keys_match = np.all(
                    [key[start_indices] == key[end_indices] for key in key_arrays],
                    axis=0,
                )
                return keys_match & (starts[start_indices] <= ends[end_indices])

            has_min_depth = overlaps_or_touches(start_rows, end_rows)
            start_rows, end_rows = start_rows[has_min_depth], end_rows[has_min_depth]
            is_boundary = np.ones(len(start_rows) + 1, bool)
            is_boundary[1:-1] = ~overlaps_or_touches(start_rows[1:], end_rows[:-1])
            start_rows, end_rows = (
                start_rows[is_boundary[:-1]],
                end_rows[is_boundary[1:]],
            )
            is_nonempty = starts[start_rows] < ends[end_rows]
            yield *(
                values[start_rows[is_nonempty]] for values in (*key_arrays, starts)
            ), ends[end_rows[is_nonempty]]

    valid_intervals = intervals.select(*keys, "start", "end").dropna()
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in valid_intervals.dtypes)
    return map_groups(
        valid_intervals, keys[:1], find_covered_ranges, schema, _INTERVALS_PER_BATCH
    )
