"""NumPy kernels for the recurrences and matrix products that Spark SQL cannot express.

Each processes an Arrow batch of complete series, vectorised across the series. Spark does all the
grouping; a series has at most one trusted price per day, so the batch size is bounded.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SERIES_PER_BLOCK = 128


def _unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a list array's flattened values, and the start offset and length of each list."""
    lengths = lists.value_lengths().to_numpy()
    return lists.flatten().to_numpy(), np.cumsum(lengths) - lengths, lengths


def holt_smooth(series: pa.Array, level_weight: float, trend_weight: float) -> pa.Array:
    """Compute Holt's level and trend after each price in each series."""
    prices, starts, lengths = _unpack_lists(series)
    level = prices.copy()
    trend = np.zeros_like(prices)
    for step in range(1, lengths.max(initial=0)):
        idx = starts[lengths > step] + step
        forecast = level[idx - 1] + trend[idx - 1]
        correction = level_weight * (prices[idx] - forecast)
        level[idx] = forecast + correction
        trend[idx] = trend[idx - 1] + trend_weight * correction
    states = pa.StructArray.from_arrays([level, trend], ["level", "trend"])
    return pa.ListArray.from_arrays(
        np.append(starts, len(prices)).astype("int32"), states
    )


def _find_optimal_splits(
    prices: np.ndarray, penalty: float, min_rows: int
) -> np.ndarray:
    """Return the last segment's start offset in the optimal segmentation of each series prefix.

    A segment's squared error is ``sum(x**2) - sum(x)**2 / n``. The first term has the same total
    for every segmentation, so only the second term is optimised.
    """
    num_series, length = prices.shape
    prefix_sums = np.pad(prices.cumsum(axis=1), ((0, 0), (1, 0)))
    min_cost = np.full((num_series, length + 1), np.inf)
    min_cost[:, 0] = 0
    last_start = np.zeros((num_series, length + 1), dtype=int)
    for end in range(min_rows, length + 1):
        num_starts = end - min_rows + 1
        explained = np.square(prefix_sums[:, [end]] - prefix_sums[:, :num_starts]) / (
            end - np.arange(num_starts)
        )
        costs = min_cost[:, :num_starts] - explained
        last_start[:, end] = costs.argmin(axis=1)
        min_cost[:, end] = costs[np.arange(num_series), last_start[:, end]] + penalty
    return last_start


def _backtrack_split(
    prices: np.ndarray, last_start: np.ndarray, penalty: float
) -> dict:
    bounds = [len(prices)]
    while bounds[0]:
        bounds.insert(0, int(last_start[bounds[0]]))
    starts, sizes = bounds[:-1], np.diff(bounds)
    residuals = prices - np.repeat(np.add.reduceat(prices, starts) / sizes, sizes)
    return {"cost": residuals @ residuals + penalty * len(starts), "starts": starts}


def segment_series(series: pa.Array, penalty: float, min_rows: int) -> pa.Array:
    """Return the cost and start offsets of each series' optimal piecewise-constant segmentation."""
    values, starts, lengths = _unpack_lists(series)
    splits = [None] * len(series)
    # Group series of similar length into blocks to minimise padding.
    length_order = np.argsort(lengths)
    for block_start in range(0, len(series), _SERIES_PER_BLOCK):
        block = length_order[block_start : block_start + _SERIES_PER_BLOCK]
        offsets = np.minimum(np.arange(lengths[block].max()), lengths[block, None] - 1)
        prices = values[starts[block, None] + offsets] - values[starts[block, None]]
        last_starts = _find_optimal_splits(prices, penalty, min_rows)
        for row, index in enumerate(block):
            splits[index] = _backtrack_split(
                prices[row, : lengths[index]], last_starts[row], penalty
            )
    return pa.array(
        splits, pa.struct({"cost": pa.float64(), "starts": pa.list_(pa.int32())})
    )


def subtract_premiums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Subtract each series' fitted premium from the concatenated values and return the residuals.

    With a unit ridge penalty, the premium of a series with ``n`` values is their sum divided by
    ``n + 1``.
    """
    series_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        values
        - (np.bincount(series_ids, values, len(lengths)) / (lengths + 1))[series_ids]
    )
