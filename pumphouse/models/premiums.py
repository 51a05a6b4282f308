"""Estimate each outlet's persistent premium over the market with a two-way model of log prices.

Per grade, a log price is its week's level plus its series' premium, with a unit ridge penalty on
the premiums. There is one premium per series but only one level per week, so the premiums are
eliminated algebraically. The conjugate gradient method then solves for the levels. Each iteration
is one pass over the series, and the solver's vectors hold only one value per grade and week.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumphouse.functions.dates import week_start
from pumphouse.models.kernels import subtract_premiums
from pumphouse.operators.joins import join_lookup
from pumphouse.schema import SERIES_KEY
from pumphouse.sources.scratch import materialise

_CELL_KEYS = ["fuel_type", "week"]
# The solver has converged once the residual has shrunk by this factor.
_TOLERANCE = 1e-11


def _residual_sums(
    series: DataFrame, cells: pd.MultiIndex, levels: np.ndarray, price_weight: float
) -> np.ndarray:
    """Sum the residuals (weighted log price minus level and premium) per grade and week."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(cells))
        for batch in batches:
            lengths = batch["weeks"].value_lengths().to_numpy()
            grades = pd.Categorical(batch["fuel_type"].to_pandas()).repeat(lengths)
            weeks = batch["weeks"].flatten().to_numpy()
            cell_ids = cells.get_indexer(pd.MultiIndex.from_arrays([grades, weeks]))
            values = (
                price_weight * batch["log_prices"].flatten().to_numpy()
                - levels[cell_ids]
            )
            sums += np.bincount(
                cell_ids, subtract_premiums(values, lengths), len(cells)
            )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "share": sums[sums != 0]})

    partial_sums = series.select("fuel_type", "weeks", "log_prices").mapInArrow(
        compute_partial_sums, "cell long, share double"
    )
    cell_ids, totals = partial_sums.groupBy("cell").sum("share").toArrow().columns
    return np.bincount(cell_ids.to_numpy(), totals.to_numpy(), len(cells))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve positive definite ``matvec(x) = rhs``, preconditioned by its approximate diagonal."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    while error > _TOLERANCE**2 * initial_error:
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution


def estimate_price_premiums(prices: DataFrame) -> DataFrame:
    """Estimate each series' ``price_factor``: over 1 if priced above market in the same weeks."""
    row = F.struct(
        F.unix_date(week_start("price_date")).alias("weeks"),
        F.log(F.col("price_rm").cast("double")).alias("log_prices"),
    )
    grouped = prices.groupBy(*SERIES_KEY).agg(F.collect_list(row).alias("rows"))
    series = materialise(
        grouped.select(*SERIES_KEY, "rows.weeks", "rows.log_prices"), "log-prices"
    )
    log_prices = series.select(
        *SERIES_KEY, F.inline(F.arrays_zip("weeks", "log_prices"))
    ).toDF(*SERIES_KEY, "week", "log_price")
    # Safe to collect: one row per grade and week, regardless of the number of outlets.
    cell_counts = log_prices.groupBy(*_CELL_KEYS).count().toArrow()
    cells = pd.MultiIndex.from_frame(cell_counts.select(_CELL_KEYS).to_pandas())
    solution = _solve_conjugate_gradient(
        lambda levels: _residual_sums(series, cells, -levels, price_weight=0),
        _residual_sums(series, cells, np.zeros(len(cells)), price_weight=1),
        cell_counts["count"].to_numpy(),
    )
    levels = prices.sparkSession.createDataFrame(
        cell_counts.append_column("level", [solution])
    )
    premium = F.sum(F.col("log_price") - F.col("level")) / (F.count("*") + 1)
    return (
        join_lookup(log_prices, levels, _CELL_KEYS)
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("observations"), F.exp(premium).alias("price_factor"))
    )
