"""Build the fact table: every observation with its price movement and rolling metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumphouse.functions.columns import UNBOUNDED_FRAME, CUMULATIVE_FRAME, series_window
from pumphouse.functions.dates import calendar_year
from pumphouse.functions.exact import (
    classify_movement,
    percent_change,
    rounded_mean,
    to_ticks,
)
from pumphouse.schema import OBSERVATION_KEY, SERIES_DATE_KEY

FACT_SCHEMA = (
    "source_id bigint, outlet_id bigint, fuel_type string, price_date date, price_year bigint, "
    "price_month bigint, price_rm decimal(10,4), prev_price_rm decimal(10,4), "
    "days_since_prev bigint, change_rm decimal(11,4), change_pct double, movement string, "
    "rolling_avg_52w double, recency_rank bigint"
)


def build_fact(
    staged: DataFrame, scope: Sequence[str] = (), rolling_rows: int = 52
) -> DataFrame:
    """Add the change from the previous row, a rolling mean and a recency rank to each observation.

    The mean covers ``rolling_rows`` rows, however many weeks they span. It uses the difference of
    two running totals, and the rank is derived from the row number and series length, so all
    windows share one ascending sort at a constant cost per row.
    """
    window = series_window(scope)
    price = F.col("price_rm")
    prev_price = F.col("prev_price_rm")
    position = F.col("_position")
    running_total = F.col("_total")
    windowed = staged.withColumns(
        {
            "prev_price_rm": F.lag(price).over(window),
            "_prev_date": F.lag("price_date").over(window),
            "_position": F.row_number().over(window),
            "_total": F.sum(to_ticks(price)).over(
                window.rowsBetween(*CUMULATIVE_FRAME)
            ),
            "_length": F.count("*").over(window.rowsBetween(*UNBOUNDED_FRAME)),
        }
    )
    frame_total = running_total - F.lag(running_total, rolling_rows, 0).over(window)
    frame_rows = F.least(position, F.lit(rolling_rows))
    return windowed.select(
        *scope,
        *SERIES_DATE_KEY,
        calendar_year("price_date").alias("price_year"),
        F.month("price_date").cast("long").alias("price_month"),
        price,
        prev_price,
        F.datediff("price_date", "_prev_date").cast("long").alias("days_since_prev"),
        (price - prev_price).alias("change_rm"),
        percent_change(price, prev_price, places=3).alias("change_pct"),
        classify_movement(price, prev_price).alias("movement"),
        rounded_mean(frame_total, frame_rows).alias("rolling_avg_52w"),
        (F.col("_length") - position + 1).alias("recency_rank"),
    )


def with_recency_rank(prices: DataFrame) -> DataFrame:
    """Return observations with only ``recency_rank`` added: 1 for the latest in each series."""
    return build_fact(prices).select(*OBSERVATION_KEY, "recency_rank")


def with_depth_partition(ranked: DataFrame) -> DataFrame:
    """Add the ``depth`` partition column: ``recency_rank`` rounded down to 1, 4, 16 or 64."""
    rank = F.col("recency_rank")
    return ranked.withColumn(
        "depth", F.greatest(*[F.when(rank >= n, n) for n in (1, 4, 16, 64)])
    )


def get_latest_prices(ranked: DataFrame, count: int) -> DataFrame:
    """Return each series' latest ``count`` prices, pruning ``depth`` partitions if present."""
    if "depth" in ranked.columns:
        ranked = ranked.filter(F.col("depth") <= count).drop("depth")
    return ranked.filter(F.col("recency_rank") <= count)
