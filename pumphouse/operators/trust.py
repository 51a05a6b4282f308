"""Trusted prices: one plausible price per series and date, for analysis across sources.

The quality gate blocks an entire source. Analysis needs row-level filtering that excludes only
the invalid observations.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumphouse.functions.columns import series_window, quoted_col
from pumphouse.operators.staging import (
    repartition_by_outlet,
    get_grade_columns,
    estimate_partition_count,
    split_skewed_outlets,
)
from pumphouse.schema import OUTLET_KEY
from pumphouse.settings import DEFAULT_LIMITS, QualityLimits


def is_plausible(price: Column, limits: QualityLimits = DEFAULT_LIMITS) -> Column:
    """Return a predicate for prices within the configured range, inclusive of both bounds."""
    return price.between(
        Decimal(str(limits.price_min_rm)), Decimal(str(limits.price_max_rm))
    )


def select_trusted_prices(
    wide: DataFrame, as_of: date, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each grade's highest plausible price per outlet and date up to ``as_of``, as wide rows.

    A single aggregation removes duplicates and resolves conflicts, starting on the map side.
    """
    max_prices = [
        F.max(F.when(is_plausible(quoted_col(grade), limits), quoted_col(grade))).alias(
            grade
        )
        for grade in get_grade_columns(wide)
    ]
    return (
        wide.filter(F.col("price_date") <= as_of)
        .groupBy(*OUTLET_KEY, "price_date")
        .agg(*max_prices)
    )


def select_trusted_prices_by_outlet(
    wide: DataFrame, as_of: date, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the rows of :func:`select_trusted_prices`, partitioned by outlet in a single shuffle.

    Only skewed outlets are pre-aggregated, so a task receives at most one row per date for each.
    """
    non_skewed, skewed = split_skewed_outlets(wide)
    combined = non_skewed.unionByName(select_trusted_prices(skewed, as_of, limits))
    return select_trusted_prices(
        repartition_by_outlet(combined, estimate_partition_count(wide)), as_of, limits
    )


def find_untrusted_prices(
    staged: DataFrame, as_of: date, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the staged rows that :func:`select_trusted_prices` excludes, each with a ``reason``."""
    price_date = F.col("price_date")
    with_next = staged.withColumns(
        {
            "_next_date": F.lead(price_date).over(series_window()),
            "_next_price": F.lead("price_rm").over(series_window()),
        }
    )
    is_superseded = (F.col("_next_date") == price_date) & is_plausible(
        F.col("_next_price"), limits
    )
    reason = (
        F.when(~is_plausible(F.col("price_rm"), limits), "implausible_price")
        .when(price_date > as_of, "future_date")
        .when(is_superseded, "conflicting_price")
    )
    return with_next.select(*staged.columns, reason.alias("reason")).dropna(
        subset="reason"
    )
