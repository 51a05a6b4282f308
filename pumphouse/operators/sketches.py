"""Market-wide estimates from mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumphouse.functions.columns import quoted_col
from pumphouse.functions.dates import calendar_year
from pumphouse.operators.staging import get_grade_columns, to_long

QUANTILES = {
    "p05_rm": 0.05,
    "p25_rm": 0.25,
    "p50_rm": 0.5,
    "p75_rm": 0.75,
    "p95_rm": 0.95,
}


def price_quantiles(prices: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate price quantiles per grade and year, with relative rank error ``1 / accuracy``."""
    quantiles = F.percentile_approx("price_rm", list(QUANTILES.values()), accuracy)
    return (
        prices.groupBy("fuel_type", calendar_year("price_date").alias("price_year"))
        .agg(F.count("*").alias("observations"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def count_reporting_outlets(wide_prices: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct outlets per grade for each month and the twelve months ending with it.

    Each grade and month gets one HyperLogLog sketch of ``2 ** precision`` buckets (0.8% standard
    error by default), and the yearly estimate is the union of twelve monthly sketches. Duplicates
    do not affect a sketch, so the wide rows are neither deduplicated nor shuffled.
    """
    month = F.col("month_start")
    grades = get_grade_columns(wide_prices)
    trailing_year_window = (
        Window.partitionBy("fuel_type")
        .orderBy(F.year(month) * 12 + F.month(month))
        .rangeBetween(-11, Window.currentRow)
    )

    def build_sketch(grade: str) -> Column:
        reporting_outlet_id = F.when(quoted_col(grade).isNotNull(), F.col("outlet_id"))
        return F.when(
            F.count(reporting_outlet_id) > 0,
            F.hll_sketch_agg(reporting_outlet_id, precision),
        ).alias(grade)

    monthly_groups = wide_prices.groupBy(
        F.trunc("price_date", "month").alias("month_start")
    )
    return to_long(
        monthly_groups.agg(*map(build_sketch, grades)), grades, "sketch"
    ).select(
        "fuel_type",
        month,
        F.hll_sketch_estimate("sketch").alias("outlets"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(trailing_year_window)
        ).alias("outlets_12m"),
    )
