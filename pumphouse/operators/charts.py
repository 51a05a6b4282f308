"""Prepare chart data for the report and the dashboard."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumphouse.functions.columns import series_window, quoted_col
from pumphouse.functions.display import MIN_DISPLAY_AMOUNT
from pumphouse.functions.exact import to_price
from pumphouse.operators import staging
from pumphouse.operators.joins import join_lookup
from pumphouse.schema import OBSERVATION_KEY, OUTLET_KEY, SERIES_KEY, SOURCE_KEY

# Time spans available on the history chart, in months; None is the full history.
CHART_SPANS = {"1Y": 12, "5Y": 60, "All": None}


def _is_within(months: int | None) -> Column:
    if months is None:
        return F.lit(True)
    if months < 1:
        raise ValueError(f"A span covers at least one month, not {months}.")
    return F.col("price_date") >= F.add_months("source_last_date", -months)


def price_history(observations: DataFrame) -> DataFrame:
    """Return observations with their 1-based ``position`` within the series, for plotting."""
    position = F.row_number().over(series_window()).cast("long")
    return observations.select(*OBSERVATION_KEY, position.alias("position"))


def slice_history(
    wide: DataFrame, grades: Sequence[str], months: int | None
) -> DataFrame:
    """Return the selected grades' history for ``months`` up to the source's last date, inclusive.

    The last date is computed over all grades, so that deselecting a grade never shifts the axis.
    Rows outside the span are filtered out before they are sorted into series.
    """
    selected = staging.select_grades(wide, grades)
    prices = staging.deduplicate_skewed_outlets(selected)
    partitions = staging.estimate_partition_count(selected)
    if months is not None:
        with_last_date = join_lookup(
            prices, staging.get_source_last_dates(wide), SOURCE_KEY
        )
        prices = with_last_date.filter(_is_within(months)).drop("source_last_date")
    return price_history(
        staging.deduplicate_observations(prices, partitions=partitions)
    )


def slice_extents(
    wide: DataFrame,
    grades: Sequence[str],
    spans: Mapping[str, int | None] = CHART_SPANS,
) -> DataFrame:
    """Return the minimum and maximum price on each outlet's history chart, for every span."""

    def aggregate_extent(label: str, months: int | None) -> Column:
        price_in_span = F.when(_is_within(months), F.col("price_rm"))
        return F.struct(
            F.lit(label).alias("span"),
            F.count(price_in_span).alias("observations"),
            F.min(price_in_span).alias("low_rm"),
            F.max(price_in_span).alias("high_rm"),
        )

    selected = staging.select_grades(wide, grades)
    prices = staging.deduplicate_skewed_outlets(selected)
    partitions = staging.estimate_partition_count(selected)
    with_last_date = join_lookup(
        prices, staging.get_source_last_dates(wide), SOURCE_KEY
    )
    return (
        staging.deduplicate_observations(with_last_date, partitions=partitions)
        .groupBy(*OUTLET_KEY)
        .agg(
            F.array(*[aggregate_extent(*span) for span in spans.items()]).alias(
                "extents"
            )
        )
        .select(*OUTLET_KEY, F.inline("extents"))
        .filter(F.col("observations") > 0)
    )


def get_volatility_trend(annual: DataFrame) -> DataFrame:
    """Return each series' volatility by year, excluding years with a single price."""
    return annual.select(*SERIES_KEY, "price_year", "volatility_rm").dropna(
        subset="volatility_rm"
    )


def compute_range_position(summary: DataFrame) -> DataFrame:
    """Normalise the latest and mean prices to the 52-week range, from 0 (low) to 1 (high).

    A range too narrow to display is flagged as flat, and both positions are set to 0.5.
    """
    low = F.col("low_52w_rm")
    width = F.col("high_52w_rm") - F.col("low_52w_rm")
    is_flat = width < MIN_DISPLAY_AMOUNT

    def normalise(name: str) -> Column:
        offset = to_price(name) - low
        return F.when(is_flat, 0.5).otherwise(
            offset.cast("double") / width.cast("double")
        )

    return summary.select(
        *SERIES_KEY,
        "latest_price_rm",
        "low_52w_rm",
        "high_52w_rm",
        "avg_52w_rm",
        is_flat.alias("is_flat"),
        normalise("latest_price_rm").alias("latest_position"),
        normalise("avg_52w_rm").alias("avg_position"),
    )


def pivot_annual_means(annual: DataFrame, grades: Sequence[str]) -> DataFrame:
    """Pivot each outlet's annual mean prices to one column per grade; null if it was not sold."""
    outlet_years = annual.groupBy(*OUTLET_KEY, "price_year")
    matrix = outlet_years.pivot("fuel_type", [*map(staging.grade_name, grades)]).max(
        "avg_price_rm"
    )
    return matrix.toDF(*OUTLET_KEY, "price_year", *grades)


def to_wide(observations: DataFrame, grades: Sequence[str]) -> DataFrame:
    """Convert observations to wide format with one price per row, preserving partitioning."""
    fuel_type = F.col("fuel_type")
    price = F.col("price_rm")
    grade_cols = [
        F.when(fuel_type == staging.grade_name(name), price).alias(name)
        for name in grades
    ]
    return observations.select(*OUTLET_KEY, "price_date", *grade_cols)


def build_date_matrix(wide: DataFrame) -> DataFrame:
    """Return one row per outlet and date with each grade's maximum price. Gaps are not filled."""
    grades = staging.get_grade_columns(wide)
    conflicts = [
        ~F.min(quoted_col(grade)).eqNullSafe(F.max(quoted_col(grade)))
        for grade in grades
    ]
    matrix = wide.groupBy(*OUTLET_KEY, "price_date").agg(
        *[F.max(quoted_col(grade)).alias(grade) for grade in grades],
        F.array_contains(F.array(*conflicts), True).alias("has_conflict"),
    )
    return matrix.filter(staging.has_price(matrix))


def align_by_outlet(matrix: DataFrame) -> DataFrame:
    """Return each outlet's sorted dates and a map from each grade it sells to its aligned prices.

    ``matrix`` has one row per outlet and date, so the arrays are bounded by the number of dates.
    """
    grades = staging.get_grade_columns(matrix)
    row = F.struct(
        "price_date",
        *[quoted_col(grade).cast("double").alias(grade) for grade in grades],
    )
    rows = F.col("rows")
    grade_names = F.lit([staging.grade_name(grade) for grade in sorted(grades)])
    prices_by_grade = F.map_from_arrays(
        grade_names, F.array(*[rows[grade] for grade in sorted(grades)])
    )
    return (
        matrix.groupBy(*OUTLET_KEY)
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .select(
            *OUTLET_KEY,
            rows["price_date"].cast("array<string>").alias("dates"),
            F.map_filter(
                prices_by_grade, lambda _, prices: F.array_max(prices).isNotNull()
            ).alias("values"),
        )
    )


def align_by_series(matrix: DataFrame) -> DataFrame:
    """Return each series as a price array aligned to its outlet's dates, with nulls for gaps."""
    return (
        align_by_outlet(matrix)
        .select(*OUTLET_KEY, "dates", F.explode("values").alias("fuel_type", "prices"))
        .select(*SERIES_KEY, "dates", "prices")
    )
