"""Detect issues the standard checks miss: stale series, incorrect change rows and grade drift."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumphouse.functions.columns import quoted_col
from pumphouse.operators import staging
from pumphouse.operators.joins import join_lookup
from pumphouse.schema import OUTLET_KEY, SERIES_KEY, SERIES_DATE_KEY, SOURCE_KEY
from pumphouse.settings import DEFAULT_LAYOUT, MAX_GAP_DAYS, FeedLayout


def find_stale_series(
    wide: DataFrame, as_of: date, max_age_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return series with no recent price, and whether their outlet or source is also stale."""

    def is_stale(last_date: Column) -> Column:
        return F.datediff(F.lit(as_of), last_date) > max_age_days

    history = wide.filter(F.col("price_date") <= as_of)
    outlet_last_date = F.max("price_date").over(Window.partitionBy(*OUTLET_KEY))
    stale_series = (
        staging.get_latest_prices(history)
        .withColumn("outlet_last_date", outlet_last_date)
        .filter(is_stale(F.col("price_date")))
    )
    scope = (
        F.when(is_stale(F.col("source_last_date")), "source")
        .when(is_stale(F.col("outlet_last_date")), "outlet")
        .otherwise("grade")
    )
    return join_lookup(
        stale_series, staging.get_source_last_dates(history), SOURCE_KEY
    ).select(
        *SERIES_KEY,
        F.col("price_date").alias("last_date"),
        F.col("price_rm").alias("last_price_rm"),
        F.datediff(F.lit(as_of), "price_date").cast("long").alias("age_days"),
        scope.alias("scope"),
    )


def _compare_changes(observations: DataFrame) -> DataFrame:
    """Return one row per series and date, with its ``computed`` and ``published`` changes.

    A valid date has a level followed by a change, so only its first three rows need checking.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy(
        "price_date", "is_change", "price_rm"
    )
    price_date = F.col("price_date")
    amount = F.col("price_rm")
    is_change = F.col("is_change")
    window_cols = {
        "is_first": ~F.lag(price_date).over(window).eqNullSafe(price_date),
        "has_second": F.lead(price_date).over(window).eqNullSafe(price_date),
        "has_third": F.lead(price_date, 2).over(window).eqNullSafe(price_date),
        "next_is_change": F.lead(is_change).over(window),
        "next_amount": F.lead(amount).over(window),
        "last_level": F.expr("lag(level) IGNORE NULLS").over(window),
    }
    has_second = F.col("has_second")
    level = F.col("level")
    has_duplicate_kind = has_second & (F.col("next_is_change") == is_change)
    return (
        observations.withColumn("level", F.when(~is_change, amount))
        .withColumns(window_cols)
        .filter("is_first")
        .select(
            *SERIES_DATE_KEY,
            (level - F.coalesce("last_level", level)).alias("computed"),
            F.when(is_change, amount)
            .when(has_second, F.col("next_amount"))
            .alias("published"),
            (has_duplicate_kind | F.col("has_third")).alias("ambiguous"),
        )
    )


def reconcile_changes(
    feed: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT, change_kind: str = "change"
) -> DataFrame:
    """Return discrepancies between published change rows and changes computed from price levels.

    Both row kinds are staged together, so they are co-located without a join. Sources that
    publish no change rows are excluded.
    """
    kind = quoted_col(layout.kind_column)
    scope = ["is_change"]
    levels_and_changes = feed.filter(kind.isin(layout.kind, change_kind))
    wide = staging.parse_wide_prices(
        levels_and_changes.withColumn("is_change", kind == change_kind),
        replace(layout, kind=None),
        scope,
    )
    prices = staging.deduplicate_skewed_outlets(wide)
    partitions = staging.estimate_partition_count(wide)
    observations = staging.deduplicate_observations(prices, scope, partitions)
    published = F.col("published")
    computed = F.col("computed")
    is_ambiguous = F.col("ambiguous")
    problem = (
        F.when(is_ambiguous, "ambiguous")
        .when(computed.isNull(), "no_level")
        .when(published.isNull(), "no_change_row")
        .when(published != computed, "mismatch")
    )
    results = _compare_changes(observations).select(
        *SERIES_DATE_KEY,
        problem.alias("problem"),
        F.when(~is_ambiguous, published).alias("published_rm"),
        F.when(~is_ambiguous, computed).alias("computed_rm"),
    )
    sources_with_changes = (
        wide.filter(F.col("is_change") & staging.has_price(wide))
        .select(*SOURCE_KEY)
        .distinct()
    )
    return join_lookup(
        results.dropna(subset="problem"), sources_with_changes, SOURCE_KEY, "left_semi"
    )


def grade_catalogue(prices: DataFrame) -> DataFrame:
    """List the grades each source publishes prices for. The input may contain duplicates."""
    return (
        prices.groupBy(*SERIES_KEY)
        .agg(
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        )
        .groupBy(*SOURCE_KEY, "fuel_type", F.upper("fuel_type").alias("label"))
        .agg(
            F.count("*").alias("outlets"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def detect_grade_drift(
    previous_feed: DataFrame,
    current_feed: DataFrame,
    layout: FeedLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Compare the grades in two feed snapshots, for the sources in the earlier one."""

    def count_outlets(feed: DataFrame, output_col: str) -> DataFrame:
        catalogue = grade_catalogue(
            staging.to_long(staging.parse_wide_prices(feed, layout))
        )
        return catalogue.select(
            *SOURCE_KEY, "fuel_type", F.col("outlets").alias(output_col)
        )

    known_sources = previous_feed.select(*SOURCE_KEY).distinct()
    current_counts = count_outlets(current_feed, "outlets_now").join(
        known_sources, list(SOURCE_KEY), "left_semi"
    )
    previous_grades = list(staging.discover_grades(previous_feed, layout))
    status = (
        F.when(~F.col("fuel_type").isin(previous_grades), "new_column")
        .when(F.col("outlets_before") == 0, "added")
        .when(F.col("outlets_now") == 0, "dropped")
        .otherwise("kept")
    )
    return (
        count_outlets(previous_feed, "outlets_before")
        .join(current_counts, [*SOURCE_KEY, "fuel_type"], "full")
        .fillna(0, ["outlets_before", "outlets_now"])
        .withColumn("status", status)
    )
