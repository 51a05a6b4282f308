"""Stage a publisher's wide feed as typed price observations.

Prices have two formats. *Wide* rows have an outlet, a ``price_date`` and one decimal column
per grade. *Long* rows are single observations. A wide row holds several prices for one key,
so the operators shuffle wide rows where possible and unpivot afterwards.
"""

import math
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

from pumphouse.functions.columns import series_window, quoted_col
from pumphouse.functions.dates import coerce_to_date
from pumphouse.functions.exact import is_finite, to_price
from pumphouse.operators.joins import union_all
from pumphouse.schema import (
    OBSERVATION_KEY,
    OUTLET_KEY,
    NUM_OUTLET_BUCKETS,
    PRICE_TYPE,
    SERIES_KEY,
    SOURCE_KEY,
)
from pumphouse.settings import DEFAULT_LAYOUT, FeedLayout

# An outlet with more feed rows than this is skewed: its raw rows are not sent to a single task.
SKEWED_OUTLET_ROW_THRESHOLD = 100_000
# Caps the broadcast list of skewed outlets. Any outlet beyond the cap holds under 0.001% of the
# rows, and is still deduplicated exactly on the non-skewed path.
MAX_SKEWED_OUTLETS = 100_000
# Target number of grade cells, including nulls, for each task to unpivot and sort.
CELLS_PER_TASK = 2_000_000

# Non-grade column names in wide rows. Names that start with an underscore are also reserved.
_RESERVED_COLUMNS = {
    *OBSERVATION_KEY,
    "snapshot_date",
    "region",
    "source_last_date",
    "has_conflict",
    "price_year",
    "month_start",
}
_GRADE_PREFIX = "grade:"


def wide_column(grade: str) -> str:
    """Return a grade's wide column name, prefixed if it could collide with another column."""
    is_reserved = grade in _RESERVED_COLUMNS or grade.startswith(("_", _GRADE_PREFIX))
    return _GRADE_PREFIX + grade if is_reserved else grade


def grade_name(column: str) -> str:
    """Return the grade name for a column named by :func:`wide_column`."""
    return column.removeprefix(_GRADE_PREFIX)


def discover_grades(
    feed: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT
) -> dict[str, list[str]]:
    """Map each normalised grade name to its feed columns, in schema order.

    Every numeric column without another role is a grade, so a new grade needs no code change.
    """
    non_grade_columns = (
        *OUTLET_KEY,
        layout.date_column,
        layout.kind_column,
        *layout.non_grade_columns,
    )
    excluded = {name.lower() for name in non_grade_columns}
    grades: dict[str, list[str]] = {}
    for field in feed.schema:
        if (
            isinstance(field.dataType, NumericType)
            and field.name.lower() not in excluded
        ):
            grades.setdefault(field.name.strip(" ").lower(), []).append(field.name)
    if not grades:
        raise ValueError(f"The feed has no grade column among {feed.columns}.")
    return grades


def has_kind_column(feed: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT) -> bool:
    """Return whether the feed has a column that distinguishes price rows from other rows."""
    return layout.kind_column.lower() in {name.lower() for name in feed.columns}


def _matches_row_kind(feed: DataFrame, layout: FeedLayout) -> Column:
    if layout.kind is None or not has_kind_column(feed, layout):
        return F.lit(True)
    return quoted_col(layout.kind_column).eqNullSafe(layout.kind)


def _has_key(feed: DataFrame, layout: FeedLayout) -> Column:
    return (
        coerce_to_date(feed, layout.date_column).isNotNull()
        & F.col("outlet_id").isNotNull()
    )


def _null_price() -> Column:
    return F.lit(None).cast(PRICE_TYPE)


def parse_wide_prices(
    feed: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT, scope: Sequence[str] = ()
) -> DataFrame:
    """Parse the feed's price rows into typed wide rows, keeping duplicates.

    Cells that cannot be cast to a price become null. ``scope`` lists extra key columns to keep.
    """
    grades = discover_grades(feed, layout)
    price_rows = feed.filter(_matches_row_kind(feed, layout) & _has_key(feed, layout))
    keys = [
        *scope,
        *[F.col(name).cast("long").alias(name) for name in OUTLET_KEY],
        coerce_to_date(feed, layout.date_column).alias("price_date"),
    ]
    # When several columns map to one grade, each extra column adds a projection to the union.
    projections = []
    names = [wide_column(grade) for grade in grades]
    for columns in zip_longest(*grades.values()):
        cells = [to_price(column) if column else _null_price() for column in columns]
        projections.append(
            price_rows.select(
                *keys, *[cell.alias(name) for cell, name in zip(cells, names)]
            )
        )
    return union_all(projections)


def get_grade_columns(wide: DataFrame) -> list[str]:
    """Return the grade column names of a wide DataFrame."""
    return [
        field.name for field in wide.schema if isinstance(field.dataType, DecimalType)
    ]


def has_price(wide: DataFrame) -> Column:
    """Return a predicate for wide rows with a non-null price in any grade."""
    return F.coalesce(*map(quoted_col, get_grade_columns(wide))).isNotNull()


def select_grades(wide: DataFrame, grades: Sequence[str]) -> DataFrame:
    """Select the key columns and the given grades, filling missing grades with nulls."""
    if not grades:
        raise ValueError("Choose at least one grade.")
    available_grades = get_grade_columns(wide)
    keys = [name for name in wide.columns if name not in available_grades]
    grade_exprs = [
        quoted_col(grade) if grade in available_grades else _null_price().alias(grade)
        for grade in dict.fromkeys(map(wide_column, grades))
    ]
    return wide.select(*keys, *grade_exprs)


def to_long(
    wide: DataFrame, grades: Sequence[str] | None = None, value: str = "price_rm"
) -> DataFrame:
    """Unpivot to one row per non-null grade cell, preserving the input's partitioning."""
    grades = get_grade_columns(wide) if grades is None else grades
    keys = [name for name in wide.columns if name not in grades]
    exploded = wide.select(
        *keys, F.posexplode(F.array(*map(quoted_col, grades))).alias("_grade", value)
    )
    fuel_type = F.lit([*map(grade_name, grades)])[F.col("_grade")].alias("fuel_type")
    # The grade is the last part of the series key, so it goes right after the outlet.
    insert_index = keys.index("outlet_id") + 1 if "outlet_id" in keys else len(keys)
    return exploded.filter(F.col(value).isNotNull()).select(
        *keys[:insert_index], fuel_type, *keys[insert_index:], value
    )


def split_skewed_outlets(
    wide: DataFrame, max_rows: int = SKEWED_OUTLET_ROW_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(non_skewed, skewed)`` by whether their outlet exceeds ``max_rows`` rows.

    Detecting skew scans only the id columns. If no outlet is skewed, adaptive query execution
    prunes the skewed branch of the plan.
    """
    skewed_keys = F.broadcast(
        wide.groupBy(*OUTLET_KEY)
        .count()
        .filter(F.col("count") > max_rows)
        .orderBy(F.desc("count"), *OUTLET_KEY)
        .limit(MAX_SKEWED_OUTLETS)
        .drop("count")
    )
    join_keys = list(OUTLET_KEY)
    return wide.join(skewed_keys, join_keys, "left_anti"), wide.join(
        skewed_keys, join_keys, "left_semi"
    )


def deduplicate_skewed_outlets(
    wide: DataFrame, max_rows: int = SKEWED_OUTLET_ROW_THRESHOLD
) -> DataFrame:
    """Reduce skewed outlets to their distinct observations.

    A skewed outlet has many duplicates, which are removed here by a map-side aggregation spread
    across all tasks. Other outlets pass through unchanged, so their rows are shuffled only once.
    No observation is lost on either path.
    """
    non_skewed, skewed = split_skewed_outlets(wide, max_rows)
    fuel_type = F.col("fuel_type")
    price = F.col("price_rm")
    grade_exprs = {
        name: F.when(fuel_type == grade_name(name), price)
        for name in get_grade_columns(wide)
    }
    deduplicated = (
        to_long(skewed)
        .distinct()
        .withColumns(grade_exprs)
        .drop("fuel_type", "price_rm")
    )
    return non_skewed.unionByName(deduplicated)


def estimate_partition_count(wide: DataFrame) -> int | None:
    """Return a partition count targeting ``CELLS_PER_TASK``, or None if Spark's default suffices.

    Spark sizes tasks by compressed shuffle bytes, but wide rows grow to about 30 times that size
    once unpivoted and sorted. The estimate therefore uses a row count, which scans only the keys.
    """
    spark = wide.sparkSession
    required_partitions = wide.count() * len(get_grade_columns(wide)) / CELLS_PER_TASK
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    # Round up to a multiple of the bucket count so that each task writes to one outlet bucket.
    return NUM_OUTLET_BUCKETS * math.ceil(required_partitions / NUM_OUTLET_BUCKETS)


def repartition_by_outlet(wide: DataFrame, partitions: int | None) -> DataFrame:
    """Repartition by outlet key. Partitions are never coalesced if their count is given."""
    return (
        wide.repartition(partitions, *OUTLET_KEY)
        if partitions
        else wide.repartition(*OUTLET_KEY)
    )


def unpivot_by_outlet(wide: DataFrame, partitions: int | None = None) -> DataFrame:
    """Repartition by outlet and unpivot, so that per-series operations need no further shuffle.

    Each outlet's size must be bounded: deduplicated if skewed, or reduced to one row per date.
    """
    return to_long(repartition_by_outlet(wide, partitions))


def deduplicate_observations(
    wide: DataFrame, scope: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """Return distinct observations from wide rows, partitioned by outlet and sorted by series.

    Skewed outlets must already be deduplicated or removed. Duplicates are detected by comparing
    adjacent rows, using the sort that downstream windows need anyway.
    """
    window = series_window(scope)
    is_duplicate = F.lag("price_date").over(window).eqNullSafe(F.col("price_date")) & (
        F.lag("price_rm").over(window) == F.col("price_rm")
    )
    flagged = unpivot_by_outlet(wide, partitions).withColumn("_repeat", is_duplicate)
    return flagged.filter(~F.col("_repeat")).drop("_repeat")


def stage_feed(
    feed: DataFrame,
    layout: FeedLayout = DEFAULT_LAYOUT,
    scope: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Stage a feed as one row per distinct series, date and price.

    Conflicting prices for one date are kept, as are implausible ones: dropping them here would
    hide a broken feed from the quality checks. A cell that cannot be parsed does not fail the
    job; it is excluded, and :func:`find_rejected_cells` lists it.

    The output is partitioned by outlet unless an outlet is skewed, as a skewed outlet is never
    shuffled to a single task here. A large feed with skew is repartitioned by series instead,
    with the same partition count; otherwise downstream windows would use a fixed number of tasks.
    """
    wide = parse_wide_prices(feed, layout, scope)
    partitions = partitions or estimate_partition_count(wide)
    non_skewed, skewed = split_skewed_outlets(wide)
    if partitions and skewed.isEmpty():
        return deduplicate_observations(
            wide.select(*map(quoted_col, non_skewed.columns)), scope, partitions
        )
    staged = deduplicate_observations(non_skewed, scope, partitions)
    staged = staged.unionByName(to_long(skewed).distinct())
    return staged.repartition(partitions, *scope, *SERIES_KEY) if partitions else staged


def find_rejected_cells(
    feed: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the cells that :func:`stage_feed` rejects for an unparseable price or date.

    Each row has the published values, the ``reason`` and the occurrence count in ``copies``.
    """
    cells = [
        F.struct(
            F.lit(grade).alias("fuel_type"),
            quoted_col(column).cast("double").alias("value"),
        )
        for grade, columns in discover_grades(feed, layout).items()
        for column in columns
    ]
    reason = (
        F.when(F.isnull("price_date"), "bad_date")
        .when(~is_finite(F.col("value")), "infinite")
        .when(to_price("value").isNull(), "too_large")
    )
    return (
        feed.filter(_matches_row_kind(feed, layout))
        .select(
            *OUTLET_KEY,
            quoted_col(layout.date_column).cast("string").alias("date_text"),
            coerce_to_date(feed, layout.date_column).alias("price_date"),
            F.inline(F.array(*cells)),
        )
        .withColumn("reason", reason)
        .dropna(subset=["outlet_id", "date_text", "value", "reason"])
        .groupBy(*SERIES_KEY, "date_text", "value", "reason")
        .agg(F.count("*").alias("copies"))
    )


def get_source_last_dates(wide: DataFrame) -> DataFrame:
    """Return each source's latest date with a price, as ``source_last_date``."""
    last_date = F.max("price_date").alias("source_last_date")
    return wide.filter(has_price(wide)).groupBy(*SOURCE_KEY).agg(last_date)


def get_latest_prices(wide: DataFrame) -> DataFrame:
    """Return the latest observation for each series, breaking ties by highest price."""
    grades = get_grade_columns(wide)

    def get_latest_observation(grade: str) -> Column:
        observation = F.struct("price_date", quoted_col(grade).alias("price_rm"))
        return F.max(F.when(quoted_col(grade).isNotNull(), observation)).alias(grade)

    latest_by_outlet = wide.groupBy(*OUTLET_KEY).agg(
        *map(get_latest_observation, grades)
    )
    return to_long(latest_by_outlet, grades, "last").select(*SERIES_KEY, "last.*")


def audit_cells(feed: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Count the cells staged, and those excluded for each reason, per source and grade.

    Cells are counted while the rows are still wide, and only the counts are unpivoted.
    """
    matches_kind = _matches_row_kind(feed, layout)
    is_keyed = matches_kind & _has_key(feed, layout)
    keyed_col = F.col("_keyed")

    def count_cells(position: int, grade: str, column: str) -> Column:
        return F.struct(
            F.lit(grade).alias("fuel_type"),
            F.lit(position).cast("long").alias("column_position"),
            F.count(F.nanvl(quoted_col(column), F.lit(None))).alias("filled"),
            F.count(to_price(column)).alias("typed"),
        )

    def sum_if(condition: Column, count_expr: str) -> Column:
        return F.sum(F.when(condition, F.expr(count_expr)).otherwise(0))

    cell_counts = [
        count_cells(position, grade, column)
        for position, (grade, columns) in enumerate(
            discover_grades(feed, layout).items(), start=1
        )
        for column in columns
    ]
    staged_counts = stage_feed(feed, layout).groupBy(*SOURCE_KEY, "fuel_type").count()
    return (
        feed.groupBy(
            *SOURCE_KEY, matches_kind.alias("_wanted"), is_keyed.alias("_keyed")
        )
        .agg(F.count("*").alias("row_count"), F.array(*cell_counts).alias("tallies"))
        .select("*", F.inline("tallies"))
        .groupBy(*SOURCE_KEY, "fuel_type", "column_position")
        .agg(
            F.sum("row_count").alias("cells"),
            sum_if(~F.col("_wanted"), "row_count").alias("other_kind"),
            sum_if(F.col("_wanted") & ~keyed_col, "row_count").alias("no_key"),
            sum_if(keyed_col, "row_count - filled").alias("missing"),
            sum_if(keyed_col, "filled - typed").alias("rejected"),
            sum_if(keyed_col, "typed").alias("typed"),
        )
        .join(staged_counts, [*SOURCE_KEY, "fuel_type"], "left")
        .withColumn("repeated", F.col("typed") - F.zeroifnull("count"))
        .withColumn("staged", F.zeroifnull("count"))
        .drop("typed", "count")
    )
