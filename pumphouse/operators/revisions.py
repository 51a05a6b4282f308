"""Change detection and point-in-time queries over source snapshots.

A source has at most one snapshot per day, so its list of snapshot dates is small even when the
source is huge. That list is computed first and then joined to the rows as a lookup table.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pumphouse.functions.columns import quoted_col
from pumphouse.operators.joins import join_lookup, filter_by_keys
from pumphouse.operators.manifest import profile_snapshots
from pumphouse.operators.staging import get_grade_columns, to_long, parse_wide_prices
from pumphouse.schema import (
    OBSERVATION_KEY,
    OUTLET_KEY,
    SERIES_DATE_KEY,
    SNAPSHOT_KEY,
    SOURCE_KEY,
)
from pumphouse.settings import DEFAULT_LAYOUT, FeedLayout


def _snapshot_window() -> WindowSpec:
    return Window.partitionBy(*SOURCE_KEY).orderBy("snapshot_date")


def get_latest_snapshot_dates(
    snapshots: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each source's latest ``snapshot_date``, on or before ``as_of`` if given."""
    if as_of is not None:
        snapshots = snapshots.filter(F.col("snapshot_date") <= as_of)
    return snapshots.groupBy(*SOURCE_KEY).agg(
        F.max("snapshot_date").alias("snapshot_date")
    )


def select_snapshots(snapshots: DataFrame, snapshot_keys: DataFrame) -> DataFrame:
    """Return the unmodified rows of the snapshots listed in ``snapshot_keys``."""
    return filter_by_keys(snapshots, snapshot_keys, SNAPSHOT_KEY)


def detect_changes(
    snapshots: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Flag whether each snapshot differs from the previous one, ignoring row order."""
    fingerprint = F.col("sha256")
    return profile_snapshots(snapshots, layout).select(
        *SNAPSHOT_KEY,
        "row_count",
        F.lag("snapshot_date").over(_snapshot_window()).alias("previous_date"),
        (fingerprint != F.lag(fingerprint).over(_snapshot_window())).alias("changed"),
        fingerprint.alias("fingerprint"),
    )


def list_revisions(
    snapshots: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the new, late-arriving, revised and removed prices for each snapshot.

    Each row is exploded into the new side of its own snapshot's comparison and the old side of
    the next one's. A single aggregation over wide rows then pairs the sides, avoiding a full
    outer self-join of observations. If a date has several prices, the highest is used.
    """
    snapshot_date = F.col("snapshot_date")
    prev_date = F.lag(snapshot_date).over(_snapshot_window())
    next_date = F.lead(snapshot_date).over(_snapshot_window())

    def make_date_pair(earlier: Column, later: Column) -> Column:
        return F.struct(earlier.alias("previous_date"), later.alias("later_date"))

    snapshot_calendar = (
        snapshots.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn(
            "comparisons",
            F.array(
                make_date_pair(prev_date, snapshot_date),
                make_date_pair(snapshot_date, next_date),
            ),
        )
    )
    wide_prices = parse_wide_prices(snapshots, layout, scope=["snapshot_date"])
    grades = get_grade_columns(wide_prices)

    def build_price_diff(grade: str) -> Column:
        old_price = F.max(
            F.when(snapshot_date == F.col("previous_date"), quoted_col(grade))
        )
        new_price = F.max(
            F.when(snapshot_date == F.col("later_date"), quoted_col(grade))
        )
        price_pair = F.struct(
            old_price.alias("old_price_rm"), new_price.alias("new_price_rm")
        )
        return F.when(~old_price.eqNullSafe(new_price), price_pair).alias(grade)

    price_diffs = (
        join_lookup(wide_prices, snapshot_calendar, SNAPSHOT_KEY)
        .select("*", F.inline("comparisons"))
        .dropna(subset=["previous_date", "later_date"])
        .groupBy(*OUTLET_KEY, "price_date", "previous_date", "later_date")
        .agg(*map(build_price_diff, grades))
    )
    change_type = (
        F.when(F.isnull("prices.new_price_rm"), "removed")
        .when(F.isnotnull("prices.old_price_rm"), "revised")
        .when(F.col("price_date") <= F.col("previous_date"), "late")
        .otherwise("new")
    )
    return to_long(price_diffs, grades, "prices").select(
        *SERIES_DATE_KEY,
        F.col("later_date").alias("snapshot_date"),
        "previous_date",
        "prices.*",
        change_type.alias("kind"),
    )


def build_price_versions(
    snapshots: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Build an SCD Type 2 history: one row per observation and run of consecutive snapshots.

    ``valid_to`` is the first later snapshot without the observation, or null if it is still
    current. The versions can reconstruct every snapshot at a fraction of the size.
    """
    snapshot_calendar = (
        snapshots.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("sequence", F.row_number().over(_snapshot_window()))
        .withColumn("next_date", F.lead("snapshot_date").over(_snapshot_window()))
    )
    wide_prices = parse_wide_prices(
        snapshots, layout, scope=["snapshot_date"]
    ).distinct()
    observations = to_long(
        join_lookup(wide_prices, snapshot_calendar, SNAPSHOT_KEY).repartition(
            *OUTLET_KEY, "price_date"
        )
    )
    # Gaps and islands: sequence minus rank is constant across consecutive snapshots.
    occurrence_rank = F.dense_rank().over(
        Window.partitionBy(*OBSERVATION_KEY).orderBy("sequence")
    )
    return (
        observations.withColumn("run", F.col("sequence") - occurrence_rank)
        .groupBy(*OBSERVATION_KEY, "run")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_date", "sequence").alias("valid_to"),
            (F.max("sequence") - F.min("sequence") + 1).cast("long").alias("snapshots"),
        )
        .drop("run")
    )
