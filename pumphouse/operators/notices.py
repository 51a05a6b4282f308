"""Price notices: individual prices that publishers push, correct and withdraw between snapshots.

All operators support batch DataFrames. Streaming support is noted where it applies.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumphouse.functions.columns import (
    UNBOUNDED_FRAME,
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    series_window,
)
from pumphouse.functions.dates import MICROS_PER_DAY, parse_iso_date
from pumphouse.functions.exact import classify_movement, to_ticks, to_price
from pumphouse.operators.fact import get_latest_prices
from pumphouse.operators.joins import join_as_of, join_lookup
from pumphouse.operators.quality import is_large_move, with_limits
from pumphouse.operators.trust import is_plausible
from pumphouse.schema import (
    OBSERVATION_KEY,
    OBSERVATION_SCHEMA,
    OUTLET_KEY,
    SERIES_KEY,
    SERIES_DATE_KEY,
    SOURCE_KEY,
)
from pumphouse.settings import DEFAULT_LIMITS, MAX_GAP_DAYS, QualityLimits
from pumphouse.sources.sizes import materialise_for_size_estimate

ACCEPTED = "accepted"

# Target number of price and notice rows for each task to join and sort.
ROWS_PER_TASK = 250_000

NOTICE_WEEK_KEYS = (*SOURCE_KEY, "fuel_type", "window_start")
NOTICE_SCHEMA = (
    f"notice_id bigint, {OBSERVATION_SCHEMA}, withdrawn boolean, announced_at timestamp"
)


def validate_notices(
    notices: DataFrame, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Parse and normalise raw notices and add a validation ``status``. Supports streaming."""
    parsed_notices = notices.select(
        "notice_id",
        *OUTLET_KEY,
        F.nullif(F.lower(F.trim("fuel_type")), F.lit("")).alias("fuel_type"),
        parse_iso_date(F.col("effective_date")).alias("price_date"),
        to_price("price").alias("price_rm"),
        F.coalesce("withdrawn", F.lit(False)).alias("withdrawn"),
        "announced_at",
        "received_at",
    )
    status = (
        F.when(F.isnull("outlet_id"), "no_outlet")
        .when(F.isnull("fuel_type"), "no_grade")
        .when(F.isnull("price_date"), "bad_date")
        .when(F.isnull("announced_at"), "no_time")
        .when(F.col("withdrawn"), ACCEPTED)
        .when(F.isnull("price_rm"), "no_price")
        .when(~is_plausible(F.col("price_rm"), limits), "implausible_price")
        .otherwise(ACCEPTED)
    )
    return parsed_notices.withColumn("status", status)


def accepted(notices: DataFrame, limits: QualityLimits = DEFAULT_LIMITS) -> DataFrame:
    """Return the parsed, valid notices without deduplicating redeliveries. Supports streaming."""
    return (
        validate_notices(notices, limits)
        .filter(F.col("status") == ACCEPTED)
        .drop("status")
    )


def get_latest_notices(notices: DataFrame) -> DataFrame:
    """Return the last-announced notice per series and date, including withdrawals.

    Supports streaming. The max aggregation is unaffected by arrival order or duplicate delivery.
    """
    latest_notice = F.max(
        F.struct("announced_at", "notice_id", "price_rm", "withdrawn")
    )
    return (
        notices.groupBy(*SERIES_DATE_KEY)
        .agg(latest_notice.alias("notice"))
        .select(*SERIES_DATE_KEY, "notice.*")
    )


def estimate_series_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for ``ROWS_PER_TASK``, or None if Spark's default is enough."""
    required_partitions = math.ceil(row_count / ROWS_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        required_partitions
        if required_partitions
        > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def _repartition_by_series(df: DataFrame, num_partitions: int | None) -> DataFrame:
    return (
        df.repartition(num_partitions, *SERIES_KEY)
        if num_partitions
        else df.repartition(*SERIES_KEY)
    )


def filter_by_series(
    df: DataFrame, series_keys: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Semi-join to ``series_keys``, using ``num_partitions`` if it is too large to broadcast."""
    join_keys = (
        _repartition_by_series(series_keys, num_partitions)
        if num_partitions
        else series_keys
    )
    return df.join(join_keys, list(SERIES_KEY), "left_semi")


def apply_winners(
    prices: DataFrame, latest_notices: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Merge notices into ``prices``; each upserts or deletes all prices for its series and date.

    Both inputs share one shuffle by series and one sort, which downstream windows reuse.
    """
    updates = latest_notices.select(
        *SERIES_DATE_KEY,
        F.when(~F.col("withdrawn"), F.col("price_rm")).alias("price_rm"),
        F.lit(True).alias("is_notice"),
    )
    existing_prices = prices.select(*OBSERVATION_KEY, F.lit(False).alias("is_notice"))
    date_window = (
        Window.partitionBy(*SERIES_DATE_KEY)
        .orderBy("price_rm")
        .rowsBetween(*UNBOUNDED_FRAME)
    )
    return (
        _repartition_by_series(existing_prices.union(updates), num_partitions)
        .withColumn(
            "stands", F.col("is_notice") == F.max("is_notice").over(date_window)
        )
        .filter(F.when(F.col("stands"), F.col("price_rm")).isNotNull())
        .select(*OBSERVATION_KEY)
    )


def get_latest_moves(prices: DataFrame) -> DataFrame:
    """Return each series' latest price and its change from the previous price."""
    price = F.col("price_rm")
    prev_price = F.col("prev_price_rm")
    window_columns = {
        "prev_price_rm": F.lag(price).over(series_window()),
        "is_newest": F.lead("price_date").over(series_window()).isNull(),
    }
    return (
        prices.withColumns(window_columns)
        .filter("is_newest")
        .select(
            *OBSERVATION_KEY,
            prev_price,
            (price - prev_price).alias("change_rm"),
            classify_movement(price, prev_price).alias("movement"),
        )
    )


def aggregate_weekly_totals(notices: DataFrame) -> DataFrame:
    """Aggregate counts and prices of deduplicated notices by source, grade and announcement week.

    Spark aligns windows with 1970-01-01, so the weeks start on Thursdays at 00:00 UTC. A notice
    is late if it was received more than a day after it was announced.
    """
    price = F.when(~F.col("withdrawn"), F.col("price_rm"))
    delay_micros = F.unix_micros("received_at") - F.unix_micros("announced_at")
    return (
        notices.withColumn("window_start", F.window("announced_at", "7 days")["start"])
        .groupBy(*NOTICE_WEEK_KEYS)
        .agg(
            F.count("*").alias("notices"),
            F.count_if("withdrawn").alias("withdrawals"),
            F.count_if(delay_micros > MICROS_PER_DAY).alias("late_notices"),
            F.min(price).alias("min_price_rm"),
            F.max(price).alias("max_price_rm"),
            F.sum(to_ticks(price)).alias("total_ticks"),
        )
    )


def merge_weekly_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`aggregate_weekly_totals` by source, grade and week."""
    additive_columns = ["notices", "withdrawals", "late_notices", "total_ticks"]
    return totals.groupBy(*NOTICE_WEEK_KEYS).agg(
        *[F.sum(name).alias(name) for name in additive_columns],
        F.min("min_price_rm").alias("min_price_rm"),
        F.max("max_price_rm").alias("max_price_rm"),
    )


def detect_move_alerts(
    notices: DataFrame, known_prices: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return the notices whose change from the base price exceeds the source's limit.

    ``notices`` must be deduplicated. The base is the series' last known price strictly before the
    notice's date, which nearly always has ``recency_rank`` 1. Older prices are fetched only for
    the few series with a backdated notice. A series has at most one price per day, so the longest
    backdating in days bounds the number of ranks to fetch.
    """
    announced_prices = notices.filter(~F.col("withdrawn")).select(
        "notice_id", *OBSERVATION_KEY
    )
    lookup_keys = announced_prices.select(*SERIES_DATE_KEY).distinct()

    def get_base_candidates(max_rank: int) -> DataFrame:
        column_mapping = {"price_date": "base_date", "price_rm": "base_price_rm"}
        return get_latest_prices(known_prices, max_rank).withColumnsRenamed(
            column_mapping
        )

    backdated_series = materialise_for_size_estimate(
        lookup_keys.join(get_base_candidates(1), list(SERIES_KEY))
        .filter(F.col("price_date") <= F.col("base_date"))
        .groupBy(*SERIES_KEY)
        .agg((F.max(F.datediff("base_date", "price_date")) + 2).alias("reach"))
    )
    lookback_rows = backdated_series.agg(F.zeroifnull(F.max("reach"))).first()[0]
    older_prices = join_lookup(
        get_base_candidates(lookback_rows).filter("recency_rank > 1"),
        backdated_series,
        SERIES_KEY,
        "left_semi",
    )
    history = get_base_candidates(1).unionByName(older_prices).drop("recency_rank")
    base_prices = join_as_of(
        lookup_keys,
        history,
        SERIES_KEY,
        "price_date",
        "base_date",
        strictly_before=True,
    )
    return (
        with_limits(announced_prices.join(base_prices, list(SERIES_DATE_KEY)), sources)
        .withColumn("change_rm", F.col("price_rm") - F.col("base_price_rm"))
        .filter(is_large_move())
        .select(
            "notice_id", *OBSERVATION_KEY, "base_date", "base_price_rm", "change_rm"
        )
    )


def build_activity_spans(
    notices: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Pre-aggregate deduplicated notices into one span per outlet and ``max_gap_days`` bucket.

    No gap within a bucket is long enough to split a session, so sessionization is unaffected,
    and even the busiest outlet is reduced to a few rows per year.
    """
    time_bucket = F.floor(
        F.unix_micros("announced_at") / (max_gap_days * MICROS_PER_DAY)
    )
    return (
        notices.groupBy(*OUTLET_KEY, time_bucket.alias("period"))
        .agg(
            F.min("announced_at").alias("first_at"),
            F.max("announced_at").alias("last_at"),
            F.count("*").alias("notices"),
            F.collect_set("fuel_type").alias("fuel_types"),
        )
        .drop("period")
    )


def sessionize_spans(spans: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Merge each outlet's spans into sessions, splitting on gaps longer than ``max_gap_days``.

    A session is itself a span, so stored sessions can be merged incrementally with new spans.
    """
    outlet_window = Window.partitionBy(*OUTLET_KEY).orderBy("first_at", "last_at")
    prev_activity_at = F.max("last_at").over(
        outlet_window.rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    gap_micros = F.unix_micros("first_at") - F.unix_micros(prev_activity_at)
    session_id = F.count_if("follows_silence").over(
        outlet_window.rowsBetween(*CUMULATIVE_FRAME)
    )
    return (
        spans.withColumn("follows_silence", gap_micros > max_gap_days * MICROS_PER_DAY)
        .withColumn("session", session_id)
        .groupBy(*OUTLET_KEY, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("notices").alias("notices"),
            F.array_distinct(F.flatten(F.collect_list("fuel_types"))).alias(
                "fuel_types"
            ),
        )
        .drop("session")
    )
