"""Streaming jobs over price notices.

Notices may be redelivered, corrected or delayed by weeks. Every job gives the same result
regardless of arrival order and micro-batch boundaries.

Jobs that need deduplication look up notice IDs in a stored table. Streaming deduplication would
keep every ID in state indefinitely, and would shuffle all duplicates of a notice to one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumphouse.functions.exact import TICKS_PER_RM
from pumphouse.operators import notices
from pumphouse.operators.fact import get_latest_prices
from pumphouse.operators.notices import ACCEPTED, NOTICE_SCHEMA, NOTICE_WEEK_KEYS
from pumphouse.schema import OBSERVATION_SCHEMA, OUTLET_KEY, SERIES_KEY, SERIES_DATE_KEY
from pumphouse.sources.scratch import cached
from pumphouse.sources.tables import (
    CHANGE_COLUMN,
    DELETE,
    UPDATE,
    AppendOnlyTable,
    KeyedTable,
)
from pumphouse.streaming.job import TableJob

_NOTICE_KEY = ["notice_id"]


def _counted_notices_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark, f"{folder}/counted", f"{NOTICE_SCHEMA}, received_at timestamp"
    )


class NoticeValidation(TableJob):
    """Write typed, deduplicated notices to ``accepted`` if valid, otherwise to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{NOTICE_SCHEMA}, status string"
        self.accepted = AppendOnlyTable(spark, f"{folder}/accepted", schema)
        self.quarantine = AppendOnlyTable(spark, f"{folder}/quarantine", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return notices.validate_notices(stream_df).drop("received_at")

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        is_accepted = F.col("status") == ACCEPTED
        self.accepted.append_unseen(
            batch_df.filter(is_accepted).distinct(), _NOTICE_KEY, batch_label
        )
        self.quarantine.append_unseen(
            batch_df.filter(~is_accepted).distinct(), _NOTICE_KEY, batch_label
        )

    def read(self) -> DataFrame:
        return self.accepted.read().union(self.quarantine.read())


class AnnouncedPrices(TableJob):
    """Upsert the latest announced price per series and date; a withdrawal deletes the row.

    Withdrawals stay in streaming state as tombstones, so an older notice cannot restore a price.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{OBSERVATION_SCHEMA}, notice_id bigint, announced_at timestamp"
        self.table = KeyedTable(spark, f"{folder}/prices", schema, SERIES_DATE_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return notices.get_latest_notices(notices.accepted(stream_df))

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        change_type = F.when(F.col("withdrawn"), DELETE).otherwise(UPDATE)
        self.table.merge(batch_df.withColumn(CHANGE_COLUMN, change_type))

    def read(self) -> DataFrame:
        return self.table.read()


class LivePriceBoard(TableJob):
    """Maintain the latest price and price change for each series.

    The board is initialised from ``known_prices_df``, a stored table of observations with their
    ``recency_rank``. Each batch recomputes only the affected series. A withdrawal falls back to one
    older price, so the lookback into known prices is bounded by the maximum withdrawals per series.
    """

    def __init__(self, spark: SparkSession, folder: str, known_prices_df: DataFrame):
        super().__init__(spark, folder)
        schema = (
            f"{OBSERVATION_SCHEMA}, prev_price_rm decimal(10,4), change_rm decimal(11,4), "
            "movement string"
        )
        self.known_prices = known_prices_df
        self.standing = KeyedTable(
            spark, f"{folder}/standing_notices", NOTICE_SCHEMA, SERIES_DATE_KEY
        )
        self.board = KeyedTable(spark, f"{folder}/board", schema, SERIES_KEY)
        if not self.board.version():
            self.board.replace(
                notices.get_latest_moves(self._within_reach(withdrawals=0))
            )

    def _within_reach(self, withdrawals: int) -> DataFrame:
        return get_latest_prices(self.known_prices, 2 + withdrawals)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return notices.get_latest_notices(notices.accepted(stream_df))

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        affected_series_df = (
            self.standing.upsert(batch_df).select(*SERIES_KEY).distinct()
        )
        notices_df = self.standing.read()
        notice_count = notices_df.count()
        num_partitions = notices.estimate_series_partitions(self.spark, notice_count)
        affected_notices_df = notices.filter_by_series(
            notices_df, affected_series_df, num_partitions
        )
        withdrawal_counts_df = (
            affected_notices_df.filter("withdrawn").groupBy(*SERIES_KEY).count()
        )
        history_df = self._within_reach(
            withdrawal_counts_df.agg(F.zeroifnull(F.max("count"))).first()[0]
        )

        # A backlog may affect every series, so size the partitions for all rows in the lookback.
        num_partitions = notices.estimate_series_partitions(
            self.spark, notice_count + history_df.count()
        )
        affected_history_df = notices.filter_by_series(
            history_df, affected_series_df, num_partitions
        )
        prices_df = notices.apply_winners(
            affected_history_df, affected_notices_df, num_partitions
        )
        self.board.replace_keys(affected_series_df, notices.get_latest_moves(prices_df))

    def read(self) -> DataFrame:
        return self.board.read()


class WeeklyNoticeStats(TableJob):
    """Aggregate weekly counts and prices per source and grade, bucketing notices by event time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "source_id bigint, fuel_type string, window_start timestamp, notices bigint, "
            "withdrawals bigint, late_notices bigint, min_price_rm decimal(10,4), "
            "max_price_rm decimal(10,4), total_ticks bigint"
        )
        self.counted = _counted_notices_table(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/weeks", schema, NOTICE_WEEK_KEYS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return notices.accepted(stream_df)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        new_notices_df = self.counted.append_unseen(
            batch_df.distinct(), _NOTICE_KEY, batch_label
        )
        self.table.accumulate(
            notices.aggregate_weekly_totals(new_notices_df),
            notices.merge_weekly_totals,
            batch_label,
        )

    def read(self) -> DataFrame:
        mean_ticks = F.try_divide(
            "total_ticks", F.col("notices") - F.col("withdrawals")
        )
        weekly_df = self.table.read().withColumn(
            "avg_price_rm", mean_ticks / TICKS_PER_RM
        )
        return weekly_df.drop("total_ticks")


class MoveAlerts(TableJob):
    """Append one alert per notice whose change from the last known price breaches the threshold.

    ``known_prices_df`` is a stored table of observations with their ``recency_rank``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        known_prices_df: DataFrame,
        sources: DataFrame,
    ):
        super().__init__(spark, folder)
        schema = (
            f"notice_id bigint, {OBSERVATION_SCHEMA}, base_date date, "
            "base_price_rm decimal(10,4), change_rm decimal(11,4)"
        )
        self.known_prices = known_prices_df
        self.sources = sources
        self.table = AppendOnlyTable(spark, f"{folder}/alerts", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return notices.accepted(stream_df).drop("announced_at", "received_at")

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df.distinct()) as distinct_df:
            alerts_df = notices.detect_move_alerts(
                distinct_df, self.known_prices, self.sources
            )
            self.table.append_unseen(alerts_df, _NOTICE_KEY, batch_label)

    def read(self) -> DataFrame:
        return self.table.read()


class ReportingSessions(TableJob):
    """Maintain reporting sessions per outlet; a late notice can merge two sessions.

    Spark's session windows emit either only sessions closed by a watermark, or all sessions on
    every batch. This job instead merges a batch's spans into the stored sessions of its outlets.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "source_id bigint, outlet_id bigint, first_at timestamp, last_at timestamp, "
            "notices bigint, fuel_types array<string>"
        )
        self.counted = _counted_notices_table(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/sessions", schema, OUTLET_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return notices.accepted(stream_df)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        new_notices_df = self.counted.append_unseen(
            batch_df.distinct(), _NOTICE_KEY, batch_label
        )
        self.table.accumulate(
            notices.build_activity_spans(new_notices_df),
            notices.sessionize_spans,
            batch_label,
        )

    def read(self) -> DataFrame:
        sessions_df = self.table.read()
        return sessions_df.withColumn("grades", F.size("fuel_types").cast("long")).drop(
            "fuel_types"
        )
