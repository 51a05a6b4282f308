"""Test that streaming results match batch results after reordering, restarts and replays."""

import os
import random
from datetime import UTC, datetime, timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from pumphouse.operators.fact import (
    get_latest_prices,
    with_depth_partition,
    with_recency_rank,
)
from pumphouse.queries.inputs import load_trusted_series
from pumphouse.schema import OBSERVATION_KEY
from pumphouse.sources.files import write_folder
from pumphouse.sources.inputs import read_table, table_path
from pumphouse.sources.scratch import materialise
from pumphouse.streaming import feeds, notices
from pumphouse.streaming.job import read_file_stream
from tests.cross_check import assert_matches_sql, connect_duckdb
from tests.support import (
    FEED_SCHEMA,
    RAW_NOTICE_SCHEMA,
    RUN_AT,
    SNAPSHOT_SCHEMA,
    TODAY,
    make_arrow_table,
    days_ago,
    make_price_row,
    make_notice,
    get_physical_plan,
    make_prices_df,
    to_decimal,
    rows,
    sources,
    weekly_observations,
)


class LandingFolder:
    """A streaming source directory that receives Parquet files one at a time."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        folder.mkdir()

    def receive(self, table):
        """Add a Parquet file atomically so a running job never reads a partial write."""
        pq.write_table(table, self.folder / ".incoming")
        (self.folder / ".incoming").rename(self.folder / f"{uuid4()}.parquet")
        return read_file_stream(self.spark, str(self.folder))

    def announce(self, *raw_notices):
        return self.receive(make_arrow_table(RAW_NOTICE_SCHEMA, raw_notices))


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "job"


def make_shuffled_batches(data_dir, table_name, redeliver):
    """Randomly split a table into three batches, optionally repeating first-batch rows in the last."""
    table = pq.read_table(table_path(data_dir, table_name))
    indices = random.Random(5).sample(range(len(table)), len(table))
    splits = [
        indices[0::3],
        indices[1::3],
        indices[2::3] + (indices[0::6] if redeliver else []),
    ]
    return [table.take(split) for split in splits]


def delete_last_commit(folder):
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits_dir = folder / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def known_prices(spark, data_dir):
    return materialise(with_recency_rank(load_trusted_series(spark, data_dir)), "known")


def make_live_board_job(spark, path, data_dir):
    return notices.LivePriceBoard(spark, path, known_prices(spark, data_dir))


def make_move_alerts_job(spark, path, data_dir):
    sources_df = read_table(spark, data_dir, "feed_sources")
    return notices.MoveAlerts(spark, path, known_prices(spark, data_dir), sources_df)


def make_job_factory(job_class):
    return lambda spark, path, data_dir: job_class(spark, path)


@pytest.mark.parametrize(
    ("statement_name", "table", "new_job"),
    [
        ("stream_stage_prices", "fuel_feed", make_job_factory(feeds.FeedStaging)),
        (
            "stream_notice_validation",
            "price_notices",
            make_job_factory(notices.NoticeValidation),
        ),
        (
            "stream_notice_upsert",
            "price_notices",
            make_job_factory(notices.AnnouncedPrices),
        ),
        (
            "stream_weekly_notice_stats",
            "price_notices",
            make_job_factory(notices.WeeklyNoticeStats),
        ),
        (
            "stream_reporting_sessions",
            "price_notices",
            make_job_factory(notices.ReportingSessions),
        ),
        ("stream_latest_prices", "price_notices", make_live_board_job),
        ("stream_move_alerts", "price_notices", make_move_alerts_job),
    ],
)
def test_restarts_do_not_lose_or_duplicate_records(
    spark, data_dir, inbox, folder, statement_name, table, new_job
):
    for batch_index, batch in enumerate(
        make_shuffled_batches(data_dir, table, redeliver=True)
    ):
        result_df = new_job(spark, str(folder), data_dir).catch_up(inbox.receive(batch))
        if batch_index == 1:
            delete_last_commit(folder)
    with connect_duckdb(data_dir) as connection:
        assert_matches_sql(result_df, connection, statement_name)


def test_snapshots_are_landed_unchanged_and_profiled(spark, data_dir, inbox, folder):
    source_df = read_table(spark, data_dir, "feed_snapshots")
    landing_job = feeds.SnapshotLanding(spark, str(folder / "landing"))
    for batch in make_shuffled_batches(data_dir, "feed_snapshots", redeliver=False):
        profile_df = landing_job.catch_up(inbox.receive(batch))
        landed_df = landing_job.landed().select(*source_df.columns)
        delete_last_commit(folder / "landing")
    assert (
        landed_df.count() == source_df.count()
        and landed_df.exceptAll(source_df).isEmpty()
    )
    assert list((folder / "landing" / "raw").glob("snapshot_date=2025-*"))
    with connect_duckdb(data_dir) as connection:
        assert_matches_sql(profile_df, connection, "stream_snapshot_landing")


def test_late_file_with_old_mtime_is_not_skipped(spark, inbox, folder):
    job = notices.NoticeValidation(spark, str(folder))
    job.catch_up(inbox.announce(make_notice(1, 2.0)))
    (first_file,) = inbox.folder.iterdir()
    stream_df = inbox.announce(make_notice(2, 2.0))
    (late_file,) = set(inbox.folder.iterdir()) - {first_file}
    old_mtime = late_file.stat().st_mtime - timedelta(days=30).total_seconds()
    os.utime(late_file, (old_mtime, old_mtime))
    assert rows(job.catch_up(stream_df), "notice_id") == [(1,), (2,)]


def test_checkpoint_reset_does_not_double_count_notices(spark, inbox, folder):
    job = notices.WeeklyNoticeStats(spark, str(folder))
    job.catch_up(inbox.announce(make_notice(1, 2.0)))
    job.progress_folder = str(folder / "new_progress")
    stats_df = job.catch_up(inbox.announce(make_notice(2, 3.0)))
    assert rows(stats_df, "notices", "avg_price_rm") == [(2, 2.5)]


def test_invalid_notices_are_quarantined_with_first_failure_reason(
    spark, inbox, folder
):
    job = notices.NoticeValidation(spark, str(folder))
    job.catch_up(
        inbox.announce(
            make_notice(1, None, "junk", outlet_id=None, fuel_type=None),
            make_notice(2, None, "junk", fuel_type="  "),
            make_notice(3, None, "2025-11-31", announced_at=None),
            make_notice(4, None, announced_at=None, withdrawn=True),
            make_notice(5, float("nan")),
            make_notice(6, 15.00005),
            make_notice(7, 15.00004, fuel_type=" DIÉSEL\t "),
            make_notice(8, 0.0, withdrawn=True),
        )
    )
    reasons = [
        "no_outlet",
        "no_grade",
        "bad_date",
        "no_time",
        "no_price",
        "implausible_price",
    ]
    assert rows(job.quarantine.read(), "notice_id", "status") == list(
        enumerate(reasons, start=1)
    )
    assert rows(job.accepted.read(), "notice_id", "fuel_type") == [
        (7, "diésel\t"),
        (8, "ron95"),
    ]


def test_only_newer_notice_restores_withdrawn_price(spark, inbox, folder):
    job = notices.AnnouncedPrices(spark, str(folder))
    raw_notices = [
        make_notice(1, 2.0, hour=1),
        make_notice(3, None, hour=2, withdrawn=True),
        make_notice(2, 2.1, hour=2),
        make_notice(4, 2.2, hour=2),
    ]
    active_prices = [
        rows(job.catch_up(inbox.announce(notice)), "price_rm") for notice in raw_notices
    ]
    assert active_prices == [[(to_decimal(2),)], [], [], [(to_decimal(2.2),)]]


def test_withdrawals_fall_back_to_older_prices_then_remove_series(spark, inbox, folder):
    job = notices.LivePriceBoard(
        spark,
        str(folder),
        with_recency_rank(make_prices_df(weekly_observations([1, 2, 3, 4, 5]))),
    )

    def withdraw_prices(*ages_in_days):
        withdrawals = [
            make_notice(age, None, str(days_ago(age)), withdrawn=True)
            for age in ages_in_days
        ]
        return rows(
            job.catch_up(inbox.announce(*withdrawals)), "price_rm", "prev_price_rm"
        )

    assert withdraw_prices(0, 7) == [(to_decimal(3), to_decimal(2))]
    assert withdraw_prices(21) == [(to_decimal(3), to_decimal(1))]
    assert withdraw_prices(14, 28) == []


def test_late_notice_merges_two_sessions_in_running_job(spark, inbox, folder):
    job = notices.ReportingSessions(spark, str(folder))
    stream_df = inbox.announce(
        *[make_notice(hour, 2.0, hour=hour) for hour in (0, 1008, 1513)]
    )
    query = job.start(stream_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert len(rows(job.read())) == 3
        inbox.announce(make_notice(504, 2.0, hour=504, fuel_type="diesel"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.read(), "last_at", "notices", "grades") == [
        (RUN_AT + timedelta(hours=1008), 3, 2),
        (RUN_AT + timedelta(hours=1513), 1, 1),
    ]


def test_grade_column_added_mid_stream_is_staged_and_landed(spark, inbox, folder):
    staging_job = feeds.FeedStaging(spark, str(folder / "staging"))
    landing_job = feeds.SnapshotLanding(spark, str(folder / "landing"))
    stream_df = inbox.receive(
        make_arrow_table(SNAPSHOT_SCHEMA, [(TODAY, *make_price_row(days_ago(7), 2.0))])
    )
    queries = [
        job.start(stream_df, every="100 milliseconds")
        for job in (staging_job, landing_job)
    ]
    try:
        new_grade_row = (TODAY, *make_price_row(TODAY, 2.1), None, 4.5)
        inbox.receive(
            make_arrow_table(f"{SNAPSHOT_SCHEMA}, ron100 double", [new_grade_row])
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert ("ron100", to_decimal(4.5)) in rows(
        staging_job.read(), "fuel_type", "price_rm"
    )
    assert rows(landing_job.landed(), "ron95", "ron100") == [(2.0, None), (2.1, 4.5)]


def test_snapshot_landing_reads_date_partitioned_input(spark, inbox, folder):
    partition_folder = LandingFolder(spark, inbox.folder / f"snapshot_date={TODAY}")
    partition_folder.receive(
        make_arrow_table(FEED_SCHEMA, [make_price_row(days_ago(7), 2.0)])
    )
    stream_df = read_file_stream(spark, str(inbox.folder))
    profile_df = feeds.SnapshotLanding(spark, str(folder)).catch_up(stream_df)
    assert rows(profile_df) == [(1, TODAY, 1, days_ago(7), days_ago(7), True)]


def test_small_batch_lookup_prunes_most_staged_files(spark, data_dir, folder):
    job = feeds.FeedStaging(spark, str(folder))
    staged_df = job.catch_up(read_file_stream(spark, table_path(data_dir, "fuel_feed")))
    batch_df = make_prices_df(rows(staged_df.limit(1)))
    matched_df = job.table.near(batch_df, OBSERVATION_KEY)
    assert rows(matched_df) == rows(batch_df)
    assert len(matched_df.inputFiles()) * 30 < len(staged_df.inputFiles())


def test_get_latest_prices_prunes_older_partitions(tmp_path):
    ranked_df = with_depth_partition(
        with_recency_rank(make_prices_df(weekly_observations(range(1, 80))))
    )
    latest_df = get_latest_prices(
        write_folder(ranked_df, str(tmp_path / "known"), ["depth"]), 5
    )
    assert rows(latest_df, "price_rm") == [
        (to_decimal(price),) for price in range(75, 80)
    ]
    assert "PartitionFilters: [isnotnull(depth" in get_physical_plan(latest_df)


def test_alerts_only_when_change_from_previous_price_exceeds_threshold(
    spark, inbox, folder
):
    known_prices_df = with_recency_rank(make_prices_df(weekly_observations([4.0, 2.0])))
    job = notices.MoveAlerts(spark, str(folder), known_prices_df, sources(1))
    alerts_df = job.catch_up(
        inbox.announce(
            make_notice(1, 3.5),
            make_notice(2, 3.5001),
            make_notice(3, 2.0, str(TODAY)),
            make_notice(4, 9.0, str(days_ago(7))),
            make_notice(5, 9.0, withdrawn=True),
        )
    )
    assert rows(alerts_df, "notice_id", "base_date", "change_rm") == [
        (2, TODAY, to_decimal(1.5001)),
        (3, days_ago(7), to_decimal(-2)),
    ]


def test_weekly_windows_start_thursday_midnight_and_late_threshold_is_one_day(
    spark, inbox, folder
):
    thursday = datetime(2025, 10, 16, tzinfo=UTC)
    microsecond = timedelta(microseconds=1)
    friday = thursday + timedelta(days=1)
    stats_df = notices.WeeklyNoticeStats(spark, str(folder)).catch_up(
        inbox.announce(
            make_notice(
                1,
                None,
                announced_at=thursday - microsecond,
                received_at=friday,
                withdrawn=True,
            ),
            make_notice(2, 2.0, announced_at=thursday, received_at=friday),
            make_notice(
                3, 3.0, announced_at=thursday, received_at=friday + microsecond
            ),
        )
    )
    columns = ["window_start", "notices", "withdrawals", "late_notices", "avg_price_rm"]
    assert rows(stats_df, *columns) == [
        (thursday - timedelta(weeks=1), 1, 1, 1, None),
        (thursday, 2, 0, 1, 2.5),
    ]
