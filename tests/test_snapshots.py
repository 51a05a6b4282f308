"""Tests for snapshot fingerprints, revisions and ingest request replay."""

import hashlib
import math
import random
from datetime import timedelta

import pytest

from pumphouse.operators import revisions
from pumphouse.queries.snapshots import (
    manifest_audit,
    price_version_history,
    replay_ingest_requests,
    summary_as_known_on,
)
from pumphouse.sources.digests import compute_file_digests
from tests.support import (
    SNAPSHOT_SCHEMA,
    collect_column,
    days_ago,
    make_df,
    make_price_row,
    collect_rows,
    to_decimal,
    rows,
    sources,
    write_table,
)

REQUEST_SCHEMA = (
    "request_id bigint, source_id bigint, requested_at timestamp, offline boolean, "
    "forced boolean, served_rows bigint"
)
SNAPSHOT_DATES = [days_ago(70 - 7 * week) for week in range(10)]
OLD_DATE = days_ago(100)


def make_snapshots(*snapshots):
    """Build a DataFrame of one source's weekly snapshots, each given as a list of feed rows."""
    return make_df(
        SNAPSHOT_SCHEMA,
        [
            (day, *row)
            for day, snapshot in zip(SNAPSHOT_DATES, snapshots)
            for row in snapshot
        ],
    )


def test_fingerprints_ignore_only_row_order():
    a = make_price_row(OLD_DATE, 2.0)
    b = make_price_row(OLD_DATE, None, 2.0)
    snapshots = [
        [a, b],
        [b, a],
        [a, a],
        [b, b],
        [b, b, b],
        [make_price_row(OLD_DATE, None)],
        [make_price_row(OLD_DATE, math.nan)],
        [make_price_row(OLD_DATE, math.nan)],
        [(*make_price_row(OLD_DATE, math.nan), "")],
    ]
    changed = collect_column(
        revisions.detect_changes(make_snapshots(*snapshots)), "changed", "snapshot_date"
    )
    assert changed == [None, False, True, True, True, True, True, False, True]


def test_revisions_between_consecutive_snapshots():
    snapshots_df = make_snapshots(
        [make_price_row(OLD_DATE, 2.0, 3.0)],
        [
            make_price_row(OLD_DATE, 1.9),
            make_price_row(OLD_DATE, 2.1),
            make_price_row(SNAPSHOT_DATES[0], 2.2),
            make_price_row(SNAPSHOT_DATES[1], 2.3),
        ],
        [(1, 1, "change", OLD_DATE, 0.0)],
    )
    columns = ["snapshot_date", "kind", "old_price_rm", "new_price_rm"]
    assert rows(revisions.list_revisions(snapshots_df), *columns) == [
        (SNAPSHOT_DATES[1], "late", None, to_decimal(2.2)),
        (SNAPSHOT_DATES[1], "new", None, to_decimal(2.3)),
        (SNAPSHOT_DATES[1], "removed", to_decimal(3), None),
        (SNAPSHOT_DATES[1], "revised", to_decimal(2), to_decimal(2.1)),
        *[
            (SNAPSHOT_DATES[2], "removed", to_decimal(price), None)
            for price in (2.1, 2.2, 2.3)
        ],
    ]


def test_reinserted_price_starts_new_version():
    present = [make_price_row(OLD_DATE, 2.0), make_price_row(OLD_DATE, 2.0, math.inf)]
    absent = [make_price_row(None, 2.0)]
    versions_df = revisions.build_price_versions(
        make_snapshots(present, present, absent, present)
    )
    assert rows(versions_df, "valid_from", "valid_to", "snapshots") == [
        (SNAPSHOT_DATES[0], SNAPSHOT_DATES[2], 2),
        (SNAPSHOT_DATES[3], None, 1),
    ]


def replay_sequentially(requests):
    snapshot_state, outcomes = {}, {}
    for request in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        if request["request_id"] in outcomes:
            continue
        key = (request["source_id"], request["requested_at"].date())
        row_count = request["served_rows"]
        offline = bool(request["offline"])
        if (
            key in snapshot_state
            and not request["forced"]
            and (offline or not snapshot_state[key][1])
        ):
            action = "reused"
        elif row_count is None:
            action = "failed"
        elif row_count <= 0:
            action = "refused_empty"
        else:
            action = "replaced" if key in snapshot_state else "landed"
            snapshot_state[key] = (row_count, offline)
        outcomes[request["request_id"]] = (
            *key,
            action,
            *snapshot_state.get(key, (None, None)),
        )
    return [(request_id, *outcome) for request_id, outcome in sorted(outcomes.items())]


def test_request_log_replay_matches_sequential_reference(spark, data_dir):
    requests = collect_rows(spark.read.parquet(f"{data_dir}/ingest_requests.parquet"))
    assert rows(replay_ingest_requests(spark, data_dir)) == replay_sequentially(
        requests
    )


def test_file_digests_cover_every_visible_file(spark, tmp_path):
    contents = {"a.parquet": b"abc", "day=1 %20/b.parquet.gz": b"longer content"}
    for name, content in {
        **contents,
        "_SUCCESS": b"x",
        "_metadata": b"x",
        ".hidden": b"x",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    expected = [
        (n, len(data), hashlib.sha256(data).hexdigest()) for n, data in contents.items()
    ]
    assert rows(compute_file_digests(spark, str(tmp_path))) == expected
    assert (
        rows(compute_file_digests(spark, str(tmp_path / "a.parquet"))) == expected[:1]
    )


def test_hashes_large_file_through_session_filesystem(spark, tmp_path, mounted):
    size = 129 * 1024 * 1024
    with (tmp_path / "large.parquet").open("wb") as large_file:
        large_file.truncate(size)
    digest = hashlib.sha256(bytes(size)).hexdigest()
    assert rows(compute_file_digests(spark, mounted)) == [
        ("large.parquet", size, digest)
    ]


def write_snapshots(data_dir, *snapshots):
    """Write one source's weekly snapshots to a data directory and return its path."""
    snapshot_rows = [
        (day, *row)
        for day, snapshot in zip(SNAPSHOT_DATES, snapshots)
        for row in snapshot
    ]
    write_table(data_dir / "feed_snapshots.parquet", SNAPSHOT_SCHEMA, snapshot_rows)
    return str(data_dir)


def test_point_in_time_summary_uses_latest_snapshot_on_or_before_date(spark, tmp_path):
    data_dir = write_snapshots(
        tmp_path,
        [make_price_row(OLD_DATE, 2.0)],
        [make_price_row(OLD_DATE, 2.1), make_price_row(SNAPSHOT_DATES[0], 2.4)],
    )

    def get_summary_as_of(day):
        summary_df = summary_as_known_on(spark, data_dir, day)
        return rows(summary_df, "snapshot_date", "latest_price_rm", "latest_change_rm")

    assert get_summary_as_of(SNAPSHOT_DATES[0] - timedelta(days=1)) == []
    assert get_summary_as_of(SNAPSHOT_DATES[1] - timedelta(days=1)) == [
        (SNAPSHOT_DATES[0], to_decimal(2), None)
    ]
    assert get_summary_as_of(SNAPSHOT_DATES[1]) == [
        (SNAPSHOT_DATES[1], to_decimal(2.4), to_decimal(0.3))
    ]


def test_writes_version_history_to_output_path(spark, tmp_path):
    output_path = str(tmp_path / "versions")
    versions_df = price_version_history(
        spark, write_snapshots(tmp_path, [make_price_row(OLD_DATE, 2.0)]), output_path
    )
    assert rows(spark.read.parquet(output_path)) == rows(versions_df) != []
