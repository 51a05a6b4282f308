"""Tests for immutable directories, the tables built on them, and table merges."""

import random
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from pumphouse.operators.fact import FACT_SCHEMA, build_fact
from pumphouse.operators.staging import stage_feed
from pumphouse.plans import merges
from pumphouse.schema import OBSERVATION_KEY, OBSERVATION_SCHEMA, SERIES_KEY
from pumphouse.sources import files, scratch
from pumphouse.sources.tables import AppendOnlyTable, KeyedTable
from tests.support import (
    RAW_NOTICE_SCHEMA,
    TODAY,
    days_ago,
    feed,
    get_file_mtimes,
    make_df,
    make_price_row,
    make_notice,
    make_prices_df,
    rows,
    weekly_observations,
)

KEY_VALUE_SCHEMA = "key int, value string"


def make_key_value_df(*values):
    return make_df(KEY_VALUE_SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_additions=3)


def test_missing_table_reads_as_empty(table):
    assert (rows(table.read()), table.read().columns) == ([], ["key", "value"])


def test_merges_insert_update_and_delete_without_modifying_existing_files(
    table, tmp_path
):
    table.replace(make_key_value_df((1, "a"), (2, "b"), (2, "c"), (3, "d")))
    original_mtimes = get_file_mtimes(tmp_path)
    original_df = table.read()
    changes = [(2, "x", "update"), (3, None, "delete"), (4, "n", "insert")]
    table.merge(make_df(f"{KEY_VALUE_SCHEMA}, change string", changes))
    assert rows(table.read()) == [(1, "a"), (2, "x"), (4, "n")]
    table.replace_keys(
        make_key_value_df((2,), (3,), (4,)), make_key_value_df((3, "y"), (3, "z"))
    )
    assert rows(table.read()) == [(1, "a"), (3, "y"), (3, "z")]
    assert original_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert len(rows(original_df)) == 4


def test_upsert_is_idempotent_per_label(table):
    table.upsert(make_key_value_df((1, "first")), label="run1")
    assert rows(table.upsert(make_key_value_df((1, "second")), label="run1")) == [
        (1, "first")
    ]
    assert rows(table.read()) == [(1, "first")]


def test_merges_are_compacted_into_fewer_directories(table):
    for i in range(5):
        table.upsert(make_key_value_df((i, "own"), (9, str(i))))
    assert rows(table.read()) == [*[(i, "own") for i in range(5)], (9, "4")]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3


def test_compaction_preserves_base_files_and_all_changes(table):
    table.replace(make_key_value_df((1, "a"), (2, "b"), (3, "c")))
    base_files = set(table.read().inputFiles())
    changes = [(1, None, "delete"), (2, None, "delete"), (1, "back", "insert")]
    for change in [*changes, *[(4, str(i), "update") for i in range(4)]]:
        table.merge(make_df(f"{KEY_VALUE_SCHEMA}, change string", [change]))
    assert rows(table.read()) == [(1, "back"), (3, "c"), (4, "3")]
    assert base_files < set(table.read().inputFiles())


def test_compacting_small_batches_does_not_rewrite_large_batch(spark, tmp_path):
    log_table = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, max_additions=4)
    backlog_df = spark.range(50_000).selectExpr("id AS key", "md5(string(id)) AS value")
    backlog_files = set(log_table.append(backlog_df, "backlog").inputFiles())
    for i in range(7):
        log_table.append(make_key_value_df((-i, "small")), f"b{i}")
    assert log_table.read().count() == 50_007 and backlog_files < set(
        log_table.read().inputFiles()
    )


def test_append_lists_only_directories_with_active_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "SHELF_VERSIONS", 3)
    log_table = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, max_additions=2)
    # Double the batch size each time so that every compaction includes all earlier batches.
    for i in range(9):
        log_table.append(
            make_key_value_df((i, random.randbytes(1000 << i).hex())), f"b{i}"
        )
    list_names_spy = Mock(wraps=files.list_names)
    monkeypatch.setattr(files, "list_names", list_names_spy)
    for _ in range(2):
        log_table.append(make_key_value_df((9, "last")), "b9")
    assert rows(log_table.read(), "key") == [(i,) for i in range(10)]
    listed_dirs = {call.args[1] for call in list_names_spy.call_args_list}
    assert listed_dirs == {
        str(tmp_path),
        f"{tmp_path}/from-000009",
        f"{tmp_path}/from-000012",
    }


def test_append_unseen_skips_existing_keys_even_after_compaction(spark, tmp_path):
    log_table = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, max_additions=2)
    for i in range(4):
        appended_df = log_table.append_unseen(
            make_key_value_df((0, "again"), (i + 1, "new")), ["key"], f"b{i}"
        )
    assert rows(appended_df) == [(4, "new")]
    assert rows(log_table.read(), "key") == [(key,) for key in range(5)]
    assert sorted(log_table.obsolete_folders()) == [
        f"{tmp_path}/000001-addition-b0",
        f"{tmp_path}/000002-addition-b1",
    ]


def test_read_ignores_uncommitted_directory(spark, tmp_path):
    log_table = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    # Simulate the partial output of a write that failed before creating its success marker.
    (tmp_path / "000001-batch0").mkdir()
    (tmp_path / "000001-batch0" / "part-0.parquet").write_bytes(b"torn")
    assert rows(log_table.read()) == []
    log_table.append(make_key_value_df((1, "a")), "batch0")
    log_table.append(make_key_value_df((1, "a")), "batch0")
    assert rows(log_table.read()) == [(1, "a")]


def test_writes_scratch_tables_to_checkpoint_dir(spark):
    (stored_file,) = scratch.materialise(
        make_key_value_df((1, "a")), "pairs"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in stored_file


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_merge_feed_writes_only_changed_rows(spark, tmp_path):
    staging_table = KeyedTable(
        spark, str(tmp_path), OBSERVATION_SCHEMA, OBSERVATION_KEY
    )
    unchanged_row = make_price_row(days_ago(7), 2.0)
    absent_source_row = make_price_row(TODAY, 2.0, source=2)
    staging_table.replace(
        stage_feed(
            feed(
                unchanged_row,
                make_price_row(TODAY, 2.1),
                absent_source_row,
                make_price_row(TODAY, 2.0, source=3),
            )
        )
    )
    incoming_df = feed(
        unchanged_row,
        make_price_row(TODAY, 2.2, 3.0),
        make_price_row(None, 2.0, source=3),
    )
    assert rows(merges.merge_feed(staging_table, incoming_df)) == [
        (1, 2, 2, 1, 3, 2),
        (2, 1, 0, 0, 1, 0),
        (3, 1, 0, 1, 0, 1),
    ]
    assert rows(staging_table.read()) == rows(
        stage_feed(incoming_df.union(feed(absent_source_row)))
    )
    assert rows(
        merges.merge_feed(staging_table, incoming_df), "inserted", "deleted"
    ) == [(0, 0), (0, 0)]


def test_merge_notices_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    fact_table = KeyedTable(spark, str(tmp_path), FACT_SCHEMA, SERIES_KEY)
    unchanged_rows = weekly_observations([3.0, 3.1], outlet=3)
    conflicting_rows = weekly_observations([9.0], last=days_ago(7))
    initial_prices_df = make_prices_df(
        weekly_observations([2.0, 2.1]),
        conflicting_rows,
        weekly_observations([2.0], outlet=2),
        unchanged_rows,
    )
    fact_table.replace(build_fact(initial_prices_df))
    notices = [
        make_notice(1, 2.05, str(days_ago(7)), hour=1),
        make_notice(2, 2.5, str(days_ago(7))),
        make_notice(3, None, str(TODAY), outlet_id=2, withdrawn=True),
        make_notice(4, None, outlet_id=5, withdrawn=True),
        make_notice(5, 4.0, str(TODAY), outlet_id=4),
        make_notice(6, 400.0, str(TODAY), outlet_id=3),
    ]
    rebuilt_df = build_fact(
        make_prices_df(
            weekly_observations([2.05, 2.1]),
            unchanged_rows,
            weekly_observations([4.0], outlet=4),
        )
    )
    for _ in range(2):
        merges.merge_notices(fact_table, make_df(RAW_NOTICE_SCHEMA, notices))
        assert rows(fact_table.read()) == rows(rebuilt_df)
