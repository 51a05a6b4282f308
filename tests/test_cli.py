"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from pumphouse.cli import main
from tests.support import TODAY, make_arrow_table, days_ago


def test_national_feed_without_ids_or_config_runs_end_to_end(tmp_path, capsys):
    price_list = [
        (days_ago(7), "level", 2.05),
        (TODAY, "level", 2.15, 41),
        (TODAY, "change", 0.1),
    ]
    feed_path = tmp_path / "feed.parquet"
    store_args = ["--store", str(tmp_path / "store")]
    schema = "day date, series_type string, ron95 double, week int"
    pq.write_table(make_arrow_table(schema, price_list), feed_path)

    feed_args = [
        "--feed",
        str(feed_path),
        "--date-column",
        "day",
        "--not-a-grade",
        "week",
    ]
    assert main(["refresh", *store_args, *feed_args, "--run-at", "2025-10-09"]) == 0
    assert "published" in capsys.readouterr().out

    assert (
        main(
            [
                "sql",
                *store_args,
                "SELECT latest_change_pct FROM mart_fuel_price_summary",
            ]
        )
        == 0
    )
    assert "4.878" in capsys.readouterr().out

    assert main(["export", *store_args, str(tmp_path / "site")]) == 0
    exported_json = "".join(
        path.read_text() for path in (tmp_path / "site").glob("*.json")
    )
    assert json.loads(exported_json)["series"]["values"] == {"ron95": [2.05, 2.15]}

    assert main(["refresh", "quality", *store_args, "--run-at", "2026-01-01"]) == 1


def test_query_writes_to_output_directory(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "reports.grade_catalogue",
                "--data",
                data_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert "label" in spark.read.parquet(output_dir).columns


def test_streaming_query_resumes_from_checkpoint(data_dir, tmp_path):
    command = [
        "query",
        "streams.stream_move_alerts",
        "--data",
        data_dir,
        "--folder",
        str(tmp_path),
    ]
    assert main(command) == 0
    first_run_files = set(tmp_path.rglob("*.parquet"))
    assert main(command) == 0
    assert first_run_files and set(tmp_path.rglob("*.parquet")) == first_run_files


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["refresh", "build", "--store"], "no snapshot"),
        (["refresh", "--offline", "--store"], "needs a feed"),
        (["query", "prices.nothing", "--data"], "no query"),
    ],
)
def test_invalid_usage_exits_with_error_message(tmp_path, capsys, arguments, message):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, str(tmp_path)])
    assert exc_info.value.code == 2
    assert message in capsys.readouterr().err
