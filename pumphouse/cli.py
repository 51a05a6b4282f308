"""The command line: run a refresh, look into a store, or run one of the ready-made queries."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumphouse.plans.publication import Dataset, export_json
from pumphouse.plans.raw_layer import DEFAULT_SAMPLE_NAME
from pumphouse.plans.refresh import STEPS, Refresh, Store
from pumphouse.schema import SOURCE_KEY
from pumphouse.session import build_session
from pumphouse.settings import DEFAULT_LAYOUT, FeedLayout
from pumphouse.sources.inputs import read_files, add_missing_settings, with_default_ids

_log = logging.getLogger("pumphouse")


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    layout = FeedLayout(
        args.date_column, args.kind_column, args.kind, tuple(args.not_a_grade)
    )
    store = Store(spark, args.store, layout)
    feed_path = args.sample if args.offline else args.feed
    feed = with_default_ids(read_files(spark, feed_path, layout)) if feed_path else None
    if args.sources:
        sources = read_files(spark, args.sources)
    else:
        entries = store.raw.held_entries() if feed is None else feed
        sources = (
            entries.select(*SOURCE_KEY).distinct().withColumn("url", F.lit(args.feed))
        )

    _log.info(
        "To resume this run if it stops, add --run-at %s", args.run_at.isoformat()
    )
    sample_name = PurePosixPath(args.sample or DEFAULT_SAMPLE_NAME).name
    refresh = Refresh(
        store, add_missing_settings(sources), args.run_at, sample_name=sample_name
    )
    report = refresh.run(args.step, feed, args.offline, args.force)
    _write_or_show(report.orderBy(F.desc("exit_code"), *SOURCE_KEY), args)
    return report.agg(F.zeroifnull(F.max("exit_code"))).first()[0]


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    _write_or_show(Store(spark, args.store).sql(args.statement), args)
    return 0


def _run_export(spark: SparkSession, args: argparse.Namespace) -> int:
    publications = Store(spark, args.store).publications
    dataset = (
        publications.pages()
        if args.dataset == "pages"
        else publications.read(args.dataset)
    )
    export_json(dataset, args.folder)
    return 0


def _run_obsolete(spark: SparkSession, args: argparse.Namespace) -> int:
    for path in Store(spark, args.store).obsolete_folders():
        print(path)
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    try:
        query = pkgutil.resolve_name(f"pumphouse.queries.{args.name}")
    except AttributeError:
        query = None
    if not callable(query):
        raise ValueError(
            f"There is no query '{args.name}'; name one like prices.price_summary."
        )
    if args.folder and "folder" not in inspect.signature(query).parameters:
        raise ValueError(
            f"The query '{args.name}' keeps nothing, so it takes no --folder."
        )
    options = {"folder": args.folder} if args.folder else {}
    _write_or_show(query(spark, args.data, **options), args)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    store = argparse.ArgumentParser(add_help=False)
    store.add_argument(
        "--store", required=True, help="root folder of everything that is stored"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", help="write the result to this new Parquet folder")
    output.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="pumphouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    refresh = commands.add_parser(
        "refresh", parents=[store, output], help="run the weekly refresh"
    )
    refresh.add_argument("step", nargs="?", choices=STEPS, default="all")
    refresh.add_argument(
        "--feed", help="Parquet file or folder with the publishers' feeds"
    )
    refresh.add_argument("--sample", help="the feed to read instead with --offline")
    refresh.add_argument(
        "--sources", help="Parquet table of sources and settings; default: all"
    )
    refresh.add_argument(
        "--offline", action="store_true", help="land the sample, marked as such"
    )
    refresh.add_argument(
        "--force", action="store_true", help="replace the day's snapshots"
    )
    refresh.add_argument(
        "--run-at",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="ISO time; default: now",
    )
    layout = refresh.add_argument_group("feed layout")
    layout.add_argument("--date-column", default=DEFAULT_LAYOUT.date_column)
    layout.add_argument("--kind-column", default=DEFAULT_LAYOUT.kind_column)
    layout.add_argument(
        "--kind", default=DEFAULT_LAYOUT.kind, help="the kind of rows with prices"
    )
    layout.add_argument("--not-a-grade", action="append", default=[], metavar="COLUMN")
    refresh.set_defaults(run=_run_refresh)

    sql = commands.add_parser(
        "sql", parents=[store, output], help="query the stored tables"
    )
    sql.add_argument("statement")
    sql.set_defaults(run=_run_sql)

    export = commands.add_parser(
        "export", parents=[store], help="write a dataset as JSON Lines"
    )
    export.add_argument("folder", help="a folder that does not exist yet")
    export.add_argument(
        "--dataset", choices=[*map(str, Dataset), "pages"], default="dashboard"
    )
    export.set_defaults(run=_run_export)

    obsolete = commands.add_parser(
        "obsolete", parents=[store], help="list superseded folders"
    )
    obsolete.set_defaults(run=_run_obsolete)

    query = commands.add_parser(
        "query", parents=[output], help="run a ready-made query"
    )
    query.add_argument("name", help="topic and function, such as prices.price_summary")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument("--folder", help="where a query keeps its tables and progress")
    query.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if a source was rejected or blocked, 2 on a usage error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    try:
        return args.run(build_session(), args)
    except (ValueError, FileNotFoundError, AnalysisException) as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")
