"""Test data builders and helpers for inspecting results."""

import re
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pumphouse.schema import OBSERVATION_SCHEMA
from pumphouse.sources.inputs import SOURCES_SCHEMA

RUN_AT = datetime(2025, 10, 9, 3, tzinfo=UTC)
TODAY = RUN_AT.date()

FEED_SCHEMA = (
    "source_id bigint, outlet_id bigint, series_type string, date date, ron95 double, "
    "diesel double, remark string"
)
SNAPSHOT_SCHEMA = f"snapshot_date date, {FEED_SCHEMA}"
RAW_NOTICE_SCHEMA = (
    "notice_id bigint, source_id bigint, outlet_id bigint, fuel_type string, "
    "effective_date string, price double, withdrawn boolean, announced_at timestamp, "
    "received_at timestamp"
)


def parse_date(text):
    return date.fromisoformat(text)


def to_decimal(amount):
    return Decimal(str(amount))


def days_ago(days):
    return TODAY - timedelta(days=days)


def make_arrow_table(schema, records):
    """Build an Arrow table from dicts or tuples, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(schema, records):
    return SparkSession.active().createDataFrame(make_arrow_table(schema, records))


def feed(*records):
    return make_df(FEED_SCHEMA, records)


def make_price_row(price_date, ron95, diesel=None, source=1, outlet=1):
    """Build a price-level feed row."""
    return (source, outlet, "level", price_date, ron95, diesel)


def sources(*settings):
    """Build a sources DataFrame from source IDs or dicts of source settings."""
    configs = [s if isinstance(s, dict) else {"source_id": s} for s in settings]
    records = [
        {"url": f"https://{source['source_id']}.example", **source}
        for source in configs
    ]
    return make_df(SOURCES_SCHEMA, records)


def weekly_observations(values, outlet=1, grade="ron95", source=1, last=TODAY):
    """Build weekly observations ending on ``last``. A None value skips that week."""
    start_date = last - timedelta(weeks=len(values) - 1)
    return [
        (
            source,
            outlet,
            grade,
            start_date + timedelta(weeks=week),
            to_decimal(round(value, 4)),
        )
        for week, value in enumerate(values)
        if value is not None
    ]


def dated_observations(prices_by_date, outlet=1, grade="ron95", source=1):
    """Build observations from a mapping of ISO date strings to prices."""
    return [
        (source, outlet, grade, parse_date(iso_date), to_decimal(price))
        for iso_date, price in prices_by_date.items()
    ]


def make_prices_df(*series):
    return make_df(
        OBSERVATION_SCHEMA, [row for observations in series for row in observations]
    )


def make_notice(notice_id, price, effective="2025-10-16", hour=0, **overrides):
    """Build a raw notice announced ``hour`` hours after ``RUN_AT`` and received immediately."""
    announced_at = RUN_AT + timedelta(hours=hour)
    return {
        "notice_id": notice_id,
        "source_id": 1,
        "outlet_id": 1,
        "fuel_type": "ron95",
        "effective_date": effective,
        "price": price,
        "announced_at": announced_at,
        "received_at": announced_at,
        **overrides,
    }


def collect_rows(df):
    """Collect all rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def rows(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    records = collect_rows(df.select(*columns) if columns else df)
    tuples = [tuple(record.values()) for record in records]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df, column, order="price_date"):
    """Collect the values of ``column``, sorted by the ``order`` column."""
    return [row[-1] for row in rows(df, *dict.fromkeys([order, column]))]


def collect_single_row(df):
    (record,) = collect_rows(df)
    return record


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Run the query and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def count_price_shuffles(df, capsys):
    """Count the shuffles in the final AQE plan that carry row-level prices or price changes."""
    df.collect()
    df.explain("formatted")
    plan = capsys.readouterr().out
    exchange_ids = re.findall(
        r"- Exchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    exchange_inputs = [
        re.search(rf"\({exchange_id}\) Exchange\nInput(.*)", plan)[1]
        for exchange_id in exchange_ids
    ]
    return sum(
        bool(re.search(r"\b(ron95|price_rm|change_rm)#", columns))
        for columns in exchange_inputs
    )


def write_table(path, schema, records):
    pq.write_table(make_arrow_table(schema, records), path)


def get_file_mtimes(directory):
    """Map every file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def override_conf(spark, settings):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
