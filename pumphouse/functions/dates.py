"""Date expressions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pumphouse.functions.columns import quoted_col

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

_ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_DAY_OR_TIME = (
    r"\A\s*(?!0000)\d{4}-\d\d-\d\d"
    r"([T ]\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\s*\z"
)


def week_start(day: Column | str) -> Column:
    """Return the Thursday on or before ``day``.

    Prices take effect on Thursdays, and the Unix epoch (1970-01-01) is also a Thursday.
    """
    return F.date_sub(day, F.pmod(F.unix_date(day), F.lit(7)))


def to_utc_date(instant: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def calendar_year(day: Column | str) -> Column:
    """Return the calendar year as a bigint, the type used for all integers in the models."""
    return F.year(day).cast("long")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_DAY), text.try_cast("date"))


def coerce_to_date(df: DataFrame, col_name: str) -> Column:
    """Cast a date, timestamp or ISO date/timestamp string column to date; null for other strings.

    A plain cast would parse '2025' as January 1 and the spreadsheet serial date '45939' as a year.
    """
    value = quoted_col(col_name)
    if isinstance(df.select(value).schema[0].dataType, StringType):
        value = F.when(value.rlike(_ISO_DAY_OR_TIME), value)
    return value.try_cast("date")


def format_run_timestamp(run_at: datetime) -> str:
    """Format a run timestamp as a path-safe UTC string."""
    return f"{run_at.astimezone(UTC):%Y%m%dT%H%M%S.%f}".removesuffix(".000000")
