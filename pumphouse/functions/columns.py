"""Helpers for quoting column names and defining windows over price series."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from pumphouse.schema import SERIES_KEY

# Window frame bounds for ``WindowSpec.rowsBetween``.
PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL. Source column names may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quote_identifier(name))


def series_window(extra_keys: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by series and ordered by date, then price, both ascending.

    ``extra_keys`` adds partition columns for tables that contain multiple versions of a feed.
    """
    return Window.partitionBy(*extra_keys, *SERIES_KEY).orderBy(
        "price_date", "price_rm"
    )
