"""Display formatting for the report and dashboard. Decimals are rounded half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "n/a"
NO_CHANGE = "no change"

# Date formats, e.g. '03 Apr 2025' and '03 April 2025'.
SHORT_DATE = "dd MMM yyyy"
LONG_DATE = "dd MMMM yyyy"

# The dashboard treats amounts that would display as 0.00 as zero.
MIN_DISPLAY_AMOUNT = Decimal("0.005")


def format_fixed(value: Column, places: int = 2) -> Column:
    """Format a number with exactly ``places`` decimal places and no thousands separator."""
    return F.round(value.try_cast("decimal(28,6)"), places).cast("string")


def fill_missing(text: Column) -> Column:
    """Replace null with 'n/a'."""
    return F.coalesce(text, F.lit(MISSING))


def format_money(value: Column) -> Column:
    """Format an amount as currency, e.g. 'RM2.31'."""
    return fill_missing(F.concat(F.lit("RM"), format_fixed(value)))


def format_money_range(low: Column, high: Column) -> Column:
    """Format a currency range, e.g. 'RM2.05 – RM2.31'."""
    return F.concat_ws(" – ", format_money(low), format_money(high))


def format_signed(value: Column, unit: str = "") -> Column:
    """Format a signed value, e.g. '+0.10' or '-1.25%'. Only exact zero becomes 'no change'."""
    sign = F.when(value < 0, "-").otherwise("+")
    text = F.concat(sign, format_fixed(F.abs(value)), F.lit(unit))
    return F.when(value == 0, NO_CHANGE).otherwise(fill_missing(text))


def zero_if_negligible(value: Column) -> Column:
    """Replace values too small to display with zero."""
    return F.when(F.abs(value) < MIN_DISPLAY_AMOUNT, 0).otherwise(value)


def change_direction(change: Column) -> Column:
    """Classify a change as 'up' or 'down', or 'flat' if it is null or too small to display."""
    return (
        F.when(zero_if_negligible(change) > 0, "up")
        .when(zero_if_negligible(change) < 0, "down")
        .otherwise("flat")
    )
