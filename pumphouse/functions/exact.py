"""Exact fixed-point price arithmetic.

Prices have four decimal places, so each is an integer number of *ticks* of RM 0.0001. Sums of ticks
are independent of row order, and ratios of ticks represent .5 ties exactly, so they can be rounded
half away from zero. This is much cheaper than decimal division.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pumphouse.functions.columns import quote_identifier
from pumphouse.schema import PRICE_TYPE

TICKS_PER_RM = 10_000

# Smallest value that overflows the price type after rounding.
_PRICE_OVERFLOW_THRESHOLD = 999_999.99995

# ``rint`` rounds half to even. Scaling by this factor first adds a few ULPs of magnitude, so ties
# round away from zero, including those like 2.00005 that a double cannot represent exactly.
_ROUND_AWAY_FACTOR = 1 + 2**-51


def to_price(col_name: str) -> Column:
    """Round a numeric column to the price type, returning null for NaN, infinity or overflow.

    Casting to decimal would format and re-parse every double, tripling the cost of reading a feed.
    """
    value = f"double({quote_identifier(col_name)})"
    ticks = f"cast(bigint(rint({value} * {TICKS_PER_RM} * {_ROUND_AWAY_FACTOR!r}D)) AS decimal(11,0))"
    price = f"try_cast({ticks} * {1 / TICKS_PER_RM} AS {PRICE_TYPE})"
    return F.expr(f"if(abs({value}) < {_PRICE_OVERFLOW_THRESHOLD}D, {price}, NULL)")


def to_ticks(amount: Column | str) -> Column:
    """Convert a decimal price or price difference to integer ticks."""
    column = F.col(amount) if isinstance(amount, str) else amount
    return F.rint(column.cast("double") * TICKS_PER_RM).cast("long")


def from_ticks(ticks: Column) -> Column:
    """Convert integer ticks to a decimal price."""
    return (ticks.cast("decimal(11,0)") * (Decimal(1) / TICKS_PER_RM)).cast(PRICE_TYPE)


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def clip(value: Column, bound_a: Column, bound_b: Column) -> Column:
    """Clamp a value between two bounds in either order. A null bound defaults to the other."""
    return F.least(
        F.greatest(value, F.least(bound_a, bound_b)), F.greatest(bound_a, bound_b)
    )


def rounded_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the denominator is 0.

    For numerators below 10^14, the rounding factor only affects exact ties.
    Adding 0.0 normalises negative zero.
    """
    return F.rint(F.try_divide(numerator, denominator) * _ROUND_AWAY_FACTOR) + 0.0


def percentage(part: Column, total: Column, places: int) -> Column:
    """Return ``100 * part / total`` for integer inputs, rounded; null if ``total`` is 0 or null."""
    scale = 10.0**places
    return rounded_divide(part * (100 * scale), total) / scale


def percent_change(price: Column, base: Column, places: int) -> Column:
    """Return the rounded percent change from ``base`` to ``price``; null on a null or zero base."""
    return percentage(to_ticks(price) - to_ticks(base), to_ticks(base), places)


def rounded_mean(total_ticks: Column, count: Column) -> Column:
    """Compute the mean price to four decimal places from a sum of ticks and a count."""
    return rounded_divide(total_ticks, count) / TICKS_PER_RM


def rounded_stddev(price: Column | str) -> Column:
    """Aggregate prices to their sample standard deviation (four decimals); null for a single row.

    For integer inputs, the variance times ``n * (n - 1)`` is also an integer. Rounding that product
    removes floating-point error that would otherwise determine which way ties round.
    """
    count = F.count(price).cast("double")
    n_pairs = count * (count - 1)
    variance = F.try_divide(F.rint(F.var_samp(to_ticks(price)) * n_pairs), n_pairs)
    return F.floor(F.sqrt(variance) + 0.5) / TICKS_PER_RM


def classify_movement(price: Column, prev_price: Column) -> Column:
    """Classify a price movement by exact comparison with the previous price."""
    return (
        F.when(prev_price.isNull(), "first_observation")
        .when(price > prev_price, "increase")
        .when(price < prev_price, "decrease")
        .otherwise("unchanged")
    )
