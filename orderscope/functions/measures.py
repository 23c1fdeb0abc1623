"""Shared column expressions: money, counts, day spans and exact rounded ratios.

Every money figure is kept in exact decimals from the scan to the final
projection and rounded once, last, half away from zero. Ratios (averages,
shares, growth) are computed with exact integer arithmetic on the decimal
units so that the rounded cent never depends on a floating-point or
truncated-decimal intermediate, however many rows feed the sum.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
WHOLE = "decimal(38,0)"

# Operands are scaled by this factor before exact integer division: sales
# carry four decimal places and a product of money and a two-place
# percentage carries six.
_UNIT = 1_000_000


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Round an exact decimal to cents, half away from zero, as decimal(38,2)."""
    return F.round(col_or_name(c), 2).cast(MONEY)


def shipping_days(ship: str = "ship_date", order: str = "order_date") -> Column:
    """Signed whole days from ordering to shipping; NULL if either date is NULL."""
    return F.datediff(F.col(ship), F.col(order))


def month_start(c: str = "order_date") -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(F.col(c), "month")


def month_name(month_number: Column) -> Column:
    """Full English month name of a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), month_number, F.lit(1)), "MMMM")


def _as_units(c: Column) -> Column:
    """An exact decimal or integer value in 1/1,000,000 units, as a whole decimal."""
    return (c.cast("decimal(38,6)") * F.lit(_UNIT)).cast(WHOLE)


def round_ratio(numerator: Column | str, denominator: Column | str, multiplier: int = 1) -> Column:
    """numerator * multiplier / denominator rounded to 2 places, half away from zero.

    Exact for any decimal with at most six places and for integer counts:
    both sides are turned into whole numbers and the rounded quotient in
    hundredths is ``(2|N| + |D|) div (2|D|)`` with its sign restored. NULL when
    either side is NULL or the denominator is 0.
    """
    num = _as_units(col_or_name(numerator))
    den = _as_units(col_or_name(denominator))
    n_abs = (F.abs(num) * F.lit(multiplier * 100)).cast(WHOLE)
    d_abs = F.abs(den)
    # `div` on whole decimals is exact integer division; both sides are
    # non-negative, so it is the floor of the quotient.
    quotient = F.when(
        d_abs != 0,
        F.call_function("div", (n_abs * 2 + d_abs).cast(WHOLE), (d_abs * 2).cast(WHOLE)),
    )
    signed = F.when(F.signum(num) * F.signum(den) < 0, -quotient).otherwise(quotient)
    return (signed.cast(WHOLE) * F.lit(Decimal("0.01"))).cast(MONEY)


def mean_of(total: Column | str, count: Column | str) -> Column:
    """Exact mean total / count rounded to cents; NULL when count is 0."""
    return round_ratio(total, count, 1)


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """part / whole * 100 rounded to 2 places; NULL when whole is 0 or NULL."""
    return round_ratio(part, whole, 100)


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous * 100 rounded to 2 places; NULL if previous is NULL or 0."""
    cur = col_or_name(current)
    prev = col_or_name(previous)
    return round_ratio(cur - prev, prev, 100)
