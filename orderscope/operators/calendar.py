"""Calendar helpers: a gap-free spine of months between two dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_spine(bounds: DataFrame, first: str, last: str, name: str = "sales_month") -> DataFrame:
    """Every first-of-month from ``first`` to ``last`` (both month starts) of a
    one-row frame, one row each. Its size is the number of months in the span."""
    return bounds.select(
        F.explode(F.sequence(F.col(first), F.col(last), F.expr("interval 1 month"))).alias(name)
    )
