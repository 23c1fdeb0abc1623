"""Exact order statistics without a global sort.

The k-th smallest value of a column is found by repeated histograms: each pass
counts the values of the current range in at most ``buckets`` equal-width
buckets (a grouped count, so only ``buckets`` rows reach the driver), keeps
the bucket that holds the k-th value and narrows the range to it. Decimals
are handled in their smallest unit, so the range shrinks to one value after
about log_buckets(range) passes, each one a filtered scan whose range filter
reaches the Parquet reader. Heavy ties collapse the range at once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNITS = "_units"


def kth_smallest_units(
    df: DataFrame, column: str, k: int, scale: int, buckets: int = 4096
) -> int | None:
    """The k-th smallest (1-based) non-NULL value of ``column`` in units of
    10**-scale, as an integer; None when there are fewer than k values."""
    units = _in_units(df.where(F.col(column).isNotNull()), column, scale)
    bounds = units.agg(F.min(_UNITS).alias("lo"), F.max(_UNITS).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if bounds is None or bounds["n"] < k or k < 1:
        return None
    lo, hi, remaining = int(bounds["lo"]), int(bounds["hi"]), k
    while lo < hi:
        width = -(-(hi - lo + 1) // buckets)
        # `div` on whole decimals is exact integer division.
        bucket = F.call_function(
            "div", F.col(_UNITS) - F.lit(lo).cast("decimal(38,0)"), F.lit(width).cast("decimal(38,0)")
        )
        current = _in_units(in_range(df, column, lo, hi, scale), column, scale)
        counts = current.groupBy(bucket.alias("b")).count().collect()
        seen = 0
        for row in sorted(counts, key=lambda r: r["b"]):
            if seen + row["count"] >= remaining:
                remaining -= seen
                lo, hi = lo + row["b"] * width, min(hi, lo + row["b"] * width + width - 1)
                break
            seen += row["count"]
        if width == 1:
            break
    return lo


def in_range(df: DataFrame, column: str, lo: int, hi: int, scale: int) -> DataFrame:
    """Rows whose ``column`` lies from ``lo`` to ``hi`` units of 10**-scale.

    The filter is on the column itself, so the Parquet reader can skip row groups by it.
    """
    return df.where(F.col(column).between(Decimal(lo).scaleb(-scale), Decimal(hi).scaleb(-scale)))


def _in_units(df: DataFrame, column: str, scale: int) -> DataFrame:
    return df.select((F.col(column) * F.lit(10**scale)).cast("decimal(38,0)").alias(_UNITS))


def kth_smallest(df: DataFrame, column: str, k: int, scale: int = 4) -> Decimal | None:
    """The k-th smallest non-NULL value of a decimal column with ``scale`` places."""
    units = kth_smallest_units(df, column, k, scale)
    if units is None:
        return None
    return Decimal(units).scaleb(-scale)
