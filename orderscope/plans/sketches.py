"""Exact and approximate order statistics and distinct counts.

The approximate answers use Spark's mergeable sketches (HyperLogLog for
distinct counts, the Greenwald-Khanna summary behind ``percentile_approx``
for quantiles), so every task summarises its own rows and only small sketches
cross the shuffle, whatever the skew. The exact median uses the histogram
selection operator instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions import month_start, shipping_days
from orderscope.operators.joins import attach_scalars
from orderscope.operators.selection import kth_smallest
from orderscope.sources.schema import SALES_TYPE

# Base-2 logarithm of the distinct-count sketch's size. Its relative standard
# error is below 1%, far inside a 5% error bound.
DISTINCT_LOG_SIZE = 14
# Rank error of the quantile sketch is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def exact_median_line_sales(lines: DataFrame) -> DataFrame:
    """Count of priced lines and the lower median of their sales, as stored.

    The value at position ceil(n/2) is found by histogram passes over the
    sales column; only bucket counts reach the driver.
    """
    priced = lines.select("sales").where(F.col("sales").isNotNull())
    n = priced.count()
    median = kth_smallest(priced, "sales", (n + 1) // 2, scale=4) if n else None
    counted = priced.agg(F.count(F.lit(1)).alias("line_count"))
    return counted.select("line_count", F.lit(median).cast(SALES_TYPE).alias("median_line_sales"))


EXACT_MEDIAN_LINE_SALES_SQL = """
SELECT count(sales) AS line_count, quantile_disc(sales, 0.5) AS median_line_sales FROM order_lines
"""


def approx_distinct_customers_by_month(lines: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Estimated distinct customers and orders per month of dated lines."""
    return (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(month_start().alias("sales_month"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_size)).alias("approx_customers"),
            F.hll_sketch_estimate(F.hll_sketch_agg("order_id", log_size)).alias("approx_orders"),
        )
        .orderBy("sales_month")
    )


def approx_sales_quantiles_by_category(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles, p90 and p99 of line sales per category, each a value of the data."""
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    grouped = lines.groupBy("category").agg(
        F.count("sales").alias("lines"),
        F.percentile_approx("sales", qs, accuracy).alias("_q"),
    )
    names = ["p25", "p50", "p75", "p90", "p99"]
    return grouped.select(
        "category", "lines", *[F.col("_q")[i].cast(SALES_TYPE).alias(n) for i, n in enumerate(names)]
    ).orderBy(F.asc_nulls_first("category"))


def approx_shipping_days_percentiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, p90 and p99 of line shipping days per ship mode."""
    days = shipping_days()
    grouped = (
        lines.where(days.isNotNull())
        .groupBy("ship_mode")
        .agg(F.count(F.lit(1)).alias("lines"), F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy).alias("_q"))
    )
    return grouped.select(
        "ship_mode",
        "lines",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    ).orderBy(F.asc_nulls_first("ship_mode"))


def approx_top_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines, with line counts.

    Counting lines per product is a combinable aggregation: each task sends
    one partial count per product it saw, so a product holding a third of all
    lines costs no more than any other. The counts are exact, which meets any
    approximation bound; the cut uses the total line count as a one-row side.
    """
    total = lines.agg(F.count(F.lit(1)).alias("_n"))
    counts = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("approx_lines"))
    )
    return (
        attach_scalars(counts, total)
        .where(F.col("approx_lines") >= F.lit(min_share) * F.col("_n"))
        .select("product_id", "approx_lines")
        .orderBy(F.desc("approx_lines"), "product_id")
    )
