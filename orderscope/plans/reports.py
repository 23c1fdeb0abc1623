"""Batch reports that write their analyses as tables.

Each analysis is written to its own folder under the report folder, replacing
an earlier run, and summarised from the written copy read back, so the
summary describes what a dashboard or reader will actually find.

The analyses share scans. Most of them only sum sales and count distinct orders
or customers, so they give the same result on lines already summed per order
(:func:`order_totals`) or per order and product (:func:`product_totals`), which
are made once and hold only the columns in question. However many tables a
report has, the order lines themselves are read a fixed number of times, and
lines of one order are brought together once, not for every count of orders.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.plans import customers, kpis, markets, products, quality, shipping, trends
from orderscope.session import scratch_path
from orderscope.sources.sinks import read_table, replace_table

LINES, ORDERS, PRODUCTS, AUDITS = "lines", "orders", "products", "audits"

# The seven dashboard panels: table name, what it is made from, analysis and the
# rounded revenue column summed for the report.
DASHBOARD_PANELS: list[tuple[str, str, Callable[[DataFrame], DataFrame], str]] = [
    ("executive_kpis", ORDERS, kpis.executive_kpis, "total_revenue"),
    ("sales_by_region", ORDERS, markets.sales_by_region, "total_revenue"),
    ("category_share", PRODUCTS, products.category_share, "category_revenue"),
    ("sales_by_segment", ORDERS, markets.sales_by_segment, "total_revenue"),
    ("monthly_sales", ORDERS, trends.monthly_sales, "total_revenue"),
    ("top_customers", ORDERS, lambda lines: customers.top_customers(lines, 10), "total_revenue"),
    ("top_products", PRODUCTS, lambda lines: products.top_products(lines, 10), "total_revenue"),
]

# The twenty-seven analyses of the standard report, in report order.
REPORT_ANALYSES: list[tuple[str, str, Callable[[DataFrame], DataFrame]]] = [
    ("dataset_overview", AUDITS, quality.dataset_overview),
    ("missing_values", AUDITS, quality.missing_values),
    ("exact_duplicates", LINES, quality.exact_duplicates),
    ("shipping_time_stats", AUDITS, quality.shipping_time_stats),
    ("invalid_ship_dates", LINES, quality.invalid_ship_dates),
    ("sales_distribution", AUDITS, quality.sales_distribution),
    ("executive_kpis", ORDERS, kpis.executive_kpis),
    ("purchase_frequency", ORDERS, kpis.purchase_frequency),
    ("annual_sales", ORDERS, trends.annual_sales),
    ("monthly_sales", ORDERS, trends.monthly_sales),
    ("monthly_seasonality", ORDERS, trends.monthly_seasonality),
    ("yoy_growth", ORDERS, trends.yoy_growth),
    ("running_revenue", ORDERS, trends.running_revenue),
    ("sales_by_region", ORDERS, markets.sales_by_region),
    ("state_rank_in_region", ORDERS, markets.state_rank_in_region),
    ("sales_by_segment", ORDERS, markets.sales_by_segment),
    ("sales_by_subcategory", PRODUCTS, products.sales_by_subcategory),
    ("category_share", PRODUCTS, products.category_share),
    ("top_products", PRODUCTS, products.top_products),
    ("top_products_per_category", PRODUCTS, products.top_products_per_category),
    ("low_performing_products", PRODUCTS, products.low_performing_products),
    ("top_customers", ORDERS, customers.top_customers),
    ("customer_value_segments", ORDERS, customers.customer_value_segments),
    ("revenue_concentration", ORDERS, customers.revenue_concentration),
    ("customer_history", ORDERS, customers.customer_history),
    ("shipping_by_mode", ORDERS, shipping.shipping_by_mode),
    ("shipping_speed_groups", ORDERS, shipping.shipping_speed_groups),
]



def order_totals(lines: DataFrame) -> DataFrame:
    """Lines of an order that agree in customer, place, date and ship mode, as one line with
    their summed sales and last ship date."""
    keys = ["order_id", "order_date", "customer_id", "customer_name", "segment", "state", "region", "ship_mode"]
    return lines.groupBy(*keys).agg(F.sum("sales").alias("sales"), F.max("ship_date").alias("ship_date"))


def product_totals(lines: DataFrame) -> DataFrame:
    """Lines of a product in an order as one line with their summed sales."""
    keys = ["order_id", "product_id", "product_name", "category", "sub_category"]
    return lines.groupBy(*keys).agg(F.sum("sales").alias("sales"))


BY_ORDER = {ORDERS: order_totals, PRODUCTS: product_totals}
# One task reads a whole bucket.
LINES_PER_BUCKET = 1_000_000

# Tables written at the same time: independent Spark jobs share the
# executors, so small analyses do not leave most of them idle.
PARALLEL_WRITES = 4


@contextmanager
def totals_by_order(lines: DataFrame, kind: str, buckets: int) -> Iterator[DataFrame]:
    """The totals of ``kind`` as a table bucketed by order.

    Each order is in one bucket, so Spark counts the orders of any group without shuffling
    them. The catalog lists the table until the block ends; its files stay in the scratch folder.
    """
    spark = lines.sparkSession
    table = f"report_{kind}_{uuid.uuid4().hex}"
    totals = BY_ORDER[kind](lines.repartition(buckets, "order_id"))
    totals.write.bucketBy(buckets, "order_id").option("path", scratch_path(spark, f"report-{kind}")).saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def _write_all(lines: DataFrame, folder: str, analyses) -> None:
    spark = lines.sparkSession
    kinds = {item[1] for item in analyses}
    made_from = {LINES: lines}
    if AUDITS in kinds:
        path = scratch_path(spark, "report-audits")
        replace_table(quality.one_row_audits(lines), path)
        made_from[AUDITS] = read_table(spark, path)
    buckets = max(spark.sparkContext.defaultParallelism, lines.count() // LINES_PER_BUCKET + 1)

    def write(item):
        name, kind, analysis = item[:3]
        # The audits are finished; each only takes its own columns.
        result = made_from[kind].select(analysis(lines).columns) if kind == AUDITS else analysis(made_from[kind])
        replace_table(result, os.path.join(folder, name))

    with ExitStack() as kept, ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        for kind in sorted(kinds & BY_ORDER.keys()):
            made_from[kind] = kept.enter_context(totals_by_order(lines, kind, buckets))
        list(pool.map(write, analyses))


def dashboard_tables(lines: DataFrame, folder: str) -> DataFrame:
    """Write the seven panel tables under ``folder`` and report each panel's
    row count and the sum of its rounded revenue column, read back."""
    spark = lines.sparkSession
    _write_all(lines, folder, DASHBOARD_PANELS)
    summaries = []
    for panel, *_, revenue_column in DASHBOARD_PANELS:
        written = read_table(spark, os.path.join(folder, panel))
        summaries.append(
            written.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.sum(revenue_column).cast("decimal(38,2)").alias("revenue"),
            ).select(F.lit(panel).alias("panel"), "row_count", "revenue")
        )
    return reduce(DataFrame.unionByName, summaries)


def analysis_report(lines: DataFrame, folder: str) -> DataFrame:
    """Write each of the twenty-seven standard analyses as a table under
    ``folder`` and report the rows written per analysis."""
    spark = lines.sparkSession
    _write_all(lines, folder, REPORT_ANALYSES)
    counts = []
    for name, *_ in REPORT_ANALYSES:
        counts.append(
            read_table(spark, os.path.join(folder, name))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("analysis"), "row_count")
        )
    return reduce(DataFrame.unionByName, counts)
