"""Headline business figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions import mean_of, money
from orderscope.functions.sqltext import sql_money, sql_ratio


def executive_kpis(lines: DataFrame) -> DataFrame:
    """Total revenue, orders, customers, average order value and revenue per customer.

    The average order value is the mean of per-order totals over order groups
    with at least one priced line (the NULL order id being one group). That
    mean equals total revenue over the number of such groups.

    The lines are first summed to one row per order and customer, so the three
    distinct counts, for each of which Spark copies its input, work on a
    fraction of the rows.
    """
    totals = lines.groupBy("order_id", "customer_id").agg(F.sum("sales").alias("sales"))
    priced = F.col("sales").isNotNull()
    kpis = totals.agg(
        F.sum("sales").alias("_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct(F.when(priced, F.col("order_id"))).alias("_priced_orders"),
        F.max(F.when(priced & F.col("order_id").isNull(), 1).otherwise(0)).alias("_priced_null_order"),
    )
    return kpis.select(
        money("_revenue").alias("total_revenue"),
        "total_orders",
        "unique_customers",
        mean_of(
            F.col("_revenue"), F.col("_priced_orders") + F.coalesce(F.col("_priced_null_order"), F.lit(0))
        ).alias("average_order_value"),
        mean_of(F.col("_revenue"), F.col("unique_customers")).alias("average_revenue_per_customer"),
    )


EXECUTIVE_KPIS_SQL = f"""
WITH o AS (SELECT order_id, sum(sales) AS rev FROM order_lines GROUP BY order_id),
t AS (SELECT sum(rev) AS rev, count(order_id) AS orders, sum(rev) FILTER (WHERE rev IS NOT NULL) AS priced,
             count(rev) AS priced_groups FROM o),
c AS (SELECT count(DISTINCT customer_id) AS customers FROM order_lines)
SELECT {sql_money("t.rev")} AS total_revenue, t.orders AS total_orders, c.customers AS unique_customers,
       {sql_ratio("t.priced", "t.priced_groups")} AS average_order_value,
       {sql_ratio("t.rev", "c.customers")} AS average_revenue_per_customer
FROM t, c
"""


def purchase_frequency(lines: DataFrame) -> DataFrame:
    """Mean number of distinct orders per customer_id group (NULL ids are one group)."""
    per_customer = lines.groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders"))
    return per_customer.agg(
        mean_of(F.sum("orders"), F.count(F.lit(1))).alias("average_orders_per_customer")
    )


PURCHASE_FREQUENCY_SQL = f"""
SELECT {sql_ratio("sum(n)", "count(*)")} AS average_orders_per_customer
FROM (SELECT customer_id, count(DISTINCT order_id) AS n FROM order_lines GROUP BY customer_id)
"""
