"""Headline figures for every combination of the dashboard's filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.functions import mean_of, money
from orderscope.functions.sqltext import sql_money, sql_ratio
from orderscope.session import scratch_path
from orderscope.sources.sinks import read_table, replace_table

FILTERS = ["order_year", "order_month", "region", "segment", "category"]


#: Order lines per task when orders and customers are counted; each lies in 32 slices.
LINES_PER_TASK = 200_000


def dashboard_cube(lines: DataFrame) -> DataFrame:
    """Revenue, orders, customers and averages for each choice of fixed filters and their values.

    ``fixed_filters`` lists the filters that are fixed; the others are open and NULL. Orders
    and customers are counted anew in every slice, since one order can lie in several.

    Lines that agree in all filters form a cell, and every cell lies in 32 numbered slices.
    Orders are brought together with the cells they lie in, and each looks up its slices
    there, so only narrow rows are shuffled, once per order and cell and not per slice.
    """
    spark = lines.sparkSession
    dated = lines.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})
    tasks = max(1, lines.count() // LINES_PER_TASK)

    path = scratch_path(spark, "cells")
    replace_table(dated.groupBy(*FILTERS).agg(F.sum("sales").alias("sales")).withColumn("cell", F.monotonically_increasing_id()), path)
    cells = read_table(spark, path)
    choices = 1 << len(FILTERS)
    repeated = cells.withColumn("open", F.explode(F.sequence(F.lit(0), F.lit(choices - 1))))
    repeated = repeated.withColumns({name: F.when(~_is_open(n), F.col(name)) for n, name in enumerate(FILTERS)})
    slices = repeated.groupBy("open", *FILTERS).agg(
        (F.min("cell") * choices + F.col("open")).alias("slice"), F.sum("sales").alias("revenue"), F.collect_list("cell").alias("cells")
    )
    slices_of = slices.select("slice", F.explode("cells").alias("cell")).groupBy("cell").agg(F.collect_list("slice").alias("slices"))
    path = scratch_path(spark, "slices")
    replace_table(slices_of, path)
    slices_of = read_table(spark, path)
    same_cell = reduce(Column.__and__, [dated[name].eqNullSafe(cells[name]) for name in FILTERS])
    placed = dated.join(cells.drop("sales"), same_cell).select("cell", "order_id", "customer_id", "sales")

    def counted(rows: DataFrame, key: str, name: str) -> DataFrame:
        held = rows.select(key, "cell").distinct().repartition(tasks, key).join(slices_of, "cell")
        once = held.groupBy(key).agg(F.array_distinct(F.flatten(F.collect_list("slices"))).alias("slices"))
        return once.select(F.explode("slices").alias("slice")).groupBy("slice").agg(F.count("*").alias(name))

    figures = (
        slices.join(counted(placed.where("order_id IS NOT NULL"), "order_id", "total_orders"), "slice", "left")
        .join(counted(placed.where("customer_id IS NOT NULL"), "customer_id", "unique_customers"), "slice", "left")
        .join(counted(placed.where("sales IS NOT NULL"), "order_id", "priced_orders"), "slice", "left")
        .fillna(0, ["total_orders", "unique_customers", "priced_orders"])
    )
    fixed = [F.when(~_is_open(n), name) for n, name in enumerate(FILTERS)]
    return figures.select(
        F.concat_ws(",", *fixed).alias("fixed_filters"),
        *FILTERS,
        money("revenue").alias("total_revenue"),
        "total_orders",
        "unique_customers",
        mean_of("revenue", "priced_orders").alias("average_order_value"),
        mean_of("revenue", "unique_customers").alias("average_revenue_per_customer"),
    )


def _is_open(n: int) -> Column:
    """Whether the filter at place ``n`` is open: its bit in the column ``open``."""
    return F.col("open").bitwiseAND(1 << n) != 0


DASHBOARD_CUBE_SQL = f"""
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in FILTERS)}) AS fixed_filters, {", ".join(FILTERS)},
       {sql_money("sum(sales)")} AS total_revenue, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       {sql_ratio("sum(sales)", "count(DISTINCT CASE WHEN sales IS NOT NULL THEN coalesce('id ' || order_id, '') END)")} AS average_order_value,
       {sql_ratio("sum(sales)", "count(DISTINCT customer_id)")} AS average_revenue_per_customer
FROM (SELECT *, year(order_date) AS order_year, month(order_date) AS order_month FROM order_lines)
GROUP BY CUBE ({", ".join(FILTERS)}) HAVING count(*) > 0
"""
