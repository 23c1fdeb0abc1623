"""Revenue over time: years, quarters, months, growth and running totals.

Lines are first reduced to one row per period with a partial (map-side)
aggregation; the windows that compare periods then run over that small
period table, where a single ordered partition holds at most a few hundred
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions import growth_percent, mean_of, money, month_name, month_start
from orderscope.functions.sqltext import sql_growth, sql_money, sql_ratio
from orderscope.operators.calendar import month_spine

_MONTH = "date_trunc('month', order_date)::DATE"


def annual_sales(lines: DataFrame) -> DataFrame:
    """Revenue, distinct orders and revenue per order for each order year."""
    yearly = lines.groupBy(F.year("order_date").alias("order_year")).agg(
        F.sum("sales").alias("_revenue"), F.count_distinct("order_id").alias("total_orders")
    )
    return yearly.select(
        "order_year",
        money("_revenue").alias("total_revenue"),
        "total_orders",
        mean_of(F.col("_revenue"), F.col("total_orders")).alias("average_order_value"),
    ).orderBy(F.asc_nulls_first("order_year"))


ANNUAL_SALES_SQL = f"""
SELECT CAST(year(order_date) AS INT) AS order_year, {sql_money("sum(sales)")} AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       {sql_ratio("sum(sales)", "count(DISTINCT order_id)")} AS average_order_value
FROM order_lines GROUP BY 1
"""


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Revenue and distinct orders for every month present (no gap filling)."""
    return (
        lines.groupBy(month_start().alias("sales_month"))
        .agg(F.sum("sales").alias("_revenue"), F.count_distinct("order_id").alias("total_orders"))
        .select("sales_month", money("_revenue").alias("total_revenue"), "total_orders")
        .orderBy(F.asc_nulls_first("sales_month"))
    )


MONTHLY_SALES_SQL = f"""
SELECT {_MONTH} AS sales_month, {sql_money("sum(sales)")} AS total_revenue, count(DISTINCT order_id) AS total_orders
FROM order_lines GROUP BY 1
"""


def monthly_seasonality(lines: DataFrame) -> DataFrame:
    """Revenue and orders per calendar month across all years, strongest first."""
    per_month = lines.groupBy(F.month("order_date").alias("month_number")).agg(
        F.sum("sales").alias("_revenue"), F.count_distinct("order_id").alias("total_orders")
    )
    return per_month.select(
        "month_number",
        month_name(F.col("month_number")).alias("month_name"),
        money("_revenue").alias("total_revenue"),
        "total_orders",
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("month_number"))


MONTHLY_SEASONALITY_SQL = f"""
SELECT CAST(month(order_date) AS INT) AS month_number,
       CASE WHEN order_date IS NULL THEN NULL ELSE strftime(make_date(2000, month(order_date)::INT, 1), '%B') END AS month_name,
       {sql_money("sum(sales)")} AS total_revenue, count(DISTINCT order_id) AS total_orders
FROM order_lines GROUP BY 1, 2
"""


def yoy_growth(lines: DataFrame) -> DataFrame:
    """Each year against the previous year present in the data (NULL year first)."""
    yearly = lines.groupBy(F.year("order_date").alias("order_year")).agg(F.sum("sales").alias("_rev"))
    in_order = Window.orderBy(F.asc_nulls_first("order_year"))
    with_prev = yearly.withColumn("_prev", F.lag("_rev").over(in_order))
    return with_prev.select(
        "order_year",
        money("_rev").alias("annual_revenue"),
        money("_prev").alias("previous_year_revenue"),
        growth_percent("_rev", "_prev").alias("year_over_year_growth_percent"),
    ).orderBy(F.asc_nulls_first("order_year"))


YOY_GROWTH_SQL = f"""
WITH y AS (SELECT CAST(year(order_date) AS INT) AS order_year, sum(sales) AS rev FROM order_lines GROUP BY 1),
p AS (SELECT order_year, rev, lag(rev) OVER (ORDER BY order_year NULLS FIRST) AS prev FROM y)
SELECT order_year, {sql_money("rev")} AS annual_revenue, {sql_money("prev")} AS previous_year_revenue,
       {sql_growth("rev", "prev")} AS year_over_year_growth_percent
FROM p
"""


def running_revenue(lines: DataFrame) -> DataFrame:
    """Monthly revenue with a never-resetting running total (NULL month first)."""
    monthly = lines.groupBy(month_start().alias("sales_month")).agg(F.sum("sales").alias("_rev"))
    so_far = Window.orderBy(F.asc_nulls_first("sales_month")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "sales_month",
        money("_rev").alias("monthly_revenue"),
        money(F.sum("_rev").over(so_far)).alias("cumulative_revenue"),
    ).orderBy(F.asc_nulls_first("sales_month"))


RUNNING_REVENUE_SQL = f"""
WITH m AS (SELECT {_MONTH} AS sales_month, sum(sales) AS rev FROM order_lines GROUP BY 1)
SELECT sales_month, {sql_money("rev")} AS monthly_revenue,
       {sql_money("sum(rev) OVER (ORDER BY sales_month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")}
         AS cumulative_revenue
FROM m
"""


def quarterly_sales(lines: DataFrame) -> DataFrame:
    """Revenue, orders and revenue per order for each (year, quarter) present."""
    q = lines.groupBy(
        F.year("order_date").alias("order_year"), F.quarter("order_date").alias("order_quarter")
    ).agg(F.sum("sales").alias("_revenue"), F.count_distinct("order_id").alias("total_orders"))
    return q.select(
        "order_year",
        "order_quarter",
        money("_revenue").alias("total_revenue"),
        "total_orders",
        mean_of(F.col("_revenue"), F.col("total_orders")).alias("average_order_value"),
    ).orderBy(F.asc_nulls_first("order_year"), F.asc_nulls_first("order_quarter"))


QUARTERLY_SALES_SQL = f"""
SELECT CAST(year(order_date) AS INT) AS order_year, CAST(quarter(order_date) AS INT) AS order_quarter,
       {sql_money("sum(sales)")} AS total_revenue, count(DISTINCT order_id) AS total_orders,
       {sql_ratio("sum(sales)", "count(DISTINCT order_id)")} AS average_order_value
FROM order_lines GROUP BY 1, 2
"""


def _dated_months(lines: DataFrame) -> DataFrame:
    """Revenue of each month that has dated lines, plus a presence flag."""
    return (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(month_start().alias("sales_month"))
        .agg(F.sum("sales").alias("_rev"))
        .withColumn("_present", F.lit(True))
    )


def _calendar(monthly: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last present month, with
    absent months at revenue 0. Its size is the number of months spanned."""
    bounds = monthly.agg(F.min("sales_month").alias("_first"), F.max("sales_month").alias("_last"))
    spine = month_spine(bounds, "_first", "_last")
    return spine.join(monthly, "sales_month", "left").select(
        "sales_month",
        F.when(F.col("_present").isNull(), F.lit(0).cast("decimal(28,4)"))
        .otherwise(F.col("_rev"))
        .alias("_rev"),
        F.coalesce(F.col("_present"), F.lit(False)).alias("_present"),
    )


def month_over_month_growth(lines: DataFrame) -> DataFrame:
    """Each month present against the calendar month before it (0 if that month
    had no lines inside the span; NULL for the first month)."""
    cal = _calendar(_dated_months(lines))
    in_order = Window.orderBy("sales_month")
    with_prev = cal.withColumn("_prev", F.lag("_rev").over(in_order))
    return (
        with_prev.where("_present")
        .select(
            "sales_month",
            money("_rev").alias("monthly_revenue"),
            money("_prev").alias("previous_month_revenue"),
            growth_percent("_rev", "_prev").alias("growth_percent"),
        )
        .orderBy("sales_month")
    )


_CALENDAR_SQL = f"""
m AS (SELECT {_MONTH} AS sales_month, sum(sales) AS rev FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1),
s AS (SELECT unnest(generate_series(min(sales_month), max(sales_month), INTERVAL 1 MONTH))::DATE AS sales_month FROM m),
c AS (SELECT s.sales_month, CASE WHEN m.sales_month IS NULL THEN 0 ELSE m.rev END AS rev,
             m.sales_month IS NOT NULL AS present
      FROM s LEFT JOIN m USING (sales_month))
"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH {_CALENDAR_SQL},
p AS (SELECT *, lag(rev) OVER (ORDER BY sales_month) AS prev FROM c)
SELECT sales_month, {sql_money("rev")} AS monthly_revenue, {sql_money("prev")} AS previous_month_revenue,
       {sql_growth("rev", "prev")} AS growth_percent
FROM p WHERE present
"""


def moving_average_revenue(lines: DataFrame, months: int = 3) -> DataFrame:
    """Mean of this and the previous ``months - 1`` calendar months' revenue,
    absent months counting as 0; NULL until ``months`` months are available."""
    cal = _calendar(_dated_months(lines))
    frame = Window.orderBy("sales_month").rowsBetween(-(months - 1), Window.currentRow)
    numbered = cal.select(
        "sales_month",
        "_rev",
        F.sum("_rev").over(frame).alias("_sum"),
        F.count("_rev").over(frame).alias("_n"),
        F.row_number().over(Window.orderBy("sales_month")).alias("_i"),
    )
    return numbered.select(
        "sales_month",
        money("_rev").alias("monthly_revenue"),
        F.when(F.col("_i") >= months, mean_of(F.col("_sum"), F.col("_n"))).alias("moving_average_revenue"),
    ).orderBy("sales_month")


MOVING_AVERAGE_REVENUE_SQL = f"""
WITH {_CALENDAR_SQL},
w AS (SELECT sales_month, rev,
             sum(rev) OVER (ORDER BY sales_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s,
             count(rev) OVER (ORDER BY sales_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n,
             row_number() OVER (ORDER BY sales_month) AS i FROM c)
SELECT sales_month, {sql_money("rev")} AS monthly_revenue,
       CASE WHEN i >= 3 THEN {sql_ratio("s", "n")} END AS moving_average_revenue
FROM w
"""


def year_to_date_revenue(lines: DataFrame) -> DataFrame:
    """Monthly revenue with a running total that restarts every January."""
    monthly = _dated_months(lines)
    ytd = Window.partitionBy(F.year("sales_month")).orderBy("sales_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "sales_month",
        money("_rev").alias("monthly_revenue"),
        money(F.sum("_rev").over(ytd)).alias("year_to_date_revenue"),
    ).orderBy("sales_month")


YEAR_TO_DATE_REVENUE_SQL = f"""
WITH m AS (SELECT {_MONTH} AS sales_month, sum(sales) AS rev FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1)
SELECT sales_month, {sql_money("rev")} AS monthly_revenue,
       {sql_money("sum(rev) OVER (PARTITION BY year(sales_month) ORDER BY sales_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")}
         AS year_to_date_revenue
FROM m
"""
