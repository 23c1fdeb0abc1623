"""Order-grain analyses: shipping speed, order values, order sizes and split shipments.

An order's shipping time runs from its earliest order date to its latest ship
date. Lines are first reduced to order grain (orders have a handful of lines,
so the partial aggregation keeps the shuffle small), and the per-mode or
per-band figures are a second, tiny aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions import mean_of, money, percent_of
from orderscope.functions.sqltext import sql_money, sql_ratio

def _days():
    """Signed days from an order's earliest order date to its latest ship date."""
    return F.datediff(F.col("_last_ship"), F.col("_first_order"))


def _order_span():
    return [F.min("order_date").alias("_first_order"), F.max("ship_date").alias("_last_ship")]


def shipping_by_mode(lines: DataFrame) -> DataFrame:
    """Orders, revenue and mean order shipping days per ship mode, through
    (order_id, ship_mode) groups."""
    orders = lines.groupBy("order_id", "ship_mode").agg(*_order_span(), F.sum("sales").alias("_rev"))
    per_mode = orders.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_rev").alias("_rev"),
        F.sum(_days()).alias("_days"),
        F.count(_days()).alias("_timed"),
    )
    return per_mode.select(
        "ship_mode",
        "total_orders",
        money("_rev").alias("total_revenue"),
        mean_of(F.col("_days"), F.col("_timed")).alias("average_shipping_days"),
    ).orderBy(F.desc("total_orders"), F.asc_nulls_first("ship_mode"))


SHIPPING_BY_MODE_SQL = f"""
WITH o AS (SELECT order_id, ship_mode, date_diff('day', min(order_date), max(ship_date)) AS d, sum(sales) AS rev
           FROM order_lines GROUP BY order_id, ship_mode)
SELECT ship_mode, count(*) AS total_orders, {sql_money("sum(rev)")} AS total_revenue,
       {sql_ratio("sum(d)", "count(d)")} AS average_shipping_days
FROM o GROUP BY ship_mode
"""


def speed_band(days, fast_days: int = 2, standard_days: int = 5):
    """Label of a shipping time; negative days are fast and unknown days slow."""
    return (
        F.when(days <= fast_days, F.lit(f"Fast: 0-{fast_days} days"))
        .when(days <= standard_days, F.lit(f"Standard: {fast_days + 1}-{standard_days} days"))
        .otherwise(F.lit(f"Slow: {standard_days + 1}+ days"))
    )


def shipping_speed_groups(lines: DataFrame, fast_days: int = 2, standard_days: int = 5) -> DataFrame:
    """Orders per shipping-speed band and each band's share of all orders."""
    orders = lines.groupBy("order_id").agg(*_order_span())
    bands = orders.groupBy(speed_band(_days(), fast_days, standard_days).alias("shipping_speed_group")).agg(
        F.count(F.lit(1)).alias("total_orders")
    )
    return bands.select(
        "shipping_speed_group",
        "total_orders",
        percent_of(F.col("total_orders"), F.sum("total_orders").over(Window.partitionBy())).alias(
            "order_share_percent"
        ),
    ).orderBy(F.desc("total_orders"), "shipping_speed_group")


SHIPPING_SPEED_GROUPS_SQL = f"""
WITH o AS (SELECT order_id, date_diff('day', min(order_date), max(ship_date)) AS d FROM order_lines GROUP BY order_id),
b AS (SELECT CASE WHEN d <= 2 THEN 'Fast: 0-2 days' WHEN d <= 5 THEN 'Standard: 3-5 days' ELSE 'Slow: 6+ days' END AS g,
             count(*) AS n FROM o GROUP BY 1)
SELECT g AS shipping_speed_group, n AS total_orders, {sql_ratio("n", "sum(n) OVER ()", 100)} AS order_share_percent FROM b
"""

# Order-value bands: each label with the exclusive upper bound of its values,
# in ascending order, then the open-ended top band.
VALUE_BANDS = [(50, "under 50"), (250, "50-250"), (1000, "250-1000"), (5000, "1000-5000")]
TOP_VALUE_BAND = "5000 and over"


def order_value_bands(lines: DataFrame) -> DataFrame:
    """Orders and their revenue per order-value band ('unknown' when an order
    has no priced line)."""
    orders = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum("sales").alias("_v"))
    v = F.col("_v")
    band = F.when(v.isNull(), F.lit("unknown"))
    for upper, label in VALUE_BANDS:
        band = band.when(v < upper, F.lit(label))
    band = band.otherwise(F.lit(TOP_VALUE_BAND))
    return (
        orders.groupBy(band.alias("value_band"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("_v").alias("_rev"))
        .select("value_band", "orders", money("_rev").alias("band_revenue"))
        .orderBy("value_band")
    )


ORDER_VALUE_BANDS_SQL = f"""
WITH o AS (SELECT order_id, sum(sales) AS v FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT CASE WHEN v IS NULL THEN 'unknown' WHEN v < 50 THEN 'under 50' WHEN v < 250 THEN '50-250'
            WHEN v < 1000 THEN '250-1000' WHEN v < 5000 THEN '1000-5000' ELSE '5000 and over' END AS value_band,
       count(*) AS orders, {sql_money("sum(v)")} AS band_revenue
FROM o GROUP BY 1
"""


def order_size_stats(lines: DataFrame) -> DataFrame:
    """How many orders have each number of stored lines."""
    sizes = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines_per_order")
    )
    return sizes.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders")).orderBy("lines_per_order")


ORDER_SIZE_STATS_SQL = """
SELECT lines_per_order, count(*) AS orders
FROM (SELECT order_id, count(*) AS lines_per_order FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id)
GROUP BY 1
"""


def split_shipments(lines: DataFrame) -> DataFrame:
    """Orders shipped on more than one date or by more than one mode.

    An order has few dates and modes, so they are kept as sets, and every line is taken once.
    """
    orders = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.size(F.collect_set("ship_date")).cast("bigint").alias("ship_dates"),
        F.size(F.collect_set("ship_mode")).cast("bigint").alias("ship_modes"),
        F.min("ship_date").alias("first_ship_date"),
        F.max("ship_date").alias("last_ship_date"),
    )
    return orders.where((F.col("ship_dates") > 1) | (F.col("ship_modes") > 1)).orderBy("order_id")


SPLIT_SHIPMENTS_SQL = """
SELECT order_id, count(*) AS lines, count(DISTINCT ship_date) AS ship_dates, count(DISTINCT ship_mode) AS ship_modes,
       min(ship_date) AS first_ship_date, max(ship_date) AS last_ship_date
FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
HAVING count(DISTINCT ship_date) > 1 OR count(DISTINCT ship_mode) > 1
"""


def shipping_delay_by_region(lines: DataFrame, slow_days: int = 5) -> DataFrame:
    """Mean order shipping days, slow and negative orders per (region, ship_mode)."""
    orders = (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "region", "ship_mode")
        .agg(*_order_span())
    )
    return (
        orders.groupBy("region", "ship_mode")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(_days()).alias("_days"),
            F.count(_days()).alias("_timed"),
            F.count_if(_days() > slow_days).alias("slow_orders"),
            F.count_if(_days() < 0).alias("negative_orders"),
        )
        .select(
            "region",
            "ship_mode",
            "orders",
            mean_of(F.col("_days"), F.col("_timed")).alias("average_shipping_days"),
            "slow_orders",
            "negative_orders",
        )
        .orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("ship_mode"))
    )


SHIPPING_DELAY_BY_REGION_SQL = f"""
WITH o AS (SELECT order_id, region, ship_mode, date_diff('day', min(order_date), max(ship_date)) AS d
           FROM order_lines WHERE order_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT region, ship_mode, count(*) AS orders, {sql_ratio("sum(d)", "count(d)")} AS average_shipping_days,
       count(*) FILTER (WHERE d > 5) AS slow_orders, count(*) FILTER (WHERE d < 0) AS negative_orders
FROM o GROUP BY 1, 2
"""
