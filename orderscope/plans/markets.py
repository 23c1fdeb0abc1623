"""Geography and segment analyses: regions, states, segments and targets.

Region and segment values are compared exactly as stored ('West' and 'WEST'
are two regions). Grouping is done once at the finest grain a question needs;
rankings and shares are windows over that aggregated table, partitioned by
region, never over the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions import growth_percent, mean_of, money, month_start, percent_of, round_ratio
from orderscope.functions.sqltext import sql_growth, sql_money, sql_ratio

_MONTH = "date_trunc('month', order_date)::DATE"


def sales_by_region(lines: DataFrame) -> DataFrame:
    """Revenue, distinct orders, distinct customers and revenue per order by region."""
    per_region = lines.groupBy("region").agg(
        F.sum("sales").alias("_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return per_region.select(
        "region",
        money("_revenue").alias("total_revenue"),
        "total_orders",
        "unique_customers",
        mean_of(F.col("_revenue"), F.col("total_orders")).alias("average_order_value"),
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("region"))


SALES_BY_REGION_SQL = f"""
SELECT region, {sql_money("sum(sales)")} AS total_revenue, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       {sql_ratio("sum(sales)", "count(DISTINCT order_id)")} AS average_order_value
FROM order_lines GROUP BY region
"""


def _ranked_within(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """SQL RANK of ``value`` (descending, NULL last) within ``group``: ties share
    a rank and leave a gap."""
    w = Window.partitionBy(group).orderBy(F.desc_nulls_last(value))
    return df.withColumn(name, F.rank().over(w))


def state_rank_in_region(lines: DataFrame) -> DataFrame:
    """Every (region, state) ranked by unrounded revenue within its region."""
    states = lines.groupBy("region", "state").agg(F.sum("sales").alias("_rev"))
    ranked = _ranked_within(states, "region", "_rev", "revenue_rank_within_region")
    return ranked.select(
        "region", "state", money("_rev").alias("state_revenue"), "revenue_rank_within_region"
    ).orderBy(F.asc_nulls_first("region"), "revenue_rank_within_region", F.asc_nulls_first("state"))


STATE_RANK_IN_REGION_SQL = f"""
WITH s AS (SELECT region, state, sum(sales) AS rev FROM order_lines GROUP BY region, state)
SELECT region, state, {sql_money("rev")} AS state_revenue,
       CAST(rank() OVER (PARTITION BY region ORDER BY rev DESC NULLS LAST) AS INT) AS revenue_rank_within_region
FROM s
"""


def sales_by_segment(lines: DataFrame) -> DataFrame:
    """Revenue, orders and mean order total per segment, through (segment, order) totals."""
    pairs = lines.groupBy("segment", "order_id").agg(F.sum("sales").alias("_total"))
    per_segment = pairs.groupBy("segment").agg(
        F.sum("_total").alias("_revenue"),
        F.count("order_id").alias("total_orders"),
        F.count("_total").alias("_priced"),
    )
    return per_segment.select(
        "segment",
        money("_revenue").alias("total_revenue"),
        "total_orders",
        mean_of(F.col("_revenue"), F.col("_priced")).alias("average_order_value"),
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("segment"))


SALES_BY_SEGMENT_SQL = f"""
WITH p AS (SELECT segment, order_id, sum(sales) AS total FROM order_lines GROUP BY segment, order_id)
SELECT segment, {sql_money("sum(total)")} AS total_revenue, count(order_id) AS total_orders,
       {sql_ratio("sum(total)", "count(total)")} AS average_order_value
FROM p GROUP BY segment
"""


def _rollup(lines: DataFrame, outer: str, inner: str, inner_level: str, outer_level: str) -> DataFrame:
    figures = [F.sum("sales").alias("_revenue"), F.count_distinct("order_id").alias("total_orders")]
    grouped = lines.rollup(outer, inner).agg(*figures, F.grouping_id().alias("_gid")).where(F.col("_gid") < 3)
    # The grand total comes from a global aggregate, which has its row on an empty table too.
    none = [F.lit(None).cast(lines.schema[name].dataType).alias(name) for name in (outer, inner)]
    total = lines.agg(*figures).select(*none, "_revenue", "total_orders", F.lit(3).alias("_gid"))
    grouped = grouped.unionByName(total)
    level = (
        F.when(F.col("_gid") == 0, F.lit(inner_level))
        .when(F.col("_gid") == 1, F.lit(outer_level))
        .otherwise(F.lit("total"))
    )
    return grouped.select(
        level.alias("level"),
        outer,
        inner,
        money("_revenue").alias("total_revenue"),
        "total_orders",
    ).orderBy(
        F.asc_nulls_last(outer), F.col("_gid").desc(), F.asc_nulls_first(inner)
    )


def region_state_rollup(lines: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (region, state), per region and overall;
    ``level`` tells a subtotal from a NULL key."""
    return _rollup(lines, "region", "state", "state", "region")


def _rollup_sql(outer: str, inner: str, inner_level: str, outer_level: str) -> str:
    return f"""
SELECT CASE grouping({outer}, {inner}) WHEN 0 THEN '{inner_level}' WHEN 1 THEN '{outer_level}' ELSE 'total' END AS level,
       {outer}, {inner}, {sql_money("sum(sales)")} AS total_revenue, count(DISTINCT order_id) AS total_orders
FROM order_lines GROUP BY ROLLUP ({outer}, {inner})
"""


REGION_STATE_ROLLUP_SQL = _rollup_sql("region", "state", "state", "region")


def state_share_of_region(lines: DataFrame) -> DataFrame:
    """Each state's revenue, its region's revenue and the state's share of it."""
    states = lines.groupBy("region", "state").agg(F.sum("sales").alias("_rev"))
    with_region = states.withColumn("_region_rev", F.sum("_rev").over(Window.partitionBy("region")))
    return with_region.select(
        "region",
        "state",
        money("_rev").alias("state_revenue"),
        money("_region_rev").alias("region_revenue"),
        percent_of("_rev", "_region_rev").alias("share_percent"),
    ).orderBy(F.asc_nulls_first("region"), F.desc_nulls_last("share_percent"), F.asc_nulls_first("state"))


STATE_SHARE_OF_REGION_SQL = f"""
WITH s AS (SELECT region, state, sum(sales) AS rev FROM order_lines GROUP BY region, state),
r AS (SELECT *, sum(rev) OVER (PARTITION BY region) AS region_rev FROM s)
SELECT region, state, {sql_money("rev")} AS state_revenue, {sql_money("region_rev")} AS region_revenue,
       {sql_ratio("rev", "region_rev", 100)} AS share_percent
FROM r
"""


def category_rank_by_region(lines: DataFrame) -> DataFrame:
    """Product categories ranked by unrounded revenue inside each region."""
    cats = lines.groupBy("region", "category").agg(F.sum("sales").alias("_rev"))
    ranked = _ranked_within(cats, "region", "_rev", "category_rank")
    return ranked.select(
        "region", "category", money("_rev").alias("category_revenue"), "category_rank"
    ).orderBy(F.asc_nulls_first("region"), "category_rank", F.asc_nulls_first("category"))


CATEGORY_RANK_BY_REGION_SQL = f"""
WITH s AS (SELECT region, category, sum(sales) AS rev FROM order_lines GROUP BY region, category)
SELECT region, category, {sql_money("rev")} AS category_revenue,
       CAST(rank() OVER (PARTITION BY region ORDER BY rev DESC NULLS LAST) AS INT) AS category_rank
FROM s
"""


def region_month_revenue(lines: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (region, month) present."""
    return (
        lines.groupBy("region", month_start().alias("sales_month"))
        .agg(F.sum("sales").alias("_rev"), F.count_distinct("order_id").alias("total_orders"))
        .select("region", "sales_month", money("_rev").alias("total_revenue"), "total_orders")
        .orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("sales_month"))
    )


REGION_MONTH_REVENUE_SQL = f"""
SELECT region, {_MONTH} AS sales_month, {sql_money("sum(sales)")} AS total_revenue,
       count(DISTINCT order_id) AS total_orders
FROM order_lines GROUP BY 1, 2
"""


def yearly_growth_by(lines: DataFrame, key: str) -> DataFrame:
    """Per (key, year) of dated lines: unrounded revenue ``_rev`` and the
    revenue of the same key in year - 1 as ``_prev`` (NULL if absent)."""
    yearly = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(key, F.year("order_date").alias("order_year"))
        .agg(F.sum("sales").alias("_rev"))
    )
    w = Window.partitionBy(key).orderBy("order_year")
    prev_year = F.lag("order_year").over(w)
    prev_rev = F.lag("_rev").over(w)
    return yearly.select(
        key,
        "order_year",
        "_rev",
        F.when(prev_year == F.col("order_year") - 1, prev_rev).alias("_prev"),
        (prev_year == F.col("order_year") - 1).alias("_has_prev"),
    )


def yoy_growth_by_region(lines: DataFrame) -> DataFrame:
    """Revenue growth on the same region's previous calendar year."""
    g = yearly_growth_by(lines, "region")
    return g.select(
        "region",
        "order_year",
        money("_rev").alias("annual_revenue"),
        money("_prev").alias("previous_year_revenue"),
        growth_percent("_rev", "_prev").alias("growth_percent"),
    ).orderBy(F.asc_nulls_first("region"), "order_year")


def _yoy_by_sql(key: str) -> str:
    return f"""
WITH y AS (SELECT {key}, CAST(year(order_date) AS INT) AS order_year, sum(sales) AS rev
           FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.{key}, a.order_year, {sql_money("a.rev")} AS annual_revenue, {sql_money("b.rev")} AS previous_year_revenue,
       {sql_growth("a.rev", "b.rev")} AS growth_percent
FROM y a LEFT JOIN y b ON a.{key} IS NOT DISTINCT FROM b.{key} AND b.order_year = a.order_year - 1
"""


YOY_GROWTH_BY_REGION_SQL = _yoy_by_sql("region")


def latest_targets(targets: DataFrame) -> DataFrame:
    """One target per (target_year, region): the latest set_on, then the highest value."""
    w = Window.partitionBy("target_year", "region").orderBy(
        F.desc("set_on"), F.desc("target_growth_pct")
    )
    return (
        targets.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")
    )


def target_attainment(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Each region's actual revenue growth per year against its latest target."""
    actual = yearly_growth_by(lines, "region").select(
        F.col("region"), F.col("order_year").alias("target_year"), "_rev", "_prev"
    )
    t = latest_targets(targets)
    joined = t.join(actual, ["target_year", "region"], "left")
    rev, prev, target = F.col("_rev"), F.col("_prev"), F.col("target_growth_pct")
    valid = rev.isNotNull() & prev.isNotNull() & (prev != 0)
    change = (rev - prev) * 100
    # actual - target = ((rev - prev) * 100 - target * prev) / prev, exactly.
    gap = round_ratio(change - target * prev, prev, 1)
    met = F.when(prev > 0, change >= target * prev).otherwise(change <= target * prev)
    return joined.select(
        "target_year",
        "region",
        target.cast("decimal(38,2)").alias("target_growth_percent"),
        F.when(valid, growth_percent(rev, prev)).alias("actual_growth_percent"),
        F.when(valid, gap).alias("gap_percent"),
        F.when(valid, met).alias("met"),
    ).orderBy("target_year", "region")


TARGET_ATTAINMENT_SQL = f"""
WITH t AS (
  SELECT target_year, region, target_growth_pct FROM (
    SELECT *, row_number() OVER (PARTITION BY target_year, region ORDER BY set_on DESC, target_growth_pct DESC) AS n
    FROM growth_targets) WHERE n = 1),
y AS (SELECT region, CAST(year(order_date) AS INT) AS order_year, sum(sales) AS rev
      FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2),
j AS (SELECT t.target_year, t.region, t.target_growth_pct AS tg, a.rev, b.rev AS prev
      FROM t LEFT JOIN y a ON a.region = t.region AND a.order_year = t.target_year
             LEFT JOIN y b ON b.region = t.region AND b.order_year = t.target_year - 1)
SELECT target_year, region, CAST(tg AS DECIMAL(38,2)) AS target_growth_percent,
       CASE WHEN rev IS NOT NULL AND prev IS NOT NULL AND prev <> 0 THEN {sql_growth("rev", "prev")} END AS actual_growth_percent,
       CASE WHEN rev IS NOT NULL AND prev IS NOT NULL AND prev <> 0
            THEN {sql_ratio("(rev - prev) * 100 - tg * prev", "prev")} END AS gap_percent,
       CASE WHEN rev IS NOT NULL AND prev IS NOT NULL AND prev <> 0
            THEN (CASE WHEN prev > 0 THEN (rev - prev) * 100 >= tg * prev ELSE (rev - prev) * 100 <= tg * prev END) END AS met
FROM j
"""


def ship_mode_mix_by_segment(lines: DataFrame) -> DataFrame:
    """Orders and revenue per ship mode inside each customer segment, with the
    mode's share of the segment's revenue: which segments pay for faster shipping."""
    mix = lines.groupBy("segment", "ship_mode").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("sales").alias("_rev")
    )
    with_segment = mix.withColumn("_segment_rev", F.sum("_rev").over(Window.partitionBy("segment")))
    return with_segment.select(
        "segment",
        "ship_mode",
        "orders",
        money("_rev").alias("total_revenue"),
        percent_of("_rev", "_segment_rev").alias("revenue_share_percent"),
    ).orderBy(F.asc_nulls_first("segment"), F.desc("orders"), F.asc_nulls_first("ship_mode"))


SHIP_MODE_MIX_BY_SEGMENT_SQL = f"""
WITH m AS (SELECT segment, ship_mode, count(DISTINCT order_id) AS orders, sum(sales) AS rev
           FROM order_lines GROUP BY segment, ship_mode),
s AS (SELECT *, sum(rev) OVER (PARTITION BY segment) AS seg FROM m)
SELECT segment, ship_mode, orders, {sql_money("rev")} AS total_revenue, {sql_ratio("rev", "seg", 100)} AS revenue_share_percent
FROM s
"""
