"""Product analyses: categories, rankings, Pareto classes and basket pairs.

A product is identified by the keys each question names, so one product id
carrying two names is two products. Global top-n uses ``orderBy().limit()``,
which Spark runs as a per-task top-n followed by a merge; per-group top-n uses
``row_number`` with a filter, which Spark limits per group before the
shuffle. The Pareto classification needs a running total over every product
and uses the distributed ranking operator instead of a one-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions import growth_percent, money, percent_of
from orderscope.functions.sqltext import sql_money, sql_ratio
from orderscope.operators.joins import attach_scalars
from orderscope.operators.ranking import positioned, top_n_per_group
from orderscope.plans.markets import _rollup, _rollup_sql, _yoy_by_sql, yearly_growth_by

PRODUCT_KEYS = ["product_id", "product_name", "category", "sub_category"]


def sales_by_subcategory(lines: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (category, sub_category), no subtotals."""
    return (
        lines.groupBy("category", "sub_category")
        .agg(F.sum("sales").alias("_rev"), F.count_distinct("order_id").alias("order_frequency"))
        .select("category", "sub_category", money("_rev").alias("total_revenue"), "order_frequency")
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("category"), F.asc_nulls_first("sub_category"))
    )


SALES_BY_SUBCATEGORY_SQL = f"""
SELECT category, sub_category, {sql_money("sum(sales)")} AS total_revenue, count(DISTINCT order_id) AS order_frequency
FROM order_lines GROUP BY category, sub_category
"""


def category_share(lines: DataFrame) -> DataFrame:
    """Each category's revenue and its share of all category revenue."""
    cats = lines.groupBy("category").agg(F.sum("sales").alias("_rev"))
    with_total = cats.withColumn("_total", F.sum("_rev").over(Window.partitionBy()))
    return with_total.select(
        "category",
        money("_rev").alias("category_revenue"),
        percent_of("_rev", "_total").alias("revenue_share_percent"),
    ).orderBy(F.desc_nulls_last("category_revenue"), F.asc_nulls_first("category"))


CATEGORY_SHARE_SQL = f"""
WITH c AS (SELECT category, sum(sales) AS rev FROM order_lines GROUP BY category),
t AS (SELECT *, sum(rev) OVER () AS total FROM c)
SELECT category, {sql_money("rev")} AS category_revenue, {sql_ratio("rev", "total", 100)} AS revenue_share_percent
FROM t
"""


def _products(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*PRODUCT_KEYS).agg(
        F.sum("sales").alias("_rev"), F.count_distinct("order_id").alias("order_frequency")
    )


def _product_rows(df: DataFrame) -> DataFrame:
    return df.select(*PRODUCT_KEYS, money("_rev").alias("total_revenue"), "order_frequency")


def top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest rounded revenue (ties by keys)."""
    return (
        _product_rows(_products(lines))
        .orderBy(F.desc_nulls_last("total_revenue"), *[F.asc_nulls_first(k) for k in PRODUCT_KEYS])
        .limit(n)
    )


_PRODUCT_ORDER = ", ".join(f"{k} ASC NULLS FIRST" for k in PRODUCT_KEYS)

TOP_PRODUCTS_SQL = f"""
SELECT {", ".join(PRODUCT_KEYS)}, {sql_money("sum(sales)")} AS total_revenue, count(DISTINCT order_id) AS order_frequency
FROM order_lines GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, {_PRODUCT_ORDER} LIMIT 10
"""


def top_products_per_category(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue (product_id, product_name) inside each category."""
    prods = lines.groupBy("category", "product_id", "product_name").agg(F.sum("sales").alias("_rev"))
    top = top_n_per_group(
        prods,
        ["category"],
        [F.desc_nulls_last("_rev"), F.asc_nulls_first("product_id"), F.asc_nulls_first("product_name")],
        n,
        "category_rank",
    )
    return top.select(
        "category", "product_id", "product_name", money("_rev").alias("product_revenue"), "category_rank"
    ).orderBy(F.asc_nulls_first("category"), "category_rank")


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH p AS (SELECT category, product_id, product_name, sum(sales) AS rev FROM order_lines GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY rev DESC NULLS LAST,
                                   product_id ASC NULLS FIRST, product_name ASC NULLS FIRST) AS k FROM p)
SELECT category, product_id, product_name, {sql_money("rev")} AS product_revenue, CAST(k AS INT) AS category_rank
FROM r WHERE k <= 3
"""


def low_performing_products(lines: DataFrame, min_orders: int = 5, n: int = 20) -> DataFrame:
    """The ``n`` lowest-revenue products among those in at least ``min_orders`` orders."""
    return (
        _product_rows(_products(lines).where(F.col("order_frequency") >= min_orders))
        .orderBy(F.asc_nulls_first("total_revenue"), *[F.asc_nulls_first(k) for k in PRODUCT_KEYS])
        .limit(n)
    )


LOW_PERFORMING_PRODUCTS_SQL = f"""
SELECT {", ".join(PRODUCT_KEYS)}, {sql_money("sum(sales)")} AS total_revenue, count(DISTINCT order_id) AS order_frequency
FROM order_lines GROUP BY ALL HAVING count(DISTINCT order_id) >= 5
ORDER BY total_revenue ASC NULLS FIRST, {_PRODUCT_ORDER} LIMIT 20
"""


def category_subcategory_rollup(lines: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (category, sub_category), per category and overall."""
    return _rollup(lines, "category", "sub_category", "sub_category", "category")


CATEGORY_SUBCATEGORY_ROLLUP_SQL = _rollup_sql("category", "sub_category", "sub_category", "category")


def top_products_per_region(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue (product_id, product_name) inside each region."""
    prods = lines.groupBy("region", "product_id", "product_name").agg(F.sum("sales").alias("_rev"))
    top = top_n_per_group(
        prods,
        ["region"],
        [F.desc_nulls_last("_rev"), F.asc_nulls_first("product_id"), F.asc_nulls_first("product_name")],
        n,
        "region_rank",
    )
    return top.select(
        "region", "product_id", "product_name", money("_rev").alias("product_revenue"), "region_rank"
    ).orderBy(F.asc_nulls_first("region"), "region_rank")


TOP_PRODUCTS_PER_REGION_SQL = f"""
WITH p AS (SELECT region, product_id, product_name, sum(sales) AS rev FROM order_lines GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY rev DESC NULLS LAST,
                                   product_id ASC NULLS FIRST, product_name ASC NULLS FIRST) AS k FROM p)
SELECT region, product_id, product_name, {sql_money("rev")} AS product_revenue, CAST(k AS INT) AS region_rank
FROM r WHERE k <= 5
"""


def product_pareto(lines: DataFrame, a_limit: int = 80, b_limit: int = 95) -> DataFrame:
    """ABC classes from each product's place in cumulative revenue share.

    Products are ranked by revenue (NULL as 0) with a distributed sort; the
    running revenue comes from per-partition running sums plus the sums of all
    earlier partitions, so no single task sees every product.
    """
    prods = lines.groupBy("product_id", "product_name").agg(
        F.coalesce(F.sum("sales"), F.lit(0).cast("decimal(28,4)")).alias("_rev")
    )
    ranked = positioned(
        prods,
        [F.desc("_rev"), F.asc_nulls_first("product_id"), F.asc_nulls_first("product_name")],
        running=["_rev"],
    )
    total = F.col("total__rev")
    running = F.col("running__rev")

    def share_up_to(limit: int) -> Column:
        return F.when(total > 0, running * 100 <= total * limit).otherwise(running * 100 >= total * limit)

    abc = (
        F.when(total == 0, F.lit(None)).when(share_up_to(a_limit), F.lit("A")).when(share_up_to(b_limit), F.lit("B")).otherwise(F.lit("C"))
    )
    return ranked.select(
        "product_id",
        "product_name",
        money("_rev").alias("product_revenue"),
        F.col("position").alias("product_rank"),
        percent_of(running, total).alias("cumulative_share_percent"),
        abc.alias("abc_class"),
    )


PRODUCT_PARETO_SQL = f"""
WITH p AS (SELECT product_id, product_name, coalesce(sum(sales), 0) AS rev FROM order_lines GROUP BY ALL),
r AS (SELECT *, row_number() OVER w AS k, sum(rev) OVER w AS run, sum(rev) OVER () AS total FROM p
      WINDOW w AS (ORDER BY rev DESC, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT product_id, product_name, {sql_money("rev")} AS product_revenue, k AS product_rank,
       {sql_ratio("run", "total", 100)} AS cumulative_share_percent,
       CASE WHEN total = 0 THEN NULL WHEN run * 100 <= total * 80 THEN 'A'
            WHEN run * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""


def monthly_seasonality_by_category(lines: DataFrame) -> DataFrame:
    """Revenue per (category, calendar month) and its share of the category."""
    per = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy("category", F.month("order_date").alias("month_number"))
        .agg(F.sum("sales").alias("_rev"))
    )
    with_total = per.withColumn("_cat", F.sum("_rev").over(Window.partitionBy("category")))
    return with_total.select(
        "category",
        "month_number",
        money("_rev").alias("total_revenue"),
        percent_of("_rev", "_cat").alias("share_percent"),
    ).orderBy(F.asc_nulls_first("category"), "month_number")


MONTHLY_SEASONALITY_BY_CATEGORY_SQL = f"""
WITH m AS (SELECT category, CAST(month(order_date) AS INT) AS month_number, sum(sales) AS rev
           FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, sum(rev) OVER (PARTITION BY category) AS cat FROM m)
SELECT category, month_number, {sql_money("rev")} AS total_revenue, {sql_ratio("rev", "cat", 100)} AS share_percent
FROM c
"""


def yoy_growth_by_category(lines: DataFrame) -> DataFrame:
    """Revenue growth on the same category's previous calendar year."""
    g = yearly_growth_by(lines, "category")
    return g.select(
        "category",
        "order_year",
        money("_rev").alias("annual_revenue"),
        money("_prev").alias("previous_year_revenue"),
        growth_percent("_rev", "_prev").alias("growth_percent"),
    ).orderBy(F.asc_nulls_first("category"), "order_year")


YOY_GROWTH_BY_CATEGORY_SQL = _yoy_by_sql("category")


def subcategory_pairs(lines: DataFrame) -> DataFrame:
    """Sub-category pairs bought in the same order, with support and lift.

    Orders are first reduced to their sorted set of sub-categories and
    identical sets are counted together (a map-side combinable aggregation),
    so pairs are formed once per distinct basket shape, not once per order.
    The pairs of a set come from array functions on the JVM side.
    """
    baskets = (
        lines.where(F.col("order_id").isNotNull() & F.col("sub_category").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("sub_category")).alias("items"))
    )
    shapes = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
    orders_total = shapes.agg(F.sum("orders").alias("_n"))
    singles = (
        shapes.select(F.explode("items").alias("item"), "orders")
        .groupBy("item")
        .agg(F.sum("orders").alias("holding"))
    )
    pair_expr = F.expr(
        "flatten(transform(items, (x, i) -> transform(slice(items, i + 2, size(items)), "
        "y -> named_struct('first', x, 'second', y))))"
    )
    pairs = (
        shapes.where(F.size("items") > 1)
        .select(F.explode(pair_expr).alias("p"), "orders")
        .groupBy(F.col("p.first").alias("first_sub_category"), F.col("p.second").alias("second_sub_category"))
        .agg(F.sum("orders").alias("together"))
    )
    first = singles.select(F.col("item").alias("first_sub_category"), F.col("holding").alias("_a"))
    second = singles.select(F.col("item").alias("second_sub_category"), F.col("holding").alias("_b"))
    joined = (
        pairs.join(first, "first_sub_category")
        .join(second, "second_sub_category")
    )
    joined = attach_scalars(joined, orders_total)
    return joined.select(
        "first_sub_category",
        "second_sub_category",
        F.col("together").cast("long").alias("together"),
        percent_of("together", "_n").alias("support_percent"),
        (F.col("together").cast("double") * F.col("_n").cast("double")
         / (F.col("_a").cast("double") * F.col("_b").cast("double"))).alias("lift"),
    ).orderBy(F.desc("together"), "first_sub_category", "second_sub_category")


SUBCATEGORY_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, sub_category FROM order_lines
           WHERE order_id IS NOT NULL AND sub_category IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT sub_category, count(*) AS holding FROM b GROUP BY sub_category),
p AS (SELECT x.sub_category AS first_sub_category, y.sub_category AS second_sub_category, count(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.sub_category < y.sub_category GROUP BY 1, 2)
SELECT first_sub_category, second_sub_category, together, {sql_ratio("together", "n", 100)} AS support_percent,
       CAST(together AS DOUBLE) * n / (CAST(sa.holding AS DOUBLE) * sb.holding) AS lift
FROM p, n, s sa, s sb WHERE sa.sub_category = first_sub_category AND sb.sub_category = second_sub_category
"""


def product_lifecycle(lines: DataFrame) -> DataFrame:
    """First and last month a product id sold in, the number of months it sold
    in and its lifetime revenue: catalogue introductions and retirements."""
    dated = lines.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    return (
        dated.groupBy("product_id")
        .agg(
            F.min(F.trunc("order_date", "month")).alias("first_sale_month"),
            F.max(F.trunc("order_date", "month")).alias("last_sale_month"),
            F.count_distinct(F.trunc("order_date", "month")).alias("active_months"),
            F.sum("sales").alias("_rev"),
        )
        .select(
            "product_id", "first_sale_month", "last_sale_month", "active_months", money("_rev").alias("total_revenue")
        )
        .orderBy("first_sale_month", "product_id")
    )


PRODUCT_LIFECYCLE_SQL = f"""
SELECT product_id, min(date_trunc('month', order_date))::DATE AS first_sale_month,
       max(date_trunc('month', order_date))::DATE AS last_sale_month,
       count(DISTINCT date_trunc('month', order_date)) AS active_months, {sql_money("sum(sales)")} AS total_revenue
FROM order_lines WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY product_id
"""
