"""Customer analyses: rankings, value tiers, concentration, RFM and cohorts.

Customers grow with the data and one account can hold a large share of all
lines. Lines are therefore reduced to customer (or customer-month) grain with
map-side partial aggregation before any customer-level step, and every
ranking over all customers (deciles, quintiles, the top tenth) uses the
distributed ranking operator rather than a window without a partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions import mean_of, money, month_start, percent_of
from orderscope.functions.sqltext import sql_money, sql_ratio
from orderscope.operators.joins import attach_scalars
from orderscope.operators.ranking import positioned, tile_of, top_n_per_group


def _zero():
    return F.lit(0).cast("decimal(28,4)")


def top_customers(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (customer_id, customer_name, segment) groups with the highest revenue."""
    keys = ["customer_id", "customer_name", "segment"]
    groups = lines.groupBy(*keys).agg(
        F.sum("sales").alias("_rev"), F.count_distinct("order_id").alias("total_orders")
    )
    return (
        groups.select(
            *keys,
            money("_rev").alias("total_revenue"),
            "total_orders",
            mean_of(F.col("_rev"), F.col("total_orders")).alias("average_order_value"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), *[F.asc_nulls_first(k) for k in keys])
        .limit(n)
    )


TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, segment, {sql_money("sum(sales)")} AS total_revenue,
       count(DISTINCT order_id) AS total_orders, {sql_ratio("sum(sales)", "count(DISTINCT order_id)")} AS average_order_value
FROM order_lines GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, customer_id ASC NULLS FIRST, customer_name ASC NULLS FIRST, segment ASC NULLS FIRST
LIMIT 10
"""


def customer_value_segments(lines: DataFrame, high: float = 5000, medium: float = 2000) -> DataFrame:
    """A value tier for every (customer_id, customer_name) from unrounded revenue."""
    groups = lines.groupBy("customer_id", "customer_name").agg(
        F.sum("sales").alias("_rev"), F.count_distinct("order_id").alias("total_orders")
    )
    rev = F.col("_rev")
    tier = (
        F.when(rev >= F.lit(high), F.lit("High Value"))
        .when(rev >= F.lit(medium), F.lit("Medium Value"))
        .otherwise(F.lit("Low Value"))
    )
    return groups.select(
        "customer_id",
        "customer_name",
        money("_rev").alias("customer_revenue"),
        "total_orders",
        tier.alias("customer_value_segment"),
    ).orderBy(F.desc_nulls_last("customer_revenue"), F.asc_nulls_first("customer_id"), F.asc_nulls_first("customer_name"))


CUSTOMER_VALUE_SEGMENTS_SQL = f"""
SELECT customer_id, customer_name, {sql_money("sum(sales)")} AS customer_revenue, count(DISTINCT order_id) AS total_orders,
       CASE WHEN sum(sales) >= 5000 THEN 'High Value' WHEN sum(sales) >= 2000 THEN 'Medium Value' ELSE 'Low Value' END
         AS customer_value_segment
FROM order_lines GROUP BY customer_id, customer_name
"""


def _customer_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(F.sum("sales").alias("_rev"))


def revenue_concentration(lines: DataFrame, share: int = 10) -> DataFrame:
    """Revenue of the top ``1/share`` of customer_id groups (NULL ids one group)
    against all revenue.

    The groups are ranked with a distributed sort; the top ``ceil(n/share)``
    positions are summed in the same pass as the total.
    """
    ranked = positioned(
        _customer_revenue(lines), [F.desc_nulls_last("_rev"), F.asc_nulls_first("customer_id")]
    )
    top_count = F.ceil(F.col("row_total") / F.lit(share))
    sums = ranked.agg(
        F.sum("_rev").alias("_total"),
        F.sum(F.when(F.col("position") <= top_count, F.coalesce(F.col("_rev"), _zero()))).alias("_top"),
    )
    return sums.select(
        money("_total").alias("total_revenue"),
        money(F.coalesce(F.col("_top"), _zero())).alias("top_10_percent_customer_revenue"),
        percent_of(F.coalesce(F.col("_top"), _zero()), F.col("_total")).alias("top_10_percent_revenue_share"),
    )


REVENUE_CONCENTRATION_SQL = f"""
WITH c AS (SELECT customer_id, sum(sales) AS rev FROM order_lines GROUP BY customer_id),
r AS (SELECT *, row_number() OVER (ORDER BY rev DESC NULLS LAST, customer_id ASC NULLS FIRST) AS k,
             count(*) OVER () AS n FROM c),
s AS (SELECT sum(rev) AS total, coalesce(sum(coalesce(rev, 0)) FILTER (WHERE k <= ceil(n / 10.0)), 0) AS top FROM r)
SELECT {sql_money("total")} AS total_revenue, {sql_money("top")} AS top_10_percent_customer_revenue,
       {sql_ratio("top", "total", 100)} AS top_10_percent_revenue_share
FROM s
"""


def customer_history(lines: DataFrame) -> DataFrame:
    """First and last order date, distinct orders and revenue per (customer_id, customer_name)."""
    return (
        lines.groupBy("customer_id", "customer_name")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("most_recent_order_date"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("sales").alias("_rev"),
        )
        .select(
            "customer_id",
            "customer_name",
            "first_order_date",
            "most_recent_order_date",
            "total_orders",
            money("_rev").alias("total_revenue"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("customer_id"), F.asc_nulls_first("customer_name"))
    )


CUSTOMER_HISTORY_SQL = f"""
SELECT customer_id, customer_name, min(order_date) AS first_order_date, max(order_date) AS most_recent_order_date,
       count(DISTINCT order_id) AS total_orders, {sql_money("sum(sales)")} AS total_revenue
FROM order_lines GROUP BY customer_id, customer_name
"""


def top_customers_per_region(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue (customer_id, customer_name) inside each region."""
    groups = lines.groupBy("region", "customer_id", "customer_name").agg(
        F.sum("sales").alias("_rev"), F.count_distinct("order_id").alias("total_orders")
    )
    top = top_n_per_group(
        groups,
        ["region"],
        [F.desc_nulls_last("_rev"), F.asc_nulls_first("customer_id"), F.asc_nulls_first("customer_name")],
        n,
        "region_rank",
    )
    return top.select(
        "region",
        "customer_id",
        "customer_name",
        money("_rev").alias("customer_revenue"),
        "total_orders",
        "region_rank",
    ).orderBy(F.asc_nulls_first("region"), "region_rank")


TOP_CUSTOMERS_PER_REGION_SQL = f"""
WITH c AS (SELECT region, customer_id, customer_name, sum(sales) AS rev, count(DISTINCT order_id) AS total_orders
           FROM order_lines GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY rev DESC NULLS LAST,
                                   customer_id ASC NULLS FIRST, customer_name ASC NULLS FIRST) AS k FROM c)
SELECT region, customer_id, customer_name, {sql_money("rev")} AS customer_revenue, total_orders,
       CAST(k AS INT) AS region_rank
FROM r WHERE k <= 5
"""


def customer_rfm(lines: DataFrame, as_of: dt.date | None = None, tiles: int = 5) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer_id (5 best).

    ``as_of`` defaults to the day after the latest order date. Each score is the
    NTILE of the customer in worst-to-best order of its measure, ties broken
    by customer_id; the three rankings run one after another on the
    distributed ranking operator, each adding one score column.
    """
    known = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    customers = known.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum("sales"), _zero()).alias("_monetary"),
    )
    if as_of is None:
        # The day after the latest order date, attached as a one-row aggregate.
        latest = known.agg(F.date_add(F.max("order_date"), 1).alias("_as_of"))
        customers = attach_scalars(customers, latest)
        reference = F.col("_as_of")
    else:
        reference = F.lit(as_of)
    customers = customers.select(
        "customer_id", F.datediff(reference, F.col("_last")).alias("recency_days"), "frequency", "_monetary"
    )
    scored = customers
    for measure, direction, score in (
        ("recency_days", F.desc, "recency_score"),
        ("frequency", F.asc, "frequency_score"),
        ("_monetary", F.asc, "monetary_score"),
    ):
        ranked = positioned(scored, [direction(measure), F.asc("customer_id")])
        scored = ranked.withColumn(score, tile_of(F.col("position"), F.col("row_total"), tiles)).drop(
            "position", "row_total"
        )
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        money("_monetary").alias("monetary"),
        "recency_score",
        "frequency_score",
        "monetary_score",
        F.concat(
            F.col("recency_score").cast("string"),
            F.col("frequency_score").cast("string"),
            F.col("monetary_score").cast("string"),
        ).alias("rfm"),
    )


CUSTOMER_RFM_SQL = f"""
WITH k AS (SELECT * FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
a AS (SELECT max(order_date) + 1 AS as_of FROM k),
c AS (SELECT customer_id, CAST(date_diff('day', max(order_date), (SELECT as_of FROM a)) AS INT) AS recency_days,
             count(DISTINCT order_id) AS frequency, coalesce(sum(sales), 0) AS m FROM k GROUP BY customer_id),
s AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INT) AS recency_score,
                CAST(ntile(5) OVER (ORDER BY frequency ASC, customer_id) AS INT) AS frequency_score,
                CAST(ntile(5) OVER (ORDER BY m ASC, customer_id) AS INT) AS monetary_score FROM c)
SELECT customer_id, recency_days, frequency, {sql_money("m")} AS monetary, recency_score, frequency_score,
       monetary_score, recency_score::VARCHAR || frequency_score::VARCHAR || monetary_score::VARCHAR AS rfm
FROM s
"""


def _customer_months(lines: DataFrame, with_revenue: bool) -> DataFrame:
    """One row per (customer_id, month) with lines, plus the customer's first
    month. The first month is a window over the customer's months, which the
    customer-month grain keeps small even for the largest account."""
    known = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    aggs = [F.sum("sales").alias("_rev")] if with_revenue else [F.count(F.lit(1)).alias("_lines")]
    cm = known.groupBy("customer_id", month_start().alias("sales_month")).agg(*aggs)
    return cm.withColumn("cohort_month", F.min("sales_month").over(Window.partitionBy("customer_id")))


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers of each first-order-month cohort active N months later."""
    cm = _customer_months(lines, with_revenue=False)
    since = F.months_between("sales_month", "cohort_month").cast("int")
    active = cm.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = active.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return (
        active.join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            percent_of("active_customers", "cohort_size").alias("retention_percent"),
        )
        .orderBy("cohort_month", "months_since")
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH cm AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m FROM order_lines
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohort_month FROM cm GROUP BY customer_id),
a AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, cm.m) AS INT) AS months_since,
             count(*) AS active_customers
      FROM cm JOIN f USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT a.cohort_month, months_since, active_customers, cohort_size,
       {sql_ratio("active_customers", "cohort_size", 100)} AS retention_percent
FROM a JOIN s USING (cohort_month)
"""


def new_vs_returning_revenue(lines: DataFrame) -> DataFrame:
    """Each month's customers and revenue split into first-time and returning."""
    cm = _customer_months(lines, with_revenue=True)
    is_new = F.col("sales_month") == F.col("cohort_month")
    return (
        cm.groupBy("sales_month")
        .agg(
            F.count_if(is_new).alias("new_customers"),
            F.count_if(~is_new).alias("returning_customers"),
            F.sum(F.when(is_new, F.col("_rev"))).alias("_new"),
            F.sum(F.when(~is_new, F.col("_rev"))).alias("_ret"),
        )
        .select(
            "sales_month",
            "new_customers",
            "returning_customers",
            money("_new").alias("new_revenue"),
            money("_ret").alias("returning_revenue"),
        )
        .orderBy("sales_month")
    )


NEW_VS_RETURNING_REVENUE_SQL = f"""
WITH k AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS m, sales FROM order_lines
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS first_m FROM k GROUP BY customer_id),
j AS (SELECT k.*, k.m = f.first_m AS is_new FROM k JOIN f USING (customer_id))
SELECT m AS sales_month, count(DISTINCT customer_id) FILTER (WHERE is_new) AS new_customers,
       count(DISTINCT customer_id) FILTER (WHERE NOT is_new) AS returning_customers,
       {sql_money("sum(sales) FILTER (WHERE is_new)")} AS new_revenue,
       {sql_money("sum(sales) FILTER (WHERE NOT is_new)")} AS returning_revenue
FROM j GROUP BY m
"""


def repeat_purchase_rate(lines: DataFrame) -> DataFrame:
    """Share of customers with two or more orders, per segment and overall."""
    known = lines.where(F.col("customer_id").isNotNull())

    figures = [
        F.count_if(F.col("_orders") >= 1).alias("customers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_customers"),
    ]

    def rate(counts: DataFrame, scope: str) -> DataFrame:
        return counts.select(
            F.lit(scope).alias("segment_scope"),
            "segment",
            "customers",
            "repeat_customers",
            percent_of("repeat_customers", "customers").alias("repeat_rate_percent"),
        )

    by_segment = known.groupBy("segment", "customer_id").agg(F.count_distinct("order_id").alias("_orders"))
    overall = known.groupBy("customer_id").agg(F.count_distinct("order_id").alias("_orders"))
    total = overall.agg(*figures).withColumn("segment", F.lit(None).cast("string"))
    return rate(by_segment.groupBy("segment").agg(*figures), "segment").unionByName(rate(total, "all"))


REPEAT_PURCHASE_RATE_SQL = f"""
WITH s AS (SELECT segment, customer_id, count(DISTINCT order_id) AS n FROM order_lines
           WHERE customer_id IS NOT NULL GROUP BY 1, 2),
a AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM order_lines WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT 'segment' AS segment_scope, segment, count(*) FILTER (WHERE n >= 1) AS customers,
       count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       {sql_ratio("count(*) FILTER (WHERE n >= 2)", "count(*) FILTER (WHERE n >= 1)", 100)} AS repeat_rate_percent
FROM s GROUP BY segment
UNION ALL
SELECT 'all', NULL, count(*) FILTER (WHERE n >= 1), count(*) FILTER (WHERE n >= 2),
       {sql_ratio("count(*) FILTER (WHERE n >= 2)", "count(*) FILTER (WHERE n >= 1)", 100)}
FROM a
"""


def customer_decile_curve(lines: DataFrame, tiles: int = 10) -> DataFrame:
    """Customers and revenue of each tenth of customer_id groups ranked by
    revenue, with the cumulative share of total revenue."""
    cust = lines.groupBy("customer_id").agg(F.coalesce(F.sum("sales"), _zero()).alias("_rev"))
    ranked = positioned(cust, [F.desc("_rev"), F.asc_nulls_first("customer_id")])
    per_tile = ranked.groupBy(tile_of(F.col("position"), F.col("row_total"), tiles).alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_rev").alias("_rev")
    )
    upto = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_tile.select(
        "decile",
        "customers",
        money("_rev").alias("decile_revenue"),
        percent_of(F.sum("_rev").over(upto), F.sum("_rev").over(Window.partitionBy())).alias(
            "cumulative_share_percent"
        ),
    ).orderBy("decile")


CUSTOMER_DECILE_CURVE_SQL = f"""
WITH c AS (SELECT customer_id, coalesce(sum(sales), 0) AS rev FROM order_lines GROUP BY customer_id),
t AS (SELECT *, CAST(ntile(10) OVER (ORDER BY rev DESC, customer_id ASC NULLS FIRST) AS INT) AS decile FROM c),
d AS (SELECT decile, count(*) AS customers, sum(rev) AS rev FROM t GROUP BY decile)
SELECT decile, customers, {sql_money("rev")} AS decile_revenue,
       {sql_ratio("sum(rev) OVER (ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)", "sum(rev) OVER ()", 100)}
         AS cumulative_share_percent
FROM d
"""


def _tenure_labels(bounds: tuple[int, ...]) -> list[tuple[int, str]]:
    """(lowest month, label) of each tenure band: [0, b1), [b1, b2), ..., [bn, inf)."""
    starts = [0, *bounds]
    labels = []
    for i, lo in enumerate(starts):
        if i + 1 == len(starts):
            labels.append((lo, f"{lo}+ months"))
        elif starts[i + 1] - 1 == lo:
            labels.append((lo, f"{lo} months"))
        else:
            labels.append((lo, f"{lo}-{starts[i + 1] - 1} months"))
    return labels


def customer_tenure_value(lines: DataFrame, bounds: tuple[int, ...] = (1, 6, 12, 24)) -> DataFrame:
    """Revenue by customer tenure: months from a customer's first order month to
    the month of the sale, in bands starting at 0 and at each of ``bounds``.

    Compares what new accounts bring in with what established ones do. Works
    on the customer-month grain, so the largest account adds at most one row
    per month it bought in.
    """
    cm = _customer_months(lines, with_revenue=True)
    months = F.months_between("sales_month", "cohort_month").cast("int")
    labels = _tenure_labels(bounds)
    band_start = F.lit(labels[0][0])
    for lo, _ in labels[1:]:
        band_start = F.when(months >= lo, F.lit(lo)).otherwise(band_start)
    label = F.lit(labels[-1][1])
    for lo, text in reversed(labels[:-1]):
        label = F.when(F.col("min_months") == lo, F.lit(text)).otherwise(label)
    bands = cm.groupBy(band_start.alias("min_months")).agg(
        F.count_distinct("customer_id").alias("customers"), F.sum("_rev").alias("_rev")
    )
    return bands.select(
        label.alias("tenure_band"),
        "min_months",
        "customers",
        money("_rev").alias("total_revenue"),
        percent_of(F.col("_rev"), F.sum("_rev").over(Window.partitionBy())).alias("revenue_share_percent"),
        mean_of(F.col("_rev"), F.col("customers")).alias("revenue_per_customer"),
    ).orderBy("min_months")


def _tenure_value_sql(bounds: tuple[int, ...] = (1, 6, 12, 24)) -> str:
    labels = _tenure_labels(bounds)
    start = " ".join(f"WHEN months >= {lo} THEN {lo}" for lo, _ in reversed(labels[1:]))
    text = " ".join(f"WHEN {lo} THEN '{t}'" for lo, t in labels)
    return f"""
WITH cm AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS m, sum(sales) AS rev FROM order_lines
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT customer_id, min(m) AS first_m FROM cm GROUP BY 1),
t AS (SELECT cm.customer_id, cm.rev, CAST(date_diff('month', f.first_m, cm.m) AS INT) AS months
      FROM cm JOIN f USING (customer_id)),
b AS (SELECT customer_id, rev, CASE {start} ELSE 0 END AS lo FROM t),
g AS (SELECT lo, count(DISTINCT customer_id) AS customers, sum(rev) AS rev FROM b GROUP BY lo)
SELECT CASE lo {text} END AS tenure_band, lo AS min_months, customers, {sql_money("rev")} AS total_revenue,
       {sql_ratio("rev", "sum(rev) OVER ()", 100)} AS revenue_share_percent,
       {sql_ratio("rev", "customers")} AS revenue_per_customer
FROM g
"""


CUSTOMER_TENURE_VALUE_SQL = _tenure_value_sql()


def customer_segment_migration(lines: DataFrame) -> DataFrame:
    """How customers move between segments from one active year to the next.

    A customer's segment in a year is the one on most of its lines that year
    (ties to the alphabetically first), compared after trimming and ignoring
    case so that spelling variants are not counted as moves. Each row is one
    (from year, to year, from segment, to segment) transition between a
    customer's consecutive active years, with the customers making it, their
    share of the from-segment's customers, and their revenue in both years.
    Rows with equal segments are the customers who stayed. Lines without a segment count
    towards revenue and activity; a year with only such lines has the segment NULL.
    """
    seg = F.nullif(F.lower(F.trim(F.col("segment"))), F.lit(""))
    known = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_segment = known.groupBy("customer_id", F.year("order_date").alias("_year"), seg.alias("_seg")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("sales").alias("_rev")
    )
    per_year = per_segment.groupBy("customer_id", "_year").agg(
        F.min_by("_seg", F.struct(F.col("_seg").isNull(), -F.col("_lines"), F.col("_seg"))).alias("_seg"),
        F.sum("_rev").alias("_rev"),
    )
    w = Window.partitionBy("customer_id").orderBy("_year")
    moves = per_year.select(
        F.lag("_year").over(w).alias("from_year"),
        F.col("_year").alias("to_year"),
        F.lag("_seg").over(w).alias("_from"),
        F.col("_seg").alias("_to"),
        F.lag("_rev").over(w).alias("_before"),
        F.col("_rev").alias("_after"),
    ).where(F.col("from_year").isNotNull())
    grouped = moves.groupBy("from_year", "to_year", "_from", "_to").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_before").alias("_before"),
        F.sum("_after").alias("_after"),
    )
    leaving = F.sum("customers").over(Window.partitionBy("from_year", "_from"))
    return grouped.select(
        "from_year",
        "to_year",
        F.initcap("_from").alias("from_segment"),
        F.initcap("_to").alias("to_segment"),
        "customers",
        percent_of(F.col("customers"), leaving).alias("share_of_from_percent"),
        money("_before").alias("revenue_before"),
        money("_after").alias("revenue_after"),
    ).orderBy("from_year", "to_year", "from_segment", "to_segment")


def _title(expr: str) -> str:
    return f"array_to_string(list_transform(string_split({expr}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"


CUSTOMER_SEGMENT_MIGRATION_SQL = f"""
WITH k AS (SELECT customer_id, year(order_date) AS y, nullif(lower(trim(segment)), '') AS s, sales FROM order_lines
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cys AS (SELECT customer_id, y, s, count(*) AS n, sum(sales) AS rev FROM k GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id, y ORDER BY s IS NULL, n DESC, s) AS rn FROM cys),
cy AS (SELECT customer_id, y, max(CASE WHEN rn = 1 THEN s END) AS s, sum(rev) AS rev FROM r GROUP BY 1, 2),
t AS (SELECT lag(y) OVER w AS fy, y AS ty, lag(s) OVER w AS fs, s AS ts, lag(rev) OVER w AS rb, rev AS ra
      FROM cy WINDOW w AS (PARTITION BY customer_id ORDER BY y)),
g AS (SELECT fy, ty, fs, ts, count(*) AS c, sum(rb) AS rb, sum(ra) AS ra FROM t WHERE fy IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT fy AS from_year, ty AS to_year, {_title("fs")} AS from_segment, {_title("ts")} AS to_segment,
       c AS customers, {sql_ratio("c", "sum(c) OVER (PARTITION BY fy, fs)", 100)} AS share_of_from_percent,
       {sql_money("rb")} AS revenue_before, {sql_money("ra")} AS revenue_after
FROM g
"""


def customer_revenue_bridge(lines: DataFrame) -> DataFrame:
    """Each year's revenue change, split into customers gained, lost, growing and shrinking.

    One row per calendar year after the first, years without lines included. A customer is
    active in a year with at least one line; NULL sales count as 0. Lines without a customer
    or order date are left out. ``retained_percent`` is the share of the previous year's
    revenue that its customers brought again; NULL if that revenue is 0.
    """
    known = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    yearly = known.groupBy("customer_id", F.year("order_date").alias("_year")).agg(
        F.coalesce(F.sum("sales"), _zero()).alias("_rev")
    )
    # A customer's year counts twice: as itself, and as the year before the next one.
    pairs = (
        yearly.select("customer_id", "_year", "_rev", F.explode(F.array(F.lit(0), F.lit(1))).alias("_later"))
        .groupBy("customer_id", (F.col("_year") + F.col("_later")).alias("_year"))
        .agg(
            F.max(F.when(F.col("_later") == 0, F.col("_rev"))).alias("_now"),
            F.max(F.when(F.col("_later") == 1, F.col("_rev"))).alias("_before"),
        )
    )
    gained, lost = F.col("_before").isNull(), F.col("_now").isNull()
    change = F.col("_now") - F.col("_before")
    parts = {
        "_opening": F.sum("_before"),
        "_gained": F.sum(F.when(gained, F.col("_now"))),
        "_growth": F.sum(F.when(change > 0, change)),
        "_decline": F.sum(F.when(change < 0, change)),
        "_lost": F.sum(F.when(lost, -F.col("_before"))),
        "_closing": F.sum("_now"),
        "_n_gained": F.count_if(gained),
        "_n_lost": F.count_if(lost),
    }
    by_year = pairs.groupBy("_year").agg(*[total.alias(name) for name, total in parts.items()])
    # One row per year from here on. The last row is the year after the last one with lines.
    order = Window.orderBy("_year")
    spans = by_year.withColumn("_next", F.lead("_year").over(order)).withColumn("_place", F.row_number().over(order))
    years = spans.where("_next IS NOT NULL").withColumn("order_year", F.explode(F.expr("sequence(_year, _next - 1)")))
    filled = years.where("_place > 1 OR order_year > _year").select(
        "order_year", *[F.coalesce(F.when(F.col("order_year") == F.col("_year"), F.col(p)), F.lit(0)).alias(p) for p in parts]
    )
    return filled.select(
        "order_year",
        money("_opening").alias("opening_revenue"),
        money("_gained").alias("gained_revenue"),
        money("_growth").alias("growth_revenue"),
        money("_decline").alias("decline_revenue"),
        money("_lost").alias("lost_revenue"),
        money("_closing").alias("closing_revenue"),
        F.col("_n_gained").alias("gained_customers"),
        F.col("_n_lost").alias("lost_customers"),
        percent_of(F.col("_closing") - F.col("_gained"), F.col("_opening")).alias("retained_percent"),
    ).orderBy("order_year")


CUSTOMER_REVENUE_BRIDGE_SQL = f"""
WITH cy AS (SELECT customer_id, year(order_date) AS y, coalesce(sum(sales), 0) AS rev FROM order_lines
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
years AS (SELECT unnest(range(min(y) + 1, max(y) + 1)) AS y FROM cy),
p AS (SELECT coalesce(a.y, b.y + 1) AS y, a.rev AS cur, b.rev AS prev
      FROM cy a FULL JOIN cy b ON a.customer_id = b.customer_id AND a.y = b.y + 1),
g AS (SELECT y, coalesce(sum(prev), 0) AS o, coalesce(sum(cur), 0) AS c,
             coalesce(sum(cur) FILTER (prev IS NULL), 0) AS gained, coalesce(-sum(prev) FILTER (cur IS NULL), 0) AS lost,
             coalesce(sum(cur - prev) FILTER (cur > prev), 0) AS up, coalesce(sum(cur - prev) FILTER (cur < prev), 0) AS down,
             count(*) FILTER (prev IS NULL AND cur IS NOT NULL) AS n_gained, count(*) FILTER (cur IS NULL AND prev IS NOT NULL) AS n_lost
      FROM years LEFT JOIN p USING (y) GROUP BY y)
SELECT CAST(y AS INT) AS order_year, {sql_money("o")} AS opening_revenue, {sql_money("gained")} AS gained_revenue,
       {sql_money("up")} AS growth_revenue, {sql_money("down")} AS decline_revenue, {sql_money("lost")} AS lost_revenue,
       {sql_money("c")} AS closing_revenue, n_gained AS gained_customers, n_lost AS lost_customers,
       {sql_ratio("c - gained", "o", 100)} AS retained_percent
FROM g
"""
