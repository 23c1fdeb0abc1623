"""What order lines looked like before: their earlier states, and revenue before corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions import money, month_start, percent_of
from orderscope.functions.sqltext import sql_money, sql_ratio
from orderscope.operators.joins import join_lookup, with_presence
from orderscope.plans.maintenance import dedup_order_lines, latest_corrections
from orderscope.sources.feed import conform_order_feed
from orderscope.sources.schema import ORDER_LINE_COLUMNS

_OTHERS = [c for c in ORDER_LINE_COLUMNS if c != "row_id"]
_CORRECTED = ["sales", "ship_date", "ship_mode"]


def order_line_history(lines: DataFrame, feed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every state that each order line has had, from ``valid_from`` up to ``valid_to``.

    The lines valid at a moment are those that the published order lines would hold if only
    the feed rows and corrections up to that moment existed: the latest receipt of a line
    counts, and the latest correction made after it. A stored line's first state has no
    ``valid_from``; a state that still lasts has no ``valid_to``. A redelivery or correction
    that changes no value starts no new state, and a deleted line has none until it returns.

    Lines that neither the feed nor a correction mentions keep their only state and take no
    part in the ordering by time.
    """
    received = conform_order_feed(feed).where(F.col("row_id").isNotNull())
    changed = received.select("row_id").union(corrections.select("row_id"))
    marked = with_presence(lines.select(*ORDER_LINE_COLUMNS), changed, "row_id", "_changed")
    never = F.lit(None).cast("timestamp")
    untouched = dedup_order_lines(marked.where("NOT _changed")).select("*", never.alias("valid_from"), never.alias("valid_to"))

    stored = marked.where("_changed").withColumns({"received_at": never, "source_file": F.lit(None).cast("string")})
    receipts = stored.drop("_changed").unionByName(received).select(
        "row_id", F.col("received_at").alias("at"), F.struct("received_at", "source_file", *_OTHERS).alias("line")
    )
    changes = corrections.select(
        "row_id",
        F.col("changed_at").alias("at"),
        F.struct(
            "changed_at", "change_id", F.lower("change_type").alias("kind"), *[F.col(f"new_{c}").alias(c) for c in _CORRECTED]
        ).alias("change"),
    )
    moments = receipts.unionByName(changes, allowMissingColumns=True).groupBy("row_id", "at").agg(
        F.max("line").alias("line"), F.max("change").alias("change")
    )
    by_time = Window.partitionBy("row_id").orderBy(F.asc_nulls_first("at"))
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = moments.select("row_id", "at", F.max("line").over(so_far).alias("line"), F.max("change").over(so_far).alias("change"))
    states = known.select("row_id", "at", _state(F.col("line"), F.col("change")).alias("state"))
    starts = states.withColumn("before", F.lag("state").over(by_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    periods = starts.withColumn("valid_to", F.lead("at").over(by_time)).where("state IS NOT NULL")
    return periods.select("row_id", "state.*", F.col("at").alias("valid_from"), "valid_to").unionByName(untouched)


def _state(line: Column, change: Column) -> Column:
    """The values of a line after its latest change; NULL if there is no line or it was deleted."""
    applies = F.coalesce(change["changed_at"] > line["received_at"], change.isNotNull())
    updated = applies & (change["kind"] == "update")
    values = [
        (F.when(updated, F.coalesce(change[c], line[c])).otherwise(line[c]) if c in _CORRECTED else line[c]).alias(c) for c in _OTHERS
    ]
    return F.when(line.isNotNull() & ~(applies & F.coalesce(change["kind"] == "delete", F.lit(False))), F.struct(*values))


def revenue_restatement(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Each month's revenue before and after corrections, with the lines changed and removed.

    Only three columns of the lines are read, and each line meets its latest correction once;
    both revenues come from the same pass.
    """
    latest = latest_corrections(corrections).select("_row_id", "_kind", "_new_sales")
    joined = join_lookup(lines.select("row_id", "order_date", "sales"), latest, F.col("row_id") == F.col("_row_id"), "left")
    removed = F.coalesce(F.col("_kind") == "delete", F.lit(False))
    corrected = F.when(F.col("_kind") == "update", F.coalesce("_new_sales", "sales")).otherwise(F.col("sales"))
    none = F.lit(0).cast("decimal(18,4)")
    months = joined.groupBy(month_start().alias("sales_month")).agg(
        F.sum(F.coalesce("sales", none)).alias("_reported"),
        F.sum(F.when(removed, none).otherwise(F.coalesce(corrected, none))).alias("_corrected"),
        F.count_if(~removed & ~corrected.eqNullSafe(F.col("sales"))).alias("changed_lines"),
        F.count_if(removed).alias("removed_lines"),
    )
    moved = F.col("_corrected") - F.col("_reported")
    return months.select(
        "sales_month",
        money("_reported").alias("reported_revenue"),
        money("_corrected").alias("corrected_revenue"),
        money(moved).alias("restatement"),
        percent_of(moved, F.col("_reported")).alias("restatement_percent"),
        "changed_lines",
        "removed_lines",
    ).orderBy(F.asc_nulls_first("sales_month"))


REVENUE_RESTATEMENT_SQL = f"""
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) AS n
                          FROM line_corrections) WHERE n = 1),
l AS (SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS sales_month, o.sales, lower(c.change_type) IS NOT DISTINCT FROM 'delete' AS gone,
             CASE WHEN lower(c.change_type) = 'update' THEN coalesce(c.new_sales, o.sales) ELSE o.sales END AS after
      FROM order_lines o LEFT JOIN c ON o.row_id = c.row_id),
m AS (SELECT sales_month, coalesce(sum(sales), 0) AS old, coalesce(sum(after) FILTER (WHERE NOT gone), 0) AS new,
             count(*) FILTER (WHERE NOT gone AND after IS DISTINCT FROM sales) AS changed_lines,
             count(*) FILTER (WHERE gone) AS removed_lines FROM l GROUP BY sales_month)
SELECT sales_month, {sql_money("old")} AS reported_revenue, {sql_money("new")} AS corrected_revenue,
       {sql_money("new - old")} AS restatement, {sql_ratio("new - old", "old", 100)} AS restatement_percent, changed_lines, removed_lines
FROM m
"""
