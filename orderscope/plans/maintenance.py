"""Table maintenance: deduplication, corrections, feed upserts and reconciliation.

Every job here is a pure function of its inputs, so writing its result again
(after a failure, or on a rerun) produces the same table. Latest-wins choices
use ``max`` over a struct ordered by the deciding fields, which Spark
aggregates partially on the map side, instead of a window that would need
every version of a key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.sources.feed import (
    CONFORMED_FEED_COLUMNS_SQL,
    SQL_FEED_DATE,
    SQL_PLAIN_DECIMAL,
    SQL_WHOLE_NUMBER,
    conform_order_feed,
    parse_feed_date,
    parse_plain_decimal,
    parse_whole_number,
)
from orderscope.functions import money
from orderscope.operators.joins import ids_present, join_lookup, with_presence
from orderscope.sources.schema import ORDER_LINE_COLUMNS


#: So many hashes take some 200 MB in each executor.
BROADCAST_HASHES = 4_000_000


def dedup_order_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct full row (all 18 columns, NULL equal to NULL).

    Equal rows have equal hashes, so only rows whose hash repeats are compared in full; all
    others stay where they are.
    """
    hashed = lines.select(*ORDER_LINE_COLUMNS, F.xxhash64(*ORDER_LINE_COLUMNS).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count("*").alias("_copies")).where("_copies > 1").select(F.col("_hash").alias("_repeated"))
    marked = join_lookup(hashed, repeated, F.col("_hash") == F.col("_repeated"), "left", BROADCAST_HASHES)
    single, several = [marked.where(which).select(*ORDER_LINE_COLUMNS) for which in ("_repeated IS NULL", "_repeated IS NOT NULL")]
    return single.unionByName(several.distinct())


DEDUP_ORDER_LINES_SQL = f"SELECT DISTINCT {', '.join(ORDER_LINE_COLUMNS)} FROM order_lines"

_CORRECTED = ["sales", "ship_date", "ship_mode"]


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """The deciding correction per row_id: greatest changed_at, then change_id.

    Repeated correction rows are the same correction, so they cannot change
    the choice.
    """
    latest = corrections.groupBy("row_id").agg(
        F.max(
            F.struct(
                "changed_at",
                "change_id",
                F.lower(F.col("change_type")).alias("kind"),
                F.col("new_sales").alias("sales"),
                F.col("new_ship_date").alias("ship_date"),
                F.col("new_ship_mode").alias("ship_mode"),
            )
        ).alias("c")
    )
    return latest.select(
        F.col("row_id").alias("_row_id"),
        F.col("c.changed_at").alias("_changed_at"),
        F.col("c.kind").alias("_kind"),
        *[F.col(f"c.{c}").alias(f"_new_{c}") for c in _CORRECTED],
    )


def apply_line_corrections(lines: DataFrame, corrections: DataFrame, received: str | None = None) -> DataFrame:
    """Order lines with each row_id's latest correction applied.

    A delete removes every stored copy of the row_id; an update replaces
    sales, ship_date and ship_mode where the correction gives a value. Only
    lines that have a correction are joined with it, on row_id (a near-unique
    key, so no skew); all others pass through unchanged and are not shuffled.

    ``received`` may name a column that tells when a line was received: a correction
    made at or before that time was already known and changes nothing.
    """
    latest = latest_corrections(corrections)
    marked = with_presence(lines, corrections.select("row_id"), "row_id", "_corrected")
    joined = join_lookup(marked.where("_corrected"), latest, F.col("row_id") == F.col("_row_id"))
    if received:
        known = F.coalesce(F.col("_changed_at") <= F.col(received), F.lit(False))
        joined = joined.withColumn("_kind", F.when(~known, F.col("_kind")))
    kept = joined.where(F.col("_kind").isNull() | (F.col("_kind") != "delete"))
    is_update = F.col("_kind") == "update"
    out = [
        F.when(is_update, F.coalesce(F.col(f"_new_{c}"), F.col(c))).otherwise(F.col(c)).alias(c)
        if c in _CORRECTED
        else F.col(c)
        for c in ORDER_LINE_COLUMNS
    ]
    return marked.where("NOT _corrected").select(*ORDER_LINE_COLUMNS).unionByName(kept.select(*out))


APPLY_LINE_CORRECTIONS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM line_corrections),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) AS n FROM c)
      WHERE n = 1)
SELECT o.row_id, o.order_id, o.order_date,
       CASE WHEN lower(l.change_type) = 'update' THEN coalesce(l.new_ship_date, o.ship_date) ELSE o.ship_date END AS ship_date,
       CASE WHEN lower(l.change_type) = 'update' THEN coalesce(l.new_ship_mode, o.ship_mode) ELSE o.ship_mode END AS ship_mode,
       o.customer_id, o.customer_name, o.segment, o.country, o.city, o.state, o.postal_code, o.region,
       o.product_id, o.category, o.sub_category, o.product_name,
       CASE WHEN lower(l.change_type) = 'update' THEN coalesce(l.new_sales, o.sales) ELSE o.sales END AS sales
FROM order_lines o LEFT JOIN l ON o.row_id = l.row_id
WHERE l.change_type IS NULL OR lower(l.change_type) <> 'delete'
"""


def latest_feed_lines(conformed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per parsed row_id, the feed line received last (then the greatest source_file, then
    the greatest values in column order). ``keep`` may add received_at and source_file."""
    keyed = conformed.where(F.col("row_id").isNotNull())
    others = [c for c in ORDER_LINE_COLUMNS if c != "row_id"]
    latest = keyed.groupBy("row_id").agg(
        F.max(F.struct("received_at", "source_file", *others)).alias("f")
    )
    return latest.select("row_id", "f.*").select(*ORDER_LINE_COLUMNS, *keep)


def upsert_feed(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """The order-line table after loading the raw feed: the latest feed line
    of each row_id replaces every stored copy of that row_id, new row_ids are
    added, all other lines stay as stored. Loading the same feed into the
    result again returns the result unchanged. Only a compact set of the
    incoming ids is compared with the stored lines, which are not shuffled."""
    incoming = latest_feed_lines(conform_order_feed(feed)).checkpoint(eager=True)
    untouched = with_presence(lines, incoming.select("row_id"), "row_id", "_replaced").where("NOT _replaced")
    return untouched.select(*ORDER_LINE_COLUMNS).unionByName(incoming)


LOAD_ORDER_FEED_INCREMENTAL_SQL = f"""
WITH f AS (SELECT {CONFORMED_FEED_COLUMNS_SQL}, source_file, received_at FROM order_feed),
l AS (SELECT * EXCLUDE (n) FROM (
        SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC, source_file DESC) AS n
        FROM f WHERE row_id IS NOT NULL) WHERE n = 1)
SELECT {", ".join(ORDER_LINE_COLUMNS)} FROM order_lines WHERE row_id NOT IN (SELECT row_id FROM l)
UNION ALL
SELECT {", ".join(ORDER_LINE_COLUMNS)} FROM l
"""


def feed_load_reconciliation(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Per export file: rows, distinct line ids, unparseable dates and sales,
    lines already in the order-line table, and the receipt time span.

    Only the feed's ids are looked up in the line table (see
    :func:`orderscope.operators.joins.ids_present`)."""
    parsed = feed.select(
        "source_file",
        "received_at",
        F.col("row_id").alias("_row_text"),
        parse_whole_number(F.col("row_id")).alias("_row_id"),
        parse_feed_date(F.col("order_date")).isNull().alias("_bad_date"),
        parse_plain_decimal(F.col("sales")).isNull().alias("_bad_sales"),
    )
    known = ids_present(lines, parsed.select(F.col("_row_id").alias("row_id")), "row_id")
    known = known.select(F.col("row_id").alias("_known"))
    flagged = parsed.join(known, parsed["_row_id"] == known["_known"], "left")
    return (
        flagged.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("feed_rows"),
            F.count_distinct("_row_text").alias("distinct_row_ids"),
            F.count_if("_bad_date").alias("bad_order_dates"),
            F.count_if("_bad_sales").alias("bad_sales"),
            F.count_if(F.col("_known").isNotNull()).alias("existing_rows"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .orderBy(F.asc_nulls_first("source_file"))
    )


FEED_LOAD_RECONCILIATION_SQL = f"""
WITH p AS (SELECT source_file, received_at, row_id AS t, {SQL_WHOLE_NUMBER.format(c="row_id")} AS id,
                  {SQL_FEED_DATE.format(c="order_date")} IS NULL AS bad_date,
                  {SQL_PLAIN_DECIMAL.format(c="sales")} IS NULL AS bad_sales FROM order_feed),
k AS (SELECT DISTINCT row_id FROM order_lines WHERE row_id IS NOT NULL)
SELECT source_file, count(*) AS feed_rows, count(DISTINCT t) AS distinct_row_ids,
       count(*) FILTER (WHERE bad_date) AS bad_order_dates, count(*) FILTER (WHERE bad_sales) AS bad_sales,
       count(k.row_id) AS existing_rows, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM p LEFT JOIN k ON p.id = k.row_id GROUP BY source_file
"""


def feed_lateness_by_file(feed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per export file, as received: lines, lines received more than
    ``late_after_days`` after their order date (UTC receipt day) and their
    revenue: the exports that lag most."""
    typed = conform_order_feed(feed)
    received_day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    late = F.datediff(received_day, F.col("order_date")) > late_after_days
    return (
        typed.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(late).alias("late_lines"),
            F.sum(F.when(late, F.col("sales"))).alias("_late_rev"),
        )
        .select("source_file", "lines", "late_lines", money("_late_rev").alias("late_revenue"))
        .orderBy(F.desc("late_lines"), F.asc_nulls_first("source_file"))
    )


FEED_LATENESS_BY_FILE_SQL = f"""
WITH t AS (SELECT source_file, {SQL_FEED_DATE.format(c="order_date")} AS d, {SQL_PLAIN_DECIMAL.format(c="sales")} AS s,
                  CAST(timezone('UTC', received_at) AS DATE) AS r FROM order_feed)
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE date_diff('day', d, r) > 7) AS late_lines,
       CAST(round(sum(s) FILTER (WHERE date_diff('day', d, r) > 7), 2) AS DECIMAL(38,2)) AS late_revenue
FROM t GROUP BY source_file
"""


def with_order_period(lines: DataFrame) -> DataFrame:
    """Order lines plus order_year and order_month (NULL for undated lines)."""
    return lines.select(
        *ORDER_LINE_COLUMNS,
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
    )


# Upper bound on rows per written file, so a busy month is split into
# several files even inside one task.
MAX_ROWS_PER_FILE = 5_000_000


def write_partitioned_by_month(lines: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with the lines, partitioned by order year
    and month.

    The rows are brought together by month first, so each month gets few
    files. Spark sizes the tasks from the data it has shuffled: it splits a
    busy month over many tasks and merges quiet ones.
    """
    (
        with_order_period(lines)
        .hint("rebalance", "order_year", "order_month")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy("order_year", "order_month")
        .parquet(path)
    )


def read_partitioned_by_month(lines_path: str, spark) -> DataFrame:
    """Read a table written by :func:`write_partitioned_by_month`."""
    df = spark.read.parquet(lines_path)
    return df.select(
        *ORDER_LINE_COLUMNS,
        F.col("order_year").cast("int").alias("order_year"),
        F.col("order_month").cast("int").alias("order_month"),
    )
