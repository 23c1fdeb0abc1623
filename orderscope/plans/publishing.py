"""A clean order-line table that is kept up to date month by month.

The table is worked out anew from stored lines, feed and corrections, but only the months
whose rows changed are written. Changes are found by comparing a count and two checksums per
month with those of the published files themselves, so a run that was cut short is made
good by the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from orderscope.functions.sqltext import sql_columns
from orderscope.operators.joins import with_presence
from orderscope.plans.maintenance import (
    MAX_ROWS_PER_FILE,
    apply_line_corrections,
    dedup_order_lines,
    latest_feed_lines,
)
from orderscope.plans.quality import QUARANTINE_BAD_LINES_SQL, with_failure_reasons
from orderscope.session import scratch_path
from orderscope.sources.feed import CONFORMED_FEED_COLUMNS_SQL, conform_order_feed
from orderscope.sources.schema import ORDER_LINE_COLUMNS

MONTH = ["order_year", "order_month"]
#: The folder name that Spark gives to a NULL partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def current_lines(lines: DataFrame, feed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Order lines after loading the feed and applying later corrections, each row once.

    The latest feed line of each row_id replaces its stored copies. A correction counts only
    if it was made after the feed line it would change was received.
    """
    path = scratch_path(lines.sparkSession, "incoming-lines")
    latest_feed_lines(conform_order_feed(feed), keep=["received_at"]).write.parquet(path)
    incoming = lines.sparkSession.read.parquet(path)
    untouched = with_presence(lines, incoming.select("row_id"), "row_id", "_replaced").where("NOT _replaced").drop("_replaced")
    loaded = untouched.withColumn("received_at", F.lit(None).cast("timestamp")).unionByName(incoming)
    return dedup_order_lines(apply_line_corrections(loaded, corrections, received="received_at"))


def refresh_order_lines(
    lines: DataFrame, feed: DataFrame, corrections: DataFrame, clean: str, quarantine: str
) -> dict[str, int]:
    """Bring the tables at ``clean`` and ``quarantine`` up to date.

    Lines that break a validation rule go to ``quarantine`` with their ``reasons``, all others
    to ``clean``; both are partitioned by order year and month. A quarantined line moves to
    ``clean`` once the feed or a correction mends it. Returns how many months were written in
    each table. :func:`published_lines` reads them.
    """
    checked = with_failure_reasons(current_lines(lines, feed, corrections))
    failing = F.size("reasons") > 0
    return {
        "clean": publish_changed_months(checked.where(~failing).drop("reasons"), clean),
        "quarantine": publish_changed_months(checked.where(failing), quarantine),
    }


def published_lines(spark: SparkSession, path: str) -> DataFrame:
    """A published table without its partition columns."""
    return spark.read.parquet(path).drop(*MONTH)


def publish_changed_months(rows: DataFrame, path: str) -> int:
    """Make the table at ``path`` equal to ``rows(order_date, ...)``, month by month.

    Months whose rows are the same keep their files. A month that has lost all its rows gets
    an empty file. Returns the number of months written.
    """
    spark = rows.sparkSession
    dated = rows.select("*", F.year("order_date").alias(MONTH[0]), F.month("order_date").alias(MONTH[1]))
    old = _published(spark, path, dated.schema)
    if old is None:
        _write(dated, path, "static")
        return _checksums(_published(spark, path, dated.schema)).count()
    columns = ["rows", "first", "second"]
    before, after = [_checksums(df).select(*MONTH, F.struct(*columns).alias(name)) for df, name in ((old, "before"), (dated, "after"))]
    same_month = reduce(Column.__and__, [before[c].eqNullSafe(after[c]) for c in MONTH])
    # One row per month at most.
    changed = (
        before.join(after, same_month, "full")
        .where(~F.col("before").eqNullSafe(F.col("after")))
        .select(*[F.coalesce(before[c], after[c]).alias(c) for c in MONTH], F.col("after").isNull().alias("gone"))
        .collect()
    )
    kept = [row for row in changed if not row["gone"]]
    if kept:
        _write(dated.where(reduce(Column.__or__, [_in_month(row[0], row[1]) for row in kept])), path, "dynamic")
    for row in changed:
        if row["gone"]:
            folders = [f"{name}={NULL_FOLDER if row[name] is None else row[name]}" for name in MONTH]
            rows.limit(0).coalesce(1).write.mode("overwrite").parquet("/".join([path.rstrip("/"), *folders]))
    return len(changed)


def _write(dated: DataFrame, path: str, mode: str) -> None:
    (
        dated.hint("rebalance", *MONTH)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy(*MONTH)
        .parquet(path)
    )


def _published(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _checksums(dated: DataFrame) -> DataFrame:
    """Per month the number of rows and two sums over their hashes, whatever their order."""
    columns = [c for c in dated.columns if c not in MONTH]
    # Hashes skip NULLs, so where they stand is hashed too.
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return dated.groupBy(*MONTH).agg(
        F.count("*").alias("rows"),
        F.sum(F.xxhash64(*values).cast("decimal(20,0)")).alias("first"),
        F.sum(F.xxhash64(F.lit("second"), *values).cast("decimal(20,0)")).alias("second"),
    )


def _in_month(year: int | None, month: int | None) -> Column:
    """A range of dates, which the reader can check against the statistics of its files."""
    if year is None:
        return F.col("order_date").isNull()
    first = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    return (F.col("order_date") >= first) & (F.col("order_date") < F.add_months(first, 1))


CURRENT_LINES_SQL = f"""
WITH f AS (SELECT {CONFORMED_FEED_COLUMNS_SQL}, source_file, received_at FROM order_feed),
n AS (SELECT * EXCLUDE (k, source_file) FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC, source_file DESC,
        {", ".join(f"{c} DESC NULLS LAST" for c in ORDER_LINE_COLUMNS)}) AS k FROM f WHERE row_id IS NOT NULL) WHERE k = 1),
o AS (SELECT {", ".join(ORDER_LINE_COLUMNS)}, NULL::TIMESTAMPTZ AS received_at FROM order_lines
      WHERE row_id NOT IN (SELECT row_id FROM n) UNION ALL SELECT * FROM n),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) AS k
        FROM line_corrections) WHERE k = 1),
j AS (SELECT o.*, lower(c.change_type) AS kind, c.new_sales, c.new_ship_date, c.new_ship_mode
      FROM o LEFT JOIN c ON o.row_id = c.row_id AND (o.received_at IS NULL OR c.changed_at > o.received_at))
SELECT DISTINCT {sql_columns(ORDER_LINE_COLUMNS, {c: f"coalesce(new_{c}, {c})" for c in ("sales", "ship_date", "ship_mode")})}
FROM j WHERE kind IS DISTINCT FROM 'delete'
"""

REFRESH_ORDER_LINES_SQL = f"""
WITH order_lines_now AS ({CURRENT_LINES_SQL}),
bad AS ({QUARANTINE_BAD_LINES_SQL.replace("FROM order_lines)", "FROM order_lines_now)")})
SELECT * FROM order_lines_now EXCEPT SELECT * EXCLUDE (reasons) FROM bad
"""
