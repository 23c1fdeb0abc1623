"""Result tables that a stream keeps up to date as export files arrive.

Each function processes the files that are new in ``landing``, updates the table at
``output`` and stops. The checkpoint folder remembers which files were read and holds the
state: the keys seen so far and the running sums, on disk. So a refresh reads only new files,
a restart neither loses nor repeats a line, and a file delivered again changes nothing.

A feed line is identified by its source file and row id text.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orderscope.functions import mean_of, money, month_start
from orderscope.sources.feed import SQL_FEED_DATE, conform_order_feed, parse_feed_date
from orderscope.sources.schema import FEED_SCHEMA
from orderscope.sources.sinks import read_table, replace_table
from orderscope.streaming.feed import FIRST_RECEIPTS_SQL, utc_date

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LATE_AFTER_DAYS = 7
SLOW_DAYS = 6
#: Later than any receipt; stands for a receipt without a time.
NEVER = (1 << 63) - 1


def _arriving(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _refresh(
    totals: DataFrame, values: list[str], columns: list[Column | str], checkpoint: str, output: str, wanted: Column | None = None
) -> None:
    """Carry the grouped sums of a stream on and write them, or the ``wanted`` ones, as the table at ``output``.

    The sums stay in the stream's state, from which the table is written, so stopping in
    between only means that the next refresh writes it. ``values`` names the stored parts.
    Before the first file arrives there is no table.
    """
    spark = totals.sparkSession
    with _state_on_disk(spark):
        started = totals.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
        started.trigger(availableNow=True).start().awaitTermination()
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return
    # Several stored parts are called count, so they are named by their place.
    stored = StructType([StructField(name, field.dataType) for name, field in zip(values, state.schema["value"].dataType, strict=True)])
    table = state.select("key.*", F.col("value").cast(stored).alias("value")).select("*", "value.*")
    replace_table(table.where(F.lit(True) if wanted is None else wanted).select(*columns), output)


def _running_totals(lines: DataFrame, group: str, distinct: dict[str, str]) -> DataFrame:
    """Per ``group`` the lines, their sales and the distinct values of some columns.

    Each line gives a fact for itself and one for each value to count. Facts seen before are
    dropped, so the distinct counts become sums that the stream can carry on.
    """

    def fact(kind: str, *key: Column | str) -> Column:
        parts = [F.col(part) if isinstance(part, str) else part for part in key]
        sales = F.col("sales") if kind == "lines" else F.lit(None).cast("decimal(18,4)")
        return F.struct(F.lit(kind).alias("kind"), F.to_json(F.array(*[part.cast("string") for part in parts])).alias("key"), sales.alias("sales"))

    counted = [F.when(F.col(column).isNotNull(), fact(name, group, column)) for name, column in distinct.items()]
    facts = lines.select(group, F.explode(F.array_compact(F.array(fact("lines", "source_file", "row_text"), *counted))).alias("fact"))
    first = facts.select(group, "fact.*").dropDuplicates(["kind", "key"])
    counts = [F.count_if(F.col("kind") == name).alias(name) for name in ("lines", *distinct)]
    return first.groupBy(group).agg(counts[0], F.sum("sales").alias("revenue"), *counts[1:])


def _typed(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    raw = _arriving(spark, landing, files_per_batch).withColumn("row_text", F.col("row_id"))
    return conform_order_feed(raw, keep=["row_text"])


#: How the state keeps a sum: beside it stands whether it has had no value yet.
REVENUE = ["revenue", "no_sum"]


def _revenue() -> Column:
    return money(F.when(~F.col("no_sum"), F.col("revenue"))).alias("total_revenue")


def refresh_monthly_revenue(spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = 100) -> None:
    """Lines, revenue and distinct orders per order month of the dated lines."""
    dated = _typed(spark, landing, files_per_batch).where("order_date IS NOT NULL").withColumn("sales_month", month_start())
    totals = _running_totals(dated, "sales_month", {"total_orders": "order_id"})
    columns = ["sales_month", "lines", _revenue(), "total_orders"]
    _refresh(totals, ["lines", *REVENUE, "total_orders"], columns, checkpoint, output)


def refresh_region_kpis(spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = 100) -> None:
    """Lines, revenue, distinct orders and customers per region, as received."""
    lines = _typed(spark, landing, files_per_batch)
    totals = _running_totals(lines, "region", {"total_orders": "order_id", "unique_customers": "customer_id"})
    columns = ["region", "lines", _revenue(), "total_orders", "unique_customers"]
    _refresh(totals, ["lines", *REVENUE, "total_orders", "unique_customers"], columns, checkpoint, output)


def refresh_shipping_monitor(spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = 100) -> None:
    """Shipped lines, mean shipping days and slow lines per ship week and ship mode.

    A week is named by its Monday. Rows that agree in source file, row id, ship mode and both
    dates are one line.
    """
    same = ["source_file", "row_id", "ship_mode", "order_date", "ship_date"]
    lines = _arriving(spark, landing, files_per_batch).select(*same).dropDuplicates(same)
    ordered, shipped = parse_feed_date(F.col("order_date")), parse_feed_date(F.col("ship_date"))
    lines = lines.select(
        F.trunc(shipped, "week").alias("ship_week"),
        F.regexp_replace("ship_mode", r"(?U)^\s+|\s+$", "").alias("ship_mode"),
        F.datediff(shipped, ordered).alias("days"),
    ).where("days IS NOT NULL")
    weeks = lines.groupBy("ship_week", "ship_mode").agg(
        F.count("*").alias("shipped_lines"), F.sum("days").alias("days"), F.count_if(F.col("days") >= SLOW_DAYS).alias("slow_lines")
    )
    columns = ["ship_week", "ship_mode", "shipped_lines", mean_of("days", "shipped_lines").alias("average_shipping_days"), "slow_lines"]
    _refresh(weeks, ["shipped_lines", "days", "slow_lines"], columns, checkpoint, output)


def refresh_late_lines(
    spark: SparkSession, landing: str, output: str, checkpoint: str, late_after_days: int = LATE_AFTER_DAYS, files_per_batch: int = 100
) -> None:
    """Lines received more than ``late_after_days`` after their order date, as a side table.

    A line counts at its earliest receipt, which may arrive after a later one. The state holds
    that receipt for every line, so an earlier one can still clear a late line.
    """
    received = F.coalesce(F.unix_micros("received_at"), F.lit(NEVER)).alias("received")
    lag = F.datediff(utc_date(F.col("received_at")), F.col("order_date")).alias("lag_days")
    # Of receipts at the same time the lowest order_id counts, NULL last.
    receipt = F.struct(received, F.col("order_id").isNull(), "order_id", "row_id", "order_date", lag)
    dated = _typed(spark, landing, files_per_batch).where("order_date IS NOT NULL")
    first = dated.groupBy("source_file", "row_text").agg(F.min(receipt).alias("line"))
    received_at = F.timestamp_micros("line.received").alias("received_at")
    columns = ["source_file", "line.row_id", "line.order_id", "line.order_date", received_at, "line.lag_days"]
    _refresh(first, ["line"], columns, checkpoint, output, F.col("line.lag_days") > late_after_days)


def late_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines that are late by their earliest receipt so far."""
    return read_table(spark, output)


STREAMING_SHIPPING_MONITOR_SQL = f"""
WITH r AS (SELECT DISTINCT source_file, row_id, ship_mode, order_date, ship_date FROM order_feed),
t AS (SELECT {SQL_FEED_DATE.format(c="ship_date")} AS s, {SQL_FEED_DATE.format(c="order_date")} AS o, trim(ship_mode) AS ship_mode FROM r)
SELECT date_trunc('week', s)::DATE AS ship_week, ship_mode, count(*) AS shipped_lines,
       CAST(round(CAST(sum(date_diff('day', o, s)) AS DECIMAL(18,0)) / count(*), 2) AS DECIMAL(38,2)) AS average_shipping_days,
       count(*) FILTER (WHERE date_diff('day', o, s) >= {SLOW_DAYS}) AS slow_lines
FROM t WHERE s IS NOT NULL AND o IS NOT NULL GROUP BY ALL
"""

STREAMING_MONTHLY_REVENUE_SQL = f"""{FIRST_RECEIPTS_SQL}
SELECT date_trunc('month', order_date)::DATE AS sales_month, count(*) AS lines,
       CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_revenue, count(DISTINCT order_id) AS total_orders
FROM firsts WHERE order_date IS NOT NULL GROUP BY 1
"""

STREAMING_REGION_KPIS_SQL = f"""{FIRST_RECEIPTS_SQL}
SELECT region, count(*) AS lines, CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers
FROM firsts GROUP BY region
"""

STREAMING_LATE_LINES_SQL = f"""{FIRST_RECEIPTS_SQL}
SELECT source_file, row_id, order_id, order_date, received_at,
       CAST(date_diff('day', order_date, CAST(timezone('UTC', received_at) AS DATE)) AS INT) AS lag_days
FROM firsts
WHERE date_diff('day', order_date, CAST(timezone('UTC', received_at) AS DATE)) > 7
"""
