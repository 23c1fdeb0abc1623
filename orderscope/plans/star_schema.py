"""The flat order lines as a fact table with four dimensions."""

from __future__ import annotations

import os
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.functions import money
from orderscope.plans.maintenance import dedup_order_lines
from orderscope.sources.schema import ORDER_LINE_COLUMNS
from orderscope.sources.sinks import read_table, replace_table

#: The key of the extra row to which lines without a value refer. Other keys start with #.
UNKNOWN = "unknown"
PLACE = ["country", "region", "state", "city", "postal_code"]
#: Dimension, its key in the fact table, and what the key is made from.
DIMENSIONS = {"dim_customer": "customer_key", "dim_product": "product_key", "dim_location": "location_key", "dim_date": "date_key"}


def _key(value: str) -> Column:
    return F.coalesce(F.concat(F.lit("#"), F.col(value).cast("string")), F.lit(UNKNOWN))


def fact_sales(lines: DataFrame) -> DataFrame:
    """Each distinct line once, with a key into every dimension."""
    return dedup_order_lines(lines).select(
        "row_id", "order_id", "ship_date", "ship_mode", "sales",
        _key("customer_id").alias("customer_key"), _key("product_id").alias("product_key"),
        _place_key().alias("location_key"), _key("order_date").alias("date_key"),
    )


def _place_key() -> Column:
    """The five parts as one text, in which a NULL differs from any value."""
    return F.to_json(F.array(*PLACE))


def _moment() -> Column:
    """Order date, then row id, as one number that grows with them; NULLs come first.

    Spark can keep the greatest number per group in a hash table. For the greatest struct it
    would sort all lines.
    """
    day = F.coalesce(F.unix_date("order_date").cast("long"), F.lit(-(2**31) - 1)).cast("decimal(10,0)")
    row = F.coalesce(F.col("row_id").cast("decimal(20,0)"), F.lit(Decimal(-(2**63) - 1)))
    return day * F.lit(Decimal(10**20)) + row


def _latest(lines: DataFrame, name: str, key: str, attributes: list[str]) -> DataFrame:
    """One row per id with each attribute's latest known value, and one for lines without an id.

    Lines that agree in the id and all attributes are reduced to their latest moment first, so
    only the variants of each id are sorted.
    """

    def latest(attribute: str) -> Column:
        seen = F.struct(F.col("_moment"), F.col(attribute).alias("value"))
        return F.max(F.when(F.col(attribute).isNotNull(), seen))["value"].alias(attribute)

    variants = lines.where(F.col(name).isNotNull()).groupBy(name, *attributes).agg(F.max(_moment()).alias("_moment"))
    known = variants.groupBy(name).agg(*[latest(a) for a in attributes])
    keyed = known.select(_key(name).alias(key), name, *attributes)
    return keyed.unionByName(lines.sparkSession.createDataFrame([(UNKNOWN,)], f"{key} string"), allowMissingColumns=True)


def dim_customer(lines: DataFrame) -> DataFrame:
    return _latest(lines, "customer_id", "customer_key", ["customer_name", "segment"])


def dim_product(lines: DataFrame) -> DataFrame:
    return _latest(lines, "product_id", "product_key", ["product_name", "category", "sub_category"])


def dim_location(lines: DataFrame) -> DataFrame:
    """One row per distinct place, NULL parts included."""
    return lines.select(*PLACE).distinct().select(_place_key().alias("location_key"), *PLACE)


def dim_date(lines: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order, and one row for undated lines."""
    span = lines.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    days = days.select(
        _key("day").alias("date_key"), "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"),
        F.month("day").alias("month"), F.weekday("day").alias("weekday"),
    )
    return days.unionByName(lines.sparkSession.createDataFrame([(UNKNOWN,)], "date_key string"), allowMissingColumns=True)


def build_star_schema(lines: DataFrame, folder: str) -> DataFrame:
    """Write ``fact_sales`` and its four dimensions under ``folder``, replacing an earlier run.

    Returns one row per table, read back: ``table_name``, ``row_count`` and ``revenue``, the
    sales of the fact rows that find a row in that table. A dimension that lacked a key or held
    one twice would show another revenue than ``fact_sales``.
    """
    spark = lines.sparkSession
    lines = lines.select(*ORDER_LINE_COLUMNS)
    makers = [fact_sales, dim_customer, dim_product, dim_location, dim_date]
    tables = {}
    for maker in makers:
        path = os.path.join(folder, maker.__name__)
        replace_table(maker(lines), path)
        tables[maker.__name__] = read_table(spark, path)
    fact = tables["fact_sales"]
    sums = [fact.agg(F.count("*").alias("row_count"), money(F.sum("sales")).alias("revenue")).select(F.lit("fact_sales").alias("table_name"), "*")]
    for name, key in DIMENSIONS.items():
        # Summed per key first, so a large customer is one row when it meets its dimension.
        sales = fact.groupBy(key).agg(F.sum("sales").alias("sales"))
        joined = tables[name].select(key).join(sales, key, "left")
        sums.append(joined.agg(F.count("*").alias("row_count"), money(F.sum("sales")).alias("revenue")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, sums)


BUILD_STAR_SCHEMA_SQL = f"""
WITH l AS (SELECT DISTINCT {", ".join(ORDER_LINE_COLUMNS)} FROM order_lines),
r AS (SELECT CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS revenue FROM l),
n AS (
  SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM l
  UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id) + 1 FROM l
  UNION ALL SELECT 'dim_product', count(DISTINCT product_id) + 1 FROM l
  UNION ALL SELECT 'dim_location', count(*) FROM (SELECT DISTINCT {", ".join(PLACE)} FROM l)
  UNION ALL SELECT 'dim_date', coalesce(date_diff('day', min(order_date), max(order_date)) + 1, 0) + 1 FROM l)
SELECT table_name, row_count, revenue FROM n, r
"""
