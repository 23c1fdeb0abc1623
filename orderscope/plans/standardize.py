"""Repair of spelling variants, stray white space and shortened postal codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.functions.sqltext import sql_columns
from orderscope.operators.joins import join_lookup
from orderscope.session import scratch_path
from orderscope.sources.schema import ORDER_LINE_COLUMNS

TEXTS = [
    "order_id", "ship_mode", "customer_id", "customer_name", "segment", "country", "city", "state", "postal_code",
    "region", "product_id", "category", "sub_category", "product_name",
]
SPELT = [c for c in TEXTS if c not in ("order_id", "customer_id", "postal_code", "product_id")]


def _trimmed(name: str) -> Column:
    """Without white space at either end, such as no-break spaces."""
    return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")


def usual_spellings(lines: DataFrame) -> DataFrame:
    """``(column_name, value, usual)`` for every value that is not the usual spelling of itself.

    Values of a column that differ only in capitals are one value; the spelling on most lines
    is the usual one, ties go to the lowest by code point.
    """
    counted = lines.unpivot([], SPELT, "column_name", "value").where("value IS NOT NULL").groupBy("column_name", "value").count()
    folded = F.lower("value").alias("folded")
    best = counted.groupBy("column_name", folded).agg(F.min(F.struct((-F.col("count")).alias("less"), "value")).alias("best"))
    return (
        counted.select("column_name", "value", folded)
        .join(best.select("column_name", "folded", F.col("best.value").alias("usual")), ["column_name", "folded"])
        .where(F.col("value") != F.col("usual"))
        .select("column_name", "value", "usual")
    )


def standardize_order_lines(lines: DataFrame) -> DataFrame:
    """Every stored line with one spelling per value; doing it again changes nothing.

    White space at the ends of text goes, postal codes of one to four digits get their leading
    zeros back, and descriptive values take their usual spelling. Only the variants are looked
    up, and Spark broadcasts them where they are few; a column without variants has none to find.
    """
    spark = lines.sparkSession
    short = F.col("postal_code").rlike("^[0-9]{1,4}$")
    tidy = lines.withColumns({c: _trimmed(c) for c in TEXTS}).withColumn(
        "postal_code", F.when(short, F.lpad("postal_code", 5, "0")).otherwise(F.col("postal_code"))
    )
    path = scratch_path(spark, "usual-spellings")
    usual_spellings(tidy).write.partitionBy("column_name").parquet(path)
    schema = "value string, usual string, column_name string"
    variants = spark.read.schema(schema).parquet(path)
    for name in [row[0] for row in variants.select("column_name").distinct().collect()]:
        lookup = variants.where(F.col("column_name") == name).select(F.col("value").alias("_value"), F.col("usual").alias("_usual"))
        tidy = join_lookup(tidy, lookup, F.col(name) == F.col("_value"), "left")
        tidy = tidy.withColumn(name, F.coalesce("_usual", name)).drop("_value", "_usual")
    return tidy.select(*ORDER_LINE_COLUMNS)


_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_TRIMMED = {c: f"regexp_replace({c}, '^{_SPACE}|{_SPACE}$', '', 'g')" for c in TEXTS}
_USUAL = {
    c: f"first_value({c}) OVER (PARTITION BY lower({c}) ORDER BY n_{c} DESC, {c})" for c in SPELT
}

STANDARDIZE_ORDER_LINES_SQL = f"""
WITH t AS (SELECT {sql_columns(ORDER_LINE_COLUMNS, _TRIMMED)} FROM order_lines),
n AS (SELECT *, {", ".join(f"count(*) OVER (PARTITION BY {c}) AS n_{c}" for c in SPELT)} FROM t)
SELECT {sql_columns(ORDER_LINE_COLUMNS, _USUAL | {"postal_code": "CASE WHEN regexp_full_match(postal_code, '[0-9]{1,4}') THEN lpad(postal_code, 5, '0') ELSE postal_code END"})}
FROM n
"""
