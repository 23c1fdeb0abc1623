"""Filling missing fields of order lines from related lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.operators.joins import join_lookup
from orderscope.session import scratch_path
from orderscope.sources.schema import ORDER_LINE_COLUMNS

#: So many keys take some 400 MB in each executor.
BROADCAST_KEYS = 4_000_000

#: What each key tells about its lines. Later steps use the values that earlier ones filled.
STEPS = [
    ("order_id", ["order_date", "customer_id", "country", "city", "state", "postal_code"]),
    ("customer_id", ["customer_name", "segment"]),
    ("product_id", ["category", "sub_category", "product_name"]),
    ("state", ["region"]),
]


def fill_missing_fields(lines: DataFrame) -> DataFrame:
    """Order lines whose NULLs are filled with what most lines of the same key say.

    A value counts as known if more than half of the lines that have one agree on it, stored
    copies counted once; otherwise the field stays NULL. Existing values never change, and
    ``filled_columns`` names the fields that were filled. Filling the result again changes
    nothing.
    """
    rows = lines.select(*ORDER_LINE_COLUMNS, F.array().cast("array<string>").alias("filled_columns"))
    for n, (key, columns) in enumerate(STEPS):
        if n:
            # Each step reads the lines several times.
            path = scratch_path(lines.sparkSession, "filled-lines")
            rows.write.parquet(path)
            rows = lines.sparkSession.read.schema(rows.schema).parquet(path)
        rows = _filled(rows, key, columns)
    names = F.array(*[F.lit(c) for c in ORDER_LINE_COLUMNS])
    return rows.withColumn("filled_columns", F.array_intersect(names, "filled_columns"))


def _filled(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows`` with NULLs in ``columns`` filled; only lines that lack a value are joined."""
    lacking = F.col(key).isNotNull() & reduce(Column.__or__, [F.col(c).isNull() for c in columns])
    known = _known_values(rows, key, columns, lacking).withColumnRenamed(key, "_key")
    joined = join_lookup(rows.where(lacking), known, F.col(key) == F.col("_key"), "left")
    values = {c: F.col("_known")[c].cast(rows.schema[c].dataType) for c in columns}
    filled = [F.when(F.col(c).isNull() & values[c].isNotNull(), c) for c in columns]
    return rows.where(~lacking).unionByName(joined.select(
        *[F.coalesce(c, values[c]).alias(c) if c in columns else c for c in ORDER_LINE_COLUMNS],
        F.concat("filled_columns", F.array_compact(F.array(*filled))).alias("filled_columns"),
    ))


def _known_values(rows: DataFrame, key: str, columns: list[str], lacking: Column) -> DataFrame:
    """``(key, _known)``: a map from column to value, for keys that lack a value they could have.

    Only lines whose key has a ``lacking`` line are looked at. They are counted per combination
    of values first, so a customer with a large share of all lines is a few rows by the time its
    lines come together.
    """
    keys = rows.where(lacking).select(F.col(key).alias("_lacking")).distinct()
    asked = join_lookup(rows.select("row_id", key, *columns), keys, F.col(key) == F.col("_lacking"), "left_semi", BROADCAST_KEYS)
    once = asked.distinct()
    combinations = once.groupBy(key, *columns).agg(F.count("*").alias("lines"))
    listed = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = combinations.select(key, "lines", F.inline(listed)).groupBy(key, "column", "value").agg(F.sum("lines").alias("lines"))
    present = F.col("value").isNotNull()
    votes = counts.groupBy(key, "column").agg(
        F.max(F.when(present, F.struct("lines", "value"))).alias("most"),
        F.sum(F.when(present, F.col("lines"))).alias("all"),
        F.bool_or(~present).alias("missing"),
    )
    known = votes.where(F.col("missing") & (F.col("most.lines") * 2 > F.col("all")))
    return known.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("column", "most.value"))).alias("_known"))


def _fill_sql() -> str:
    """One common table for each step, each joined with the majority of every column."""
    tables = ["t0 AS (SELECT *, []::VARCHAR[] AS filled FROM order_lines)"]
    for n, (key, columns) in enumerate(STEPS):
        for c in columns:
            tables.append(
                f"m_{c} AS (SELECT {key} AS k, {c} AS v FROM (SELECT {key}, {c}, count(*) AS n, sum(count(*)) OVER (PARTITION BY {key}) AS total "
                f"FROM (SELECT DISTINCT * FROM t{n}) WHERE {c} IS NOT NULL AND {key} IS NOT NULL GROUP BY {key}, {c}) WHERE 2 * n > total)"
            )
        replaced = ", ".join(f"coalesce(t.{c}, m_{c}.v) AS {c}" for c in columns)
        named = ", ".join(f"CASE WHEN t.{c} IS NULL AND m_{c}.v IS NOT NULL THEN '{c}' END" for c in columns)
        joins = " ".join(f"LEFT JOIN m_{c} ON t.{key} = m_{c}.k" for c in columns)
        tables.append(f"t{n + 1} AS (SELECT t.* REPLACE ({replaced}, list_concat(t.filled, [{named}]) AS filled) FROM t{n} t {joins})")
    names = ", ".join(f"'{c}'" for c in ORDER_LINE_COLUMNS)
    return (
        f"WITH {', '.join(tables)} SELECT {', '.join(ORDER_LINE_COLUMNS)}, "
        f"list_filter([{names}], lambda c: list_contains(filled, c)) AS filled_columns FROM t{len(STEPS)}"
    )


FILL_MISSING_FIELDS_SQL = _fill_sql()
