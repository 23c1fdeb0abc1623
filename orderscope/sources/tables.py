"""Readers for the order-line table and its neighbours.

A source is either a catalog table name or a Parquet folder (or file). The
declared schema is applied by column name, so a folder whose files carry
extra columns or a different column order still yields exactly the 18
order-line columns; a missing column is an error rather than a silent NULL.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderscope.sources.schema import (
    CORRECTION_SCHEMA,
    FEED_SCHEMA,
    GROWTH_TARGET_SCHEMA,
    ORDER_LINE_SCHEMA,
)


def _looks_like_path(source: str) -> bool:
    return "/" in source or source.endswith(".parquet") or "://" in source


def conform_to_schema(
    df: DataFrame, schema: StructType, what: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types;
    columns named in ``extra`` follow unchanged.

    Raises ValueError naming every declared column the input lacks.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{what} lacks column(s): {', '.join(missing)}")
    return df.select(
        *[F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields],
        *extra,
    )


def read_source(spark: SparkSession, source: str, schema: StructType, what: str) -> DataFrame:
    """Read a table name or a Parquet path and apply ``schema``."""
    if _looks_like_path(source):
        raw = spark.read.parquet(source)
    else:
        raw = spark.table(source)
    return conform_to_schema(raw, schema, what)


def scan_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every stored order line, copies included, with the 18 declared columns.

    No value is changed, trimmed, filtered or deduplicated.
    """
    return read_source(spark, source, ORDER_LINE_SCHEMA, "order_lines")


SCAN_ORDER_LINES_SQL = "SELECT " + ", ".join(f.name for f in ORDER_LINE_SCHEMA.fields) + " FROM order_lines"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return scan_order_lines(spark, table_path(folder, "order_lines"))


def order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, table_path(folder, "order_feed"), FEED_SCHEMA, "order_feed")


def line_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(
        spark, table_path(folder, "line_corrections"), CORRECTION_SCHEMA, "line_corrections"
    )


def growth_targets(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(
        spark, table_path(folder, "growth_targets"), GROWTH_TARGET_SCHEMA, "growth_targets"
    )
