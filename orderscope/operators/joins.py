"""Joins against aggregated lookup tables whose size is checked, not assumed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.session import scratch_path


def join_lookup(
    large: DataFrame, lookup: DataFrame, on: Sequence[str] | str | Column, how: str = "inner", broadcast_rows: int = 0
) -> DataFrame:
    """Join ``large`` with an aggregated ``lookup``.

    The lookup is written to the shared folder first, so it is computed once and Spark knows
    its size in bytes: it broadcasts a small one and otherwise shuffles both sides, where
    adaptive execution splits a key (or NULL) that holds many rows of ``large``. A lookup of
    narrow rows may be broadcast up to ``broadcast_rows`` of them, whatever Spark's own limit.
    """
    path = scratch_path(large.sparkSession, "lookup")
    lookup.write.parquet(path)
    stored = large.sparkSession.read.schema(lookup.schema).parquet(path)
    if broadcast_rows and stored.count() <= broadcast_rows:
        stored = F.broadcast(stored)
    return large.join(stored, on, how)


#: So many blocks of ids take some 250 MB in each executor.
BROADCAST_BLOCKS = 4_000_000


def with_presence(large: DataFrame, ids: DataFrame, column: str, flag: str) -> DataFrame:
    """``large`` plus the boolean ``flag``: whether its whole number ``column`` occurs in ``ids[column]``.

    64 neighbouring ids share one row of the lookup, a bit each, so it can be broadcast, and the
    rows of ``large`` stay where they are, even if there are very many ids.
    """
    place = F.col(column).bitwiseAND(63).cast("int")
    blocks = ids.where(F.col(column).isNotNull()).groupBy(F.shiftright(column, 6).alias("_block"))
    blocks = blocks.agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), place)).alias("_bits"))
    marked = join_lookup(large, blocks, F.shiftright(column, 6) == F.col("_block"), "left", BROADCAST_BLOCKS)
    return marked.withColumn(flag, F.coalesce(F.getbit("_bits", place) == 1, F.lit(False))).drop("_block", "_bits")


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (a global ``agg``) to every row.

    The single row is broadcast and matched on a constant key, so ``df`` keeps
    its partitioning and nothing is multiplied.
    """
    key = "_scalar_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
        .drop(key)
    )


def ids_present(big_ids: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``wanted[column]`` that also occur in ``big_ids[column]``.

    The wanted ids (a feed or a change log, much smaller than the table) go
    through :func:`join_lookup`, so the large id column is only scanned when
    they are few; the result is no larger than ``wanted``.
    """
    keys = wanted.select(F.col(column).alias("_wanted")).where(F.col("_wanted").isNotNull()).distinct()
    hits = join_lookup(big_ids.select(column), keys, F.col(column) == F.col("_wanted"), "left_semi")
    return hits.distinct()
