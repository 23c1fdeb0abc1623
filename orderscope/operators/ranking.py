"""Distributed ranking: positions, tiles and running totals over a total order.

A window with an ORDER BY and no PARTITION BY sends every row to one task.
That is fine over years or months, but customers and products grow with the
data, so ranking them uses a range-partitioned sort instead:

1. ``repartitionByRange`` splits the rows into contiguous key ranges and each
   task sorts its range;
2. every row gets its partition id and its index inside the partition, and the
   result is checkpointed to the shared checkpoint folder, which fixes the
   assignment even if tasks are retried later;
3. a per-partition count (one row per partition, so bounded by the partition
   count) gives each partition's offset, which is broadcast back.

A row's position is its partition's offset plus its index. Running sums work
the same way with per-partition sums as offsets. The caller supplies a total
order (ties broken by unique keys), so positions are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.session import checkpoint_root

_PART = "_rank_part"
_LOCAL = "_rank_local"


def _partition_count(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def positioned(
    df: DataFrame,
    order: Sequence[Column],
    running: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` (1-based, in ``order``) and ``row_total`` (number of rows).

    For each column name in ``running``, also add ``running_<name>``: the sum of
    that column over this row and every earlier row (NULLs skipped), and
    ``total_<name>``: its sum over all rows.
    """
    checkpoint_root(df.sparkSession)
    parts = _partition_count(df, num_partitions)
    sorted_parts = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _LOCAL,
            F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        )
    )
    # Materialise once: both the per-partition counts and the final rows read
    # this copy, so they agree on every assignment.
    sorted_parts = sorted_parts.checkpoint(eager=True)

    stats = sorted_parts.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(f"_sum_{c}") for c in running]
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = stats.select(
        _PART,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_offset"),
        F.sum("_rows").over(everything).alias("row_total"),
        *[F.sum(f"_sum_{c}").over(before).alias(f"_offset_{c}") for c in running],
        *[F.sum(f"_sum_{c}").over(everything).alias(f"total_{c}") for c in running],
    )

    out = sorted_parts
    if running:
        # One range to a task; by hash, several could meet in one.
        out = out.repartitionById(parts, F.col(_PART))
        within = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        out = out.select("*", *[F.sum(c).over(within).alias(f"_local_{c}") for c in running])
    # One row per range partition: its size is bounded by the partition count.
    out = out.join(F.broadcast(offsets), _PART)
    out = out.withColumn("position", F.col("_row_offset") + F.col(_LOCAL) + 1)
    for c in running:
        local = F.col(f"_local_{c}")
        earlier = F.col(f"_offset_{c}")
        out = out.withColumn(
            f"running_{c}",
            F.when(earlier.isNull(), local).when(local.isNull(), earlier).otherwise(earlier + local),
        )
    drop = [_PART, _LOCAL, "_row_offset"] + [f"_local_{c}" for c in running] + [
        f"_offset_{c}" for c in running
    ]
    return out.drop(*drop)


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """The tile (1..tiles) of a 1-based position when ``total`` rows are split
    into ``tiles`` groups whose sizes differ by at most one, larger groups first.
    Same numbering as SQL ``NTILE``."""
    size = F.floor(total / tiles).cast("long")
    extra = (total % tiles).cast("long")
    big_rows = extra * (size + 1)
    return F.when(
        position <= big_rows, F.floor((position - 1) / (size + 1)) + 1
    ).otherwise(extra + F.floor((position - big_rows - 1) / F.greatest(size, F.lit(1))) + 1).cast(
        "int"
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_name: str
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered 1..n.

    ``row_number`` followed by a filter lets Spark insert a partial per-group
    limit before the shuffle, so at most ``n`` rows per group leave each task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)
