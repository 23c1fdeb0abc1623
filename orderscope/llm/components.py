"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Name the component of every node that appears in ``links(a long, b long)``.

    Returns ``(node, component)``, where component is one node of the component (not
    necessarily the smallest). Links of a node to itself, repeated links and links with a
    NULL end have no effect; an empty table gives an empty result.

    Each pass lets every node point to the neighbour that comes first in a shuffled order
    (itself included) and merges it into that neighbour. A star collapses in two passes
    and a chain loses a constant share of its nodes in each, so the number of passes grows
    with the logarithm of the size. ``xxhash64`` maps different longs to different longs,
    so the order has no ties. All steps are joins and grouped minimums on the cluster; no
    component is ever brought together in one task.
    """
    edges = stored(_tidy(links.select("a", "b")), "component-links")
    levels: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", F.xxhash64("b")).alias("near"))
        parents = stored(
            first.select(
                "node",
                F.when(F.xxhash64("near") < F.xxhash64("node"), F.col("near")).otherwise(F.col("node")).alias("parent"),
            ),
            "component-parents",
        )
        levels.append(parents)
        left = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        right = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        merged = edges.join(left, "a").join(right, "b")
        edges = stored(_tidy(merged.select(F.col("pa").alias("a"), F.col("pb").alias("b"))), "component-links")
    if not levels:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = levels.pop().withColumnRenamed("parent", "component")
    while levels:
        above = found.select(F.col("node").alias("parent"), "component")
        found = (
            levels.pop()
            .join(above, "parent", "left")
            .select("node", F.coalesce("component", "parent").alias("component"))
        )
    return found


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, smaller end first, without links from a node to itself."""
    return (
        links.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
