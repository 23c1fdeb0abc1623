"""Near-duplicate embeddings: exact cosine links by tiled comparison in PCA order."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm.components import connected_components
from orderscope.llm.storage import stored
from orderscope.session import session_settings

#: Cosines worked out at once.
STRIP_PAIRS = 1 << 22
#: A table is cut into about this many tiles or more, unless they would fall below the smallest worthwhile size.
LEAST_TILES = 32
SMALL_TILE = 1 << 19
#: Beyond this many candidates in a strip, one full product is faster than step by step; links are the same.
FEW_PAIRS = 100_000
LINKS = "key long, root long, links long"
#: Room for rounding in the single-precision bound; the final test is in double precision.
SLACK = 1e-4
#: Rotation and scaling may shift a cosine by less than this; closer pairs are decided on the vectors as given.
TIE = 1e-9


def linked_vectors(vectors: DataFrame, threshold: float = 0.9, tile_numbers: int = 1 << 22) -> DataFrame:
    """Link all pairs of vectors with a cosine of at least ``threshold`` and group them.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other columns are
    ignored. Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly) and ``component_id`` (smallest vec_id reachable by links).

    Vectors that are NULL, empty, all zero or hold a NULL or non-finite number link with
    nothing. Vectors of different lengths never link; each length is compared on its own.
    Repeated rows link with each other. An empty table gives an empty result.

    Equal vectors are merged first. The rest are rotated to their principal components and
    packed into tiles of at most about ``tile_numbers`` numbers; see :func:`compare_tiles`. A
    tile is sent to each tile it is compared with, so larger tiles mean less data to move; the
    bound keeps two of them within a task's memory. Tiles
    follow the first component, and two tiles whose ranges there are too far apart for any
    link are never compared. Links are counted and reduced to groups inside each
    comparison, so a group of copies never comes out as all its pairs.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sound &= F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.coalesce(sound, F.lit(False)))
    merged = usable.groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    distinct = stored(merged.withColumn("key", F.monotonically_increasing_id()), "distinct-vectors")

    size = F.size("embedding")
    lengths = [row["length"] for row in distinct.select(size.alias("length")).distinct().collect()]
    found = [_links(distinct.where(size == length), length, threshold, tile_numbers) for length in lengths]
    touched = reduce(DataFrame.union, found, distinct.sparkSession.createDataFrame([], LINKS))
    counts = touched.groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_components(touched.select(F.col("key").alias("a"), F.col("root").alias("b")))
    grouped = distinct.join(counts, "key", "left").join(groups.withColumnRenamed("node", "key"), "key", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "key"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = grouped.join(names, "component").select(
        "embedding", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return rows.join(known, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def _links(distinct: DataFrame, length: int, threshold: float, tile_numbers: int) -> DataFrame:
    """``(key, root, links)`` for each vector linked in each pair of tiles."""
    spark = distinct.sparkSession
    count = distinct.count()
    if count < 2:
        return spark.createDataFrame([], LINKS)
    units = Normalizer(p=2.0, inputCol="vector", outputCol="unit").transform(
        distinct.select("key", "copies", "embedding", array_to_vector("embedding").alias("vector"))
    )
    components = PCA(k=length, inputCol="unit", outputCol="rotated").fit(units)
    rotated = components.transform(units).withColumn("first", vector_to_array("rotated")[0])
    rotated = stored(rotated.select("key", "copies", "embedding", "first"), "rotated-vectors")
    axes = components.pc.toArray()

    numbers = count * length
    tiles = max(1, round(numbers / min(tile_numbers, max(SMALL_TILE, numbers // LEAST_TILES))))
    first = F.col("first")
    shares = [n / tiles for n in range(1, tiles)]
    cuts = sorted(set(rotated.approxQuantile("first", shares, 0.1 / tiles))) if shares else []
    # Unit vectors with this cosine are this far apart, and no closer along one axis.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + SLACK
    last = [int(np.searchsorted(cuts, cut + reach, side="right")) for cut in cuts] + [len(cuts)]
    edges = F.array(*[F.lit(float(cut)) for cut in cuts]).cast("array<double>")
    tile = F.size(F.filter(edges, lambda cut: cut <= first))
    packed = stored(
        rotated.groupBy(tile.cast("int").alias("tile")).agg(
            F.collect_list("key").alias("keys"),
            F.collect_list("copies").alias("copies"),
            F.flatten(F.collect_list("embedding")).alias("numbers"),
        ),
        "vector-tiles",
    )
    partners = F.sequence("tile", F.element_at(F.array(*[F.lit(n) for n in last]), F.col("tile") + 1))
    left = packed.select(F.explode(partners).alias("other"), *[F.col(c).alias(f"{c}_a") for c in packed.columns])
    right = packed.select(F.col("tile").alias("other"), *[F.col(c).alias(f"{c}_b") for c in packed.columns])
    pairs = left.join(right, "other").drop("other")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                left = tile_of(pair.keys_a, pair.copies_a, np.asarray(pair.numbers_a).reshape(-1, length), axes)
                right = left
                if pair.tile_a != pair.tile_b:
                    right = tile_of(pair.keys_b, pair.copies_b, np.asarray(pair.numbers_b).reshape(-1, length), axes)
                yield compare_tiles(left, right, threshold)

    with session_settings(spark, spark__sql__execution__arrow__maxRecordsPerBatch="1"):
        return stored(pairs.mapInPandas(compare, LINKS), "vector-links")


class Tile(NamedTuple):
    """Some distinct vectors: as given, and scaled to length 1 and rotated to the principal components."""

    keys: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    rotated: np.ndarray


def tile_of(keys: np.ndarray, copies: np.ndarray, vectors: np.ndarray, axes: np.ndarray) -> Tile:
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return Tile(np.asarray(keys), np.asarray(copies), vectors, units @ axes)


def compare_tiles(left: Tile, right: Tile, threshold: float) -> pd.DataFrame:
    """Links between two tiles (``right is left``: inside one tile).

    The first quarter of the dimensions holds most of what two vectors can share. The rest
    adds at most the product of the two suffix norms, so the norm is appended as one more
    dimension and a single product gives an upper bound on every cosine. Only pairs whose
    bound reaches the threshold get another quarter, and those left at the end are decided
    on the full product, or on the vectors as given where that is a tie but for rounding.

    Returns one row per linked vector: its key, the smallest key of its group here, and the
    number of vectors it links with, copies counted.
    """
    a, b = left.rotated, right.rotated
    length = a.shape[1]
    steps = sorted({max(1, length * n // 4) for n in (1, 2, 3)} | {length})
    bounded_a, bounded_b = _with_suffix_norm(a, steps[0]), _with_suffix_norm(b, steps[0])
    suffix_a = {n: np.linalg.norm(a[:, n:], axis=1) for n in steps}
    suffix_b = {n: np.linalg.norm(b[:, n:], axis=1) for n in steps}
    keys = left.keys if right is left else np.concatenate([left.keys, right.keys])
    shift = 0 if right is left else len(a)
    links, group = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
    strip_rows = max(1, STRIP_PAIRS // len(b))
    for start in range(0, len(a), strip_rows):
        strip = slice(start, start + strip_rows)
        i, j = np.nonzero(bounded_a[strip] @ bounded_b.T >= threshold - SLACK)
        if len(i) > FEW_PAIRS:
            product = a[strip] @ b.T
            i, j = np.nonzero(product >= threshold - TIE)
            cosine = product[i, j]
            i += start
        else:
            i += start
            cosine, done = np.zeros(len(i)), 0
            for step in steps:
                cosine += np.einsum("ij,ij->i", a[i, done:step], b[j, done:step])
                rest = suffix_a[step][i] * suffix_b[step][j]
                open_ = cosine + rest >= threshold - (SLACK if step < length else TIE)
                i, j, cosine, done = i[open_], j[open_], cosine[open_], step
        if right is left:
            once = i < j
            i, j, cosine = i[once], j[once], cosine[once]
        linked = cosine >= threshold
        ties = np.flatnonzero(np.abs(cosine - threshold) <= TIE)
        linked[ties] = _cosines(left.vectors[i[ties]], right.vectors[j[ties]]) >= threshold
        i, j = i[linked], j[linked]
        links += np.bincount(i, right.copies[j], len(keys)).astype(np.int64)
        links += np.bincount(j + shift, left.copies[i], len(keys)).astype(np.int64)
        group = _merge(group, i, j + shift)
    found = np.flatnonzero(links)
    return pd.DataFrame({"key": keys[found], "root": keys[group[found]], "links": links[found]})


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _with_suffix_norm(x: np.ndarray, step: int) -> np.ndarray:
    return np.hstack([x[:, :step], np.linalg.norm(x[:, step:], axis=1, keepdims=True)]).astype(np.float32)


def _merge(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Give all ends of the links ``i - j`` the smallest label of their group."""
    while len(i):
        smaller = np.minimum(group[i], group[j])
        if np.array_equal(group[i], group[j]):
            break
        for ends in (i, j):
            np.minimum.at(group, group[ends], smaller)
            np.minimum.at(group, ends, smaller)
        while not np.array_equal(group, group[group]):
            group = group[group]
    return group
