"""SimHash near-duplicates, found by multi-index hashing."""

from __future__ import annotations

from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm.components import connected_components
from orderscope.llm.storage import located, stored

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as an unsigned number.

    Words are separated by ASCII white space and A-Z are lower-cased. Every shingle counts,
    repeats included. A text shorter than one shingle is hashed whole; a text without words
    has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        stop = min(total, start + SHINGLES_AT_ONCE)
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(start, stop)],
            dtype=">u8",
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def simhash_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    ``docs`` needs ``doc_id`` and ``text`` and must be read straight from files, because a
    document is located by its file and row number (``storage.stored`` writes a computed
    DataFrame to files). Returns one row per input row: ``doc_id``, ``fingerprint`` (a long
    holding the 64 bits), ``component_id`` (the smallest doc_id of the group), ``kept`` and
    the locator ``file`` and ``row``. Exactly one row of each group is kept: the smallest
    doc_id (NULL last), then the first place.

    NULL, empty and blank texts share fingerprint 0 and are linked like any others. A row
    without a doc_id gets a fingerprint and a group but never names one, unless the whole
    group lacks ids. An empty table gives an empty result. Other columns are ignored.

    Documents with equal fingerprints are merged first, so copies cost nothing later.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, shingle_words) for text in texts], dtype=np.uint64).view(np.int64))

    texts = located(docs, F.col("doc_id").cast("long"), "text")
    marked = stored(texts.select("doc_id", fingerprints("text").alias("fingerprint"), "file", "row"), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(place).alias("best")), "distinct-fingerprints")
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "best", F.coalesce("component", "fingerprint").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("best").alias("best"))
    named = stored(grouped.drop("best").join(names, "component").select("fingerprint", "best"), "fingerprint-groups")
    best = F.col("best")
    return marked.join(named, "fingerprint").select(
        "doc_id",
        "fingerprint",
        best["doc_id"].alias("component_id"),
        ((best["file"] == F.col("file")) & (best["row"] == F.col("row"))).alias("kept"),
        "file",
        "row",
    )


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``(a, b)`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    The 64 bits are cut into segments, each with a radius. Two close fingerprints differ by
    no more than the radius in at least one segment: the radii leave no room for one flip
    more in each. Each fingerprint is stored under its segments, looked up under all values
    within the radius, and every match is verified over all 64 bits.

    ``prints(fingerprint long)`` must be cheap to count: the number of fingerprints decides
    how many segments there are (see :func:`cut_segments`), not which pairs are found.
    """
    segments = cut_segments(max_bits, prints.count())
    places = [(n, segment.mask, 0) for n, segment in enumerate(segments)]
    balls = [(n, segment.mask, flip) for n, segment in enumerate(segments) for flip in segment.flips()]
    table = _under(prints, places).withColumnRenamed("fingerprint", "a")
    probes = _under(prints, balls).withColumnRenamed("fingerprint", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return probes.join(table, ["segment", "part"]).where(near).select("a", "b")


class Segment(NamedTuple):
    """Neighbouring bits of a fingerprint, and how many of them a lookup may flip."""

    low: int
    high: int
    radius: int

    @property
    def mask(self) -> int:
        return (1 << self.high) - (1 << self.low)

    @property
    def lookups(self) -> int:
        return sum(comb(self.high - self.low, flipped) for flipped in range(self.radius + 1))

    def flips(self) -> list[int]:
        bits = range(self.low, self.high)
        return [sum(1 << bit for bit in some) for flipped in range(self.radius + 1) for some in combinations(bits, flipped)]


def cut_segments(max_bits: int, fingerprints: int) -> list[Segment]:
    """The segments that make the search cheapest for this many fingerprints.

    Long segments are selective but need many lookups, short ones the reverse. A lookup
    costs one step and one more for each fingerprint it meets, about ``fingerprints`` over
    the number of values a segment can take. For ``max_bits=4`` this gives five segments for
    thousands of fingerprints, three for millions and two of 32 bits for billions.
    """

    def cut(count: int) -> list[Segment]:
        radius, wider = divmod(max_bits + 1 - count, count)
        edges = [BITS * n // count for n in range(count + 1)]
        return [Segment(low, high, radius + (n < wider)) for n, (low, high) in enumerate(zip(edges, edges[1:], strict=False))]

    def cost(segments: list[Segment]) -> float:
        return sum(one.lookups * (1 + fingerprints / (1 << (one.high - one.low))) for one in segments)

    return min((cut(count) for count in range(1, max_bits + 2)), key=cost)


def _under(prints: DataFrame, keys: list[tuple[int, int, int]]) -> DataFrame:
    """Each fingerprint once for each ``(segment, mask, flip)``, with the ``part`` of it found there."""

    def long(bits: int) -> int:
        return bits - (1 << BITS) if bits >> (BITS - 1) else bits

    listed = F.array(
        *[
            F.struct(F.lit(n).alias("segment"), F.lit(long(mask)).cast("long").alias("mask"), F.lit(long(flip)).cast("long").alias("flip"))
            for n, mask, flip in keys
        ]
    )
    part = F.col("fingerprint").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("mask"))
    return prints.select("fingerprint", F.inline(listed)).select("fingerprint", "segment", part.alias("part"))
