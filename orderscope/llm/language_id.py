"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.llm.storage import stored

UNKNOWN = "und"
#: N-grams of one to three letters are counted in this many buckets, chosen by a multiplicative hash.
BUCKET_BITS = 13
SPREAD = np.uint32(2654435761)
ROWS_AT_ONCE = 200
ROUNDS = 10
#: A text is as far from its centroid as all but this share of the texts that formed it, or it is rejected.
REJECTED_SHARE = 0.001
LEARNED_FOLDS = 3


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point its lower-case letter's code point, or 0 if it is no letter."""
    found = np.zeros(0x110000, dtype=np.uint32)
    for code in range(len(found)):
        letter = chr(code)
        if letter.isalpha():
            found[code] = ord(letter.lower()[0])
    return found


def gram_counts(texts: list[str | None]) -> np.ndarray:
    """The number of n-grams per bucket, one row per text; all 0 for a text without letters.

    Anything but letters counts as one border between words. N-grams reach over borders.
    """
    known, counts = letters(), np.zeros((len(texts), 1 << BUCKET_BITS), dtype=np.float32)
    for row, text in zip(counts, texts, strict=True):
        codes = known[np.frombuffer((text or "").encode("utf-32-le"), dtype=np.uint32)]
        if not codes.any():
            continue
        codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
        codes = codes[1:][(codes[1:] > 0) | (codes[:-1] > 0)]  # the first of each border
        pairs = codes[:-1] * SPREAD + codes[1:]
        triples = pairs[:-1] * SPREAD + codes[2:]
        grams = np.concatenate([codes[codes > 0], pairs, triples]) * SPREAD >> np.uint32(32 - BUCKET_BITS)
        row += np.bincount(grams, minlength=row.size)
    return counts


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1 (or 0)."""
    vectors = counts * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class LanguageModel(NamedTuple):
    """Centroids with their languages and how far a text may be from them."""

    rarity: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray

    def nearest(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang``, ``score`` (the cosine with the nearest centroid) and ``rejected`` per text."""
        if not self.languages:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "rejected": True})
        counts = gram_counts(texts)
        cosines = weighted(counts, self.rarity) @ self.centroids.T
        some, best = counts.any(axis=1), cosines.argmax(axis=1)
        score = np.where(some, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(float)
        lang = np.where(some, np.array(self.languages, dtype=object)[best], UNKNOWN)
        return pd.DataFrame({"lang": lang, "score": score, "rejected": ~some | (1 - score > self.reach[best])})


def fitted_languages(examples: DataFrame, clusters: int = 4, max_per_language: int = 1_000) -> LanguageModel:
    """Learn centroids from ``examples(doc_id, text, lang)``.

    Rows without a language, or without a letter in their text, teach nothing. The rarity of
    n-grams is counted over all examples. The centroids come from at most
    ``max_per_language`` documents of each language, chosen by a hash of their id: spherical
    k-means splits each language into up to ``clusters`` groups, so that different kinds of
    text don't blur into one centroid. Without examples every text is of unknown language.
    """
    usable = examples.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text", "lang")

    def document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, texts = np.zeros(1 << BUCKET_BITS, dtype=np.int64), 0
        for counts in _counted(batches):
            seen += (counts > 0).sum(axis=0)
            texts += int(counts.any(axis=1).sum())
        yield pd.DataFrame({"bucket": np.arange(-1, len(seen)), "texts": np.concatenate([[texts], seen])})

    # One row per bucket, however large the corpus is.
    frequency = usable.select("text").mapInPandas(document_counts, "bucket int, texts long").groupBy("bucket").sum("texts").toPandas()
    frequency = frequency.set_index("bucket").reindex(range(-1, 1 << BUCKET_BITS), fill_value=0).iloc[:, 0].to_numpy()
    rarity = np.log((1 + frequency[0]) / (1 + frequency[1:])).astype(np.float32) + np.float32(0.1)

    # A language may hold most documents: only ids with a low hash are ranked, about twice as many as needed.
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    # The sizes are written first, so Spark knows that they are few and moves no document to them.
    sizes = stored(usable.groupBy("lang").agg(F.count("*").alias("texts")), "language-sizes")
    low = usable.select("doc_id", "lang", place.alias("place")).join(sizes, "lang")
    low = low.where(F.col("place") * F.col("texts") <= 2 * max_per_language + 20).select("doc_id", "lang", "place").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))
    chosen = stored(low.withColumn("rank", rank).where(F.col("rank") <= max_per_language).select("doc_id", "lang"), "language-examples")

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start : start + ROWS_AT_ONCE]
                rows = [row.tobytes() for row in gram_counts(list(part["text"]))]
                yield pd.DataFrame({"lang": part["lang"].array, "doc_id": part["doc_id"].array, "counts": rows})

    def centroids(of_language: pd.DataFrame) -> pd.DataFrame:
        of_language = of_language.sort_values(["doc_id", "counts"])
        counts = np.stack([np.frombuffer(one, dtype=np.float32) for one in of_language["counts"]])
        found, reach = clustered(weighted(counts[counts.any(axis=1)], rarity), clusters)
        return pd.DataFrame(
            {"lang": of_language["lang"].iloc[0], "centroid": [one.tobytes() for one in found], "reach": reach}
        )

    texts = usable.join(chosen, ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min("text").alias("text"))
    sample = texts.mapInPandas(vectors, "lang string, doc_id long, counts binary")
    found = sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid binary, reach double").toPandas()
    found = found.sort_values(["lang", "centroid"])
    table = np.frombuffer(b"".join(found["centroid"]), dtype=np.float32).reshape(-1, 1 << BUCKET_BITS)
    return LanguageModel(rarity, found["lang"].tolist(), table, found["reach"].to_numpy())


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield gram_counts(list(batch["text"].iloc[start : start + ROWS_AT_ONCE]))


def clustered(vectors: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of unit vectors by spherical k-means, and how far their members lie from them.

    It starts from the first vector and adds the one farthest from all starts so far.
    """
    if not len(vectors):
        return vectors, np.zeros(0)
    starts = [0]
    nearest = vectors @ vectors[0]
    while len(starts) < clusters and nearest.min() < 1 - 1e-6:
        starts.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[starts[-1]])
    centroids = vectors[starts]
    for _ in range(ROUNDS):
        member = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[member == n].sum(axis=0) for n in range(len(centroids))])
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(size > 0, sums / np.maximum(size, 1e-12), centroids)
    cosines = vectors @ centroids.T
    member, distance = cosines.argmax(axis=1), 1 - cosines.max(axis=1)
    filled = np.unique(member)
    return centroids[filled], np.array([np.quantile(distance[member == n], 1 - REJECTED_SHARE) for n in filled])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure how well a model does."""
    return F.crc32(doc_id.cast("string").cast("binary")) % LEARNED_FOLDS == 1


def language(text: Column, model: LanguageModel) -> Column:
    """``lang``, ``score`` (0 to 1) and ``rejected`` of each text.

    ``lang`` is the language of the nearest centroid; ``rejected`` tells that the text is
    farther from it than nearly all texts that formed it, so it may be in another language.
    NULL texts and texts without a letter get the language ``und``, score 0 and are rejected.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def found(texts: pd.Series) -> pd.DataFrame:
        parts = [model.nearest(list(texts.iloc[n : n + ROWS_AT_ONCE])) for n in range(0, len(texts), ROWS_AT_ONCE)]
        return pd.concat(parts) if parts else model.nearest([])

    return found(text)
