"""Toxicity scores from boosted trees over a few dense features of each text."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.llm.boosted_trees import BoostedTrees, fitted_trees
from orderscope.llm.storage import stored

TOKEN = re.compile(r"[\w@$*]+")
SECOND_PERSON = frozenset(
    "you your yours yourself u tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer tú ti usted ustedes".split()
)
NEAR = 4
#: What digits and signs stand for in a masked word.
UNMASKED = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "*": None, "_": None})
STEMS = (4, 5)
FOLDS = 3
HELD_OUT_FOLDS = 5
#: The score from which a text counts as toxic.
TOXIC_FROM = 0.5
#: Room for order within one step of the calibration.
WITHIN_STEP = 1e-3


def terms(text: str) -> set[str]:
    """The distinct words of a text, and their beginnings marked with a hyphen."""
    words = set(TOKEN.findall(text.lower()))
    return words | {f"{word[:size]}-" for word in words for size in STEMS if len(word) > size}


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """How dense lexicon words are and how near to a second person, capitals, punctuation, masking."""
    words = TOKEN.findall(text.lower())
    distinct = set(words)
    found = {}
    masked = 0
    for word in distinct:
        weight = lexicon.get(word) or lexicon.get(f"{word[:5]}-") or lexicon.get(f"{word[:4]}-")
        if not weight and not word.isalpha():
            plain = word.translate(UNMASKED)
            if plain.isalpha() and any(letter.isalpha() for letter in word):
                masked += 1
                weight = lexicon.get(plain)
        if weight:
            found[word] = weight
    at = [n for n, word in enumerate(words) if word in found] if found else []
    close = sum(not SECOND_PERSON.isdisjoint(words[max(0, n - NEAR) : n + NEAR + 1]) for n in at)
    counts = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=256)
    capitals, small = int(counts[65:91].sum()), int(counts[97:123].sum())
    punctuation = int(counts[33:48].sum() + counts[58:65].sum())
    size = max(1, len(words))
    return [
        math.log1p(len(words)),
        sum(found[words[n]] for n in at) / size,
        float(sum(found.values())),
        max(found.values(), default=0.0),
        float(len(found)),
        close / size,
        capitals / max(1, capitals + small),
        punctuation / max(1, len(text)),
        int(counts[33]) / max(1, len(text)),
        masked / size,
    ]


class ToxicityModel(NamedTuple):
    """A lexicon, trees over the features and the steps that turn their output into a probability."""

    lexicon: dict[str, float]
    trees: BoostedTrees | None
    steps: np.ndarray
    probabilities: np.ndarray

    def scores(self, texts: pd.Series) -> np.ndarray:
        if self.trees is None:
            return np.full(len(texts), self.probabilities[0])
        raw = self.trees.probability(np.array([features(text or "", self.lexicon) for text in texts]).reshape(len(texts), -1))
        return (1 - WITHIN_STEP) * np.interp(raw, self.steps, self.probabilities) + WITHIN_STEP * raw


def fitted_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, lexicon_terms: int = 3_000) -> ToxicityModel:
    """Learn from up to ``max_labelled`` labelled documents, chosen by a hash of their id.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic`` (0 or
    1; other values are ignored; the highest counts if an id has several). Equal texts
    count once. The lexicon holds words, and beginnings of words, that are more frequent in
    toxic texts than chance allows, given how many words there are, the ``lexicon_terms`` most
    telling ones at most. The features that the trees learn from are computed with a
    lexicon that leaves out the text's own third of the examples, so a word seen only once
    or twice doesn't look better than it is. A fifth of the examples calibrates the result.

    Without examples of both labels every text gets the labels' mean (0 without any).
    """
    known = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).dropna()
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    chosen = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(known), "doc_id")
    chosen = chosen.groupBy("text").agg(F.max("toxic").cast("double").alias("label"), F.min("doc_id").alias("doc_id"))
    chosen = chosen.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int"))
    examples = stored(chosen, "labelled-texts")
    size, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if toxic in (0, size):
        return ToxicityModel({}, None, np.zeros(1), np.array([toxic / size if size else 0.0]))

    lexicons = _lexicons(examples, lexicon_terms)

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [features(text, lexicons[fold]) for text, fold in zip(batch["text"], batch["fold"], strict=True)]
            yield pd.DataFrame({"features": rows, "label": batch["label"], "doc_id": batch["doc_id"]})

    facts = stored(examples.mapInPandas(described, "features array<double>, label double, doc_id long"), "toxicity-features")
    aside = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    fit_on, calibrate_on = facts.where(~aside), facts.where(aside)
    if any(part.select("label").distinct().count() < 2 for part in (fit_on, calibrate_on)):
        fit_on = calibrate_on = facts
    trees = fitted_trees(fit_on)

    def raw_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"raw": trees.probability(np.stack(batch["features"])), "label": batch["label"]})

    calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(
        calibrate_on.mapInPandas(raw_scores, "raw double, label double")
    )
    return ToxicityModel(lexicons[FOLDS], trees, calibration.boundaries.toArray(), calibration.predictions.toArray())


def _lexicons(examples: DataFrame, most_terms: int) -> list[dict[str, float]]:
    """A lexicon without each fold in turn, then one from all examples."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                # Arrow doesn't take an empty column of text.
                if found := terms(row.text):
                    yield pd.DataFrame({"term": list(found), "fold": row.fold, "label": row.label})

    seen = examples.mapInPandas(listed, "term string, fold int, label double").groupBy("term")
    of_fold = [F.col("fold") != fold for fold in range(FOLDS)] + [F.lit(True)]
    counts = [F.count_if(chosen & (F.col("label") == label)).alias(f"{name}{n}") for n, chosen in enumerate(of_fold) for name, label in (("toxic", 1), ("clean", 0))]
    counted = stored(seen.agg(*counts).where(f"toxic{FOLDS} > 1"), "term-counts")
    by_chance = math.log(max(1, counted.count()))
    sizes = examples.agg(*counts).first()
    lexicons = []
    for n in range(FOLDS + 1):
        toxic, clean = F.col(f"toxic{n}"), F.col(f"clean{n}")
        rate = sizes[f"toxic{n}"] / max(1, sizes[f"toxic{n}"] + sizes[f"clean{n}"])
        if rate in (0, 1):
            lexicons.append({})
            continue
        gain = F.when(toxic > 0, toxic * F.log(toxic / (toxic + clean) / rate)).otherwise(0.0)
        gain += F.when(clean > 0, clean * F.log(clean / (toxic + clean) / (1 - rate))).otherwise(0.0)
        odds = F.log((toxic + 0.5) / (clean + 0.5) * ((1 - rate) / rate))
        telling = counted.where(toxic > rate * (toxic + clean)).select("term", odds.alias("weight"), gain.alias("gain"))
        best = telling.where(F.col("gain") > by_chance).orderBy(F.desc("gain"), "term").limit(most_terms)
        lexicons.append({row["term"]: row["weight"] for row in best.collect()})
    return lexicons


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning, to measure how well a model does."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic, from 0 to 1; NULL counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text)
