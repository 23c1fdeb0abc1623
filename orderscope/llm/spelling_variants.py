"""Grouping of spelling variants: words one edit apart, found by composing automata."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm.storage import stored

WORD = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ROWS_AT_ONCE = 20_000


class Acceptor:
    """The smallest automaton that accepts some words, given sorted and without repeats.

    A state is a number; ``arcs`` leads from it by letter, ``final`` tells whether a word may
    end there. Equal endings share their states.
    """

    def __init__(self, words: list[str]) -> None:
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], list[bool]]] = [({}, [False])]
        last = ""

        def settle(depth: int) -> None:
            """Give the states of the last word below ``depth`` their numbers."""
            while len(path) > depth + 1:
                arcs, (final,) = path.pop()
                path[-1][0][last[len(path) - 1]] = self._numbered(known, arcs, final)

        for word in words:
            settle(len(commonprefix([last, word])))
            path.extend(({}, [False]) for _ in range(len(word) + 1 - len(path)))
            path[-1][1][0] = True
            last = word
        settle(0)
        self.start = self._numbered(known, path[0][0], path[0][1][0])

    def _numbered(self, known: dict[tuple, int], arcs: dict[str, int], final: bool) -> int:
        state = known.setdefault((final, *arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
            self.final.append(final)
        return state

    def one_edit_pairs(self) -> Iterator[tuple[str, str]]:
        """All pairs of accepted words that differ by one inserted, deleted or replaced letter.

        This is what the acceptor, a transducer that makes one edit, and the acceptor again
        accept when composed. Before the edit both copies of the acceptor are in the same
        state; after it they read the same letters from two states. What an edit at a state
        leads to is found once, however many words pass through it. A pair comes out again if
        different edits connect it, as in ``ab`` and ``abb``.
        """
        edits: dict[int, list[tuple[str, str]]] = {}
        waiting = [(self.start, "")]
        while waiting:
            state, read = waiting.pop()
            if state not in edits:
                edits[state] = list(self._edited(state))
            for one, other in edits[state]:
                yield read + one, read + other
            waiting.extend([(below, read + letter) for letter, below in self.arcs[state].items()])

    def _edited(self, state: int) -> Iterator[tuple[str, str]]:
        arcs = list(self.arcs[state].items())
        for n, (letter, below) in enumerate(arcs):
            for rest in self._shared(below, state):
                yield letter + rest, rest
            after, ends = self.arcs[below].keys(), self.final[below]
            for other, beside in arcs[n + 1 :]:
                if after.isdisjoint(self.arcs[beside]) and not (ends and self.final[beside]):
                    continue
                for rest in self._shared(below, beside):
                    yield letter + rest, other + rest

    def _shared(self, one: int, other: int) -> Iterator[str]:
        """What can be read to the end from both of two states."""
        waiting = [(one, other, "")]
        while waiting:
            one, other, read = waiting.pop()
            if self.final[one] and self.final[other]:
                yield read
            to = self.arcs[other]
            waiting.extend([(x, to[letter], read + letter) for letter, x in self.arcs[one].items() if letter in to])


def word_counts(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``(word, n)`` for words of enough letters that occur often enough in all texts."""
    spelt = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("spelt"))
    spelt = spelt.where(F.length("spelt") >= min_length).groupBy("spelt").agg(F.count("*").alias("n"))
    # Capitals are changed once for each spelling, not for each letter of the corpus.
    words = spelt.groupBy(F.translate("spelt", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all words of ``words(word, n)`` that are one edit apart.

    Cut the shorter of two such words in half: one edit leaves a half as it is, so the longer
    word begins with the first half or ends with the second. Words are dealt out by these
    halves. The words of one half are those that the vocabulary's acceptor accepts from the
    state behind it, and each such part is composed on its own. A word goes to four parts, and
    a part's memory and time follow the letters in it, not the pairs of its words.
    """
    word, length = F.col("word"), F.length("word")
    parts = []
    for longer in (0, 1):  # than the word it may be near to
        shorter = length - longer
        half = F.floor(shorter / 2).cast("int")
        cut = half + longer  # where the second half of the shorter word would begin
        sides = (True, word.substr(F.lit(1), half), word.substr(half + 1, length)), (False, word.substr(cut + 1, length), word.substr(F.lit(1), cut))
        for first, kept, rest in sides:
            parts.append(F.struct(F.lit(first).alias("first"), shorter.alias("length"), kept.alias("half"), rest.alias("rest")))
    dealt = words.select(F.explode(F.array(*parts)).alias("part"), "n").select("part.*", "n")
    key = ["first", "length", "half"]
    dealt = dealt.repartition(*key).sortWithinPartitions(*key, "rest")
    return dealt.mapInPandas(_composed, "word string, near string, near_n long").distinct()


def _composed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in zip(*[batch[name].tolist() for name in batch.columns], strict=True))
    found: list[tuple[str, str, int]] = []
    for (first, length, half), part in groupby(rows, key=lambda row: row[:3]):
        counts = {rest: n for *_, rest, n in part}
        if len(counts) < 2:
            continue
        size = length - len(half)
        for one, other in Acceptor(list(counts)).one_edit_pairs():
            if min(len(one), len(other)) > size:
                continue  # two of the longer words meet among words of their own length
            a, b = (half + one, half + other) if first else (one + half, other + half)
            found += (a, b, counts[other]), (b, a, counts[one])
            if len(found) >= ROWS_AT_ONCE:
                yield pd.DataFrame(found, columns=["word", "near", "near_n"])
                found = []
    yield pd.DataFrame(found, columns=["word", "near", "near_n"])


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """Name the usual spelling of every frequent word of a corpus.

    ``docs`` needs ``text``; other columns are ignored. Words are runs of Latin letters, with
    A to Z lower-cased; those with at least ``min_length`` letters and ``min_count``
    occurrences count. Two words are near if they are one edit apart. Returns one row per
    word: ``word``, ``n`` (occurrences), ``n_near`` (near words), ``form`` and ``form_n`` (the
    near word that occurs most, ties by code points, if it occurs ``dominance`` times as often
    as the word, otherwise NULL) and ``root``, the last word reached by following forms.

    NULL and empty texts have no words; repeated rows count each time; an empty table gives
    no rows. Words of any length and texts of any length are used whole.
    """
    words = stored(word_counts(docs, min_length, min_count), "word-counts")
    nearest = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most")
    )
    found = words.join(nearest, "word", "left")
    form_n = -F.col("most.less")
    usual = form_n >= dominance * F.col("n")
    found = stored(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("most.near")).alias("form"), F.when(usual, form_n).alias("form_n"),
        ),
        "word-forms",
    )
    return found.join(_roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))), "word", "left").select(
        *found.columns, F.coalesce("root", "word").alias("root")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one. Each pass doubles the distance covered; as forms
    are several times as frequent as their words, few passes are enough for any corpus."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = stored(forms.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        forms = followed.drop("moved")
        if followed.where("moved").isEmpty():
            return forms
